"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Spark groups candidate sets into blocks called *cells*, and each cell is joined with the
count-vector R-tree in `count_tree`. No step introduces false negatives:

1. Documents with identical shingle sets are deduplicated up front.
2. A set must share most of its shingles with any match. Counting a quarter of all shingles prunes
   the sets that cannot match, which is most of them. All shingles are counted for the rest.
3. Two similar sets share one of their rarest shingles. Each such shingle is assigned to the cell of
   the most typical set containing it (the leader), so near-duplicates land in few cells.
4. Large cells are split into chunks, with the leader replicated to each. Only sets that are still
   not connected to the leader are then compared across chunks.

Shingles are compared by their 64-bit hashes, and whole sets by 128-bit digests.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from barhouse.llm.count_tree import CountTreeJoin
from barhouse.llm.shingles import shingle_profile, shingle_set
from barhouse.llm.tables import stage_table, stage_with_cleanup, wrap_rows
from barhouse.operators.components import find_connected_components

# Extra prefix length used for screening, as a percentage of set size, beyond what a match may lack.
SCREEN_PERCENT = 5

_LINK_COLUMNS = ("set_a", "set_b", "a", "b", "overlap", "n_union")


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose `shingle_words`-word shingle sets reach `percent` Jaccard similarity.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text shorter than a shingle
    yields one shingle; a null or blank text yields none and never matches. A task holds about
    `chunk_shingles` shingles of a cell, or twice that; this setting does not affect the result.

    Rows with a null id never match. Rows that share an id are treated as one document, which can
    match through any of its texts. Other columns are ignored, and empty input returns no rows.
    """

    shingle_words: int = 5
    percent: int = 80
    chunk_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not (
            0 < self.percent <= 100
            and self.shingle_words > 0
            and self.chunk_shingles > 0
        ):
            raise ValueError(
                "the percentage lies between 1 and 100, and the sizes are positive"
            )

    def components(self, documents: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id` (smallest connected id)."""
        profiles, exact_duplicates = self._profiles(documents)
        links = self._links(documents, profiles, exact_duplicates, spanning=True)
        roots = find_connected_components(
            links.select("a", "b").union(exact_duplicates.select("a", "b"))
        )
        return profiles.join(roots, col("doc_id") == col("node"), "left").select(
            "doc_id", "n_shingles", coalesce("root", "doc_id").alias("component_id")
        )

    def pairs(self, documents: DataFrame) -> DataFrame:
        """Return similar pairs `a` < `b` with their `similarity`, omitting implied pairs.

        Documents with identical sets are represented by the smallest id, which is paired with each
        of its duplicates and with every similar set. The row count is quadratic in the size of a
        near-duplicate cluster.
        """
        profiles, exact_duplicates = self._profiles(documents)
        links = self._links(
            documents, profiles, exact_duplicates, spanning=False
        ).select(
            least("a", "b").alias("a"),
            greatest("a", "b").alias("b"),
            (col("overlap") / col("n_union")).alias("similarity"),
        )
        all_pairs = links.union(exact_duplicates.select("a", "b", lit(1.0))).where(
            col("a") < col("b")
        )
        return all_pairs.groupBy("a", "b").agg(F.max("similarity").alias("similarity"))

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep one row per component (smallest id, then longest text), plus all null-id rows."""

        def find_duplicate_ids() -> DataFrame:
            components = self.components(documents)
            return components.where(col("doc_id") != col("component_id")).select(
                "doc_id"
            )

        duplicate_ids = stage_with_cleanup(
            documents.sparkSession, find_duplicate_ids, "duplicates"
        )
        rows = wrap_rows(documents.where(col("doc_id").isNotNull()))
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(desc("text_order"))
        )
        text_order = struct(octet_length("row.text"), xxhash64("row.text"))
        deduplicated = (
            rows.withColumns({"doc_id": col("row.doc_id"), "text_order": text_order})
            .withColumn("place", row_number)
            .where(col("place") == 1)
            .join(duplicate_ids, "doc_id", "left_anti")
        )
        return deduplicated.select("row.*").union(
            documents.where(col("doc_id").isNull())
        )

    def _least_overlap(self, size_col: str) -> Column:
        """Return the minimum overlap a set needs to match, which is also a match's minimum size."""
        return expr(f"(bigint({size_col}) * {self.percent} + 99) div 100")

    def _profiles(self, documents: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return each row's set size and smallest hashes, and the exact duplicates `b` of `a`."""
        prefix_percent = 100 - self.percent + SCREEN_PERCENT
        profile = shingle_profile(
            col("text"), self.shingle_words, prefix_percent
        ).alias("profile")
        profiles = documents.select(col("doc_id").cast("long"), profile).select(
            monotonically_increasing_id().alias("row_id"), "doc_id", "profile.*"
        )
        profiles = stage_table(profiles, "shingle-profiles")

        valid_profiles = profiles.where(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        digest_groups = valid_profiles.groupBy("digest").agg(
            F.min(struct("doc_id", "row_id")).alias("first"), count("*").alias("n_rows")
        )
        digest_groups = stage_table(
            digest_groups.where(col("n_rows") > 1), "copy-classes"
        )
        exact_duplicates = valid_profiles.join(digest_groups, "digest").where(
            col("row_id") != col("first.row_id")
        )
        exact_duplicates = exact_duplicates.select(
            "row_id", col("first.doc_id").alias("a"), col("doc_id").alias("b")
        )
        return profiles, stage_table(exact_duplicates, "copies")

    def _screened(self, profiles: DataFrame, exact_duplicates: DataFrame) -> DataFrame:
        """Return the `doc_id` of each distinct set that passes the prefix filter.

        If two sets are similar, their first few common shingles in hash order fall in the prefix of
        both: at least one, plus one for every `100 / SCREEN_PERCENT` shingles in the smaller set.
        """
        distinct_profiles = profiles.where(col("doc_id").isNotNull()).join(
            exact_duplicates, "row_id", "left_anti"
        )
        token_counts = (
            distinct_profiles.select("row_id", explode("least").alias("token"))
            .groupBy("token")
            .agg(F.min("row_id").alias("row_id"), count("*").alias("n_sets"))
        )
        singleton_counts = (
            token_counts.where(col("n_sets") == 1).groupBy("row_id").count()
        )
        sizes = profiles.select(
            "row_id", "doc_id", "n_shingles", size("least").alias("n_least")
        )
        n_shared = col("n_least") - coalesce("count", lit(0))
        return (
            sizes.join(exact_duplicates, "row_id", "left_anti")
            .join(singleton_counts, "row_id", "left")
            .where(
                n_shared
                > floor(self._least_overlap("n_shingles") * SCREEN_PERCENT / 100)
            )
            .select("doc_id")
        )

    def _ranked_sets(self, documents: DataFrame, candidate_ids: DataFrame) -> DataFrame:
        """Return each candidate set's `tokens` that also occur in another set, rarest first."""
        texts = documents.select(col("doc_id").cast("long"), "text")
        sets = (
            texts.join(candidate_ids, "doc_id", "left_semi")
            .select(
                "doc_id", shingle_set(col("text"), self.shingle_words).alias("tokens")
            )
            .withColumns(
                {"set_id": monotonically_increasing_id(), "size": size("tokens")}
            )
        )
        sets = stage_table(sets, "shingle-sets")
        tokens = sets.select("set_id", explode("tokens").alias("token"))
        shared_tokens = stage_table(
            tokens.groupBy("token").count().where(col("count") > 1), "shingle-counts"
        )
        ranked = (
            tokens.join(shared_tokens, "token")
            .groupBy("set_id")
            .agg(
                sort_array(collect_list(struct("count", "token")))["token"].alias(
                    "tokens"
                ),
                F.sum("count").alias("company"),
            )
            .join(sets.drop("tokens"), "set_id")
        )
        return stage_table(
            ranked.where(size("tokens") >= self._least_overlap("size")), "ranked-sets"
        )

    def _members(self, sets: DataFrame) -> DataFrame:
        """Assign each `set_id` to its cells and chunks. A cell's id is its leader's `set_id`."""
        prefix_length = size("tokens") - self._least_overlap("size") + 1
        prefix_tokens = sets.select(
            "set_id",
            "size",
            (col("company") / col("size")).alias("typicality"),
            size("tokens").alias("n_shared"),
            posexplode(F.slice("tokens", 1, prefix_length.cast("int"))).alias(
                "place", "token"
            ),
        )
        leaders = prefix_tokens.groupBy("token").agg(
            F.max(struct("typicality", "set_id"))["set_id"].alias("cell"),
            F.min("size").cast("long").alias("least_size"),
            count("*").alias("n_sets"),
        )
        leaders = stage_table(leaders.where(col("n_sets") > 1), "cell-leaders")
        # Positional filter: two sets only need comparing at their rarest common token, and no
        # earlier token contributes to their overlap.
        max_overlap = (col("n_shared") - col("place")).cast("long")
        min_union = col("size") + col("least_size") - max_overlap
        members = prefix_tokens.join(leaders, "token").where(
            100 * max_overlap >= self.percent * min_union
        )
        members = stage_table(
            members.select("cell", "set_id", "n_shared").distinct(), "cell-members"
        )
        n_chunks = least(ceil(F.sum("n_shared") / self.chunk_shingles), count("*"))
        cells = members.groupBy("cell").agg(
            n_chunks.alias("n_chunks"), count("*").alias("n_sets")
        )
        cells = stage_table(cells.where(col("n_sets") > 1), "cells")
        chunk = pmod(xxhash64("set_id"), col("n_chunks")).alias("chunk")
        return members.join(cells, "cell").select("cell", "set_id", chunk, "n_chunks")

    def _links(
        self,
        documents: DataFrame,
        profiles: DataFrame,
        exact_duplicates: DataFrame,
        spanning: bool,
    ) -> DataFrame:
        """Return all links between distinct sets or, if `spanning`, enough to keep connectivity."""
        sets = self._ranked_sets(
            documents,
            stage_table(self._screened(profiles, exact_duplicates), "screened"),
        )
        members = self._members(sets).withColumn("label", col("set_id"))
        all_chunks = explode(sequence(lit(0), col("n_chunks") - 1))

        leaders = (
            members.select("cell", "n_chunks")
            .distinct()
            .withColumn("chunk", all_chunks)
        )
        leaders = leaders.withColumns({"set_id": col("cell"), "label": col("cell")})
        non_leaders = members.where(col("set_id") != col("cell"))
        intra_chunk_tiles = non_leaders.unionByName(leaders).withColumns(
            {"probe_chunk": col("chunk"), "probes": lit(True), "indexed": lit(True)}
        )
        links = self._joined(intra_chunk_tiles, sets, spanning)

        multi_chunk_members = non_leaders.where(col("n_chunks") > 1)
        if multi_chunk_members.isEmpty():
            return links
        if spanning:
            multi_chunk_members = _label_components(multi_chunk_members, links)
        return links.union(
            self._joined(self._across_chunks(multi_chunk_members), sets, spanning)
        )

    def _across_chunks(self, members: DataFrame) -> DataFrame:
        """Build tiles in which sets not yet linked to their cell's leader probe all its chunks."""
        members = stage_table(
            members.withColumn("stray", col("label") != col("cell")), "divided"
        )
        n_probe_chunks = ceil(avg(col("stray").cast("int")) * F.max("n_chunks"))
        cells = members.groupBy("cell").agg(n_probe_chunks.alias("n_probe_chunks"))
        members = members.join(
            stage_table(cells.where(col("n_probe_chunks") > 0), "strays"), "cell"
        )
        probes = members.where("stray").select(
            "cell",
            "set_id",
            "label",
            explode(sequence(lit(0), col("n_chunks") - 1)).alias("chunk"),
            pmod(xxhash64("set_id"), col("n_probe_chunks")).alias("probe_chunk"),
            lit(True).alias("probes"),
        )
        indexed = members.select(
            "cell",
            "set_id",
            "label",
            "chunk",
            explode(sequence(lit(0), col("n_probe_chunks") - 1)).alias("probe_chunk"),
            lit(False).alias("probes"),
        )
        return probes.unionByName(indexed).withColumn("indexed", ~col("probes"))

    def _joined(self, tiles: DataFrame, sets: DataFrame, spanning: bool) -> DataFrame:
        percent = self.percent

        def join_tile(tile: pa.Table) -> pa.Table:
            columns = {name: tile[name].to_numpy() for name in tile.column_names}
            tokens = [np.sort(set_tokens) for set_tokens in columns["tokens"]]
            sizes = columns["size"]
            join = CountTreeJoin(tokens, sizes, columns["label"], percent, spanning)
            links = join.links(
                np.flatnonzero(columns["probes"]), np.flatnonzero(columns["indexed"])
            )
            left, right, overlap = np.array(list(links), np.int64).reshape(-1, 3).T
            endpoint_ids = [
                columns[name][side]
                for name in ("set_id", "doc_id")
                for side in (left, right)
            ]
            return pa.table(
                [*endpoint_ids, overlap, sizes[left] - overlap + sizes[right]],
                _LINK_COLUMNS,
            )

        grouped_tiles = tiles.join(sets.drop("company"), "set_id").groupBy(
            "cell", "chunk", "probe_chunk"
        )
        schema = ", ".join(f"{name} long" for name in _LINK_COLUMNS)
        return stage_table(grouped_tiles.applyInArrow(join_tile, schema), "links")


def _label_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """Label members by connected component, using the cell id for the leader's component."""
    roots = find_connected_components(
        links.select(col("set_a").alias("a"), col("set_b").alias("b"))
    )
    member_roots = roots.select(col("node").alias("set_id"), "root")
    leader_roots = roots.select(
        col("node").alias("cell"), col("root").alias("cell_root")
    )
    root = coalesce("root", "set_id")
    cell_root = coalesce("cell_root", "cell")
    return (
        members.join(member_roots, "set_id", "left")
        .join(leader_roots, "cell", "left")
        .withColumn("label", when(root == cell_root, col("cell")).otherwise(root))
        .drop("root", "cell_root")
    )
