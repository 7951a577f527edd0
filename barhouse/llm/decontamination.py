"""Detect benchmark contamination in training documents using winnowing fingerprints.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) selects the minimum n-gram hash in each sliding
window of words, so two texts that share a window select the same n-gram at the same offset within
it. Joining on fingerprints therefore finds every shared window. Expanding each candidate match to
its surrounding windows and comparing them word for word removes false positives.

The benchmark side of each join has one row per join key. For a phrase that appears in M items and
N documents, such as a task instruction, the cost is therefore O(M + N) rather than O(M * N).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    bit_xor,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    first,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from barhouse.llm.tables import stage_table, wrap_rows
from barhouse.llm.texts import (
    ALPHANUMERIC,
    Texts,
    Words,
    hash_ngrams,
    list_array_from_offsets,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)
from barhouse.operators.joins import join_lookup

WINDOW_WORDS, GRAM_WORDS = 10, 6
# Benchmark fingerprints are sent to tasks as a fixed-size 4 MiB Bloom filter. A larger benchmark
# only raises the false positive rate, which passes more candidates to the join.
FILTER_BITS = 25

_PRINTED = (
    "n_words long,"
    " prints array<struct<fingerprint long, width int, first int, context array<string>>>"
)


@dataclass(frozen=True)
class _Winnowing:
    """Winnowing scheme that selects one `gram_words`-word n-gram per `width`-word window."""

    width: int
    gram_words: int

    def select(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word position and fingerprint of each window's minimum-hash n-gram.

        Ties resolve to the leftmost n-gram.
        """
        ngram_hashes = hash_ngrams(hashes, self.gram_words)
        n_windows = max(len(hashes) - self.width + 1, 0)
        min_hashes = ngram_hashes[:n_windows].copy()
        min_offsets = np.zeros(n_windows, np.int16)
        for offset in range(1, self.width - self.gram_words + 1):
            candidates = ngram_hashes[offset : offset + n_windows]
            np.maximum(
                min_offsets,
                (candidates < min_hashes) * np.int16(offset),
                out=min_offsets,
            )
            np.minimum(min_hashes, candidates, out=min_hashes)
        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(words.counts - self.width + 1, 0)
        )
        selected = np.zeros(len(ngram_hashes), np.bool_)
        selected[window_starts + min_offsets[window_starts]] = True
        return np.flatnonzero(selected), (
            ngram_hashes[selected] + np.uint64(self.width)
        ).view(np.int64)

    def describe(
        self, words: Words, positions: np.ndarray, fingerprints: np.ndarray
    ) -> pa.StructArray:
        """Build a struct for each fingerprint, including the words its windows cover.

        `context` contains those words, starting at word index `first` of the text.
        """
        text_indices = np.searchsorted(words.offsets, positions, "right") - 1
        context_starts = np.maximum(
            positions + self.gram_words - self.width, words.offsets[text_indices]
        )
        lengths = (
            np.minimum(positions + self.width, words.offsets[text_indices + 1])
            - context_starts
        )
        word_indices, inverse = np.unique(
            concat_ranges(context_starts, lengths), return_inverse=True
        )
        context_words = Words(
            words.texts,
            words.starts[word_indices],
            words.ends[word_indices],
            words.offsets,
        )
        return to_struct_array(
            fingerprint=fingerprints,
            width=np.full(len(positions), self.width, np.int32),
            first=(context_starts - words.offsets[text_indices]).astype(np.int32),
            context=list_array_from_offsets(
                context_words.strings().take(inverse), lengths_to_offsets(lengths)
            ),
        )


class _BenchmarkIndex:
    """Index of a benchmark's distinct fingerprints and windows.

    Each window's `holders` value is a hash of the set of items that contain it. Most windows of an
    item have the same value.
    """

    def __init__(self, benchmark: DataFrame, window_words: int, gram_words: int):
        if min(window_words, gram_words) < 1:
            raise ValueError("windows and grams need at least one word")
        schemes = [
            _Winnowing(n, min(n, gram_words)) for n in range(1, window_words + 1)
        ]
        fingerprints_col = _compute_fingerprints(col("text"), schemes, None)
        fingerprints_df = stage_table(
            benchmark.select("item_id", inline(fingerprints_col["prints"])),
            "item-prints",
        )
        self._fingerprints = stage_table(
            fingerprints_df.select("fingerprint").distinct(), "item-fingerprints"
        )
        widths = {
            row.width for row in fingerprints_df.select("width").distinct().collect()
        }
        self._schemes = [
            scheme for scheme in schemes if scheme.width in widths | {window_words}
        ]

        self._held = (
            _expand_to_windows(fingerprints_df).select("window", "item_id").distinct()
        )
        item_set_hash = bit_xor(xxhash64("item_id")).alias("holders")
        self._windows = stage_table(
            self._held.groupBy("window").agg(item_set_hash), "item-windows"
        )

    def scan(self, documents: DataFrame) -> DataFrame:
        """Fingerprint the documents, keeping only fingerprints that pass the Bloom filter.

        Returns `row_id`, `doc_id`, `n_words` and the candidate fingerprints (`prints`) per row.
        """
        fingerprints_col = _compute_fingerprints(
            col("text"), self._schemes, _build_bloom_filter(self._fingerprints)
        )
        scanned_df = documents.select(
            "doc_id", fingerprints_col.alias("printed")
        ).select(monotonically_increasing_id().alias("row_id"), "doc_id", "printed.*")
        return stage_table(scanned_df, "document-prints")

    def hits(self, scanned_df: DataFrame) -> DataFrame:
        """Return `row_id`, word indices (`words`) and `holders` for each matching window."""
        fingerprints_df = scanned_df.select("row_id", inline("prints"))
        candidates_df = join_lookup(
            fingerprints_df, self._fingerprints, ["fingerprint"], "row_id", "left_semi"
        )
        matches_df = join_lookup(
            _expand_to_windows(candidates_df), self._windows, ["window"], "row_id"
        )
        word_indices = sequence("start", col("start") + col("width") - 1)
        return matches_df.select("row_id", word_indices.alias("words"), "holders")

    def with_item_ids(self, df: DataFrame) -> DataFrame:
        """Resolve each row's `holders` hashes to sorted `item_ids`, once per distinct set."""
        membership_df = self._held.join(self._windows, "window").select(
            "holders", "item_id"
        )
        membership_df = stage_table(membership_df.distinct(), "window-holders")
        df = df.withColumn("item_set", xxhash64(sort_array("holders")))
        item_sets_df = df.groupBy("item_set").agg(first("holders").alias("holders"))
        item_sets_df = item_sets_df.withColumn("holders", explode("holders"))
        item_ids_by_set = join_lookup(
            item_sets_df, membership_df, ["holders"], "item_set"
        ).groupBy("item_set")
        item_ids_by_set = item_ids_by_set.agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
        return join_lookup(
            df, stage_table(item_ids_by_set, "item-sets"), ["item_set"], "row_id"
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Find the words in each document that match a window of a `benchmark` item.

    `benchmark` must have `item_id` and `text` columns. Words are runs of digits, letters and
    non-ASCII characters, with A-Z lowercased. A window is any `window_words` consecutive words of
    an item, or the whole item if it is shorter. `gram_words` affects performance only.

    The result has `doc_id`, `n_words`, the matched word count `n_hit`, the maximal matched `spans`
    (word indices, end exclusive), and the sorted `item_ids` of the matching items.

    Null text has no words and never matches on either side. Each document row produces one output
    row, even if its ID is null or duplicated. Items with the same ID are treated as one; items
    with a null ID still match but are omitted from `item_ids`. Other columns are ignored.
    """
    index = _BenchmarkIndex(benchmark, window_words, gram_words)
    scanned_df = index.scan(documents)
    word_indices = sort_array(array_distinct(flatten(collect_set("words")))).alias(
        "words"
    )
    item_set_hashes = collect_set("holders").alias("holders")
    matches_df = (
        index.hits(scanned_df).groupBy("row_id").agg(word_indices, item_set_hashes)
    )
    matches_df = matches_df.withColumns(
        {"n_hit": size("words"), "spans": _find_consecutive_ranges(col("words"))}
    )
    matches_df = index.with_item_ids(
        stage_table(matches_df.drop("words"), "hit-documents")
    )
    return scanned_df.join(matches_df, "row_id", "left").select(
        "doc_id",
        "n_words",
        coalesce("n_hit", lit(0)).cast("long").alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no match, preserving all columns.

    Each row is evaluated on its own text, even if its ID is null or duplicated.
    """
    join_key = struct(col("row.doc_id"), xxhash64("row.text")).alias("doc_id")
    keyed_df = wrap_rows(documents).select("row", "row.text", join_key)
    index = _BenchmarkIndex(benchmark, window_words, gram_words)
    scanned_df = index.scan(keyed_df)
    contaminated_df = scanned_df.join(
        index.hits(scanned_df).select("row_id").distinct(), "row_id"
    )
    contaminated_df = stage_table(contaminated_df.select("doc_id").distinct(), "leaks")
    return keyed_df.join(contaminated_df, "doc_id", "left_anti").select("row.*")


def _compute_fingerprints(
    text: Column, schemes: list[_Winnowing], bloom: np.ndarray | None
) -> Column:
    """Compute the word count and winnowing fingerprints of each text.

    With `bloom` (documents), keep the fingerprints that pass the filter. Without it (benchmark
    items), keep those whose scheme matches the item's own window width.
    """

    def fingerprint_batches(batches: Iterator[Texts]) -> Iterator[pa.Array]:
        for texts in batches:
            words = texts.lower().words(ALPHANUMERIC)
            hashes = words.hashes()
            position_arrays = []
            fingerprint_arrays = []
            for scheme in schemes:
                positions, fingerprints = scheme.select(words, hashes)
                if bloom is None:
                    word_counts = words.counts[words.owners()[positions]]
                    mask = np.minimum(word_counts, schemes[-1].width) == scheme.width
                else:
                    mask = _might_contain(bloom, fingerprints)
                position_arrays.append(positions[mask])
                fingerprint_arrays.append(
                    scheme.describe(words, positions[mask], fingerprints[mask])
                )
            positions = np.concatenate(position_arrays)
            order = np.argsort(positions)
            offsets = np.searchsorted(positions[order], words.offsets)
            fingerprints_by_text = list_array_from_offsets(
                pa.concat_arrays(fingerprint_arrays).take(order), offsets
            )
            yield to_struct_array(n_words=words.counts, prints=fingerprints_by_text)

    return map_texts(text, fingerprint_batches, _PRINTED)


def _build_bloom_filter(prints: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the fingerprints, packed into 64-bit integers.

    Each fingerprint sets two bits, at positions taken from its low-order bits.
    """
    bit_indices = (
        shiftright("fingerprint", shift).bitwiseAND(2**FILTER_BITS - 1)
        for shift in (0, FILTER_BITS)
    )
    cells = (
        prints.select(explode(array(*bit_indices)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("cell"))
        .agg(bit_or(expr("shiftleft(1L, int(bit & 63))")).alias("bits"))
        .toArrow()
    )
    bloom = np.zeros(2**FILTER_BITS // 64, np.int64)
    bloom[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return bloom


def _might_contain(bloom: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    bit_indices = np.stack([fingerprints, fingerprints >> FILTER_BITS]) & (
        2**FILTER_BITS - 1
    )
    return (bloom[bit_indices >> 6] >> (bit_indices & 63) & 1).all(axis=0)


def _expand_to_windows(prints: DataFrame) -> DataFrame:
    """Explode fingerprints into their surrounding `window` strings and `start` word indices."""
    shifts = explode(sequence(lit(0), size("context") - col("width")))
    window_text = array_join(F.slice("context", col("shift") + 1, "width"), " ")
    return prints.withColumn("shift", shifts).withColumns(
        {"window": window_text, "start": col("first") + col("shift")}
    )


def _find_consecutive_ranges(indices: Column) -> Column:
    """Collapse a sorted array into maximal `[start, end)` ranges of consecutive values."""
    starts = F.filter(indices, lambda n, i: ~get(indices, i - 1).eqNullSafe(n - 1))
    inclusive_ends = F.filter(
        indices, lambda n, i: ~get(indices, i + 1).eqNullSafe(n + 1)
    )
    return zip_with(
        starts,
        inclusive_ends,
        lambda start, last: struct(start.alias("start"), (last + 1).alias("end")),
    )
