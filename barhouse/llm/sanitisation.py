"""Hiding personal data, and the other terms that would give it away.

Masking an address is not enough if a rare word of the same document points to it. Following
Sánchez and Batet, "C-sanitized: A Privacy Model for Document Redaction and Sanitization" (2016), a
term reveals as much of an entity as their pointwise mutual information in the corpus, out of the
entity's information content. Only built-in functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    first,
    inline_outer,
    least,
    length,
    lit,
    log,
    lower,
    md5,
    regexp_extract_all,
    repeat,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
)

from barhouse.llm.personal_data import ENTITY_KINDS, EntityKind, find_entity_spans
from barhouse.llm.spans import bound, find_match_spans, replace_spans
from barhouse.llm.tables import stage_table, unwrap_rows, wrap_rows

TERM_KIND, REMOVED = "term", "[REMOVED]"
TERM_PATTERN = r"[\p{L}\p{M}\p{N}]++"
# A term's generalisation is its stem: this many of its first characters, and a star.
STEM_CHARACTERS = 3

_SPANS_TYPE = "array<struct<kind string, start int, end int, replacement string>>"


@dataclass(frozen=True)
class Sanitiser:
    """Protects the entities of some `kinds`, in the documents that name them.

    Terms are runs of letters and digits outside entities, in lower case. One is hidden where it
    reveals more than the share `max_disclosure` of an entity in the same document, as measured
    over all documents. The term gives way to its stem, or is removed if the stem reveals too much
    as well.

    Every entity is scored, however few texts name it. As counts overstate a pair that was rarely
    seen, the n different texts with both count as n - `discount`, and their documents in
    proportion. By default, a term and an entity that occur in just one text thus disclose too much
    once the corpus has over 1,024 documents for each copy of it.
    """

    kinds: Sequence[EntityKind] = ENTITY_KINDS
    max_disclosure: float = 0.9
    discount: float = 0.5

    def __post_init__(self) -> None:
        if not (self.kinds and 0 <= self.max_disclosure < 1 and 0 <= self.discount < 1):
            raise ValueError("give kinds, and a share and a discount from 0 to below 1")

    def sanitise(self, documents: DataFrame) -> DataFrame:
        """Add the `spans` to hide in each whole text, and the `sanitised` text.

        A span has a `kind`, a `start` and `end` in code points, and its `replacement`. Spans are
        sorted by start and then in the order of the kinds; those of different kinds may overlap.

        A text without entities, such as a null or empty one, has no spans and stays as it is. Ids
        play no part. Repeated rows stay and count as documents, but as one text for `discount`.
        Other columns pass through unless a new one has their name. Of the rows, only those with
        entities are shuffled.
        """
        text = col("row.text")
        searched = wrap_rows(documents).withColumn(
            "entities", find_entity_spans(text, self.kinds)
        )
        plain = searched.where(size("entities") == 0)
        exposed = searched.where(size("entities") > 0).withColumn(
            "key", unhex(md5(text))
        )
        exposed = stage_table(exposed, "exposed-documents")

        blanked = replace_spans(
            col("text"), col("entities"), lambda _, n: repeat(lit(" "), n)
        )
        texts = exposed.groupBy("key").agg(
            count("*").alias("n_rows"),
            first(text).alias("text"),
            first("entities").alias("entities"),
        )
        named = array_distinct("entities.entity").alias("named")
        texts = stage_table(
            texts.select("key", "n_rows", named, blanked.alias("text")), "exposed-texts"
        )
        others = plain.select(text, lit(1).alias("n_rows"))
        revealing = self._revealing_terms(texts, others, documents.count())
        term_spans = stage_table(self._term_spans(texts, revealing), "term-spans")

        masks = transform("entities", lambda span: _to_mask_span(span))
        spans = sort_array(concat(masks, coalesce("term_spans", array())))
        marked = exposed.join(term_spans, "key", "left").select(
            "row", transform(spans, lambda span: _to_output_span(span)).alias("spans")
        )
        hidden = replace_spans(text, col("spans"), lambda span, _: span["replacement"])
        both = marked.withColumn("sanitised", hidden).union(
            plain.select("row", array().cast(_SPANS_TYPE), text)
        )
        return unwrap_rows(both, struct("spans", "sanitised"))

    def _reveals(self, with_both: Column, n_texts: Column, n_documents: int) -> Column:
        """Whether `with_both` documents, of `n_texts` different texts, disclose too much.

        More of either never makes this false, nor does a lower `with_term` or `with_entity`.
        """
        discounted = with_both * (1 - self.discount / n_texts)
        mutual = log(discounted / col("with_term") * n_documents / col("with_entity"))
        return mutual > self.max_disclosure * log(n_documents / col("with_entity"))

    def _revealing_terms(
        self, texts: DataFrame, others: DataFrame, n_documents: int
    ) -> DataFrame:
        """For the `key` of each text, every `term` or stem that reveals one of its entities.

        On the evidence of one text, a term that reveals any of its entities reveals the rarest.
        Scoring that one settles all pairs that meet nowhere else, without forming them.
        """
        mentions = self._mentions(texts)
        uses = texts.select(
            "key", "n_rows", explode_outer(_extract_terms(col("text"))).alias("term")
        )
        uses = stage_table(uses, "term-uses")
        frequencies = (
            others.select(
                "n_rows", explode_outer(_extract_terms(col("text"))).alias("term")
            )
            .union(uses.select("n_rows", "term"))
            .groupBy("term")
            .agg(F.sum("n_rows").alias("with_term"))
        )
        candidates = uses.select("term").distinct()
        frequencies = stage_table(frequencies.join(candidates, "term"), "term-counts")

        rarest = mentions.groupBy("key").agg(F.min("with_entity").alias("with_entity"))
        alone = uses.join(frequencies, "term").join(rarest, "key")
        alone = alone.where(self._reveals(col("n_rows"), lit(1), n_documents))
        together = self._revealing_across_texts(
            mentions, uses, frequencies, n_documents
        )
        return stage_table(
            alone.select("key", "term").union(together).distinct(), "terms-to-hide"
        )

    def _revealing_across_texts(
        self,
        mentions: DataFrame,
        uses: DataFrame,
        frequencies: DataFrame,
        n_documents: int,
    ) -> DataFrame:
        """Each `key` and `term` where the term reveals an entity that it meets in several texts."""
        mentions = mentions.where("is_shared").drop("is_shared")
        uses = uses.join(mentions, "key", "left_semi")
        repeated = uses.groupBy("term").count().where(col("count") > 1)
        frequencies = stage_table(
            frequencies.join(repeated, "term").drop("count"), "repeated-terms"
        )

        # A common term is dropped before it is counted, if even every mention would not suffice.
        at_most = least("with_term", "with_entity")
        paired = mentions.where(~col("is_deferred")).drop("is_deferred")
        pairs = uses.join(frequencies, "term").join(paired, "key")
        pairs = stage_table(
            pairs.where(self._reveals(at_most, at_most, n_documents)), "co-occurrences"
        )
        looked_up = (
            pairs.select("subject", "term", "with_term")
            .distinct()
            .join(mentions.where("is_deferred").drop("is_deferred"), "subject")
            .join(uses, ["key", "term"])
        )
        pairs = pairs.unionByName(stage_table(looked_up, "deferred-co-occurrences"))
        evidence = pairs.groupBy("subject", "term", "with_term", "with_entity").agg(
            F.sum("n_rows").alias("with_both"), count("*").alias("n_texts")
        )
        proven = evidence.where(
            self._reveals(col("with_both"), col("n_texts"), n_documents)
        )
        proven = stage_table(proven.select("subject", "term"), "revealing-terms")
        return pairs.join(proven, ["subject", "term"], "left_semi").select(
            "key", "term"
        )

    def _mentions(self, texts: DataFrame) -> DataFrame:
        """Which text names which `subject`, and `with_entity`, the number of documents that do.

        Entities that always occur together, as in copies of a directory, have the same statistics.
        They are one subject, so that they are paired with the terms only once.

        A subject `is_shared` if several texts name it. Of those, the one with the most entities
        `is_deferred`: for evidence across texts, it is asked only for the terms that the others
        have brought up. So a directory does not pair all its addresses with all its names.
        """
        n_named = size("named").alias("n_named")
        named = texts.select("key", "n_rows", n_named, explode("named").alias("entity"))
        entities = named.groupBy("entity").agg(
            bit_xor(xxhash64("key")).alias("subject"),
            F.sum("n_rows").alias("with_entity"),
            (count("*") > 1).alias("is_shared"),
            F.max(struct("n_named", "key"))["key"].alias("fullest"),
        )
        is_deferred = col("key") == col("fullest")
        mentions = named.join(stage_table(entities, "entities"), "entity").select(
            "key",
            "subject",
            "with_entity",
            "is_shared",
            is_deferred.alias("is_deferred"),
        )
        return stage_table(mentions.distinct(), "mentions")

    def _term_spans(self, texts: DataFrame, revealing: DataFrame) -> DataFrame:
        """The `term_spans` of each text that has any."""
        words = (
            texts.join(revealing, "key", "left_semi")
            .select("key", inline_outer(find_match_spans(col("text"), TERM_PATTERN)))
            .withColumn("term", lower("value"))
            .withColumn("stem", _stem(col("term")))
        )
        stems = revealing.select(
            "key", col("term").alias("stem"), lit(REMOVED).alias("removed")
        )
        span = struct(
            "start",
            lit(len(self.kinds)).alias("order"),
            "end",
            lit(TERM_KIND).alias("kind"),
            coalesce("removed", "stem").alias("replacement"),
        )
        hidden = words.join(revealing, ["key", "term"]).join(
            stems, ["key", "stem"], "left"
        )
        return hidden.groupBy("key").agg(collect_list(span).alias("term_spans"))


def _stem(term: Column) -> Column:
    """A term that is too short to be cut is its own stem, so it can only be removed."""
    cut = concat(substring(term, 1, STEM_CHARACTERS), lit("*"))
    return when(length(term) > STEM_CHARACTERS, cut).otherwise(term)


def _extract_terms(text: Column) -> Column:
    """The distinct terms of a text, and their stems."""
    words = array_distinct(regexp_extract_all(text, lit(TERM_PATTERN), 0))
    return bound(
        transform(words, lambda word: lower(word)),
        lambda terms: array_union(terms, transform(terms, _stem)),
    )


def _to_mask_span(span: Column) -> Column:
    replacement = concat(lit("["), upper(span["kind"]), lit("]"))
    return span.dropFields("entity").withField("replacement", replacement)


def _to_output_span(span: Column) -> Column:
    return struct(
        *(span[name].alias(name) for name in ("kind", "start", "end", "replacement"))
    )
