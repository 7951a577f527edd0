"""Queries that run each corpus operator with standard parameters on the full tables in a folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    element_at,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from barhouse.llm.decontamination import find_contamination
from barhouse.llm.jaccard import JaccardJoin
from barhouse.llm.licenses import scan_licenses
from barhouse.llm.packing import SequencePacker
from barhouse.llm.personal_data import ENTITY_KINDS
from barhouse.llm.pieces import PieceModel, encode_pieces
from barhouse.llm.quality import MIN_SCORE, fit_quality, is_held_out, score_quality
from barhouse.llm.sanitisation import TERM_KIND, Sanitiser
from barhouse.llm.sharding import assign_shards
from barhouse.llm.tables import read_table, stage_table
from barhouse.llm.token_counts import count_tokens, to_wordpiece_vocabulary
from barhouse.llm.top_k import quantize, top_inner_products
from barhouse.sources.storage import create_temp_dir

N_NEIGHBOURS = 20
QUERY_EVERY = 20
VECTOR_SCALE = 64
N_SHARDS, ID_BYTES = 24, 8


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _hash_array(values: Column, separator: str) -> Column:
    return sha2(array_join(values.cast("array<string>"), separator), 256)


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, hashes of its ids and decoded text, and bytes spanned."""
    encoded = encode_pieces(
        _read_texts(spark, sf_dir), PieceModel.load(), round_trip=True
    )
    n_bytes_spanned = element_at("byte_offsets", -1) - element_at("byte_offsets", 1)
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _hash_array(col("ids"), " ").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        n_bytes_spanned.cast("long").alias("n_bytes_spanned"),
    )


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect license texts and notices in each document, with their coverage and positions."""
    return scan_licenses(_read_texts(spark, sf_dir)).drop("text")


def exact_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by quantised inner product for every 20th embedding."""
    vector = quantize(col("embedding"), VECTOR_SCALE).alias("vector")
    vectors = read_table(spark, sf_dir, "embeddings").select("vec_id", vector)
    queries = vectors.where(col("vec_id") % QUERY_EVERY == 0)
    return top_inner_products(queries, vectors, N_NEIGHBOURS)


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using 5-word shingles and a Jaccard threshold of 0.8."""
    return JaccardJoin().components(_read_texts(spark, sf_dir))


def stratified_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a manifest of 24 shards with balanced row counts, stratified by source."""
    content = coalesce("text", lit("")).cast("binary")
    manifest = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        "source",
        (length(content).cast("long") + ID_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    sharded = assign_shards(
        stage_table(manifest, "manifest"), N_SHARDS, key=["doc_id", "text_crc32"]
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def word_piece_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words, greedy WordPiece tokens and unknown words in each document."""
    return count_tokens(
        _read_texts(spark, sf_dir), to_wordpiece_vocabulary(PieceModel.load())
    ).drop("text")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    contamination = find_contamination(
        _read_texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _hash_array(sort_array(col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out split."""
    documents = _read_texts(spark, sf_dir)
    held_out = is_held_out(col("doc_id"))
    model = fit_quality(documents, read_table(spark, sf_dir, "labels").where(~held_out))
    predicted = (col("score") >= MIN_SCORE).cast("int")
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the PII spans in each document, along with the terms that could disclose the PII."""

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )

    def count_spans(kind_name: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind_name)).cast(
            "long"
        )

    entity_spans = F.filter("spans", lambda span: span["kind"] != TERM_KIND)
    sanitised = Sanitiser().sanitise(_read_texts(spark, sf_dir))
    return sanitised.select(
        "doc_id",
        *(count_spans(kind.name).alias(f"n_{kind.name}") for kind in ENTITY_KINDS),
        _hash_array(format_spans(entity_spans), ",").alias("base_sha256"),
        array_join(format_spans(col("spans")), ",").alias("spans"),
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents' token ids into 2,048-token sequences and write them for training."""
    path = f"{create_temp_dir(spark, 'packed')}/sequences"
    return SequencePacker(PieceModel.load()).write(_read_texts(spark, sf_dir), path)
