"""From raw documents to token ids: filter, deduplicate, decontaminate, sanitise and encode.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

The corpus folder contains the Parquet tables `documents`, `labels` and `benchmark`. Each stage
reads the previous stage's output, and all but the last preserve its columns. Empty input produces
empty output, and columns other than `doc_id`, `text` and `n_chars` are passed through unchanged.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from barhouse.llm.decontamination import drop_contaminated
from barhouse.llm.jaccard import JaccardJoin
from barhouse.llm.pieces import PieceModel, encode_pieces
from barhouse.llm.quality import MIN_SCORE, fit_quality, is_held_out, score_quality
from barhouse.llm.sanitisation import Sanitiser
from barhouse.llm.tables import read_table, stage_table, use_small_batches, wrap_rows
from barhouse.session import start_session


def keep_good_quality(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that the quality classifier rejects. Keep all rows if there are no labels."""
    use_small_batches(spark)
    labels = read_table(spark, corpus_dir, "labels").where(~is_held_out(col("doc_id")))
    scored = score_quality(
        wrap_rows(docs).select("row", "row.text"), fit_quality(docs, labels)
    )
    return scored.where(col("score") >= MIN_SCORE).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep one document per group of near-duplicates. Texts without words never match."""
    use_small_batches(spark)
    return JaccardJoin().deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark or contain a shorter item."""
    use_small_batches(spark)
    return drop_contaminated(docs, read_table(spark, corpus_dir, "benchmark"))


def hide_personal_data(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Mask PII and the terms that reveal it. Keep all rows and update `n_chars` to match."""
    masked = Sanitiser().sanitise(wrap_rows(docs).select("row", "row.text"))
    row = col("row").withField("text", col("sanitised"))
    if "n_chars" in docs.columns:
        length = F.length("sanitised").cast(docs.schema["n_chars"].dataType)
        n_chars = when(size("spans") > 0, length).otherwise(col("row.n_chars"))
        row = row.withField("n_chars", n_chars)
    return masked.select(row.alias("row")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Return each `doc_id` with its token count, `ids` and `byte_offsets` into the input text."""
    use_small_batches(spark)
    encoded = encode_pieces(docs.select("doc_id", "text"), PieceModel.load())
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "ids", "byte_offsets")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("pii", hide_personal_data),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run and materialise each stage, returning the token ids of the remaining documents."""
    docs = read_table(spark, corpus_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, corpus_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(start_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
