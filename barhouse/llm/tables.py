"""Shared DataFrame helpers for staging intermediate results and adding columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from barhouse.session import default_settings
from barhouse.sources.storage import (
    materialize,
    save_parquet,
    temporary_work,
    create_temp_dir,
)

# Staged tables are read back from storage, so their shuffle files can be cleaned up. Skewed join
# keys are split across tasks even if that adds a shuffle to the next step.
STAGING_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to the cluster's shared storage so that it survives executor loss."""
    with default_settings(df.sparkSession, STAGING_SETTINGS):
        return materialize(df, label)


def stage_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Stage the result of `build` like `stage_table`, then release its intermediate tables."""
    path = f"{create_temp_dir(spark, label)}/rows"
    with temporary_work(), default_settings(spark, STAGING_SETTINGS):
        return save_parquet(build(), path)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def wrap_rows(df: DataFrame) -> DataFrame:
    """Pack all columns into a `row` struct to avoid column name collisions."""
    return df.select(struct("*").alias("row"))


def unwrap_rows(df: DataFrame, result: Column) -> DataFrame:
    """Flatten the `row` and `result` structs in order, preferring `result` on name collisions."""
    df = df.select("row", result.alias("result"))
    result_cols = {name.lower() for name in df.schema["result"].dataType.names}
    row_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in row_cols), "result.*")
