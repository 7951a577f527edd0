"""Stratified sharding that preserves the source distribution by proportional interleaving.

Each source's rows are randomly ordered and spaced evenly between 0 and 1. Sorting all rows by that
fraction interleaves the sources proportionally, so any contiguous range, such as a shard or a shard
prefix, matches the corpus distribution. Only built-in Spark functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    floor,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from barhouse.llm.tables import unwrap_rows, wrap_rows
from barhouse.sources.storage import create_writer

# Ranks are computed within range buckets of the sort key, with this many per shuffle partition.
RANGES_PER_PARTITION = 16


def assign_shards(
    df: DataFrame,
    n_shards: int,
    stratum: str = "source",
    key: Sequence[str] = ("doc_id",),
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based `shard` and `slot`, the row's consecutive zero-based index in that shard.

    Shard row counts differ by at most one. The result depends only on `seed` and the `stratum` and
    `key` columns, not on the input partitioning. No task sorts more than one range bucket of a
    stratum, however large the stratum is.

    Null is treated as a regular stratum or key value. Rows with the same stratum and key get
    distinct positions in arbitrary order. Empty input returns no rows, and some shards are empty if
    there are fewer rows than shards. Other columns are preserved unless an output column has the
    same name.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    key_cols = [col("row")[name] for name in key]
    stratum_value = col("row")[stratum].cast("string")
    hashed = wrap_rows(df).select(
        "row",
        coalesce(concat(lit("="), stratum_value), lit("null")).alias("stratum"),
        _hash_to_unit_interval(lit(seed), *key_cols).alias("draw"),
    )
    # A per-stratum offset prevents many small strata from colliding at the same fractions.
    offset = _hash_to_unit_interval(lit(seed), col("stratum"))
    with_fractions = _rank_within_groups(hashed, ["stratum"], "draw", key_cols).select(
        "row", "stratum", ((col("rank") + offset) / col("total")).alias("fraction")
    )
    interleaved = _rank_within_groups(with_fractions, [], "fraction", [col("stratum")])
    shard = expr(f"rank * {n_shards} div total")
    slot = expr(f"rank * {n_shards} % total div {n_shards}")
    return unwrap_rows(
        interleaved, struct(shard.cast("int").alias("shard"), slot.alias("slot"))
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by `shard`, with its files sorted by `slot`."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    create_writer(ordered, "errorifexists").partitionBy("shard").parquet(path)


def _hash_to_unit_interval(*values: Column) -> Column:
    return shiftrightunsigned(xxhash64(*values), 11) / float(2**53)


def _rank_within_groups(
    df: DataFrame, group_cols: list[str], sort_col: str, tiebreakers: list[Column]
) -> DataFrame:
    """Add each row's `rank` within its group by `sort_col` (0 to 1), and the group size as `total`.

    The rank is the row count of all earlier range buckets plus the rank within the row's bucket.
    Only a group's per-bucket counts, not its rows, have to be processed by a single task.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed = df.withColumn(
        "range", floor(col(sort_col) * n_partitions * RANGES_PER_PARTITION)
    )
    group_window = Window.partitionBy(*group_cols or [lit(0)]).orderBy("range")
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    counts = bucketed.groupBy(*group_cols, "range").count()
    offsets = counts.select(
        *group_cols,
        "range",
        (F.sum("count").over(group_window) - col("count")).alias("start"),
        F.sum("count").over(total_window).alias("total"),
    )
    bucket_window = Window.partitionBy(*group_cols, "range").orderBy(
        sort_col, *tiebreakers
    )
    rank = col("start") + row_number().over(bucket_window) - 1
    return (
        bucketed.join(offsets, [*group_cols, "range"])
        .withColumn("rank", rank)
        .drop("range", "start")
    )
