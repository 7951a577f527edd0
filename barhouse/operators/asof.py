"""As-of join against a single time series, without a range join.

Every row joins to the same series, so rows and quotes are partitioned into short time buckets, each
seeded with the quote in effect at its start. A skewed bucket, such as that of an opening auction,
is salted into parts, and its quotes are replicated to each part.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from barhouse.functions.times import epoch_seconds
from barhouse.operators.joins import join_lookup
from barhouse.operators.series import BLOCK_ROWS
from barhouse.sources.storage import materialize

BUCKET_SECONDS = 60
BUCKETS_PER_DAY = 86_400 // BUCKET_SECONDS


def with_latest_quote(
    df: DataFrame,
    quotes: DataFrame,
    time_col: str,
    id_col: str,
    rows_per_part: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each distinct row with the latest `quote` at or before its `time_col`.

    `quote` is a struct whose first field is the timestamp, so its maximum is the latest quote.
    `id_col` names a column that identifies each row.
    """
    bucket = floor(epoch_seconds(time_col) / BUCKET_SECONDS)
    quotes = quotes.groupBy(time_col).agg(F.max("quote").alias("quote"))
    quotes = materialize(quotes.withColumn("bucket", bucket), "quotes")
    bucketed = df.withColumn("bucket", bucket)
    n_parts = ceil(count(id_col) / rows_per_part).alias("n_parts")
    buckets = bucketed.unionByName(quotes, allowMissingColumns=True).groupBy("bucket")
    bucket_stats = materialize(
        buckets.agg(F.max("quote").alias("quote"), n_parts), "buckets"
    )

    skewed_buckets = bucket_stats.where(col("n_parts") > 1).select("bucket", "n_parts")

    def with_part_count(table: DataFrame, spread_by: str) -> DataFrame:
        return join_lookup(table, skewed_buckets, ["bucket"], spread_by, "left").fillna(
            {"n_parts": 1}
        )

    part_id = pmod(xxhash64(id_col), "n_parts")
    salted = with_part_count(bucketed.distinct(), id_col).withColumn("part", part_id)
    replicated_quotes = with_part_count(quotes, time_col).withColumn(
        "part", _explode_part_ids()
    )
    latest_quote = F.max("quote").over(
        Window.partitionBy("bucket", "part").orderBy(time_col)
    )
    return (
        salted.unionByName(replicated_quotes, allowMissingColumns=True)
        .unionByName(_get_opening_quotes(bucket_stats), allowMissingColumns=True)
        .withColumn("latest", latest_quote)
        .where(col("quote").isNull())
        .select(*df.columns, col("latest").alias("quote"))
    )


def _get_opening_quotes(bucket_stats: DataFrame) -> DataFrame:
    """Return the last quote before each bucket, once per part. With no time, these sort first."""
    bucket_stats = bucket_stats.withColumn(
        "day", floor(col("bucket") / BUCKETS_PER_DAY)
    )
    preceding = (Window.unboundedPreceding, -1)
    same_day_quote = F.max("quote").over(
        Window.partitionBy("day").orderBy("bucket").rowsBetween(*preceding)
    )
    # With only one row per day, the unpartitioned window and the broadcast stay small.
    prior_day_quote = F.max("quote").over(Window.orderBy("day").rowsBetween(*preceding))
    daily_quotes = bucket_stats.groupBy("day").agg(F.max("quote").alias("quote"))
    return (
        bucket_stats.join(
            broadcast(daily_quotes.select("day", prior_day_quote.alias("earlier_day"))),
            "day",
        )
        .withColumn("quote", coalesce(same_day_quote, "earlier_day"))
        .where(col("quote").isNotNull() & (col("n_parts") > 0))
        .select("bucket", "quote", _explode_part_ids().alias("part"))
    )


def _explode_part_ids() -> Column:
    return explode(sequence(lit(0), col("n_parts") - 1))
