"""Union, deduplicate and resample bars, and format them for the data lake."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    to_date,
    when,
)

from barhouse import schemas
from barhouse.functions.times import leading_time, period_start, format_timestamp
from barhouse.functions.values import is_valid_price, lookup, total
from barhouse.markets import DAILY_BARS, INTERVAL_MINUTES, validate_interval
from barhouse.operators.partitions import TASK_ROWS, repartition_by_row_count

RAW_BAR_KEY = ["instrument_type", "symbol", "datetime"]


def union_feeds(*feeds: DataFrame | None) -> DataFrame | None:
    """Union feeds by column name, keeping duplicates. Skip `None` and allow missing columns."""
    available_feeds = [feed for feed in feeds if feed is not None]
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(union_by_name, available_feeds) if available_feeds else None


def to_raw_bars(bars: DataFrame, undated: Column | date | None = None) -> DataFrame:
    """Add the lake's date and time strings to bars that have a `bar_start` and a `bar_interval`.

    Daily bars are formatted without a time. The date comes from `bar_date` if available, falling
    back to the date of `bar_start` and then to `undated`.
    """
    start_date = to_date("bar_start")
    explicit_date_cols = [col("bar_date")] if "bar_date" in bars.columns else []
    bar_date = coalesce(*explicit_date_cols, start_date, lit(undated).cast("date"))
    datetime_str = when(
        col("bar_interval") == DAILY_BARS, start_date.cast("string")
    ).otherwise(format_timestamp("bar_start"))
    return bars.withColumns(
        {"datetime_str": datetime_str, "date_str": bar_date.cast("string")}
    )


def get_latest_revisions(
    bars: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Keep the bar with the highest volume, then price, per key, since revisions add trades."""
    revision = struct("volume", "close", "high", "low", "open")
    # The aggregate sorts by its first column, and timestamps sort much faster than strings.
    group_cols = sorted(keys, key=lambda name: name != "datetime")
    latest = bars.groupBy(*group_cols).agg(F.max(revision).alias("bar"), *aggregates)
    ohlcv_cols = (col("bar")[name].alias(name) for name in schemas.OHLCV)
    return latest.select(*keys, *ohlcv_cols, *latest.columns[len(keys) + 1 :])


def deduplicate(raw_bars: DataFrame) -> DataFrame:
    """Return one bar per instrument and timestamp, with its source row and version counts."""
    versions = parse_bar_times(raw_bars).groupBy(*RAW_BAR_KEY, *schemas.OHLCV).count()
    return get_latest_revisions(
        versions,
        RAW_BAR_KEY,
        F.sum("count").alias("n_rows"),
        count("*").alias("n_versions"),
    )


def parse_bar_times(raw_bars: DataFrame) -> DataFrame:
    """Add a parsed `datetime`, dropping bars with a null symbol or an unparseable timestamp."""
    # A filter cannot be pushed down through a generator, so each timestamp is parsed only once.
    parsed = raw_bars.withColumn(
        "datetime", explode(array(leading_time("datetime_str")))
    )
    return parsed.where(col("symbol").isNotNull() & col("datetime").isNotNull())


def ohlc_aggregates(order_col: str) -> list[Column]:
    """Return the OHLC aggregate expressions for bars ordered by `order_col`."""
    return [
        min_by("open", order_col).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", order_col).alias("close"),
    ]


def with_periods(df: DataFrame, time_col: str, intervals: Sequence[str]) -> DataFrame:
    """Explode rows by `bar_interval`, with the `bar_start` of the period containing `time_col`."""
    interval_names = lit([validate_interval(interval) for interval in intervals])
    interval_minutes = lookup(col("bar_interval"), INTERVAL_MINUTES)
    exploded = df.withColumn("bar_interval", explode(interval_names))
    return exploded.withColumn("bar_start", period_start(time_col, interval_minutes))


def roll_up_bars(
    bars: DataFrame,
    keys: Sequence[str],
    intervals: Sequence[str],
    aggregates: Sequence[Column],
    n_rows: int,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Compute OHLC prices and `aggregates` for each key and period.

    Expects at most `n_rows` bars, unique by key and `datetime`.

    Map-side aggregation barely reduces unclustered bars: a task would hold a partial result for
    almost every bar and interval. No period crosses midnight, so the bars are first repartitioned
    by key and date, and each period is then aggregated within one task.
    """
    partition_cols = [*keys, "bar_date"]
    partitioned = repartition_by_row_count(
        bars.withColumn("bar_date", to_date("datetime")),
        partition_cols,
        n_rows,
        task_rows,
    )
    return (
        with_periods(partitioned, "datetime", intervals)
        .groupBy("bar_interval", *partition_cols, "bar_start")
        .agg(*ohlc_aggregates("datetime"), *aggregates)
        .drop("bar_date")
    )


def resample(
    raw_bars: DataFrame,
    intervals: Sequence[str] = ("5m", "1h"),
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Resample raw minute bars to coarser intervals, using only each bar's latest revision."""
    minute_bars = get_latest_revisions(
        parse_bar_times(raw_bars.where(is_valid_price(*schemas.PRICES))), RAW_BAR_KEY
    )
    aggregates = [total("volume").alias("volume"), count("*").alias("n_bars")]
    keys = ["instrument_type", "symbol"]
    return roll_up_bars(
        minute_bars, keys, intervals, aggregates, raw_bars.count(), task_rows
    )
