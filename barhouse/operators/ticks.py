"""Aggregate provider ticks into OHLCV bars."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, min_by, struct

from barhouse.functions.times import period_start
from barhouse.functions.values import is_valid_price, lookup, total
from barhouse.markets import INTERVAL_MINUTES, MINUTE_BARS
from barhouse.operators.bars import roll_up_bars
from barhouse.operators.partitions import TASK_ROWS


def tick_order(time_col: str = "ts") -> Column:
    """Return the sort key for a symbol's ticks, with `tick_id` as the tie-breaker."""
    return struct(time_col, "tick_id")


def get_priced_ticks(ticks: DataFrame, *extra_columns: str) -> DataFrame:
    """Return deduplicated ticks with a valid price: id, symbol, time, price and `extra_columns`.

    Redelivered ticks are exact duplicates, so partial aggregation drops them before the shuffle.
    """
    valid_ticks = ticks.where(is_valid_price("price"))
    return valid_ticks.select(
        "tick_id", "symbol", "ts", "price", *extra_columns
    ).distinct()


def get_valid_trades(ticks: DataFrame) -> DataFrame:
    """Return deduplicated ticks with a valid price and a positive size."""
    return get_priced_ticks(ticks.where(col("size") > 0), "size")


def tick_bar_aggregates() -> list[Column]:
    """Return the aggregate expressions that build a bar from a group of deduplicated ticks."""
    return [
        min_by("price", tick_order()).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", tick_order()).alias("close"),
        total("size").alias("volume"),
        count("*").alias("n_ticks"),
    ]


def ticks_to_bars(ticks: DataFrame) -> DataFrame:
    """Aggregate deduplicated ticks into bars per symbol, at the interval in `bar_interval`."""
    minutes = lookup(col("bar_interval"), INTERVAL_MINUTES)
    bucketed = ticks.withColumn("bar_start", period_start("ts", minutes))
    return bucketed.groupBy("bar_start", "symbol", "bar_interval").agg(
        *tick_bar_aggregates()
    )


def build_bars_at_all_intervals(
    ticks: DataFrame, task_rows: int = TASK_ROWS
) -> DataFrame:
    """Build minute bars from ticks, then roll them up to every other supported interval."""
    deduplicated = get_priced_ticks(ticks, "size").withColumn(
        "bar_interval", lit(MINUTE_BARS)
    )
    minute_bars = ticks_to_bars(deduplicated)
    coarser_intervals = [
        interval for interval in INTERVAL_MINUTES if interval != MINUTE_BARS
    ]
    rollup_input = minute_bars.withColumnRenamed("bar_start", "datetime")
    totals = [F.sum("volume").alias("volume"), F.sum("n_ticks").alias("n_ticks")]
    rolled_up = roll_up_bars(
        rollup_input, ["symbol"], coarser_intervals, totals, ticks.count(), task_rows
    )
    return rolled_up.unionByName(minute_bars)
