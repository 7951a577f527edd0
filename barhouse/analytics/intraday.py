"""Intraday indicators computed from minute closes and trades."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    floor,
    lag,
    log,
    row_number,
    sqrt,
    stddev_pop,
    to_date,
    when,
)

from barhouse.functions.times import epoch_micros, epoch_seconds
from barhouse.functions.values import is_valid_price
from barhouse.operators import series
from barhouse.operators.daily import INSTRUMENT_DATE_KEY, filter_priced_facts
from barhouse.operators.partitions import repartition_by_row_count
from barhouse.operators.ticks import get_priced_ticks

BLOCK_KEYS = ["instrument_key", "block"]
MICROS_PER_HOUR = 3_600_000_000


def get_minute_closes(
    facts: DataFrame, block_rows: int = series.BLOCK_ROWS, lead_in: int = 0
) -> DataFrame:
    """Return the maximum `close` per instrument and timestamp, splitting long series into blocks.

    Uses one partition per `block_rows` facts, because each downstream sort buffers its entire
    partition and several sorts do so at once.
    """
    closes = filter_priced_facts(facts).select("instrument_key", "datetime", "close")
    hour = floor(epoch_seconds("datetime") / 3_600)
    # Timestamps are truncated to seconds on load, so an hour has at most 3,600 closes.
    block_closes = series.with_blocks(
        closes,
        ["instrument_key"],
        hour,
        ["datetime"],
        block_rows,
        lead_in,
        whole_slots=True,
    )
    deduplicated = block_closes.groupBy(*BLOCK_KEYS, "is_lead_in", "datetime").agg(
        F.max("close").alias("close")
    )
    return repartition_by_row_count(deduplicated, BLOCK_KEYS, facts.count(), block_rows)


def compute_moving_averages(
    facts: DataFrame, block_rows: int = series.BLOCK_ROWS
) -> DataFrame:
    """Compute 5- and 20-period SMAs, two-sigma Bollinger Bands and the trailing one-hour range."""
    block_window = Window.partitionBy(*BLOCK_KEYS).orderBy("datetime")

    def rolling_aggregate(n_closes: int, aggregate: Column) -> Column:
        has_full_window = row_number().over(block_window) >= n_closes
        return when(
            has_full_window, aggregate.over(block_window.rowsBetween(1 - n_closes, 0))
        )

    # The lead-in consists of whole hours, so it also covers the one-hour lookback.
    averages = get_minute_closes(facts, block_rows, lead_in=19).withColumns(
        {
            "sma_5": rolling_aggregate(5, avg("close")),
            "sma_20": rolling_aggregate(20, avg("close")),
            "band": 2 * rolling_aggregate(20, stddev_pop("close")),
            "micros": epoch_micros("datetime"),
        }
    )
    indicators = series.with_trailing_extremes(
        averages, BLOCK_KEYS, "close", "micros", MICROS_PER_HOUR
    )
    return indicators.where(~col("is_lead_in")).select(
        "instrument_key",
        "datetime",
        "close",
        "sma_5",
        "sma_20",
        (col("sma_20") + col("band")).alias("upper_band"),
        (col("sma_20") - col("band")).alias("lower_band"),
        col("highest").alias("hour_high"),
        col("lowest").alias("hour_low"),
    )


def compute_daily_volatility(facts: DataFrame) -> DataFrame:
    """Compute realized volatility (root sum of squared bar log returns) per instrument and day."""
    by_timestamp = filter_priced_facts(facts).groupBy(*INSTRUMENT_DATE_KEY, "datetime")
    closes = by_timestamp.agg(F.max("close").alias("close"))
    # Timestamps are deduplicated, so a window partition holds at most one day's bars.
    previous_close = lag("close").over(
        Window.partitionBy(*INSTRUMENT_DATE_KEY).orderBy("datetime")
    )
    log_return = col("move")
    returns = closes.withColumn("move", log(col("close") / previous_close)).where(
        log_return.isNotNull()
    )
    return returns.groupBy(*INSTRUMENT_DATE_KEY).agg(
        count("*").alias("n_returns"),
        sqrt(F.sum(log_return * log_return)).alias("volatility"),
        F.max(F.abs(log_return)).alias("largest_move"),
    )


def compute_running_vwap(
    ticks: DataFrame, block_rows: int = series.BLOCK_ROWS
) -> DataFrame:
    """Compute cumulative volume and VWAP at each trade, per symbol and day."""
    partition_cols = ["symbol", "trade_date"]
    order_cols = ["ts", "tick_id"]
    trades = ticks.where(is_valid_price("price") & (col("size") > 0))
    trades = trades.withColumn("trade_date", to_date("ts"))
    block_trades = series.with_blocks(
        trades, partition_cols, epoch_seconds("ts"), order_cols, block_rows
    )
    running_totals = series.with_running_sums(
        get_priced_ticks(block_trades, "size", "trade_date", "block"),
        partition_cols,
        order_cols,
        sums={"day_volume": col("size"), "turnover": col("price") * col("size")},
    )
    vwap = (col("turnover") / col("day_volume")).alias("vwap")
    return running_totals.select("tick_id", "symbol", "ts", "day_volume", vwap)
