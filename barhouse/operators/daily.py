"""Aggregate minute-level facts into daily series.

The facts are first reduced by a partial aggregate to one row per key and day. Window partitions are
therefore bounded by the number of days, however many facts an instrument has.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lag, lit, struct, try_divide

from barhouse import schemas
from barhouse.functions.values import is_valid_price
from barhouse.operators.bars import ohlc_aggregates, get_latest_revisions

INSTRUMENT_DATE_KEY = ["instrument_key", "date_key"]


def daily_window() -> WindowSpec:
    """Return a window partitioned by instrument and ordered by date."""
    return Window.partitionBy("instrument_key").orderBy("date_key")


def lookback_window(n_days: int | None = None) -> WindowSpec:
    """Return a window over an instrument's preceding `n_days` rows, or all preceding if `None`."""
    return daily_window().rowsBetween(
        Window.unboundedPreceding if n_days is None else -n_days, -1
    )


def filter_stock_facts(facts: DataFrame) -> DataFrame:
    """Keep only facts in the stock partitions."""
    return facts.where(col("instrument_type") == "stock")


def filter_priced_facts(facts: DataFrame) -> DataFrame:
    """Keep only facts with a timestamp and a valid close price."""
    return facts.where(col("datetime").isNotNull() & is_valid_price("close"))


def get_daily_closes(facts: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the last `close` per instrument and day, taking the highest on a timestamp tie."""
    last_close = F.max(struct("datetime", "close"))["close"]
    return (
        filter_priced_facts(facts)
        .groupBy(*INSTRUMENT_DATE_KEY)
        .agg(last_close.alias("close"), *aggregates)
    )


def with_returns(closes: DataFrame) -> DataFrame:
    """Add `growth` (ratio to the previous close, however old) and `daily_return` (growth - 1)."""
    with_growth = closes.withColumn(
        "growth", col("close") / lag("close").over(daily_window())
    )
    return with_growth.withColumn("daily_return", col("growth") - 1)


def compute_stock_returns(facts: DataFrame) -> DataFrame:
    """Compute daily stock closes and returns. The return is null on each stock's first day."""
    return with_returns(get_daily_closes(filter_stock_facts(facts)))


def compute_daily_volumes(facts: DataFrame) -> DataFrame:
    """Sum positive `volume` per instrument and day, omitting days without any."""
    traded = facts.where(col("volume") > 0)
    return traded.groupBy(*INSTRUMENT_DATE_KEY).agg(F.sum("volume").alias("volume"))


def daily_bars(facts: DataFrame) -> DataFrame:
    """Build daily bars from facts with valid prices, using each minute's latest revision."""
    valid_facts = facts.where(
        col("datetime").isNotNull() & is_valid_price(*schemas.PRICES)
    )
    valid_facts = valid_facts.withColumn("volume", greatest("volume", lit(0)))
    minute_bars = get_latest_revisions(valid_facts, [*INSTRUMENT_DATE_KEY, "datetime"])
    return minute_bars.groupBy(*INSTRUMENT_DATE_KEY).agg(
        *ohlc_aggregates("datetime"),
        F.sum("volume").alias("volume"),
        count("*").alias("n_bars"),
        try_divide(F.sum(col("close") * col("volume")), F.sum("volume")).alias("vwap"),
    )
