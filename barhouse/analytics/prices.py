"""Price histories at daily and coarser grains."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    date_sub,
    desc,
    explode,
    first,
    floor,
    lag,
    lead,
    lit,
    log,
    product,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from barhouse.functions.times import date_key_to_date, week_monday
from barhouse.operators.bars import ohlc_aggregates
from barhouse.operators.daily import (
    INSTRUMENT_DATE_KEY,
    daily_bars,
    get_daily_closes,
    daily_window,
    filter_stock_facts,
    with_returns,
)

SPLIT_RATIOS = (2, 10)
# Relative tolerance around an integer ratio for treating an overnight drop as a split.
SPLIT_BAND = (0.9, 1.1)


def build_period_bars(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Aggregate clean daily bars into weekly and monthly bars, for dates in the date dimension."""
    period_starts = create_map(
        lit("week"), week_monday("full_date"), lit("month"), trunc("full_date", "month")
    )
    periods = dim_date.select(
        "date_key", explode(period_starts).alias("period", "period_start")
    )
    return (
        daily_bars(facts)
        .join(periods, "date_key")
        .groupBy("period", "period_start", "instrument_key")
        .agg(
            *ohlc_aggregates("date_key"),
            F.sum("volume").alias("volume"),
            count("*").alias("n_days"),
        )
    )


def forward_fill_closes(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Forward-fill closes over the dates in `dim_date` within each instrument's history."""
    closes = get_daily_closes(facts).withColumn("since", date_key_to_date("date_key"))
    valid_until = coalesce(date_sub(lead("since").over(daily_window()), 1), "since")
    filled_closes = closes.withColumn("until", valid_until).select(
        "instrument_key",
        "close",
        col("date_key").alias("source_date_key"),
        explode(sequence("since", "until")).alias("full_date"),
    )
    is_filled = (col("source_date_key") < col("date_key")).alias("is_filled")
    return filled_closes.join(dim_date, "full_date").select(
        *INSTRUMENT_DATE_KEY, "close", "source_date_key", is_filled
    )


def adjust_for_splits(facts: DataFrame) -> DataFrame:
    """Back-adjust stock closes for splits, inferred from price drops by a near-integer ratio."""
    drop_ratio = lag("close").over(daily_window()) / col("close")
    closes = get_daily_closes(filter_stock_facts(facts)).withColumn("drop", drop_ratio)
    rounded_ratio = floor(col("drop") + 0.5)
    is_split = rounded_ratio.between(*SPLIT_RATIOS) & try_divide(
        "drop", rounded_ratio
    ).between(*SPLIT_BAND)
    reverse_window = Window.partitionBy("instrument_key").orderBy(desc("date_key"))
    adjustment_factor = product("split_ratio").over(
        reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    adjusted_close = col("close") / coalesce(adjustment_factor, lit(1.0))
    splits = closes.withColumn(
        "split_ratio", when(is_split, rounded_ratio).otherwise(1).cast("int")
    )
    return splits.select(
        *INSTRUMENT_DATE_KEY,
        "close",
        "split_ratio",
        adjusted_close.alias("adjusted_close"),
    )


def compute_return_history(facts: DataFrame) -> DataFrame:
    """Compute simple, log and cumulative returns for each daily close."""
    return with_returns(get_daily_closes(facts)).select(
        *INSTRUMENT_DATE_KEY,
        "close",
        lag("date_key").over(daily_window()).alias("previous_date_key"),
        "daily_return",
        log("growth").alias("log_return"),
        (col("close") / first("close").over(daily_window()) - 1).alias(
            "cumulative_return"
        ),
    )


def compute_max_drawdowns(facts: DataFrame) -> DataFrame:
    """Compute each instrument's maximum drawdown, with its peak, trough and recovery dates."""
    # Negate the date key so that the struct maximum breaks ties by earliest date.
    date_tiebreaker = (-col("date_key")).alias("minus_day")
    running_peak = F.max(struct("close", date_tiebreaker)).over(daily_window())
    drawdown = (1 - col("close") / col("peak.close")).alias("depth")
    max_drawdown = F.max(struct(drawdown, date_tiebreaker, "peak")).over(
        Window.partitionBy("instrument_key")
    )
    closes = (
        get_daily_closes(facts)
        .withColumn("peak", running_peak)
        .withColumn("worst", max_drawdown)
    )
    has_drawdown = col("worst.depth") > 0
    trough_date_key = when(has_drawdown, -col("worst.minus_day"))
    has_recovered = (col("date_key") > trough_date_key) & (
        col("close") >= col("worst.peak.close")
    )
    return closes.groupBy("instrument_key").agg(
        F.max("worst.depth").alias("max_drawdown"),
        F.max(when(has_drawdown, -col("worst.peak.minus_day"))).alias("peak_date_key"),
        F.max(trough_date_key).alias("trough_date_key"),
        F.min(when(has_recovered, col("date_key"))).alias("recovery_date_key"),
    )
