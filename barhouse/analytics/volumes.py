"""Trading volume analytics: rollups, turnover, intraday profiles and spike detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    floor,
    format_string,
    get,
    grouping_id,
    size,
    sort_array,
)

from barhouse.functions.times import minute_of_day
from barhouse.functions.values import is_valid_price, sum_where
from barhouse.operators.daily import (
    INSTRUMENT_DATE_KEY,
    compute_daily_volumes,
    lookback_window,
    filter_stock_facts,
)
from barhouse.operators.dimensions import get_attributes_by_key
from barhouse.operators.history import with_listing_attribute


def rollup_by_market(
    facts: DataFrame, dim_instrument: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Roll up fact counts, instrument counts and volume by instrument type, market and month.

    `level` is the number of grouping columns rolled up in each row.
    """
    rollup_columns = ["instrument_type", "market", "year_month"]
    months = dim_date.select(
        "date_key", (col("year") * 100 + col("month")).alias("year_month")
    )
    # The date dimension has one row per day, so it is small enough to broadcast.
    return (
        facts.join(broadcast(months), "date_key")
        .groupBy("instrument_type", "instrument_key", "year_month")
        .agg(
            count("*").alias("n_facts"),
            sum_where(col("volume") > 0, "volume").alias("volume"),
        )
        .join(get_attributes_by_key(dim_instrument, "market"), "instrument_key")
        .rollup(*rollup_columns)
        .agg(
            bit_count(grouping_id()).alias("level"),
            F.sum("n_facts").alias("n_facts"),
            count_distinct("instrument_key").alias("n_instruments"),
            F.sum("volume").alias("volume"),
        )
        .select("level", *rollup_columns, "n_facts", "n_instruments", "volume")
    )


def compute_segment_turnover(
    facts: DataFrame, dim_instrument: DataFrame, listing: DataFrame
) -> DataFrame:
    """Compute daily stock turnover by segment, using the exchange listing as of each day."""
    traded_facts = filter_stock_facts(facts).where(
        is_valid_price("close") & (col("volume") > 0)
    )
    daily_totals = traded_facts.groupBy(*INSTRUMENT_DATE_KEY).agg(
        F.sum("volume").alias("volume"),
        F.sum(col("close") * col("volume")).alias("turnover"),
    )
    return (
        with_listing_attribute(daily_totals, dim_instrument, listing, "segment")
        .groupBy("date_key", "segment")
        .agg(
            count("*").alias("n_instruments"),
            F.sum("volume").alias("volume"),
            F.sum("turnover").alias("turnover"),
        )
    )


def compute_intraday_profile(facts: DataFrame, slot_minutes: int = 30) -> DataFrame:
    """Compute each instrument's volume, volume share and cumulative share per time-of-day slot."""
    minute = minute_of_day("datetime")
    slot_volumes = (
        facts.where(col("datetime").isNotNull() & (col("volume") > 0))
        .groupBy("instrument_key", (minute - minute % slot_minutes).alias("start"))
        .agg(
            F.sum("volume").alias("volume"), count_distinct("date_key").alias("n_days")
        )
    )
    instrument_window = Window.partitionBy("instrument_key")
    total_volume = F.sum("volume").over(instrument_window)
    slot_start = col("start")
    return slot_volumes.select(
        "instrument_key",
        format_string("%02d:%02d", floor(slot_start / 60), slot_start % 60).alias(
            "slot"
        ),
        "volume",
        "n_days",
        (col("volume") / total_volume).alias("share"),
        (
            F.sum("volume").over(instrument_window.orderBy(slot_start)) / total_volume
        ).alias("cumulative_share"),
    )


def find_volume_spikes(
    facts: DataFrame, n_days: int = 20, factor: float = 3.0
) -> DataFrame:
    """Find days with volume above `factor` times the median of the prior `n_days` trading days."""
    sorted_volumes = sort_array(collect_list("volume").over(lookback_window(n_days)))
    daily_volumes = (
        compute_daily_volumes(facts)
        .withColumn("recent", sorted_volumes)
        .where(size("recent") == n_days)
    )
    median_low = get("recent", (n_days - 1) // 2)
    median_high = get("recent", n_days // 2)
    median = (median_low.cast("double") + median_high) / 2
    return daily_volumes.where(col("volume") > factor * median).select(
        *INSTRUMENT_DATE_KEY,
        "volume",
        median.alias("median_volume"),
        (col("volume") / median).alias("ratio"),
    )
