"""Fact table audits. Each aggregates the facts before joining them to dimensions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lead,
    sequence,
    when,
)

from barhouse.functions.times import (
    date_key,
    is_weekday,
    date_key_to_date,
    leading_date,
)
from barhouse.functions.values import total, sum_where
from barhouse.operators.daily import (
    INSTRUMENT_DATE_KEY,
    daily_window,
    filter_stock_facts,
)
from barhouse.operators.dimensions import get_attributes_by_key
from barhouse.operators.history import with_effective_version
from barhouse.schemas import FACT_PARTITION
from barhouse.sources.storage import materialize


def audit_partition_integrity(
    facts: DataFrame, dim_instrument: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Count integrity violations per fact partition.

    Covers orphaned or ambiguous keys, rows in the wrong partition, null timestamps and duplicates.
    """
    daily_counts = facts.groupBy(*FACT_PARTITION, *INSTRUMENT_DATE_KEY).agg(
        count("*").alias("n"), count("datetime").alias("n_timed")
    )
    rows_per_key = dim_instrument.groupBy("instrument_key").agg(
        count("*").alias("n_matches")
    )
    partition_date_key = col("year") * 10_000 + col("month") * 100 + col("day")
    violation_counts = (
        daily_counts.join(rows_per_key, "instrument_key", "left")
        .join(dim_date.select("date_key", "full_date"), "date_key", "left")
        .groupBy(*FACT_PARTITION)
        .agg(
            F.sum("n").alias("n_facts"),
            sum_where(col("n_matches").isNull(), "n").alias("n_no_instrument"),
            sum_where(col("n_matches") > 1, "n").alias("n_ambiguous"),
            sum_where(col("full_date").isNull(), "n").alias("n_no_date"),
            sum_where(col("date_key") != partition_date_key, "n").alias("n_misfiled"),
            F.sum(col("n") - col("n_timed")).alias("n_no_time"),
        )
    )
    bar_counts = facts.groupBy(*FACT_PARTITION)
    bar_counts = bar_counts.agg(
        count_distinct("instrument_key", "datetime").alias("n_bars")
    )
    n_duplicates = col("n_facts") - col("n_no_time") - col("n_bars")
    return (
        violation_counts.join(bar_counts, list(FACT_PARTITION))
        .withColumn("n_surplus", n_duplicates)
        .drop("n_bars")
    )


def reconcile(
    raw_bars: DataFrame, facts: DataFrame, dim_instrument: DataFrame
) -> DataFrame:
    """Compare row counts and volume per instrument and day, for weekdays present in the lake."""
    group_keys = ["instrument_type", "symbol", "date_key"]
    bar_date = leading_date("date_str")
    totals_by_date_str = (
        raw_bars.where(col("symbol").isNotNull())
        .groupBy("instrument_type", "symbol", "date_str")
        .agg(count("*").alias("lake_rows"), F.sum("volume").alias("lake_volume"))
    )
    lake_totals = materialize(totals_by_date_str, "lake-totals").where(
        is_weekday(bar_date)
    )
    lake_totals = lake_totals.withColumn("date_key", date_key(bar_date))
    # Safe to broadcast: there is only one row per day.
    lake_dates = lake_totals.select("date_key").distinct()
    warehouse_totals = (
        facts.join(broadcast(lake_dates), "date_key", "left_semi")
        .groupBy("instrument_type", *INSTRUMENT_DATE_KEY)
        .agg(count("*").alias("fact_rows"), F.sum("volume").alias("fact_volume"))
        .join(
            get_attributes_by_key(dim_instrument, "symbol").dropna(), "instrument_key"
        )
    )
    measures = ["lake_rows", "fact_rows", "lake_volume", "fact_volume"]
    lake_rows, fact_rows, lake_volume, fact_volume = map(col, measures)
    status = (
        when(fact_rows == 0, "lake_only")
        .when(lake_rows == 0, "warehouse_only")
        .when((lake_rows == fact_rows) & (lake_volume == fact_volume), "match")
        .otherwise("differs")
    )
    combined = lake_totals.unionByName(warehouse_totals, allowMissingColumns=True)
    comparison = combined.groupBy(*group_keys).agg(
        *(total(name).alias(name) for name in measures)
    )
    return comparison.withColumn("status", status)


def missing_days(
    facts: DataFrame, dim_instrument: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Find weekdays without facts in each instrument's date range, excluding exchange holidays."""
    loaded_dates = (
        facts.select(*INSTRUMENT_DATE_KEY)
        .distinct()
        .withColumn("last_seen", date_key_to_date("date_key"))
    )
    date_pairs = loaded_dates.withColumn(
        "next_seen", lead("last_seen").over(daily_window())
    )
    gap_dates = sequence(date_add("last_seen", 1), date_sub("next_seen", 1))
    holiday_dates = holidays.select(
        "exchange", col("holiday_date").alias("missing_date")
    )
    return (
        date_pairs.where(datediff("next_seen", "last_seen") > 1)
        .withColumn("missing_date", explode(gap_dates))
        .where(is_weekday("missing_date"))
        .join(
            get_attributes_by_key(dim_instrument, "exchange"), "instrument_key", "left"
        )
        .join(holiday_dates, ["exchange", "missing_date"], "left_anti")
        .select("instrument_key", "missing_date", "exchange", "last_seen")
    )


def audit_freshness(
    facts: DataFrame, dim_instrument: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Summarize the facts per instrument key and count the `dim_date` rows after its last date."""
    fact_stats = facts.groupBy("instrument_key").agg(
        count("*").alias("n_facts"),
        count_distinct("date_key").alias("n_days"),
        F.min("date_key").alias("first_date_key"),
        F.max("date_key").alias("last_date_key"),
    )
    dates = facts.select("date_key").distinct().join(dim_date, "date_key", "full")
    # The unpartitioned window and the broadcast are safe: there is only one row per day.
    later_dates_window = Window.orderBy(desc("date_key")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    lags = dates.select(
        col("date_key").alias("last_date_key"),
        count("full_date").over(later_dates_window).alias("days_behind"),
    )
    return (
        get_attributes_by_key(dim_instrument, "symbol")
        .join(
            fact_stats.join(broadcast(lags), "last_date_key"), "instrument_key", "left"
        )
        .fillna(0, ["n_facts", "n_days"])
        .select("instrument_key", "symbol", *fact_stats.columns[1:], "days_behind")
    )


def count_facts_per_version(
    facts: DataFrame, dim_instrument: DataFrame, history: DataFrame
) -> DataFrame:
    """Count each stock's facts by the SCD2 listing version in effect on the fact date.

    Facts from days on which the stock was not listed are grouped under a null version.
    """
    daily_counts = (
        filter_stock_facts(facts)
        .groupBy(*INSTRUMENT_DATE_KEY)
        .count()
        .join(
            get_attributes_by_key(dim_instrument, "symbol").dropna(), "instrument_key"
        )
        .withColumn("full_date", date_key_to_date("date_key"))
    )
    return (
        with_effective_version(daily_counts, history, "full_date")
        .groupBy("symbol", "version", "name", "segment")
        .agg(
            F.sum("count").alias("n_facts"),
            F.min("full_date").alias("first_date"),
            F.max("full_date").alias("last_date"),
        )
    )
