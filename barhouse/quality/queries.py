"""Data quality checks and audits that run against the snapshot directory `sf_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barhouse.operators.history import merge_scd2_history
from barhouse.quality import (
    feed_audits,
    lake_audits,
    ticks,
    validation,
    warehouse_audits,
)
from barhouse.schemas import STOCK_HISTORY
from barhouse.sources.snapshot import RUN_DATE, Snapshot
from barhouse.sources.storage import empty, create_temp_dir


def csv_line_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the quarantined files and lines from the lake archive, with their reject reasons."""
    files = Snapshot(spark, sf_dir)["lake_files"]
    output_dir = create_temp_dir(spark, "screened-files")
    return validation.validate_files(
        files, f"{output_dir}/accepted", f"{output_dir}/quarantine"
    ).rejected


def validate_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the quarantined raw bars with their reject reasons."""
    raw_bars = Snapshot(spark, sf_dir).raw_bars()
    output_dir = create_temp_dir(spark, "screened-bars")
    return validation.validate_raw_bars(
        raw_bars, f"{output_dir}/clean", f"{output_dir}/quarantine"
    ).rejected


def clean_tick_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ticks quarantined as errors, invalid values or spikes, with their reject reasons."""
    raw_ticks = Snapshot(spark, sf_dir)["quote_ticks"]
    output_dir = create_temp_dir(spark, "screened-ticks")
    rejected = ticks.validate_ticks(
        raw_ticks, f"{output_dir}/clean", f"{output_dir}/quarantine"
    ).rejected
    return rejected.select(
        "tick_id", "symbol", "ts", "price", "size", "reason", "local_median"
    )


def load_window_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each week's run dates and bar counts, including weekend bars that no load covers."""
    return lake_audits.audit_weekly_coverage(Snapshot(spark, sf_dir).raw_bars())


def raw_partition_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report row counts and data quality issues for each daily partition in the lake."""
    return lake_audits.profile_raw_partitions(Snapshot(spark, sf_dir).raw_bars())


def unmatched_bars(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report why joins to the stored dimensions would drop or duplicate last week's bars."""
    snapshot = Snapshot(spark, sf_dir)
    dimensions = snapshot["dim_instrument"], snapshot["dim_date"]
    return lake_audits.find_dimension_mismatches(
        snapshot.raw_bars(), *dimensions, run_date
    )


def weekly_load_preview(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Preview which partitions the weekly load would overwrite and how many facts would be lost."""
    snapshot = Snapshot(spark, sf_dir)
    facts = snapshot["fact_market_data"]
    dim_instrument = snapshot["dim_instrument"]
    return lake_audits.preview_load(
        snapshot.raw_bars(), facts, dim_instrument, run_date
    )


def late_bar_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the lag in days between each bar's date and its lake partition date."""
    return lake_audits.profile_late_bars(Snapshot(spark, sf_dir).raw_bars())


def feed_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile tick arrival delays by day."""
    return feed_audits.profile_arrival_delays(Snapshot(spark, sf_dir)["quote_ticks"])


def symbol_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find lake symbols that are spelling variants of a known instrument's symbol."""
    snapshot = Snapshot(spark, sf_dir)
    return lake_audits.find_symbol_variants(
        snapshot.raw_bars(), snapshot["dim_instrument"]
    )


def instrument_key_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find lake symbols that hash to the same instrument key."""
    return lake_audits.find_key_collisions(Snapshot(spark, sf_dir).raw_bars())


def intraday_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find intraday gaps of at least 30 minutes in each instrument's bars."""
    return lake_audits.find_intraday_gaps(Snapshot(spark, sf_dir).raw_bars())


def fact_integrity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report row counts and integrity violations for each fact partition."""
    return warehouse_audits.audit_partition_integrity(*Snapshot(spark, sf_dir).star())


def lake_warehouse_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the lake with the warehouse by instrument and day."""
    snapshot = Snapshot(spark, sf_dir)
    facts = snapshot["fact_market_data"]
    dim_instrument = snapshot["dim_instrument"]
    return warehouse_audits.reconcile(snapshot.raw_bars(), facts, dim_instrument)


def missing_trading_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find days on which an instrument has no facts although its exchange was open."""
    snapshot = Snapshot(spark, sf_dir)
    facts = snapshot["fact_market_data"]
    dim_instrument = snapshot["dim_instrument"]
    return warehouse_audits.missing_days(
        facts, dim_instrument, snapshot["market_holidays"]
    )


def instrument_freshness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each instrument's loaded date range and how far it lags the date dimension."""
    return warehouse_audits.audit_freshness(*Snapshot(spark, sf_dir).star())


def facts_by_listing_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each stock's facts by point-in-time name and segment, which are null if unlisted."""
    snapshot = Snapshot(spark, sf_dir)
    history = merge_scd2_history(
        empty(spark, STOCK_HISTORY), snapshot["exchange_listing"]
    )
    facts = snapshot["fact_market_data"]
    dim_instrument = snapshot["dim_instrument"]
    return warehouse_audits.count_facts_per_version(facts, dim_instrument, history)
