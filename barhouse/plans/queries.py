"""Batch jobs that run on the snapshot directory `sf_dir` and return their stored results."""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from barhouse import schemas
from barhouse.markets import (
    FOREX,
    INDEX,
    MARKETS,
    MINUTE_BARS,
    PRIME,
    Market,
    market_named,
)
from barhouse.operators.universe import get_current_listing, build_watchlist_universe
from barhouse.plans import answers, corrections, ingest, load, upkeep
from barhouse.plans.weekly import ingest_and_load_markets, run_week
from barhouse.sources.archive import unpack_files
from barhouse.sources.lake import Lake
from barhouse.sources.providers import TickArchive
from barhouse.sources.snapshot import LOAD_TIME, RUN_DATE, Snapshot
from barhouse.sources.storage import create_temp_dir
from barhouse.weeks import DateRange

log = logging.getLogger(__name__)

# Ingestion: provider to lake.


def ingest_stock(
    spark: SparkSession,
    sf_dir: str,
    run_date: date = RUN_DATE,
    segment: str = "prime",
    interval: str = MINUTE_BARS,
) -> DataFrame:
    """Ingest last week's bars for one stock segment into a new lake."""
    snapshot = Snapshot(spark, sf_dir)
    provider = TickArchive(snapshot["quote_ticks"])
    lake = snapshot.new_lake()
    ingest.ingest_stocks(
        provider, lake, snapshot["exchange_listing"], run_date, segment, interval
    )
    return lake.root(market_named(segment), interval).read()


def ingest_forex(
    spark: SparkSession,
    sf_dir: str,
    run_date: date = RUN_DATE,
    interval: str = MINUTE_BARS,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Ingest last week's forex bars for the watchlist, or for `symbols`, into a new lake."""
    return _ingest_watchlist(
        Snapshot(spark, sf_dir), FOREX, run_date, interval, symbols
    )


def ingest_index(
    spark: SparkSession,
    sf_dir: str,
    run_date: date = RUN_DATE,
    interval: str = MINUTE_BARS,
    symbols: Sequence[str] | None = None,
) -> DataFrame:
    """Ingest last week's index bars for the watchlist, or for `symbols`, into a new lake."""
    return _ingest_watchlist(
        Snapshot(spark, sf_dir), INDEX, run_date, interval, symbols
    )


def _ingest_watchlist(
    snapshot: Snapshot,
    market: Market,
    run_date: date,
    interval: str,
    symbols: Sequence[str] | None,
) -> DataFrame:
    provider = TickArchive(snapshot["quote_ticks"])
    lake = snapshot.new_lake()
    watchlist = snapshot["watchlist"]
    ingest.ingest_watchlist(
        provider, lake, market.name, run_date, interval, watchlist, symbols
    )
    return lake.root(market, interval).read()


def ingest_all_roots(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Ingest all six markets into a new lake, each under its own root at its default interval."""
    snapshot = Snapshot(spark, sf_dir)
    provider = TickArchive(snapshot["quote_ticks"])
    lake = snapshot.new_lake()
    listing = snapshot["exchange_listing"]
    watchlist = snapshot["watchlist"]
    ingest.ingest_all_markets(provider, lake, listing, watchlist, run_date)
    market_dfs = (
        lake.root(market, market.default_interval)
        .read()
        .withColumn("root", lit(market.root))
        for market in MARKETS
    )
    bars = reduce(DataFrame.unionByName, market_dfs)
    return bars.select("root", "symbol", "datetime_str", *schemas.OHLCV, "date_str")


def ingest_provider_answers(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Ingest each symbol's latest valid recorded provider response into a new lake."""
    lake_dir = create_temp_dir(spark, "lake")
    answers.land_answers(Snapshot(spark, sf_dir)["provider_frames"], lake_dir, run_date)
    return answers.read_provider_responses(spark, lake_dir)


def refetch_missing_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill listed symbols' missing days in a copy of the stock lake and return the new bars."""
    snapshot = Snapshot(spark, sf_dir)
    listing = get_current_listing(snapshot["exchange_listing"])
    return ingest.backfill_missing_days(
        snapshot["quote_ticks"], snapshot.root_copy(PRIME), listing
    )


# Lake rewrites.


# Loading: lake to warehouse.


def upsert_dim_date(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Insert last week's new dates from all raw tables and return the date dimension."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.new_warehouse("dim_date")
    load.upsert_dates(snapshot.raw_bars(), warehouse, run_date)
    return warehouse.dim_date.read()


def upsert_dim_stock(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Insert last week's new stocks and return the instrument dimension."""
    return _upsert_instruments(Snapshot(spark, sf_dir), PRIME, run_date)


def upsert_dim_forex(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Insert last week's new currency pairs and return the instrument dimension."""
    return _upsert_instruments(Snapshot(spark, sf_dir), FOREX, run_date)


def upsert_dim_index(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Insert last week's new indices and return the instrument dimension."""
    return _upsert_instruments(Snapshot(spark, sf_dir), INDEX, run_date)


def _upsert_instruments(
    snapshot: Snapshot, market: Market, run_date: date
) -> DataFrame:
    warehouse = snapshot.new_warehouse("dim_instrument")
    load.upsert_instruments(snapshot.raw_bars(market), warehouse, run_date)
    return warehouse.dim_instrument.read()


def load_fact_stock(
    spark: SparkSession,
    sf_dir: str,
    run_date: date = RUN_DATE,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Reload last week's stock facts using the existing dimensions and return all stock facts."""
    return _load_facts(Snapshot(spark, sf_dir), PRIME, run_date, load_time)


def load_fact_forex(
    spark: SparkSession,
    sf_dir: str,
    run_date: date = RUN_DATE,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Reload last week's forex facts using the existing dimensions and return all forex facts."""
    return _load_facts(Snapshot(spark, sf_dir), FOREX, run_date, load_time)


def load_fact_index(
    spark: SparkSession,
    sf_dir: str,
    run_date: date = RUN_DATE,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Reload last week's index facts using the existing dimensions and return all index facts."""
    return _load_facts(Snapshot(spark, sf_dir), INDEX, run_date, load_time)


def _load_facts(
    snapshot: Snapshot, market: Market, run_date: date, load_time: datetime
) -> DataFrame:
    warehouse = snapshot.warehouse_copy()
    load.load_facts(snapshot.raw_bars(market), warehouse, run_date, load_time)
    return warehouse.facts.read().where(
        col("instrument_type") == market.instrument_type
    )


def weekly_load(
    spark: SparkSession,
    sf_dir: str,
    run_date: date = RUN_DATE,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Upsert both dimensions, overwrite last week's fact partitions and return the fact table."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse_copy()
    load.weekly_load(snapshot.raw_bars(), warehouse, run_date, load_time)
    return warehouse.facts.read()


def weekly_load_restart(
    spark: SparkSession,
    sf_dir: str,
    run_date: date = RUN_DATE,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Rerun a load stopped after the stock facts, then count rows per dimension and fact partition.

    No state is passed to the second run, and the result must match that of a single run.
    """
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse_copy()
    load.weekly_load(
        snapshot.raw_bars(), warehouse, run_date, load_time, fact_types=["stock"]
    )
    load.weekly_load(snapshot.raw_bars(), warehouse, run_date, load_time)
    return warehouse.row_counts()


def warehouse_backfill(
    spark: SparkSession,
    sf_dir: str,
    date_range: DateRange | None = None,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Backfill a new warehouse for all weekdays in the lake or `date_range`; return its facts."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.new_warehouse()
    load.backfill(snapshot.raw_bars(), warehouse, load_time, date_range)
    return warehouse.facts.read()


def catch_up_missed_days(
    spark: SparkSession,
    sf_dir: str,
    run_date: date = RUN_DATE,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Load the trading days missed by weekly runs and return their bar and fact counts."""
    snapshot = Snapshot(spark, sf_dir)
    return load.catch_up(
        snapshot.raw_bars(), snapshot.warehouse_copy(), run_date, load_time
    )


def csv_lake_to_warehouse(
    spark: SparkSession,
    sf_dir: str,
    run_date: date = RUN_DATE,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Load last week's records from archived lake files into a new warehouse; return its facts."""
    snapshot = Snapshot(spark, sf_dir)
    files = snapshot.landed_files()
    warehouse = snapshot.new_warehouse()
    load.load_files(files, warehouse, run_date, load_time)
    return warehouse.facts.read().drop("load_timestamp")


def provider_to_warehouse(
    spark: SparkSession,
    sf_dir: str,
    run_date: date = RUN_DATE,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Run the weekly pipeline end to end on an empty lake and warehouse and return the facts."""
    snapshot = Snapshot(spark, sf_dir)
    provider = TickArchive(snapshot["quote_ticks"])
    listing = snapshot["exchange_listing"]
    watchlist = snapshot["watchlist"]
    lake = snapshot.new_lake()
    warehouse = snapshot.new_warehouse()
    run_week(provider, listing, watchlist, lake, warehouse, run_date, load_time)
    return warehouse.facts.read().drop("load_timestamp", *schemas.DAY_PARTITION)


def hourly_daily_to_warehouse(
    spark: SparkSession,
    sf_dir: str,
    run_date: date = RUN_DATE,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Ingest and load hourly forex and daily index bars into a new warehouse; return its facts."""
    snapshot = Snapshot(spark, sf_dir)
    provider = TickArchive(snapshot["quote_ticks"])
    universe = build_watchlist_universe(snapshot["watchlist"])
    intervals = {market: market.default_interval for market in (FOREX, INDEX)}
    lake = snapshot.new_lake()
    warehouse = snapshot.new_warehouse()
    ingest_and_load_markets(
        provider, universe, intervals, lake, warehouse, run_date, load_time
    )
    return warehouse.facts.read().drop("load_timestamp", *schemas.DAY_PARTITION)


# Warehouse maintenance.


def merge_bar_corrections(
    spark: SparkSession, sf_dir: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Upsert the lake's bars and return all facts, each labeled replaced, inserted or kept."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.warehouse_copy()
    actions = corrections.merge_corrections(snapshot.raw_bars(), warehouse, load_time)
    facts = warehouse.facts.read().join(actions, corrections.BAR_KEY, "left")
    return facts.fillna({"action": "kept"}).select(
        "instrument_type",
        "instrument_key",
        "datetime",
        "date_key",
        *schemas.OHLCV,
        "action"
    )


def instrument_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD Type 2 stock history from earlier listing snapshots, then merge the latest."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.new_warehouse()
    listing = snapshot["exchange_listing"]
    prior_listings = listing.where(
        col("snapshot_date") < listing.agg(F.max("snapshot_date")).scalar()
    )
    upkeep.update_stock_history(prior_listings, warehouse)
    upkeep.update_stock_history(listing, warehouse)
    return warehouse.stock_history.read()


def enrich_dim_instrument(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Enrich the instrument dimension with names and markets from the latest listing."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.new_warehouse("dim_instrument")
    return upkeep.enrich_instruments(snapshot["exchange_listing"], warehouse)


def holiday_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill in missing dates, flag stock exchange holidays and return the date dimension."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.new_warehouse("dim_date")
    upkeep.complete_calendar(
        snapshot.raw_bars(), snapshot["market_holidays"], warehouse
    )
    return warehouse.dim_date.read()


def merge_duplicate_instruments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate instrument keys and return the fact counts per key."""
    warehouse = Snapshot(spark, sf_dir).new_warehouse(
        "fact_market_data", "dim_instrument"
    )
    remap_counts = upkeep.merge_duplicate_keys(warehouse)
    return upkeep.count_facts_per_key(warehouse.facts.read(), remap_counts)


def refile_late_facts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Move each fact to the partition matching its date and return the fact table."""
    warehouse = Snapshot(spark, sf_dir).new_warehouse("fact_market_data")
    # Safe to collect: one row per instrument type and pair of source and target dates.
    for row in upkeep.refile_facts(warehouse).collect():
        log.info("%s facts moved from %s to %s: %d", *row)
    return warehouse.facts.read()


def daily_bars_mart(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fully refresh the daily bars table from valid minute facts and return it."""
    snapshot = Snapshot(spark, sf_dir)
    warehouse = snapshot.new_warehouse()
    upkeep.refresh_daily_bars(snapshot["fact_market_data"], warehouse)
    return warehouse.daily_bars.read()
