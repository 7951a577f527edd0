"""Ingestion queries (fetch, flatten and scan) that run against the snapshot directory `sf_dir`."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, to_date

from barhouse import schemas
from barhouse.functions.times import timestamp_literal
from barhouse.markets import DAILY_BARS, MINUTE_BARS, WEEKLY_MARKETS
from barhouse.operators.frames import flatten
from barhouse.operators.universe import (
    build_full_universe,
    normalize_listing,
    build_watchlist_universe,
)
from barhouse.session import run_concurrently
from barhouse.sources import layouts
from barhouse.sources.archive import unpack_files
from barhouse.sources.index import FileIndex, overlaps_date_range
from barhouse.sources.listing import build_default_watchlist
from barhouse.sources.providers import TickArchive, extract
from barhouse.sources.snapshot import RUN_DATE, Snapshot
from barhouse.sources.storage import create_temp_dir
from barhouse.weeks import get_fetch_range, get_load_range, get_week_start


def symbol_universe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all symbols to fetch: the four stock segments plus watchlist pairs and indices."""
    snapshot = Snapshot(spark, sf_dir)
    return build_full_universe(snapshot["exchange_listing"], snapshot["watchlist"])


def fetch_bars(
    spark: SparkSession,
    sf_dir: str,
    start: date = date(2024, 12, 23),
    end: date = date(2025, 1, 14),
) -> DataFrame:
    """Return daily bars from `start` to `end` (exclusive) for every stock ever listed."""
    snapshot = Snapshot(spark, sf_dir)
    stocks = normalize_listing(snapshot["exchange_listing"].select("code"))
    bars = extract(
        TickArchive(snapshot["quote_ticks"]), stocks, start, end, DAILY_BARS
    ).bars
    bar_date = to_date("bar_start").alias("bar_date")
    ticker = col("symbol").alias("ticker")
    return bars.select("symbol", bar_date, *schemas.OHLCV, ticker)


def fetch_status(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return last week's fetch status (ok, empty or error) for each symbol in the weekly run."""
    snapshot = Snapshot(spark, sf_dir)
    universe = build_full_universe(
        snapshot["exchange_listing"], snapshot["watchlist"], WEEKLY_MARKETS
    )
    return _fetch_weekly_status(snapshot, universe, run_date)


def builtin_symbol_status(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return last week's fetch status for each built-in currency pair and index."""
    universe = build_watchlist_universe(build_default_watchlist(spark))
    return _fetch_weekly_status(Snapshot(spark, sf_dir), universe, run_date)


def _fetch_weekly_status(
    snapshot: Snapshot, universe: DataFrame, run_date: date
) -> DataFrame:
    week = get_fetch_range(run_date)
    result = extract(
        TickArchive(snapshot["quote_ticks"]),
        universe,
        week.start,
        week.end,
        MINUTE_BARS,
    )
    return result.status().drop("market", "bar_interval")


def flatten_frames(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten the provider's wide frames into a long-format table of bars."""
    return flatten(Snapshot(spark, sf_dir)["provider_frames"]).drop("bar_interval")


def raw_csv_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all records from the archived lake files into the raw schema, regardless of layout."""
    return Snapshot(spark, sf_dir).landed_files().scan()


def lake_file_index(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Index earlier lake files, add this week's incrementally, and flag those the load needs."""
    files = Snapshot(spark, sf_dir)["lake_files"]
    lake_dir = create_temp_dir(spark, "lake")
    index = FileIndex(spark, lake_dir, create_temp_dir(spark, "index"))
    is_before_week = col("modified_at") < timestamp_literal(get_week_start(run_date))
    rejected_files = unpack_files(files.where(is_before_week), lake_dir)
    index.update(rejected_files)
    index.update(
        rejected_files.union(unpack_files(files.where(~is_before_week), lake_dir))
    )
    columns = (
        "path",
        "status",
        "layout",
        "n_records",
        "n_dated",
        "first_date",
        "last_date",
    )
    return index.read().select(
        *columns, overlaps_date_range(get_load_range(run_date)).alias("needed")
    )


def recover_partitions(
    spark: SparkSession, sf_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the raw tables' registered day partitions, flagging those added this week."""
    snapshot = Snapshot(spark, sf_dir)
    lake = snapshot.new_lake()
    files = layouts.with_partition_columns(snapshot["lake_files"]).where("is_data_path")
    is_before_week = col("modified_at") < timestamp_literal(get_week_start(run_date))

    def unpack_and_register(new_files: DataFrame) -> DataFrame:
        unpack_files(new_files, lake.path)
        lake.register()
        return lake.registered_folders()

    old_partitions = unpack_and_register(files.where(is_before_week)).withColumn(
        "is_new", lit(False)
    )
    partitions = unpack_and_register(files.where(~is_before_week))
    join_keys = list(layouts.PARTITION_COLUMNS)
    counts = files.groupBy(*join_keys).agg(count("*").alias("n_files"))
    return (
        partitions.join(counts, join_keys)
        .join(old_partitions, join_keys, "left")
        .fillna({"is_new": True})
    )


def declare_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and register the three raw and three warehouse tables, then profile every column."""
    snapshot = Snapshot(spark, sf_dir)
    lake = snapshot.new_lake()
    warehouse, *roots = run_concurrently(
        spark,
        [
            partial(snapshot.warehouse_copy, lake.database),
            *(partial(snapshot.root_copy, market, lake) for market in WEEKLY_MARKETS),
        ],
    )
    tables = [root.table for root in roots] + [
        table.catalog_table() for table in warehouse.star
    ]
    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, (table.profile for table in tables)),
    )
