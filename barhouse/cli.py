"""Command-line interface with one subcommand per job, callable from any scheduler."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from barhouse import schemas
from barhouse.functions.symbols import instrument_key, wide_instrument_key
from barhouse.markets import (
    INTERVAL_MINUTES,
    MINUTE_BARS,
    WEEKLY_MARKETS,
    Market,
    market_named,
)
from barhouse.operators.bars import union_feeds
from barhouse.operators.universe import build_stock_universe, build_watchlist_universe
from barhouse.plans import answers, corrections, ingest, load, rewrite, upkeep
from barhouse.plans.weekly import run_week
from barhouse.quality.ticks import validate_ticks
from barhouse.quality.validation import validate_raw_bars
from barhouse.session import start_session
from barhouse.sources import catalog, listing
from barhouse.sources.lake import Lake
from barhouse.sources.landed import LandedFiles
from barhouse.sources.layouts import MANAGED_PATH_RULE
from barhouse.sources.live import LiveProvider
from barhouse.sources.providers import QuoteProvider, TickArchive
from barhouse.sources.warehouse import Warehouse
from barhouse.streaming.loads import load_arriving_files
from barhouse.streaming.runner import StreamRun
from barhouse.weeks import DateRange

QUERY_PACKAGES = (
    "plans",
    "sources",
    "operators",
    "quality",
    "analytics",
    "models",
    "streaming",
)
DEFAULT_INTERVAL = "usual"


def get_snapshot_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries that run on a snapshot directory, keyed by name."""
    modules = (
        import_module(f"barhouse.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


@dataclass(frozen=True)
class Commands:
    """Subcommand handlers that run each job with the parsed options."""

    spark: SparkSession
    options: argparse.Namespace

    def declare(self) -> None:
        """Register the raw and warehouse tables over their directories; show misparsed files."""
        self._lake().register().show(truncate=False)
        self._warehouse().create()

    def ingest(self) -> None:
        """Fetch last week's bars for the selected markets and write them to the lake."""
        markets: list[Market] = self.options.markets
        includes_stocks = any(market.segment for market in markets)
        stocks = build_stock_universe(self._listing()) if includes_stocks else None
        universe = union_feeds(stocks, build_watchlist_universe(self._watchlist()))
        ingest_args = universe, self._intervals(), self.options.run_date
        report = ingest.ingest(self._provider(), self._lake(), *ingest_args)
        report.without_bars().show(truncate=80)

    def land_answers(self) -> None:
        """Write each symbol's latest valid response from recorded downloads to the lake."""
        frames = self.spark.read.schema(schemas.FRAMES).parquet(self.options.frames)
        answers.land_answers(frames, self.options.lake, self.options.run_date).show(
            truncate=80
        )

    def load(self) -> None:
        """Load last week from the lake into the warehouse."""
        intervals = self._intervals()
        time_args = (self.options.run_date, self.options.load_time)
        for interval in dict.fromkeys(intervals.values()):
            markets = [
                market
                for market, market_interval in intervals.items()
                if market_interval == interval
            ]
            print(
                load.load_from_lake(
                    self._files(), self._warehouse(), *time_args, markets, interval
                )
            )

    def run_week(self) -> None:
        """Ingest prime stocks, currency pairs and indices, then load them."""
        sources = self._provider(), self._listing(), self._watchlist()
        time_args = self.options.run_date, self.options.load_time
        ingest_report, load_report = run_week(
            *sources, self._lake(), self._warehouse(), *time_args
        )
        ingest_report.without_bars().show(truncate=80)
        print(load_report)

    def backfill(self) -> None:
        """Load every weekday in the lake, optionally limited to a date range."""
        raw_bars = self._raw_bars()
        warehouse = self._warehouse()
        print(load.backfill(raw_bars, warehouse, self.options.load_time, self._days()))

    def catch_up(self) -> None:
        """Load the days missed by the weekly runs."""
        time_args = self.options.run_date, self.options.load_time
        load.catch_up(self._raw_bars(), self._warehouse(), *time_args).show()

    def merge_corrections(self) -> None:
        """Upsert late and revised bars into the fact table, optionally limited to a date range."""
        date_range = self._days()
        load_time = self.options.load_time
        raw_bars = self._raw_bars(date_range)
        warehouse = self._warehouse()
        actions = corrections.merge_corrections(
            raw_bars, warehouse, load_time, date_range
        )
        actions.groupBy("action").count().show()

    def follow_lake(self) -> None:
        """Stream new lake files into the warehouse, no matter how late they arrive."""
        runner = StreamRun(self.options.checkpoint, self.options.every)
        stream = load_arriving_files(
            self.options.lake, self._warehouse(), runner, rule=MANAGED_PATH_RULE
        )
        stream.awaitTermination()

    def apply_listing(self) -> None:
        """Update the stocks' names, markets and history from the exchange listing."""
        upkeep.enrich_instruments(self._listing(), self._warehouse())
        upkeep.update_stock_history(self._listing(), self._warehouse())

    def complete_calendar(self) -> None:
        """Fill gaps in the date dimension and flag holidays."""
        holidays = self.spark.read.schema(schemas.HOLIDAYS).parquet(
            self.options.holidays
        )
        upkeep.complete_calendar(self._raw_bars(), holidays, self._warehouse())

    def repair_keys(self) -> None:
        """Deduplicate each instrument's keys and remap its facts to the canonical key."""
        upkeep.merge_duplicate_keys(self._warehouse()).show()

    def refile_facts(self) -> None:
        """Move late-arriving facts to the correct date partitions."""
        upkeep.refile_facts(self._warehouse()).show()

    def refresh_daily_bars(self) -> None:
        """Rebuild the daily bars, optionally limited to a date range."""
        upkeep.refresh_daily_bars(
            self._warehouse().facts.read(), self._warehouse(), self._days()
        )

    def clean_ticks(self) -> None:
        """Split recorded ticks into clean and quarantine tables."""
        ticks = self.spark.read.schema(schemas.TICKS).parquet(self.options.ticks)
        clean_path = f"{self.options.target}/clean"
        quarantine_path = f"{self.options.target}/quarantine"
        validate_ticks(ticks, clean_path, quarantine_path).counts.show()

    def index_lake(self) -> None:
        """Refresh the lake's file index and show the skipped non-data files."""
        self._lake().files().skipped_files().show(truncate=False)

    def validate(self) -> None:
        """Split the lake's bars into clean and quarantine tables."""
        clean_path = f"{self.options.target}/clean"
        quarantine_path = f"{self.options.target}/quarantine"
        validate_raw_bars(self._raw_bars(), clean_path, quarantine_path).counts.show()

    def migrate(self) -> None:
        """Migrate a lake's files, in any layout, to a new lake."""
        source_files = LandedFiles.under(
            self.spark, self.options.lake, MANAGED_PATH_RULE
        )
        rewrite.migrate_layouts(
            source_files, Lake(self.spark, self.options.target)
        ).show(truncate=False)

    def compact(self) -> None:
        """Compact each day's small files and point all readers to the new directory."""
        rewrite.compact(self._lake()).show(truncate=False)

    def query(self) -> None:
        """Run a named query on a snapshot directory."""
        result = get_snapshot_queries()[self.options.name](
            self.spark, self.options.snapshot
        )
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show()

    def _lake(self) -> Lake:
        return Lake(self.spark, self.options.lake, self._database())

    def _warehouse(self) -> Warehouse:
        key_func = wide_instrument_key if self.options.wide_keys else instrument_key
        return Warehouse(self.spark, self.options.warehouse, self._database(), key_func)

    def _database(self) -> str | None:
        if self.options.database:
            catalog.create_database(self.spark, self.options.database)
        return self.options.database

    def _days(self) -> DateRange | None:
        return self.options.days and DateRange.including(*self.options.days)

    def _intervals(self) -> dict[Market, str]:
        if self.options.interval == DEFAULT_INTERVAL:
            return {market: market.default_interval for market in self.options.markets}
        return dict.fromkeys(self.options.markets, self.options.interval)

    def _files(self) -> Lake | LandedFiles:
        return self._lake().files() if self.options.mixed_layouts else self._lake()

    def _raw_bars(self, date_range: DateRange | None = None) -> DataFrame:
        return self._files().raw_bars(
            self.options.markets, self.options.interval, date_range
        )

    def _provider(self) -> QuoteProvider:
        if self.options.ticks:
            return TickArchive(
                self.spark.read.schema(schemas.TICKS).parquet(self.options.ticks)
            )
        download_func = pkgutil.resolve_name(self.options.download)
        rate_limit = self.options.requests_per_second
        timeout = self.options.timeout_seconds
        return LiveProvider(download_func, rate_limit, timeout_seconds=timeout)

    def _listing(self) -> DataFrame:
        path = self.options.listing
        if path is None:
            raise SystemExit(
                "stocks are chosen from the exchange listing: give --listing"
            )
        if path.endswith(".csv"):
            return listing.read_listing_csv(self.spark, path, self.options.run_date)
        return self.spark.read.schema(schemas.LISTING).parquet(path)

    def _watchlist(self) -> DataFrame:
        if self.options.watchlist is None:
            return listing.build_default_watchlist(self.spark)
        return self.spark.read.schema(schemas.WATCHLIST).parquet(self.options.watchlist)


def _build_option_parser(*flags: str, **kwargs: object) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(*flags, **kwargs)
    return parser


def _build_provider_parser() -> argparse.ArgumentParser:
    parser = _build_option_parser(
        "--requests-per-second", type=float, default=1.0, help="limit for --download"
    )
    parser.add_argument(
        "--timeout-seconds", type=float, default=60.0, help="for each download"
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--ticks", help="Parquet table of recorded ticks")
    source_group.add_argument(
        "--download", metavar="MODULE:FUNCTION", help="live download function"
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser, which also supplies the run date and load time for batch jobs."""
    now = datetime.now().replace(microsecond=0)
    parse_date = date.fromisoformat
    parse_datetime = datetime.fromisoformat
    database = _build_option_parser(
        "--database", help="database in which to keep the tables registered"
    )
    lake = _build_option_parser(
        "--lake", required=True, help="base folder of the CSV lake"
    )
    warehouse = _build_option_parser(
        "--warehouse", required=True, help="base folder of the star schema"
    )
    warehouse.add_argument(
        "--wide-keys", action="store_true", help="64-bit keys for new symbols"
    )
    target = _build_option_parser(
        "--target", required=True, help="new folder to write to"
    )
    run_date = _build_option_parser(
        "--run-date", type=parse_date, default=now.date(), help="default: today"
    )
    load_time = _build_option_parser(
        "--load-time", type=parse_datetime, default=now, help="default: now"
    )
    days = _build_option_parser(
        "--days", type=parse_date, nargs=2, metavar=("FIRST", "LAST")
    )
    markets = _build_option_parser(
        "--markets", type=market_named, nargs="+", default=list(WEEKLY_MARKETS)
    )
    layouts = _build_option_parser(
        "--mixed-layouts", action="store_true", help="read each file by its header"
    )
    interval = _build_option_parser(
        "--interval",
        choices=[*INTERVAL_MINUTES, DEFAULT_INTERVAL],
        default=MINUTE_BARS,
        help=f"default: %(default)s; {DEFAULT_INTERVAL} is each market's own",
    )
    single_interval = _build_option_parser(
        "--interval", choices=list(INTERVAL_MINUTES), default=MINUTE_BARS
    )
    frames = _build_option_parser(
        "--frames", required=True, help="Parquet table of recorded downloads"
    )
    ticks = _build_option_parser(
        "--ticks", required=True, help="Parquet table of recorded ticks"
    )
    stock_listing = _build_option_parser(
        "--listing", help="exchange listing: a Parquet table, or the exchange's CSV"
    )
    watchlist = _build_option_parser(
        "--watchlist", help="Parquet table; default: the built-in symbols"
    )
    holidays = _build_option_parser(
        "--holidays", required=True, help="Parquet table of closing days"
    )
    checkpoint = _build_option_parser(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    trigger_interval = _build_option_parser(
        "--every", help="such as '5 minutes'; default: catch up once and stop"
    )
    query_name = _build_option_parser(
        "name",
        choices=get_snapshot_queries(),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    snapshot = _build_option_parser(
        "--snapshot", required=True, help="folder of the input tables"
    )
    output = _build_option_parser(
        "--output", help="new folder for the result; default: show its first rows"
    )

    fetch_options = [
        database,
        lake,
        _build_provider_parser(),
        stock_listing,
        watchlist,
        run_date,
    ]
    read_options = [database, lake, markets, layouts]
    load_options = [*read_options, warehouse, single_interval]
    commands = {
        Commands.declare: [
            _build_option_parser("--database", default="default"),
            lake,
            warehouse,
        ],
        Commands.ingest: [*fetch_options, markets, interval],
        Commands.land_answers: [frames, lake, run_date],
        Commands.load: [*read_options, warehouse, interval, run_date, load_time],
        Commands.run_week: [*fetch_options, warehouse, load_time],
        Commands.backfill: [*load_options, days, load_time],
        Commands.catch_up: [*load_options, run_date, load_time],
        Commands.merge_corrections: [*load_options, days, load_time],
        Commands.follow_lake: [database, lake, warehouse, checkpoint, trigger_interval],
        Commands.apply_listing: [database, warehouse, stock_listing, run_date],
        Commands.complete_calendar: [*load_options, holidays],
        Commands.repair_keys: [database, warehouse],
        Commands.refile_facts: [database, warehouse],
        Commands.refresh_daily_bars: [database, warehouse, days],
        Commands.clean_ticks: [ticks, target],
        Commands.index_lake: [database, lake],
        Commands.validate: [*read_options, single_interval, target],
        Commands.migrate: [lake, target],
        Commands.compact: [database, lake],
        Commands.query: [query_name, snapshot, output],
    }
    parser = argparse.ArgumentParser(prog="barhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, parent_parsers in commands.items():
        command_name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command_name, parents=parent_parsers, help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barhouse").setLevel(logging.INFO)
    options.command(
        Commands(SparkSession.getActiveSession() or start_session(), options)
    )
