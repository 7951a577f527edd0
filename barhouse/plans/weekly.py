"""The whole weekly run, from the provider to the warehouse."""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame

from barhouse.markets import MINUTE_BARS, WEEKLY_MARKETS, Market
from barhouse.operators.universe import build_full_universe, deduplicate_symbols
from barhouse.plans.ingest import IngestReport, ingest
from barhouse.plans.load import LoadReport, load_from_lake
from barhouse.sources.lake import Lake
from barhouse.sources.providers import QuoteProvider
from barhouse.sources.warehouse import Warehouse


def run_week(
    provider: QuoteProvider,
    listing: DataFrame,
    watchlist: DataFrame,
    lake: Lake,
    warehouse: Warehouse,
    run_date: date,
    load_time: datetime,
) -> tuple[IngestReport, LoadReport]:
    """Ingest and load last week's minute bars for prime stocks, currency pairs and indices."""
    universe = build_full_universe(listing, watchlist, WEEKLY_MARKETS)
    intervals = dict.fromkeys(WEEKLY_MARKETS, MINUTE_BARS)
    ingest_report, load_reports = ingest_and_load_markets(
        provider, universe, intervals, lake, warehouse, run_date, load_time
    )
    return ingest_report, load_reports[MINUTE_BARS]


def ingest_and_load_markets(
    provider: QuoteProvider,
    universe: DataFrame,
    intervals: Mapping[Market, str],
    lake: Lake,
    warehouse: Warehouse,
    run_date: date,
    load_time: datetime,
) -> tuple[IngestReport, dict[str, LoadReport]]:
    """Ingest last week's bars for each market at its interval, then run one load per interval.

    Loads read the ingested files and start only after all lake roots are written. A symbol listed
    under multiple instrument types is fetched once, since the warehouse stores it under one type.
    """
    type_intervals = {
        (market.instrument_type, interval) for market, interval in intervals.items()
    }
    if len(type_intervals) > len(dict(type_intervals)):
        raise ValueError(
            "the markets of one type share their partitions, and so need one interval"
        )
    ingest_report = ingest(
        provider, lake, deduplicate_symbols(universe), intervals, run_date
    )
    load_reports = {}
    for interval in dict.fromkeys(intervals.values()):
        markets = [
            market
            for market, market_interval in intervals.items()
            if market_interval == interval
        ]
        load_reports[interval] = load_from_lake(
            lake, warehouse, run_date, load_time, markets, interval
        )
    return ingest_report, load_reports
