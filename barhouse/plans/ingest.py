"""Fetch last week's bars and write them to the lake."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, lit, to_date

from barhouse import schemas
from barhouse.functions.times import extract_date_prefix, date_partition_columns
from barhouse.functions.values import is_valid_price, lookup
from barhouse.markets import (
    MARKETS,
    MINUTE_BARS,
    STOCK_MARKETS,
    WATCHED_MARKETS,
    Market,
    market_named,
)
from barhouse.operators.bars import to_raw_bars
from barhouse.operators.joins import join_lookup
from barhouse.operators.ticks import get_priced_ticks, ticks_to_bars
from barhouse.operators.universe import (
    build_full_universe,
    filter_by_markets,
    build_stock_universe,
    build_watchlist_universe,
)
from barhouse.session import run_concurrently
from barhouse.sources.lake import Lake, LakeRoot
from barhouse.sources.listing import build_watchlist
from barhouse.sources.providers import REQUEST, FetchResult, QuoteProvider
from barhouse.sources.storage import cached, materialize
from barhouse.weeks import get_fetch_range

log = logging.getLogger(__name__)

STATUSES = ("ok", "empty", "error")


@dataclass(frozen=True)
class IngestReport:
    """Fetch outcomes for the requested symbols.

    `status` has one row per symbol and market, and `counts` holds the row count per status.
    Day partitions are overwritten in full, so a symbol that fails in a rerun loses its bars there.
    """

    status: DataFrame
    counts: dict[str, int]

    def without_bars(self) -> DataFrame:
        """Return the symbols whose fetch failed or returned no data."""
        return self.status.where(col("status") != "ok")


def ingest(
    provider: QuoteProvider,
    lake: Lake,
    universe: DataFrame,
    intervals: Mapping[Market, str],
    run_date: date,
) -> IngestReport:
    """Fetch last week's bars for each market in `intervals` and overwrite those days in its root.

    Failures are isolated per symbol, and every symbol's status is written to the lake's fetch log.
    Bars without a timestamp go to the `run_date` partition. A failed write fails the job.
    """
    date_range = get_fetch_range(run_date)
    roots = {
        market.name: lake.root(market, interval)
        for market, interval in intervals.items()
    }
    interval = lookup(
        col("market"),
        {market.name: bar_interval for market, bar_interval in intervals.items()},
    )
    requests = filter_by_markets(universe, intervals).withColumn(
        "bar_interval", interval
    )
    result = provider.fetch(requests, date_range)
    result = FetchResult(materialize(result.bars, "fetched-bars"), result.outcomes)
    raw_bars = to_raw_bars(result.bars, undated=run_date)
    status = result.status()

    def write_market_bars(name: str) -> None:
        requested = result.outcomes.where(col("market") == name).select(*REQUEST)
        if len(roots) == 1:
            roots[name].write(raw_bars)
        else:
            roots[name].write(
                join_lookup(raw_bars, requested, REQUEST, "bar_start", "left_semi")
            )

    def write_fetch_log() -> dict[str, int]:
        with cached(status):
            lake.fetch_log.write(status.withColumn("since", lit(date_range.start)))
            return dict.fromkeys(STATUSES, 0) | dict(
                status.groupBy("status").count().collect()
            )

    counts, *_ = run_concurrently(
        lake.spark,
        [write_fetch_log, *(partial(write_market_bars, name) for name in roots)],
    )
    level = logging.WARNING if counts["error"] or counts["empty"] else logging.INFO
    log.log(level, "symbols fetched for %s, by status: %s", ", ".join(roots), counts)
    return IngestReport(status, counts)


def ingest_stocks(
    provider: QuoteProvider,
    lake: Lake,
    listing: DataFrame,
    run_date: date,
    segment: str = "prime",
    interval: str = MINUTE_BARS,
) -> IngestReport:
    """Ingest last week's bars for the stocks in one segment of the latest listing."""
    intervals = {market_named(segment, STOCK_MARKETS): interval}
    return ingest(provider, lake, build_stock_universe(listing), intervals, run_date)


def ingest_watchlist(
    provider: QuoteProvider,
    lake: Lake,
    instrument_type: str,
    run_date: date,
    interval: str | None = None,
    watchlist: DataFrame | None = None,
    symbols: Sequence[str] | None = None,
) -> IngestReport:
    """Ingest last week's bars for currency pairs or indices, at `interval` or the market's default.

    `symbols` overrides `watchlist`, even if empty. If neither is given, the built-in list is used.
    """
    market = market_named(instrument_type, WATCHED_MARKETS)
    if symbols is not None or watchlist is None:
        watchlist = build_watchlist(lake.spark, instrument_type, symbols)
    intervals = {market: interval or market.default_interval}
    return ingest(
        provider, lake, build_watchlist_universe(watchlist), intervals, run_date
    )


def ingest_all_markets(
    provider: QuoteProvider,
    lake: Lake,
    listing: DataFrame,
    watchlist: DataFrame,
    run_date: date,
) -> IngestReport:
    """Ingest last week's bars for all six markets in one fetch, each at its default interval."""
    intervals = {market: market.default_interval for market in MARKETS}
    universe = build_full_universe(listing, watchlist)
    return ingest(provider, lake, universe, intervals, run_date)


def backfill_missing_days(
    ticks: DataFrame, root: LakeRoot, symbols: DataFrame
) -> DataFrame:
    """Append minute bars for the days on which `symbols` have ticks but no bars in `root`.

    A symbol's day is skipped if it has a provider error, as its ticks may be incomplete. Only
    ticks for the missing days are shuffled. Returns the appended bars.
    """
    join_keys = ["symbol", "tick_date"]
    ticks = ticks.withColumn("tick_date", to_date("ts"))
    is_usable = (count("error") == 0) & bool_or(is_valid_price("price"))
    available_days = (
        ticks.groupBy(*join_keys).agg(is_usable.alias("is_usable")).where("is_usable")
    )
    existing_days = (
        root.read()
        .select("symbol", extract_date_prefix("date_str").alias("date_str"))
        .distinct()
    )
    missing_days = (
        available_days.withColumn("date_str", col("tick_date").cast("string"))
        .join(existing_days, ["symbol", "date_str"], "left_anti")
        .join(symbols.select("symbol").distinct(), "symbol")
    )
    missing_days = materialize(missing_days.select(*join_keys), "missing-days")
    backfill_ticks = get_priced_ticks(
        join_lookup(ticks, missing_days, join_keys, "tick_id", "left_semi"), "size"
    )
    bars = ticks_to_bars(backfill_ticks.withColumn("bar_interval", lit(MINUTE_BARS)))
    raw_bars = (
        to_raw_bars(bars)
        .withColumns(date_partition_columns("date_str"))
        .select(*schemas.RAW.names)
    )
    new_bars = materialize(raw_bars, "refetched-bars")
    root.write_filed(new_bars, "append")
    return new_bars
