"""The quote provider interface and an implementation backed by a recorded tick feed."""

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, when

from barhouse import schemas
from barhouse.functions.times import is_timestamp_in_range
from barhouse.markets import DAILY_BARS, validate_interval
from barhouse.operators.joins import join_lookup
from barhouse.operators.ticks import get_priced_ticks, tick_order, ticks_to_bars
from barhouse.sources.storage import materialize
from barhouse.weeks import DateRange

REQUEST = ["symbol", "bar_interval"]
BAR_COLUMNS = [*REQUEST, "bar_start", *schemas.OHLCV]


@dataclass(frozen=True)
class FetchResult:
    """Fetched `bars`, plus `outcomes` with one row per distinct request and its nullable `error`.

    Failed requests have no bars.
    """

    bars: DataFrame
    outcomes: DataFrame

    def status(self) -> DataFrame:
        """Return each request with its `status` (ok, empty or error), `n_bars` and `error`."""
        bar_counts = self.bars.groupBy(*REQUEST).count()
        status = (
            when(col("error").isNotNull(), "error")
            .when(col("count").isNotNull(), "ok")
            .otherwise("empty")
        )
        return self.outcomes.join(bar_counts, REQUEST, "left").select(
            *self.outcomes.drop("error").columns,
            status.alias("status"),
            coalesce("count", lit(0)).alias("n_bars"),
            "error",
        )


class QuoteProvider(Protocol):
    """A source of bars."""

    def fetch(self, requests: DataFrame, days: DateRange) -> FetchResult:
        """Fetch bars for `days`, once per distinct `symbol` and `bar_interval` in `requests`.

        Any other request columns are passed through to the outcomes.
        """


def extract(
    provider: QuoteProvider,
    symbols: DataFrame,
    start: date,
    end: date,
    interval: str = DAILY_BARS,
) -> FetchResult:
    """Fetch bars for `symbols` from `start` (inclusive) to `end` (exclusive)."""
    requests = symbols.withColumn("bar_interval", lit(validate_interval(interval)))
    return provider.fetch(requests, DateRange(start, end))


def fetch_universe(
    provider: QuoteProvider,
    universe: DataFrame,
    days: DateRange,
    interval: str = DAILY_BARS,
) -> DataFrame:
    """Fetch a universe and return each entry with its fetch status, left-joined to its bars."""
    result = extract(provider, universe, days.start, days.end, interval)
    return result.status().join(result.bars, REQUEST, "left")


@dataclass(frozen=True)
class TickArchive:
    """Aggregates recorded ticks into bars. An error in the requested range fails that symbol."""

    ticks: DataFrame

    def fetch(self, requests: DataFrame, days: DateRange) -> FetchResult:
        """Identify failed symbols, then aggregate the remaining ticks at each requested interval."""
        ticks = self.ticks.where(is_timestamp_in_range("ts", days))
        errors = (
            ticks.where(col("error").isNotNull())
            .groupBy("symbol")
            .agg(min_by("error", tick_order()).alias("error"))
        )
        outcomes = materialize(
            requests.distinct().join(errors, "symbol", "left"), "outcomes"
        )
        successful_requests = outcomes.where(col("error").isNull()).select(*REQUEST)
        requested_ticks = join_lookup(
            ticks, successful_requests, ["symbol"], spread_by="tick_id"
        )
        bars = ticks_to_bars(get_priced_ticks(requested_ticks, "size", "bar_interval"))
        return FetchResult(bars.select(*BAR_COLUMNS), outcomes)
