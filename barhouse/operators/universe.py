"""Build the universe of symbols to fetch, with the columns symbol, instrument_type and market."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by

from barhouse.functions.symbols import (
    segment_to_market,
    to_stock_symbol,
    type_precedence,
)
from barhouse.markets import MARKETS, WATCHED_MARKETS, Market


def normalize_listing(listing: DataFrame) -> DataFrame:
    """Replace `code` with the provider's `symbol` and deduplicate the listing."""
    return (
        listing.withColumn("symbol", to_stock_symbol(col("code")))
        .drop("code")
        .distinct()
    )


def get_current_listing(listing: DataFrame) -> DataFrame:
    """Return the deduplicated stocks in the latest listing snapshot."""
    latest_date = listing.agg(F.max("snapshot_date")).scalar()
    return normalize_listing(listing.where(col("snapshot_date") == latest_date))


def build_stock_universe(listing: DataFrame) -> DataFrame:
    """Return the currently listed stocks in the four known segments."""
    stocks = get_current_listing(listing).select(
        "symbol",
        lit("stock").alias("instrument_type"),
        segment_to_market(col("segment")).alias("market"),
    )
    return stocks.where(col("market").isNotNull())


def build_watchlist_universe(watchlist: DataFrame) -> DataFrame:
    """Return the watchlist's currency pairs and indices, deduplicated by symbol and type."""
    instrument_types = [market.instrument_type for market in WATCHED_MARKETS]
    entries = watchlist.where(col("instrument_type").isin(instrument_types))
    market = col("instrument_type").alias("market")
    return entries.select("symbol", "instrument_type", market).distinct()


def build_full_universe(
    listing: DataFrame, watchlist: DataFrame, markets: Iterable[Market] = MARKETS
) -> DataFrame:
    """Return all symbols in the given markets. A symbol may appear under several instrument types."""
    return filter_by_markets(
        build_stock_universe(listing).unionByName(build_watchlist_universe(watchlist)),
        markets,
    )


def filter_by_markets(universe: DataFrame, markets: Iterable[Market]) -> DataFrame:
    """Filter a universe to the given markets."""
    return universe.where(col("market").isin([market.name for market in markets]))


def deduplicate_symbols(universe: DataFrame) -> DataFrame:
    """Keep one row per symbol, by instrument type precedence: stock, then forex, then index."""
    precedence = type_precedence(col("instrument_type"))
    return universe.groupBy("symbol").agg(
        *(
            min_by(name, precedence).alias(name)
            for name in universe.columns
            if name != "symbol"
        )
    )
