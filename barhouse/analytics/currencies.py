"""Exchange rates from the tick feed."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    max_by,
    min_by,
    stack,
    struct,
    to_date,
    try_divide,
    when,
)

from barhouse.functions.symbols import PAIR_PATTERN, parse_currency_pair
from barhouse.functions.times import to_utc
from barhouse.functions.values import is_valid_price
from barhouse.markets import DOLLAR, STOCK_SUFFIX, USD_JPY_SYMBOL
from barhouse.operators.asof import with_latest_quote
from barhouse.operators.series import BLOCK_ROWS
from barhouse.operators.ticks import tick_order
from barhouse.sources.storage import checkpoint, materialize


def convert_trades_to_usd(
    ticks: DataFrame, rows_per_partition: int = BLOCK_ROWS
) -> DataFrame:
    """Convert stock tick prices to USD with an as-of join to the USD/JPY rate on UTC time."""
    priced_ticks = ticks.where(is_valid_price("price")).select(
        "tick_id", "symbol", to_utc("ts", "utc_offset_min").alias("ts"), "price"
    )
    stock_ticks = priced_ticks.where(col("symbol").endswith(STOCK_SUFFIX))
    rates = priced_ticks.where(col("symbol") == USD_JPY_SYMBOL)
    quotes = rates.withColumn("quote", struct("ts", "tick_id", "price"))
    return with_latest_quote(
        stock_ticks, quotes, "ts", "tick_id", rows_per_partition
    ).select(
        "tick_id",
        "symbol",
        col("ts").alias("utc_time"),
        "price",
        col("quote.price").alias("rate"),
        col("quote.ts").alias("rate_time"),
        (col("price") / col("quote.price")).alias("price_usd"),
    )


def get_latest_rates(ticks: DataFrame, *group_cols: str) -> DataFrame:
    """Return each pair's latest price as `rate`, with its `base` and `quote` currencies."""
    fx_ticks = ticks.where(is_valid_price("price") & col("symbol").rlike(PAIR_PATTERN))
    rates = fx_ticks.groupBy("symbol", *group_cols).agg(
        max_by("price", tick_order()).alias("rate")
    )
    return rates.withColumns(parse_currency_pair(col("symbol")))


def compute_cross_rate_gaps(ticks: DataFrame) -> DataFrame:
    """Compare each day's quoted cross rates with the rates implied by their two USD legs."""
    rates = get_latest_rates(ticks.withColumn("rate_date", to_date("ts")), "rate_date")
    rates = materialize(rates, "daily-rates")
    is_usd_quote = col("quote") == DOLLAR
    is_usd_base = col("base") == DOLLAR
    # Prefer CCCUSD=X, then USDCCC=X, then the short form CCC=X.
    priority = (
        when(is_usd_quote, 0).when(col("symbol").startswith(DOLLAR), 1).otherwise(2)
    )
    usd_rate = when(is_usd_quote, col("rate")).otherwise(1 / col("rate"))
    currency = when(is_usd_quote, col("base")).otherwise(col("quote"))
    usd_rates = (
        rates.where(is_usd_quote != is_usd_base)
        .groupBy("rate_date", currency.alias("currency"))
        .agg(min_by(usd_rate, priority).alias("value"))
    )
    cross_rates = rates.where(~is_usd_quote & ~is_usd_base)
    for side in ("base", "quote"):
        cross_rates = cross_rates.join(
            usd_rates.toDF("rate_date", side, f"{side}_value"), ["rate_date", side]
        )
    implied_rate = try_divide("base_value", "quote_value")
    return cross_rates.select(
        "symbol",
        "rate_date",
        col("rate").alias("quoted"),
        implied_rate.alias("implied"),
        try_divide("rate", implied_rate).alias("ratio"),
    )


def compute_usd_rates(ticks: DataFrame) -> DataFrame:
    """Compute each currency's USD rate by breadth-first search for the shortest conversion path.

    Currency codes have three letters, so the broadcast tables of visited currencies never exceed
    17,576 rows. The edge table is not shuffled for the join.
    """
    rate = col("rate")
    both_directions = stack(lit(2), "base", "quote", rate, "quote", "base", 1 / rate)
    edges = get_latest_rates(ticks).select(
        "symbol", both_directions.alias("currency", "neighbour", "price")
    )
    edges = checkpoint(edges)
    currencies = edges.select("currency").distinct()
    visited = currencies.where(col("currency") == DOLLAR).withColumns(
        {"hops": lit(0), "via_symbol": lit(None).cast("string"), "usd_value": lit(1.0)}
    )
    for hops in count(1):
        frontier = visited.where(col("hops") == hops - 1)
        frontier = frontier.select(
            col("currency").alias("neighbour"), "hops", "usd_value"
        )
        candidate_paths = edges.join(broadcast(frontier), "neighbour").select(
            "currency", col("hops") + 1, "symbol", col("price") * col("usd_value")
        )
        shortest_path = F.min(struct("hops", "via_symbol", "usd_value")).alias("best")
        visited = (
            visited.union(candidate_paths)
            .groupBy("currency")
            .agg(shortest_path)
            .select("currency", "best.*")
        )
        visited = checkpoint(visited)
        if visited.where(col("hops") == hops).isEmpty():
            break
    return currencies.join(broadcast(visited), "currency", "left")
