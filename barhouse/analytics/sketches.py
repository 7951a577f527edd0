"""Approximate aggregations over the tick feed, using mergeable sketches of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    to_date,
    xxhash64,
)

from barhouse import schemas
from barhouse.functions.times import period_start, week_monday
from barhouse.functions.values import is_valid_price
from barhouse.operators.ticks import get_valid_trades

# 2**14 registers take 16 KB and have a standard error of 0.8%.
REGISTER_BITS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# Enough counters to keep the count error below 0.1% of a day's messages.
MAX_TRACKED_SYMBOLS = 3_000


def build_hourly_symbol_sketches(ticks: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch per hour of the symbols with a valid price."""
    # HLL sketches ignore empty strings, so hash the symbols first.
    sketch = hll_sketch_agg(xxhash64("symbol"), REGISTER_BITS).alias("sketch")
    active_symbols = ticks.where(is_valid_price("price")).select(
        period_start("ts", 60).alias("hour"), "symbol"
    )
    return active_symbols.groupBy("hour").agg(sketch)


def estimate_active_symbols(hourly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct symbol counts per hour, day and week without rescanning the ticks."""
    day = to_date("hour")
    period_starts = {"hour": col("hour"), "day": day, "week": week_monday(day)}
    periods = map_from_arrays(
        lit(list(period_starts)),
        array(*(start.cast(schemas.TIME) for start in period_starts.values())),
    )
    return (
        hourly_sketches.select(
            explode(periods).alias("period", "period_start"), "sketch"
        )
        .groupBy("period", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("n_symbols"))
    )


def estimate_trade_value_quantiles(ticks: DataFrame) -> DataFrame:
    """Return each symbol's exact trade count and approximate quantiles of price * size."""
    trade_value = col("price") * col("size")
    estimates = percentile_approx(
        trade_value, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_columns = (
        estimates[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return (
        get_valid_trades(ticks)
        .groupBy("symbol")
        .agg(count("*").alias("n_trades"), *quantile_columns)
    )


def find_frequent_symbols(ticks: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return the symbols whose estimated share of a day's messages is at least `min_share`."""
    # Upper bound on the number of symbols that can each reach even half of `min_share`.
    max_candidates = int(2 / min_share)
    top_symbols = call_function(
        "approx_top_k", col("symbol"), lit(max_candidates), lit(MAX_TRACKED_SYMBOLS)
    )
    return (
        ticks.groupBy(to_date("ts").alias("feed_date"))
        .agg(top_symbols.alias("frequent"), count("*").alias("day_total"))
        .select(
            "feed_date", inline("frequent").alias("symbol", "n_messages"), "day_total"
        )
        .where(col("n_messages") >= min_share * col("day_total"))
    )
