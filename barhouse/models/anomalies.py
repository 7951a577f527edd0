"""Anomaly detection for raw bars using robust z-scores per instrument.

Three features are scored on a log scale: deviation from the daily price level, price range and
volume. Baselines use medians and quartiles so that outliers do not distort them. For instruments
with few bars, the spread estimate is shrunk toward the median for their instrument type.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    when,
)

from barhouse import schemas
from barhouse.functions.times import folder_date, leading_date
from barhouse.functions.values import first_matching_label, is_valid_price
from barhouse.operators.dimensions import INSTRUMENT_NATURAL_KEY
from barhouse.operators.joins import join_lookup
from barhouse.sources.storage import materialize

# Minimum spread per feature, to avoid flagging every tick in a flat series.
MIN_SPREAD = {"price": 0.005, "range": 0.002, "volume": 0.5}
# Bar count at which an instrument's own spread estimate gets 50% weight.
MIN_RELIABLE_BARS = 20
# With fewer bars, one bad print could be the daily median, so the instrument's median is used.
MIN_BARS_PER_DAY = 3
# Minimum assumed drift of such a sparse day from the instrument's median.
MIN_DRIFT = 0.03
# Interquartile range of a normal distribution, in standard deviations.
STANDARD_NORMAL_IQR = 1.349
PERCENTILE_ACCURACY = 1_000

INSTRUMENT_DAY_KEYS = [*INSTRUMENT_NATURAL_KEY, "bar_day"]


def score_bars(raw_bars: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Add a robust z-score per feature, their maximum `score` and `is_anomaly` to each raw bar.

    `suspect` names the feature that caused the anomaly. Invalid inputs, such as a missing symbol
    or a non-positive price, get a null score; the rule-based checks cover those.
    """
    log_prices = [when(is_valid_price(name), log(name)) for name in schemas.PRICES]
    bars = raw_bars.withColumns(
        {
            "bar_day": coalesce(leading_date("datetime_str"), folder_date()),
            "top": greatest(*log_prices),
            "bottom": least(*log_prices),
        }
    )
    levels = materialize(_estimate_price_levels(bars), "price-levels")
    log_high = col("top")
    log_low = col("bottom")
    level = col("level")
    features = {
        "price": when(log_high - level > level - log_low, log_high).otherwise(log_low)
        - level,
        "range": log_high - log_low,
        "volume": log("volume"),
    }
    bars_with_levels = join_lookup(
        bars, levels, INSTRUMENT_DAY_KEYS, "datetime_str", "left"
    )
    profiles = _profiles(bars_with_levels, features)
    scores = {
        f"{name}_score": F.abs(value - col(f"{name}_median")) / col(f"{name}_spread")
        for name, value in features.items()
    }
    score = col("score")
    top_feature = first_matching_label(
        {name: col(f"{name}_score") == score for name in features}
    )
    scored = (
        join_lookup(
            bars_with_levels, profiles, INSTRUMENT_NATURAL_KEY, "datetime_str", "left"
        )
        .withColumn("price_spread", col("price_spread") + col("drift"))
        .withColumns(scores)
    )
    return scored.withColumn("score", greatest(*scores)).select(
        "instrument_type",
        *schemas.RAW.names,
        *scores,
        score,
        coalesce(score > threshold, lit(False)).alias("is_anomaly"),
        when(score > threshold, top_feature).alias("suspect"),
    )


def _median(value: Column | str) -> Column:
    return percentile_approx(value, 0.5, PERCENTILE_ACCURACY)


def _approx_quartiles(value: Column | str) -> Column:
    return percentile_approx(value, [0.25, 0.5, 0.75], PERCENTILE_ACCURACY)


def _spread(quartiles: Column) -> Column:
    return (quartiles[2] - quartiles[0]) / STANDARD_NORMAL_IQR


def _estimate_price_levels(bars: DataFrame) -> DataFrame:
    """Estimate each instrument's daily price `level`.

    Sparse days fall back to the instrument's median, with `drift` as the typical deviation from it.
    """
    midpoint = (col("top") + col("bottom")) / 2
    daily_levels = bars.groupBy(*INSTRUMENT_DAY_KEYS).agg(
        _median(midpoint).alias("day_level"), count(midpoint).alias("n_bars")
    )
    # There is one row per day, so the window size is bounded by the number of days.
    quartiles = _approx_quartiles("day_level").over(
        Window.partitionBy(*INSTRUMENT_NATURAL_KEY)
    )
    is_sparse = col("n_bars") < MIN_BARS_PER_DAY
    baseline = col("usual")
    return daily_levels.withColumn("usual", quartiles).select(
        *INSTRUMENT_DAY_KEYS,
        when(is_sparse, baseline[1]).otherwise(col("day_level")).alias("level"),
        when(is_sparse, greatest(_spread(baseline), lit(MIN_DRIFT)))
        .otherwise(0)
        .alias("drift"),
    )


def _profiles(bars: DataFrame, features: dict[str, Column]) -> DataFrame:
    """Compute the median and spread of each feature per instrument."""
    agg_exprs = []
    for name, value in features.items():
        quartiles = _approx_quartiles(value)
        agg_exprs += [
            quartiles[1].alias(f"{name}_median"),
            _spread(quartiles).alias(f"{name}_own"),
            (count(value) / (count(value) + MIN_RELIABLE_BARS)).alias(f"{name}_trust"),
        ]
    stats = materialize(
        bars.groupBy(*INSTRUMENT_NATURAL_KEY).agg(*agg_exprs), "bar-profiles"
    )
    type_spreads = stats.groupBy("instrument_type").agg(
        *(_median(f"{name}_own").alias(f"{name}_usual") for name in features)
    )

    def shrink_spread(name: str) -> Column:
        weight = col(f"{name}_trust")
        weighted_spread = weight * col(f"{name}_own") + (1 - weight) * col(
            f"{name}_usual"
        )
        return greatest(weighted_spread, lit(MIN_SPREAD[name])).alias(f"{name}_spread")

    # Safe to broadcast: there is only one row per instrument type.
    profiles = stats.join(broadcast(type_spreads), "instrument_type").select(
        *INSTRUMENT_NATURAL_KEY,
        *(f"{name}_median" for name in features),
        *map(shrink_spread, features),
    )
    return materialize(profiles, "bar-profiles")
