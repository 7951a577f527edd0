"""Validate the tick feed before it is aggregated into bars."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get, shiftright, size, sort_array, when

from barhouse.functions.times import epoch_seconds
from barhouse.functions.values import first_matching_label, is_valid_price
from barhouse.operators.series import BLOCK_ROWS, with_neighbourhoods
from barhouse.quality.validation import ValidationResult, write_validation_result
from barhouse.sources.storage import materialize

MIN_NEIGHBOURHOOD = 3


def with_tick_reject_reason(
    ticks: DataFrame,
    window_radius: int = 5,
    max_ratio: float = 3.0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Deduplicate ticks and add the first reject `reason`: error, bad_price, bad_size or spike.

    A spike is a price above or below its `local_median` by more than a factor of `max_ratio`. The
    rolling median covers the tick and up to `window_radius` otherwise valid ticks of the same
    symbol on each side. A sustained jump shifts the median, so only isolated outliers are rejected.
    """
    reject_conditions = {
        "error": col("error").isNotNull(),
        "bad_price": ~is_valid_price("price").eqNullSafe(True),
        "bad_size": col("size") < 0,
    }
    checked = materialize(
        ticks.distinct().withColumn("reason", first_matching_label(reject_conditions)),
        "ticks",
    )
    valid_ticks = checked.where(col("reason").isNull())
    windowed = with_neighbourhoods(
        valid_ticks,
        ["symbol"],
        ["ts", "tick_id"],
        epoch_seconds("ts"),
        "price",
        window_radius,
        block_rows,
    ).withColumn("neighbourhood", sort_array("neighbourhood"))
    window_size = size("neighbourhood")
    price = col("price")
    lower, upper = (
        get("neighbourhood", shiftright(window_size - offset, 1)) for offset in (1, 0)
    )
    median = (lower + upper) / 2
    is_outlier = (price > max_ratio * median) | (median > max_ratio * price)
    is_spike = (window_size >= MIN_NEIGHBOURHOOD) & is_outlier
    spike_columns = {
        "reason": when(is_spike, "spike"),
        "local_median": when(is_spike, median),
    }
    spike_checked = windowed.withColumns(spike_columns).drop("neighbourhood")
    invalid_ticks = checked.where(col("reason").isNotNull())
    return spike_checked.unionByName(invalid_ticks, allowMissingColumns=True)


def validate_ticks(
    ticks: DataFrame, clean_path: str, quarantine_path: str
) -> ValidationResult:
    """Deduplicate ticks and split them into new clean and quarantine tables."""
    checked = materialize(with_tick_reject_reason(ticks), "checked-ticks")
    accepted = checked.where(col("reason").isNull()).select(*ticks.columns)
    rejected = checked.where(col("reason").isNotNull())
    return write_validation_result(accepted, clean_path, rejected, quarantine_path)
