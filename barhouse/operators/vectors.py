"""Per-stock return vectors and the matrix operations that tasks run on them."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, explode, struct, when

# A variance this small relative to the sum of squares is floating-point error on a constant series.
ZERO_VARIANCE_TOLERANCE = 1e-12


def return_series(returns: DataFrame) -> DataFrame:
    """Collect `days` and `returns` arrays per instrument. Their size is bounded by the date range."""
    point = when(col("daily_return").isNotNull(), struct("date_key", "daily_return"))
    points = returns.groupBy("instrument_key").agg(collect_list(point).alias("points"))
    return points.select(
        "instrument_key",
        col("points.date_key").alias("days"),
        col("points.daily_return").alias("returns"),
    )


def get_distinct_days(series: DataFrame) -> np.ndarray:
    """Return the sorted date keys on which any series has a return."""
    days = series.select(explode("days").alias("date_key")).distinct()
    return np.array(sorted(row.date_key for row in days.collect()), dtype=np.int32)


def to_matrix(
    series: pd.DataFrame, days: np.ndarray, missing: float = 0.0
) -> np.ndarray:
    """Build a returns matrix with one row per series and one column per day. `days` must be sorted."""
    matrix = np.full((len(series), len(days)), missing)
    if len(series):
        row_indices = np.repeat(np.arange(len(series)), series["days"].map(len))
        column_indices = np.searchsorted(
            days, np.concatenate(series["days"].to_numpy())
        )
        matrix[row_indices, column_indices] = np.concatenate(
            series["returns"].to_numpy()
        )
    return matrix


def compute_correlations(
    left: pd.DataFrame, right: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlapping day count and Pearson correlation for each left/right pair of series.

    The correlation uses only the overlapping days, and is NaN if either series is constant on them.
    """
    days = np.unique(np.concatenate([*left["days"], *right["days"]]))
    (x, mask_x), (y, mask_y) = _centre_on_median(left, days), _centre_on_median(
        right, days
    )
    n_days = mask_x @ mask_y.T
    with np.errstate(all="ignore"):
        sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
        sum_sq_x = (x * x) @ mask_y.T
        sum_sq_y = mask_x @ (y * y).T
        sum_sq_dev_x = sum_sq_x - sum_x**2 / n_days
        sum_sq_dev_y = sum_sq_y - sum_y**2 / n_days
        correlation = (x @ y.T - sum_x * sum_y / n_days) / np.sqrt(
            sum_sq_dev_x * sum_sq_dev_y
        )
    has_variance = (sum_sq_dev_x > ZERO_VARIANCE_TOLERANCE * sum_sq_x) & (
        sum_sq_dev_y > ZERO_VARIANCE_TOLERANCE * sum_sq_y
    )
    return n_days, np.where(has_variance, np.clip(correlation, -1, 1), np.nan)


def _centre_on_median(
    series: pd.DataFrame, days: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Centre each series on its median for numerical stability. Correlations are unaffected."""
    matrix = to_matrix(series, days, missing=np.nan)
    is_present = ~np.isnan(matrix)
    centred = matrix - np.nanmedian(matrix, axis=1, keepdims=True)
    return np.where(is_present, centred, 0.0), is_present.astype(float)
