"""Prune candidate pairs for the stock correlation join, using a bound that allows for missing days.

Each stock's returns are mean-centred, zero-filled on missing days and normalized to unit length.
Pairing it with another stock drops the m of its n days that the other stock is missing. Let T be
the sum of its m largest squared components. The remaining vector splits into a centred component
with norm `kept` >= sqrt(1 - T * n / (n - m)) and a constant component with norm
`shift` <= sqrt(T * m / (n - m)). The correlation is the cosine similarity of the centred
components, and dropped days contribute nothing to the dot product of the two vectors. The dot
product is therefore at least

    correlation * kept * kept' - shift * shift',

which bounds the angle between correlated stocks. Angles satisfy the triangle inequality, so a whole
cell can be pruned using its radius and the angle between the stock and the cell's centroid.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    col,
    explode,
    pandas_udf,
    posexplode_outer,
    size,
)

from barhouse.operators.cells import Cells, normalize_rows
from barhouse.operators.vectors import get_distinct_days, to_matrix
from barhouse.sources.storage import materialize

# Angle tolerance for floating-point error, which arccos amplifies for inputs near 1.
_ROUNDING_TOLERANCE = 1e-5


def assign_candidate_cells(
    series: DataFrame, min_correlation: float
) -> tuple[DataFrame, DataFrame]:
    """Return the non-constant series exploded by candidate `cell`, and keyed by their `home` cell.

    A series probes its home cell and every higher-numbered cell where the bound allows a
    correlation of `min_correlation`. For any pair that reaches the threshold, the series with the
    lower home cell therefore probes the other's cell.
    """
    series = series.where(array_min("returns") < array_max("returns"))
    days = get_distinct_days(series)
    columns = [*series.columns, "home"]

    def normalize_returns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = to_matrix(batch, days, missing=np.nan)
            # Subtract the median first to preserve precision for a tiny spread around a large mean.
            matrix -= np.nanmedian(matrix, axis=1, keepdims=True)
            matrix -= np.nanmean(matrix, axis=1, keepdims=True)
            yield batch.assign(
                vector=list(normalize_rows(np.nan_to_num(matrix, posinf=0, neginf=0)))
            )

    vectors = series.mapInPandas(
        normalize_returns, f"{series.schema.toDDL()}, vector array<double>"
    )
    vectors = materialize(vectors, "centred-returns")
    cells = Cells.fit(vectors)
    centroids = cells.centres
    members = materialize(
        vectors.withColumn("home", cells.nearest(0, 1)[0]), "cell-members"
    )
    radii, max_missing, min_centred_norm, max_constant_norm = _compute_cell_bounds(
        members, centroids, len(days)
    )

    @pandas_udf("array<int>")
    def find_candidate_cells(
        vector: pd.Series, n_days: pd.Series, home_cell: pd.Series
    ) -> pd.Series:
        matrix, n_days = np.stack(vector), n_days.to_numpy()
        centred_norm, constant_norm = (
            bound[:, max_missing]
            for bound in _compute_missing_day_bounds(matrix, n_days)
        )
        n_missing = len(days) - n_days
        min_centred_dot = np.minimum(
            min_correlation * centred_norm * min_centred_norm[n_missing],
            min_correlation,
        )
        max_angle = _cosines_to_angles(
            min_centred_dot - constant_norm * max_constant_norm[n_missing]
        )
        is_candidate = (
            _cosines_to_angles(matrix @ centroids.T) - radii
            <= max_angle + _ROUNDING_TOLERANCE
        )
        is_candidate &= np.arange(len(centroids)) >= home_cell.to_numpy()[:, None]
        return pd.Series([np.flatnonzero(row).astype("int32") for row in is_candidate])

    with_candidates = members.withColumn(
        "cells", find_candidate_cells("vector", size("days"), "home")
    )
    probes = materialize(with_candidates.drop("vector"), "open-cells").withColumn(
        "cell", explode("cells")
    )
    return probes.select(*columns, "cell"), members.select(
        *columns, col("home").alias("cell")
    )


def _cosines_to_angles(cosines: np.ndarray | float) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _compute_missing_day_bounds(
    vectors: np.ndarray, n_days: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return bounds on the centred and constant norms per vector and dropped-day count, from 0."""
    squares = np.sort(np.square(vectors), axis=1)[:, ::-1]
    top_square_sums = np.cumsum(np.pad(squares, ((0, 0), (1, 0))), axis=1)
    n_dropped = np.arange(top_square_sums.shape[1])
    constant_norm_sq = np.minimum(
        top_square_sums * n_dropped / np.maximum(n_days[:, None] - n_dropped, 1), 1
    )
    return np.sqrt(np.maximum(1 - top_square_sums - constant_norm_sq, 0)), np.sqrt(
        constant_norm_sq
    )


def _compute_cell_bounds(
    members: DataFrame, centroids: np.ndarray, n_days: int
) -> tuple[np.ndarray, ...]:
    """Return each cell's radius, maximum missing-day count and worst-case norm bounds.

    The bounds are the minimum centred norm (`kept`) and maximum constant norm (`shift`), indexed
    by dropped-day count and cell.
    """

    @pandas_udf("angle double, kept array<double>, shift array<double>")
    def compute_member_bounds(
        vector: pd.Series, n_observed_days: pd.Series, home_cell: pd.Series
    ) -> pd.DataFrame:
        matrix = np.stack(vector)
        centred_norm, constant_norm = _compute_missing_day_bounds(
            matrix, n_observed_days.to_numpy()
        )
        angle = _cosines_to_angles((matrix * centroids[home_cell]).sum(axis=1))
        return pd.DataFrame(
            {"angle": angle, "kept": list(centred_norm), "shift": list(constant_norm)}
        )

    exploded_bounds = posexplode_outer(arrays_zip("own.kept", "own.shift")).alias(
        "n_lost", "bound"
    )
    cell_bounds = (
        members.withColumn("own", compute_member_bounds("vector", size("days"), "home"))
        .select(
            "home",
            "own.angle",
            (n_days - size("days")).alias("n_missing"),
            exploded_bounds,
        )
        .groupBy("home", "n_lost")
        .agg(
            F.max("angle"),
            F.max("n_missing"),
            F.min("bound.kept"),
            F.max("bound.shift"),
        )
    )
    # Collects one row per cell and day, about the same size as the centroid matrix.
    cell, n_dropped, *values = (
        column.to_numpy() for column in cell_bounds.toArrow().columns
    )
    radii = np.full(len(centroids), -np.inf)
    max_missing = np.zeros(len(centroids), int)
    centred_norm, constant_norm = np.zeros((2, n_days + 1, len(centroids)))
    (
        radii[cell],
        max_missing[cell],
        centred_norm[n_dropped, cell],
        constant_norm[n_dropped, cell],
    ) = values
    return radii, max_missing, centred_norm, constant_norm
