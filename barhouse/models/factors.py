"""Statistical risk factors: the leading singular vectors of the stocks-by-days return matrix.

The matrix is tall and skinny, so tasks compute partial sums of its days-by-days Gram matrix, whose
size depends only on the number of days. The factors are the eigenvectors of that small matrix.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from barhouse.operators.daily import compute_stock_returns
from barhouse.operators.vectors import get_distinct_days, return_series, to_matrix
from barhouse.sources.storage import materialize

EXPOSURES_SCHEMA = (
    "instrument_key bigint, factor int, exposure double, explained_share double"
)


def compute_factor_exposures(
    facts: DataFrame, n_factors: int = 3, max_abs_return: float = 0.1
) -> DataFrame:
    """Compute each stock's factor exposures, clipping returns so splits do not become factors."""
    daily_return = col("daily_return")
    clipped = greatest(least(daily_return, lit(max_abs_return)), lit(-max_abs_return))
    returns = (
        compute_stock_returns(facts)
        .where(daily_return.isNotNull())
        .withColumn("daily_return", clipped)
    )
    series = materialize(return_series(returns), "return-series")
    days = get_distinct_days(series)
    factors, variance_ratios = _extract_leading_factors(
        _compute_gram_matrix(series, days), n_factors
    )

    def project_onto_factors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            exposures = to_matrix(batch, days) @ factors
            for i, ratio in enumerate(variance_ratios):
                yield batch[["instrument_key"]].assign(
                    factor=i + 1, exposure=exposures[:, i], explained_share=ratio
                )

    return series.mapInPandas(project_onto_factors, EXPOSURES_SCHEMA)


def _compute_gram_matrix(series: DataFrame, days: np.ndarray) -> np.ndarray:
    n_days = len(days)

    def compute_partial_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gram = np.zeros((n_days, n_days))
        for batch in batches:
            matrix = to_matrix(batch, days)
            gram += matrix.T @ matrix
        flat_indices = np.flatnonzero(np.tril(gram))
        yield pd.DataFrame({"cell": flat_indices, "value": gram.flat[flat_indices]})

    partial_sums = series.mapInPandas(compute_partial_gram, "cell bigint, value double")
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    lower_triangle = np.zeros((n_days, n_days))
    lower_triangle.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return lower_triangle


def _extract_leading_factors(
    gram: np.ndarray, n_factors: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leading factors as columns, with their explained variance ratios.

    Both are zero-padded if there are fewer days than `n_factors`.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(gram, UPLO="L")
    n_found = min(n_factors, len(gram))
    factors = np.zeros((len(gram), n_factors))
    variance_ratios = np.zeros(n_factors)
    factors[:, :n_found] = eigenvectors[:, ::-1][:, :n_found]
    variance_ratios[:n_found] = np.maximum(eigenvalues[::-1][:n_found], 0) / (
        np.trace(gram) or 1.0
    )
    # Eigenvector signs are arbitrary, so normalize them for reproducible results.
    return factors * np.where(factors.sum(axis=0) < 0, -1, 1), variance_ratios
