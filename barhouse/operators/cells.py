"""Cluster unit vectors into Voronoi cells so that a similarity search can prune most cells."""

from dataclasses import dataclass
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf


@dataclass(frozen=True)
class Cells:
    """Cells defined by the unit-length centroids in `centres`.

    The centroids are sent to every task: about a thousand for a million vectors.
    """

    centres: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame) -> "Cells":
        """Fit k-means on the `vector` column, with about sqrt(n) cells for n vectors."""
        n_vectors = vectors.count()
        if not n_vectors:
            return cls(np.zeros((0, 0)))
        kmeans = KMeans(k=1 + isqrt(n_vectors), initMode="random", maxIter=8, seed=0)
        model = kmeans.fit(vectors.select(array_to_vector("vector").alias("features")))
        return cls(normalize_rows(np.array(model.clusterCenters())))

    def nearest(self, start: int, end: int) -> Column:
        """Return the `[start:end]` slice of cell IDs for each `vector`, ordered nearest first."""
        centroids = self.centres

        @pandas_udf("array<int>")
        def rank_cells(batch: pd.Series) -> pd.Series:
            # Round so that the ranking does not depend on floating-point summation order.
            ranked_ids = np.argsort(
                -np.round(np.stack(batch) @ centroids.T, 9), axis=1, kind="stable"
            )
            return pd.Series(list(ranked_ids[:, start:end].astype("int32")))

        return rank_cells("vector")


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
