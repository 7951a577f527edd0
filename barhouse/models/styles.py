"""Cluster stocks by their intraday volume profile."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, hour, lit

from barhouse.functions.values import sum_where
from barhouse.operators.daily import filter_stock_facts
from barhouse.session import run_concurrently
from barhouse.sources.storage import materialize

# Inclusive hour range of each intraday period.
DAY_PARTS = {"morning_share": (0, 10), "midday_share": (11, 13), "late_share": (14, 23)}


def volume_shares(facts: DataFrame) -> DataFrame:
    """Compute the fraction of each stock's volume traded in each intraday period."""
    traded = filter_stock_facts(facts).where(
        col("datetime").isNotNull() & (col("volume") > 0)
    )
    share_exprs = (
        (sum_where(col("hour").between(*hours), "volume") / F.sum("volume")).alias(name)
        for name, hours in DAY_PARTS.items()
    )
    return (
        traded.withColumn("hour", hour("datetime"))
        .groupBy("instrument_key")
        .agg(*share_exprs)
    )


def cluster_by_style(
    facts: DataFrame, n_clusters: int = 3, n_starts: int = 3
) -> DataFrame:
    """Add a k-means `cluster` to the volume shares, using the lowest-cost of `n_starts` runs."""
    shares = materialize(volume_shares(facts), "volume-shares")
    if shares.isEmpty():
        return shares.withColumn("cluster", lit(0))
    dataset = shares.withColumn("features", array_to_vector(array(*DAY_PARTS)))
    estimators = (
        KMeans(k=n_clusters, seed=seed, maxIter=50, predictionCol="cluster")
        for seed in range(n_starts)
    )
    models = run_concurrently(
        facts.sparkSession,
        (partial(estimator.fit, dataset) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(dataset).drop("features")
