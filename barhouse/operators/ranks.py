"""Compute exact ranks within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, spark_partition_id

from barhouse.sources.storage import materialize


def with_ranks(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add a 1-based `rank` per group and the group size `n_ranked`. Group keys must be non-null.

    Rows are range-partitioned evenly. A row's rank is its group's row count in earlier partitions
    plus its rank within its own. The partitioned rows are materialized so that a task retry cannot
    change the range boundaries.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "stretch", spark_partition_id()
    )
    partitioned = materialize(partitioned, "stretches")
    partition_cols = [*group_cols, "stretch"]
    group_window = Window.partitionBy(*group_cols)
    counts = partitioned.groupBy(*partition_cols).count()
    offsets = counts.select(
        *partition_cols,
        (F.sum("count").over(group_window.orderBy("stretch")) - col("count")).alias(
            "n_before"
        ),
        F.sum("count").over(group_window).alias("n_ranked"),
    )
    rank = col("n_before") + row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order_cols)
    )
    return (
        partitioned.join(offsets, partition_cols)
        .withColumn("rank", rank)
        .drop("stretch", "n_before")
    )
