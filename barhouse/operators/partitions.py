"""Repartition small key groups so that task count, rather than task size, grows with the table."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

TASK_ROWS = 250_000


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], n_rows: int, task_rows: int
) -> DataFrame:
    """Hash-partition by `keys`, targeting `task_rows` rows per partition.

    By default, Spark sizes tasks by compressed bytes and caps their count at the session's number
    of shuffle partitions, regardless of the memory their sorts and aggregates need. `n_rows` may be
    an upper bound, such as the row count of the source table that `df` was reduced from.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(ceil(n_rows / task_rows), n_cores), *keys)
