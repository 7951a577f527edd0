"""Pairwise comparison of group members in tiles of bounded size.

Each group is hash-partitioned into parts of about `part_size` members, and each pair of parts (a
tile) is processed by one task. The task compares the parts as two matrices and returns only the
results. Member pairs are never materialized as rows, and no task has to hold all of a large group.
"""

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from barhouse.operators.joins import join_lookup

PART_SIZE = 1_000

Comparison = Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]


def compare_within(
    members: DataFrame,
    group_keys: Sequence[str],
    compare: Comparison,
    schema: str,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Call `compare(left, right)` once per unordered pair of parts in a group, including self-pairs.

    For a self-pair, both arguments are the same object.
    """
    group_keys = list(group_keys)
    replicated = _assign_parts(members, group_keys, part_size).withColumn(
        "other", _explode_part_ids()
    )
    tiled = replicated.withColumns(
        {"row": least("part", "other"), "column": greatest("part", "other")}
    )

    def compare_tile(tile: pd.DataFrame) -> pd.DataFrame:
        if tile["row"].iat[0] == tile["column"].iat[0]:
            return compare(tile, tile)
        return _compare_if_both_present(compare, tile, tile["part"] == tile["row"])

    return _apply_per_tile(tiled, group_keys, compare_tile, schema)


def compare_across(
    left: DataFrame,
    right: DataFrame,
    group_keys: Sequence[str],
    compare: Comparison,
    schema: str,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Call `compare` once for each pair of a `left` part and a `right` part in the same group."""
    group_keys = list(group_keys)

    def assign_tiles(
        side: DataFrame, other_side: DataFrame, axis: str, other_axis: str
    ) -> DataFrame:
        partitioned = (
            _assign_parts(side, group_keys, part_size)
            .drop("n_parts")
            .withColumnRenamed("part", axis)
        )
        with_counts = _with_part_count(partitioned, other_side, group_keys, part_size)
        return with_counts.withColumn(other_axis, _explode_part_ids()).withColumn(
            "is_left", lit(axis == "row")
        )

    def compare_tile(tile: pd.DataFrame) -> pd.DataFrame:
        return _compare_if_both_present(compare, tile, tile["is_left"])

    tiled = assign_tiles(left, right, "row", "column").unionByName(
        assign_tiles(right, left, "column", "row")
    )
    return _apply_per_tile(tiled, group_keys, compare_tile, schema)


def _with_part_count(
    df: DataFrame, members: DataFrame, group_keys: list[str], part_size: int
) -> DataFrame:
    """Add `n_parts`, the number of parts that the `members` of each row's group are split into."""
    counts = members.groupBy(*group_keys).agg(
        ceil(count("*") / part_size).alias("n_parts")
    )
    return join_lookup(df, counts, group_keys, spread_by="instrument_key")


def _assign_parts(
    members: DataFrame, group_keys: list[str], part_size: int
) -> DataFrame:
    with_counts = _with_part_count(members, members, group_keys, part_size)
    return with_counts.withColumn("part", pmod(xxhash64("instrument_key"), "n_parts"))


def _explode_part_ids() -> Column:
    return explode(sequence(lit(0), col("n_parts") - 1))


def _apply_per_tile(
    tiled: DataFrame,
    group_keys: list[str],
    compare_tile: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    # Tiles are compute-heavy for their byte size, so Spark must not coalesce the partitions by size.
    tile_keys = [*group_keys, "row", "column"]
    n_partitions = int(tiled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tiled.repartition(n_partitions, *tile_keys)
        .groupBy(*tile_keys)
        .applyInPandas(compare_tile, schema)
    )


def _compare_if_both_present(
    compare: Comparison, tile: pd.DataFrame, is_left: pd.Series
) -> pd.DataFrame:
    if is_left.all() or not is_left.any():
        return pd.DataFrame()
    return compare(tile[is_left], tile[~is_left])
