"""Ordered computations over series that may be too large for one task.

A plain window sends a whole series to one task, and a single symbol can hold a third of all rows.
To handle this skew, long series are split into blocks of consecutive rows and processed in
parallel. Each block gets its preceding context from a few overlapping rows or from the cumulative
total of earlier blocks. Results match those of the plain window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from barhouse.operators.joins import join_lookup
from barhouse.operators.ranks import with_ranks
from barhouse.sources.storage import materialize

BLOCK_ROWS = 100_000


def with_blocks(
    df: DataFrame,
    keys: Sequence[str],
    slot: Column,
    order_by: Sequence[str],
    block_rows: int = BLOCK_ROWS,
    lead_in: int = 0,
    whole_slots: bool = False,
) -> DataFrame:
    """Add a `block` index that increases along a long series and is null for a short one.

    `slot` is a time bucket, such as the hour or second, that must be non-decreasing when a series
    is sorted by `order_by`. Slots are packed into blocks of about `block_rows` distinct sort keys,
    and larger slots are split unless `whole_slots` is set. Slots are also replicated into later
    blocks, flagged `is_lead_in`, until each block starts with `lead_in` preceding sort keys. Short
    series are only counted; the block assignments that are joined back cover only long series.
    """
    slotted = df.withColumn("slot", slot)
    long_series = (
        df.groupBy(*keys).count().where(col("count") > block_rows).drop("count")
    )
    long_series = materialize(long_series, "long-series")
    long_series_rows = join_lookup(
        slotted, long_series, keys, order_by[-1], "left_semi"
    )
    sizes = long_series_rows.groupBy(*keys, "slot").agg(
        count_distinct(*order_by).alias("size")
    )
    if not whole_slots:
        slotted, sizes = _split_skewed_slots(
            slotted, materialize(sizes, "slots"), keys, order_by, block_rows
        )
    assignments = materialize(
        _assign_slots_to_blocks(sizes, keys, block_rows, lead_in), "blocks"
    )
    assigned = join_lookup(slotted, assignments, [*keys, "slot"], order_by[-1], "left")
    is_lead_in = ~col("block").eqNullSafe(col("home"))
    return assigned.withColumn("is_lead_in", is_lead_in).drop("slot", "home")


def _split_skewed_slots(
    slotted: DataFrame,
    sizes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Split oversized slots every `block_rows` sort keys, updating `slot` in both DataFrames."""
    slot_keys, size = [*keys, "slot"], col("size")
    skewed_slots = sizes.where(size > block_rows).select(*slot_keys)
    skewed_rows = join_lookup(
        slotted, skewed_slots, slot_keys, order_by[-1], "left_semi"
    ).select(*slot_keys, *order_by)
    part = expr(f"(rank - 1) div {block_rows}").alias("part")
    parts = with_ranks(skewed_rows.distinct(), slot_keys, order_by).select(
        *skewed_rows.columns, part
    )
    with_parts = slotted.join(
        materialize(parts, "slot-parts"), skewed_rows.columns, "left"
    )

    sub_slot = struct("slot", coalesce("part", lit(0)).alias("part"))
    part_ids = explode(sequence(lit(0), expr(f"(size - 1) div {block_rows}")))
    sizes = sizes.withColumn("part", part_ids).withColumns(
        {
            "slot": sub_slot,
            "size": least(lit(block_rows), size - col("part") * block_rows),
        }
    )
    return with_parts.withColumn("slot", sub_slot).drop("part"), sizes.drop("part")


def _assign_slots_to_blocks(
    sizes: DataFrame, keys: Sequence[str], block_rows: int, lead_in: int
) -> DataFrame:
    """Return one row per slot and `block` that needs it; `home` is the slot's primary block."""

    def block_index(position: Column) -> Column:
        return floor(position / block_rows)

    end, blocks = col("end"), array("home")
    if lead_in:
        blocks = array_union(
            blocks, sequence(block_index(end), block_index(end + lead_in - 1))
        )
    return (
        sizes.withColumn(
            "end", F.sum("size").over(Window.partitionBy(*keys).orderBy("slot"))
        )
        .withColumn("home", block_index(end - col("size")))
        .select(*keys, "slot", "home", explode(blocks).alias("block"))
    )


def filter_split_series(df: DataFrame) -> DataFrame:
    """Keep only the rows of series that were split into blocks."""
    return df.where(col("block").isNotNull())


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
) -> DataFrame:
    """Add a per-series running sum for each entry in `sums`. Requires a `block` column."""
    block_keys = [*keys, "block"]
    preceding_blocks = (
        Window.partitionBy(*keys)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        filter_split_series(df)
        .groupBy(*block_keys)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            *block_keys,
            *(
                F.sum(name).over(preceding_blocks).alias(f"carried_{name}")
                for name in sums
            ),
        )
    )
    running_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_sums = df.withColumns(
        {name: F.sum(value).over(running_window) for name, value in sums.items()}
    )
    series_sums = {
        name: col(name) + coalesce(f"carried_{name}", lit(0)) for name in sums
    }
    return (
        block_sums.join(block_offsets, block_keys, "left")
        .withColumns(series_sums)
        .select(*block_sums.columns)
    )


def with_neighbourhoods(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slot: Column,
    value_col: str,
    radius: int,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add `neighbourhood`: an array of `value_col` over a centred window of `radius` rows per side.

    The last `order_by` column must uniquely identify a row. Each row is emitted from the primary
    block of its last neighbour, where the lead-in rows supply the rest of the window.
    """
    assigned = with_blocks(df, keys, slot, order_by, block_rows, lead_in=2 * radius)
    primary_rows = filter_split_series(assigned).where(~col("is_lead_in"))
    last_blocks = materialize(
        primary_rows.groupBy(*keys).agg(F.max("block").alias("last_block")),
        "last-blocks",
    )
    block_window = Window.partitionBy(*keys, "block").orderBy(*order_by)
    is_last_block = col("block").eqNullSafe(col("last_block"))
    window_columns = {
        "neighbourhood": collect_list(value_col).over(
            block_window.rowsBetween(-radius, radius)
        ),
        "is_complete": coalesce(
            ~lead("is_lead_in", radius).over(block_window), is_last_block
        ),
    }
    windowed = join_lookup(
        assigned, last_blocks, keys, order_by[-1], "left"
    ).withColumns(window_columns)
    return windowed.where("is_complete").select(*df.columns, "neighbourhood")


def with_trailing_extremes(
    df: DataFrame, keys: Sequence[str], value_col: str, position_col: str, span: int
) -> DataFrame:
    """Add the rolling max (`highest`) and min (`lowest`) over a trailing `span` of `position_col`.

    A range frame rescans all its rows for every row, which is quadratic in a dense series.
    Instead, positions are bucketed into periods of length `span`. Each range is then a prefix of
    the current period plus a suffix of the previous one, and both need only a running max and min.
    """
    position = col(position_col)
    value = col(value_col)
    offset = pmod(position, lit(span))
    period_window = Window.partitionBy("period", *keys).orderBy(position_col)
    result = df.withColumn("period", position - offset).withColumns(
        {
            "highest": F.max(value).over(period_window),
            "lowest": F.min(value).over(period_window),
        }
    )
    # Pair adjacent periods at both alignments so each period is paired with its predecessor once.
    for shifted in (position, position + span):
        pair_offset = pmod(shifted, lit(2 * span))
        paired = result.withColumns(
            {
                "period": shifted - pair_offset,
                "offset": offset,
                "earlier": when(pair_offset < span, value),
            }
        )
        suffix_window = Window.partitionBy("period", *keys).orderBy(desc("offset"))
        high, low = (
            when(pair_offset >= span, agg("earlier").over(suffix_window))
            for agg in (F.max, F.min)
        )
        result = paired.withColumns(
            {"highest": greatest("highest", high), "lowest": least("lowest", low)}
        )
    return result.drop("period", "offset", "earlier")
