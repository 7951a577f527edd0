"""Unpivot the provider's wide frames (one column per field and ticker) into a long table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_size,
    coalesce,
    col,
    desc,
    exists,
    explode,
    get,
    inline,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    to_date,
    transform,
    when,
    zip_with,
)

from barhouse import schemas
from barhouse.functions.values import is_finite

# Maps each OHLCV column to the provider's field name.
FIELDS = {name: name.capitalize() for name in schemas.OHLCV}


def flatten(frames: DataFrame) -> DataFrame:
    """Return one bar per frame, symbol and position, with nulls for missing or non-finite cells.

    A missing ticker defaults to the requested symbol. A bar without a timestamp takes its date from
    `fetched_at`. The transformation is stateless and needs no shuffle, so it supports streaming.
    """
    return _explode_bars(_split_by_symbol(frames))


def flatten_latest(frames: DataFrame) -> DataFrame:
    """Like `flatten`, but use only the latest non-empty frame for each symbol and interval."""
    window = Window.partitionBy("bar_interval", "symbol")
    recency_rank = row_number().over(
        window.orderBy(desc("fetched_at"), desc("frame_id"))
    )
    # Spark pushes the rank limit below the shuffle, so each task sends only its latest frames.
    ranked = _split_by_symbol(frames).where(has_cells()).withColumn("age", recency_rank)
    return _explode_bars(ranked.where(col("age") == 1))


def has_cells() -> Column:
    """Return whether any of a row's `series` has at least one cell, even a null one."""
    return exists("series", lambda series: array_size(series.cells) > 0).eqNullSafe(
        True
    )


def _explode_bars(symbol_frames: DataFrame) -> DataFrame:
    field_arrays = {name: _get_field_cells(field) for name, field in FIELDS.items()}
    n_cells = array_max(transform("series", lambda series: array_size(series.cells)))
    wide = symbol_frames.withColumns(field_arrays | {"n_cells": n_cells}).where(
        col("n_cells") > 0
    )

    def build_bar(position: Column) -> Column:
        cells = (get(name, position).alias(name) for name in FIELDS)
        return struct(
            position.alias("position"), get("times", position).alias("ts"), *cells
        )

    positions = sequence(lit(0), col("n_cells") - 1)
    bars = wide.select(
        "frame_id",
        "bar_interval",
        "fetched_at",
        "symbol",
        inline(transform(positions, build_bar)),
    )
    values = {name: when(is_finite(col(name)), col(name)) for name in FIELDS}
    values["volume"] = values["volume"].try_cast("bigint")
    values["bar_date"] = to_date(coalesce("ts", "fetched_at"))
    return bars.withColumns(values).select(
        "frame_id",
        "bar_interval",
        "symbol",
        "position",
        "ts",
        "bar_date",
        *schemas.OHLCV
    )


def _split_by_symbol(frames: DataFrame) -> DataFrame:
    """Split each frame into one row per symbol. Sorting and slicing stays cheap for wide frames."""
    series_with_symbol = transform(
        "series",
        lambda series: struct(
            coalesce(series.ticker, col("requested")).alias("symbol"),
            series.field.alias("field"),
            series.cells.alias("cells"),
        ),
    )
    sorted_frames = frames.withColumn("series", sort_array(series_with_symbol))

    def find_group_boundaries(offset: int) -> Column:
        return array_compact(
            transform(
                "series",
                lambda series, index: when(
                    ~series.symbol.eqNullSafe(get("series", index + offset).symbol),
                    index,
                ),
            )
        )

    def slice_group(first: Column, last: Column) -> Column:
        return F.slice("series", first + 1, last - first + 1)

    symbol_groups = zip_with(
        find_group_boundaries(-1), find_group_boundaries(1), slice_group
    )
    symbol_frames = sorted_frames.withColumn("series", explode(symbol_groups))
    return symbol_frames.withColumn("symbol", col("series")[0].symbol)


def _get_field_cells(field: str) -> Column:
    return get(F.filter("series", lambda series: series.field == field), 0).cells
