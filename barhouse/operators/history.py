"""SCD Type 2 history of listed stocks, with one row per period of unchanged attributes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
)

from barhouse import schemas
from barhouse.functions.times import date_key
from barhouse.operators.dimensions import get_attributes_by_key
from barhouse.operators.universe import normalize_listing

ATTRIBUTES = ("name", "segment", "industry")


def with_listing_attribute(
    daily_df: DataFrame, dim_instrument: DataFrame, listing: DataFrame, attribute: str
) -> DataFrame:
    """Add the point-in-time listing `attribute`, if any, to each instrument-day row."""
    snapshots = listing.select(
        "snapshot_date", date_key("snapshot_date").alias("date_key")
    )
    dates = (
        daily_df.select("date_key")
        .distinct()
        .join(snapshots.distinct(), "date_key", "full")
    )
    # With only one row per day, the unpartitioned window and the broadcast stay small.
    effective_snapshot = F.max("snapshot_date").over(Window.orderBy("date_key"))
    attribute_values = normalize_listing(
        listing.select("code", "snapshot_date", attribute)
    )
    return (
        daily_df.join(
            broadcast(dates.withColumn("snapshot_date", effective_snapshot)), "date_key"
        )
        .join(get_attributes_by_key(dim_instrument, "symbol"), "instrument_key", "left")
        .join(attribute_values, ["symbol", "snapshot_date"], "left")
        .select(*daily_df.columns, attribute)
    )


def merge_scd2_history(history: DataFrame, listing: DataFrame) -> DataFrame:
    """Merge any number of new listing snapshots into a possibly empty history.

    A version is closed when a snapshot changes an attribute or omits the stock. Open versions are
    treated as an extra snapshot dated at the history's last change. Snapshots up to that high-water
    mark are already merged and are skipped, which makes the merge idempotent.
    """
    last_change = greatest("effective_start_date", date_add("effective_end_date", 1))
    high_water_mark = history.agg(F.max(last_change)).first()[0]
    if high_water_mark is not None:
        listing = listing.where(col("snapshot_date") > high_water_mark)
    open_versions = history.where("is_current").select(
        "symbol",
        *ATTRIBUTES,
        lit(high_water_mark).cast("date").alias("snapshot_date"),
        col("effective_start_date").alias("since"),
    )
    new_snapshots = normalize_listing(listing).withColumn("since", col("snapshot_date"))
    snapshot_rows = open_versions.unionByName(
        new_snapshots.select(*open_versions.columns)
    )
    closed_versions = history.where(~col("is_current")).drop("version", "is_current")
    versions = closed_versions.unionByName(_group_consecutive_snapshots(snapshot_rows))
    symbol_window = Window.partitionBy("symbol").orderBy("effective_start_date")
    version_cols = {
        "version": row_number().over(symbol_window),
        "is_current": col("effective_end_date").isNull(),
    }
    return versions.withColumns(version_cols).select(*schemas.STOCK_HISTORY.names)


def with_effective_version(
    df: DataFrame, history: DataFrame, date_col: str
) -> DataFrame:
    """Add each symbol's `version` and attributes as of `date_col`; null if unlisted.

    Joining on symbol limits the range check to a few versions per row. Versions never overlap, so
    the join does not duplicate rows.
    """
    versions = history.withColumnRenamed("symbol", "listed_symbol")
    join_condition = (col("symbol") == col("listed_symbol")) & col(date_col).between(
        col("effective_start_date"), coalesce("effective_end_date", date_col)
    )
    return df.join(versions, join_condition, "left").select(
        *df.columns, "version", *ATTRIBUTES
    )


def _group_consecutive_snapshots(snapshot_rows: DataFrame) -> DataFrame:
    # With only one row per snapshot date, the unpartitioned window stays small.
    next_snapshot = lead("snapshot_date").over(Window.orderBy("snapshot_date"))
    snapshots = (
        snapshot_rows.select("snapshot_date")
        .distinct()
        .withColumn("next_snapshot", next_snapshot)
    )
    symbol_window = Window.partitionBy("symbol").orderBy("snapshot_date")
    expected = lag(struct(col("next_snapshot").alias("snapshot_date"), *ATTRIBUTES))
    is_same_version = expected.over(symbol_window).eqNullSafe(
        struct("snapshot_date", *ATTRIBUTES)
    )
    return (
        snapshot_rows.join(snapshots, "snapshot_date")
        .withColumn("starts", ~is_same_version)
        .withColumn("run", count_if("starts").over(symbol_window))
        .groupBy("symbol", "run", *ATTRIBUTES)
        .agg(
            F.min("since").alias("effective_start_date"),
            date_sub(max_by("next_snapshot", "snapshot_date"), 1).alias(
                "effective_end_date"
            ),
        )
        .drop("run")
    )
