"""Build and maintain the date and instrument dimensions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    date_format,
    dayofmonth,
    explode,
    lit,
    month,
    quarter,
    sequence,
    struct,
    weekday,
    weekofyear,
    year,
)

from barhouse import schemas
from barhouse.functions.symbols import (
    classify_instrument,
    instrument_key,
    segment_to_market,
)
from barhouse.functions.times import date_key, is_weekday
from barhouse.markets import HOME_EXCHANGE
from barhouse.operators.universe import get_current_listing, deduplicate_symbols

INSTRUMENT_NATURAL_KEY = ["symbol", "instrument_type"]


def build_dim_date_rows(dates: DataFrame) -> DataFrame:
    """Build date dimension rows from the `full_date` column, with `is_holiday` set to false."""
    full_date = col("full_date")
    attributes = {
        "date_key": date_key(full_date),
        "year": year(full_date),
        "month": month(full_date),
        "day": dayofmonth(full_date),
        "day_of_week": weekday(full_date) + 1,
        "day_name": date_format(full_date, "EEEE"),
        "week_of_year": weekofyear(full_date),
        "quarter": quarter(full_date),
        "is_weekend": ~is_weekday(full_date),
        "is_holiday": lit(False),
    }
    return dates.withColumns(attributes).select(*schemas.DIM_DATE.names)


def build_new_date_rows(source: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Build rows for the `full_date` values in `source` that are missing from the dimension."""
    dates = source.select("full_date").distinct()
    return build_dim_date_rows(dates.join(dim_date, "full_date", "left_anti"))


def build_new_instrument_rows(
    source: DataFrame,
    dim_instrument: DataFrame,
    key_fn: Callable[[Column], Column] = instrument_key,
) -> DataFrame:
    """Build rows for the symbols in `source` that are not in the dimension under any type."""
    candidates = (
        source.where(col("symbol").isNotNull())
        .select(*INSTRUMENT_NATURAL_KEY)
        .distinct()
    )
    new_instruments = deduplicate_symbols(
        candidates.join(dim_instrument, "symbol", "left_anti")
    )
    symbol = col("symbol")
    attributes = {"instrument_key": key_fn(symbol)}
    attributes |= classify_instrument(symbol, col("instrument_type"))
    # `to` reorders the columns to match the schema and leaves the name and validity columns null.
    return new_instruments.withColumns(attributes).to(schemas.DIM_INSTRUMENT)


def find_shared_keys(instruments: DataFrame) -> DataFrame:
    """Find key collisions: each `instrument_key` shared by multiple symbols, with `n_symbols`."""
    n_symbols = count_distinct("symbol").alias("n_symbols")
    return (
        instruments.groupBy("instrument_key").agg(n_symbols).where(col("n_symbols") > 1)
    )


def get_attributes_by_key(dim_instrument: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per key with the minimum of each attribute, to avoid join fan-out."""
    min_exprs = (F.min(name).alias(name) for name in attributes)
    return dim_instrument.groupBy("instrument_key").agg(*min_exprs)


def build_full_calendar(
    dates: DataFrame, holidays: DataFrame, exchange: str = HOME_EXCHANGE
) -> DataFrame:
    """Build dimension rows for the whole `full_date` range, flagging the exchange's holidays."""
    date_range = dates.agg(
        sequence(F.min("full_date"), F.max("full_date")).alias("span")
    )
    calendar = build_dim_date_rows(
        date_range.select(explode("span").alias("full_date"))
    ).drop("is_holiday")
    holiday_dates = (
        holidays.where(col("exchange") == exchange).select("holiday_date").distinct()
    )
    joined = calendar.join(
        holiday_dates, col("full_date") == col("holiday_date"), "left"
    )
    is_holiday = col("holiday_date").isNotNull()
    return joined.withColumn("is_holiday", is_holiday).select(*schemas.DIM_DATE.names)


def with_listing_attributes(dim_instrument: DataFrame, listing: DataFrame) -> DataFrame:
    """Update stock names and markets from the latest listing, and add a `changed` flag."""
    updates = get_current_listing(listing).select(
        "symbol",
        lit("stock").alias("instrument_type"),
        col("name").alias("listed_name"),
        segment_to_market(col("segment")).alias("listed_market"),
    )
    name = coalesce("listed_name", "name")
    market = coalesce("listed_market", "market")
    is_unchanged = name.eqNullSafe(col("name")) & market.eqNullSafe(col("market"))
    return (
        dim_instrument.join(updates, INSTRUMENT_NATURAL_KEY, "left")
        .withColumns({"name": name, "market": market, "changed": ~is_unchanged})
        .select(*schemas.DIM_INSTRUMENT.names, "changed")
    )


def deduplicate_instruments(dim_instrument: DataFrame) -> DataFrame:
    """Keep the row with the smallest key per instrument, preferring a non-null name on ties.

    Rows with a null symbol do not identify an instrument and pass through unchanged.
    """
    has_symbol = col("symbol").isNotNull()
    row = struct(*schemas.DIM_INSTRUMENT.names).alias("row")
    sort_key = struct("instrument_key", col("name").isNull().alias("unnamed"), row)
    deduplicated = (
        dim_instrument.where(has_symbol)
        .groupBy(*INSTRUMENT_NATURAL_KEY)
        .agg(F.min(sort_key).alias("best"))
    )
    return deduplicated.select("best.row.*").unionByName(
        dim_instrument.where(~has_symbol)
    )


def build_key_mapping(dim_instrument: DataFrame) -> DataFrame:
    """Map each superseded `old_key` to `new_key`, the smallest key of any instrument using it."""
    keys = dim_instrument.select(
        *INSTRUMENT_NATURAL_KEY, col("instrument_key").alias("old_key")
    ).distinct()
    canonical_keys = keys.groupBy(*INSTRUMENT_NATURAL_KEY).agg(
        F.min("old_key").alias("new_key")
    )
    return (
        keys.join(canonical_keys, INSTRUMENT_NATURAL_KEY)
        .groupBy("old_key")
        .agg(F.min("new_key").alias("new_key"))
        .where(col("new_key") != col("old_key"))
    )
