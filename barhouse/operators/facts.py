"""Transform raw bars into fact table rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, lit

from barhouse import schemas
from barhouse.functions.times import (
    extract_date_prefix,
    leading_date,
    leading_time,
    timestamp_literal,
)
from barhouse.functions.values import first_matching_label
from barhouse.operators.dimensions import INSTRUMENT_NATURAL_KEY
from barhouse.operators.joins import join_lookup

MULTIPLIED = "multiplied"


def bar_counts(raw_bars: DataFrame) -> DataFrame:
    """Compute `n_bars` per instrument type, symbol and `full_date`, dropping bars without a date.

    The dimensions and the load report need only these counts, so they can share a single scan.
    """
    counts = raw_bars.groupBy(
        *INSTRUMENT_NATURAL_KEY, extract_date_prefix("date_str").alias("date_str")
    ).count()
    parsed = counts.select(
        *INSTRUMENT_NATURAL_KEY,
        leading_date("date_str").alias("full_date"),
        col("count").alias("n_bars")
    )
    return parsed.where(col("full_date").isNotNull())


def build_facts(
    raw_bars: DataFrame,
    dim_instrument: DataFrame,
    dim_date: DataFrame,
    load_time: datetime,
    match: Sequence[str] = INSTRUMENT_NATURAL_KEY,
) -> DataFrame:
    """Build facts by inner-joining bars to both dimensions, keeping their raw partition values.

    `match` lists the join keys for the instrument dimension. Bars that fail to match a dimension
    are dropped; `with_mismatch_reason` identifies them.
    """
    instruments = dim_instrument.select(*match, "instrument_key")
    # Join on the date string to avoid parsing it per bar. One row per day is safe to broadcast.
    dates = dim_date.select(
        col("full_date").cast("string").alias("date_str"), "date_key"
    )
    bars = raw_bars.withColumn("date_str", extract_date_prefix("date_str"))
    derived_cols = {name: col(name).try_cast("int") for name in schemas.DAY_PARTITION}
    derived_cols |= {
        "datetime": leading_time("datetime_str"),
        "load_timestamp": timestamp_literal(load_time),
    }
    with_date_key = bars.join(broadcast(dates), "date_str")
    joined = join_lookup(with_date_key, instruments, match, spread_by="datetime_str")
    return joined.withColumns(derived_cols).select(*schemas.FACTS.names)


def with_mismatch_reason(
    counts: DataFrame, dim_instrument: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Add a mismatch `reason` to `bar_counts` output; null if each bar yields exactly one fact."""
    match_counts = dim_instrument.groupBy(*INSTRUMENT_NATURAL_KEY).agg(
        count("*").alias("n_matches")
    )
    symbols = dim_instrument.select(
        "symbol", lit(True).alias("known_symbol")
    ).distinct()
    joined = (
        counts.join(symbols, "symbol", "left")
        .join(match_counts, INSTRUMENT_NATURAL_KEY, "left")
        .join(dim_date.select("full_date", "date_key"), "full_date", "left")
    )
    reason = first_matching_label(
        {
            "null_symbol": col("symbol").isNull(),
            "unknown_symbol": col("known_symbol").isNull(),
            "other_type": col("n_matches").isNull(),
            "unknown_date": col("date_key").isNull(),
            MULTIPLIED: col("n_matches") > 1,
        }
    )
    return joined.select(*counts.columns, reason.alias("reason"))
