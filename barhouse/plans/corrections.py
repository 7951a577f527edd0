"""Upsert late-arriving and revised bars into the fact table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    dayofmonth,
    first,
    inline,
    month,
    struct,
    to_date,
    when,
    year,
)

from barhouse import schemas
from barhouse.functions.times import date_key, timestamp_literal, is_timestamp_in_range
from barhouse.functions.values import is_valid_price
from barhouse.operators.bars import get_latest_revisions, parse_bar_times
from barhouse.operators.dimensions import INSTRUMENT_NATURAL_KEY
from barhouse.operators.joins import join_lookup
from barhouse.plans.load import add_dates
from barhouse.session import run_concurrently
from barhouse.sources.storage import materialize
from barhouse.sources.warehouse import Warehouse
from barhouse.weeks import DateRange

JOB = "merge-corrections"
BAR_KEY = ["datetime", "instrument_key", "instrument_type"]


def merge_corrections(
    raw: DataFrame,
    warehouse: Warehouse,
    load_time: datetime,
    date_range: DateRange | None = None,
) -> DataFrame:
    """Upsert the latest revision of each valid raw bar into the fact table.

    Each bar is written to the partition for its own date, and superseded facts are removed from
    any partition that holds them. Only changed partitions are rewritten, so a repeated merge
    writes nothing. An interrupted merge is completed first. If `date_range` is given, only bars
    timestamped within it are merged. Returns each bar's key and `action`: replaced or inserted.
    """
    table = warehouse.facts
    table.finish_rewrite(JOB)
    source_bars = parse_bar_times(raw.where(is_valid_price(*schemas.PRICES)))
    if date_range is not None:
        source_bars = source_bars.where(is_timestamp_in_range("datetime", date_range))
    corrections = materialize(
        _resolve_corrections(source_bars, warehouse.dim_instrument.read(), load_time),
        "winners",
    )
    min_time, max_time = corrections.agg(F.min("datetime"), F.max("datetime")).first()
    # Literal bounds let the scan skip out-of-range files using their min/max statistics.
    time_bounds = (
        timestamp_literal(min_time or load_time),
        timestamp_literal(max_time or load_time),
    )
    facts_in_range = table.read().where(col("datetime").between(*time_bounds))
    merge_plan = materialize(
        _with_stored_status(facts_in_range, corrections), "merge-plan"
    )
    changes = merge_plan.where(~col("is_stored"))
    _, target_partitions, stale_partitions = run_concurrently(
        warehouse.spark,
        [
            lambda: add_dates(
                merge_plan.select(to_date("datetime").alias("full_date")), warehouse
            ),
            lambda: table.partitions_of(changes),
            lambda: table.partitions_of(changes.select(inline("held_in"))),
        ],
    )
    if target_partitions:
        unchanged = table.read_partitions(target_partitions | stale_partitions).join(
            changes, BAR_KEY, "left_anti"
        )
        merged = unchanged.unionByName(changes.select(*schemas.FACTS.names))
        table.rewrite(JOB, merged, target_partitions | stale_partitions)
    action = when(col("held_in").isNull(), "inserted").otherwise("replaced")
    return merge_plan.select(*BAR_KEY, action.alias("action"))


def _resolve_corrections(
    source_bars: DataFrame, dim_instrument: DataFrame, load_time: datetime
) -> DataFrame:
    key_lookup = dim_instrument.groupBy(*INSTRUMENT_NATURAL_KEY).agg(
        F.min("instrument_key").alias("instrument_key")
    )
    keyed_bars = join_lookup(
        source_bars, key_lookup, INSTRUMENT_NATURAL_KEY, spread_by="datetime"
    )
    bar_date = to_date("datetime")
    derived_columns = {
        "date_key": date_key(bar_date),
        "year": year(bar_date),
        "month": month(bar_date),
        "day": dayofmonth(bar_date),
        "load_timestamp": timestamp_literal(load_time),
    }
    return get_latest_revisions(keyed_bars, BAR_KEY).withColumns(derived_columns)


def _with_stored_status(facts: DataFrame, corrections: DataFrame) -> DataFrame:
    """Add `held_in` (the bar's current partitions) and `is_stored` (correction already applied)."""
    content = struct("date_key", *schemas.OHLCV, *schemas.DAY_PARTITION)
    existing = facts.groupBy(*BAR_KEY).agg(
        collect_set(struct(*schemas.FACT_PARTITION)).alias("held_in"),
        when(count("*") == 1, first(content)).alias("only_fact"),
    )
    is_stored = content.eqNullSafe(col("only_fact")).alias("is_stored")
    return corrections.join(existing, BAR_KEY, "left").select(
        *corrections.columns, "held_in", is_stored
    )
