"""Load raw bars into the star schema.

Raw bars arrive as one table with an `instrument_type` column, so all types load together. They are
scanned twice: once for a small table of counts, which feeds both dimensions and the report, and
once for the facts. The lake's index identifies the week's CSV files, which are parsed once and
staged as Parquet. Only missing dimension rows are appended and fact partitions are overwritten,
so a load interrupted at any point can be completed by rerunning it.
"""

import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from barhouse.functions.times import (
    date_key,
    extract_date_prefix,
    is_date_prefix_in_range,
    is_weekday,
    leading_date,
)
from barhouse.functions.values import total, sum_where
from barhouse.markets import (
    INSTRUMENT_TYPES,
    MARKETS,
    MINUTE_BARS,
    WEEKLY_MARKETS,
    Market,
)
from barhouse.operators.dimensions import (
    build_new_date_rows,
    build_new_instrument_rows,
    find_shared_keys,
)
from barhouse.operators.facts import (
    MULTIPLIED,
    bar_counts,
    build_facts,
    with_mismatch_reason,
)
from barhouse.session import run_concurrently
from barhouse.sources.lake import Lake
from barhouse.sources.landed import LandedFiles
from barhouse.sources.storage import cached, materialize
from barhouse.sources.warehouse import Dimension, Warehouse
from barhouse.weeks import DateRange, get_load_range, get_week_start

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Counts of input bars, unmatched bars, and instrument keys shared by multiple symbols.

    A load from the lake also lists the requested instrument types that had no bars.
    """

    n_bars: int
    n_unmatched: int
    n_shared_keys: int
    types_without_bars: tuple[str, ...] = ()


@dataclass(frozen=True)
class FileLoadReport:
    """Result of a file load, with the skipped files and the number of dropped records."""

    load: LoadReport
    skipped_files: DataFrame
    n_dropped_records: int


def filter_to_load_week(raw: DataFrame, run_date: date) -> DataFrame:
    """Keep the raw bars dated Monday to Friday of last week, regardless of their partition."""
    return raw.where(is_date_prefix_in_range("date_str", get_load_range(run_date)))


def add_dates(source: DataFrame, warehouse: Warehouse) -> None:
    """Append the `full_date` values in `source` that are missing from the date dimension."""
    _append_if_nonempty(
        warehouse.dim_date, build_new_date_rows(source, warehouse.dim_date.read())
    )


def add_instruments(source: DataFrame, warehouse: Warehouse) -> None:
    """Append the symbols in `source` that are missing from the instrument dimension."""
    table = warehouse.dim_instrument
    _append_if_nonempty(
        table, build_new_instrument_rows(source, table.read(), warehouse.key_of)
    )


def extend_dimensions(source: DataFrame, warehouse: Warehouse) -> None:
    """Append missing rows to both dimensions concurrently and wait for both writes."""
    warehouse.facts.check_writable()
    steps = (
        partial(add_rows, source, warehouse)
        for add_rows in (add_dates, add_instruments)
    )
    run_concurrently(warehouse.spark, steps)


def upsert_dates(raw: DataFrame, warehouse: Warehouse, run_date: date) -> None:
    """Insert last week's new dates into the date dimension. Days without bars are not added."""
    date_strings = filter_to_load_week(raw, run_date).select("date_str").distinct()
    add_dates(
        date_strings.select(leading_date("date_str").alias("full_date")), warehouse
    )


def upsert_instruments(raw: DataFrame, warehouse: Warehouse, run_date: date) -> int:
    """Insert last week's new symbols and return the number of keys shared by multiple symbols."""
    add_instruments(filter_to_load_week(raw, run_date), warehouse)
    return _count_shared_keys(warehouse)


def load_facts(
    raw: DataFrame, warehouse: Warehouse, run_date: date, load_time: datetime
) -> LoadReport:
    """Rebuild last week's fact partitions without updating the dimensions."""
    bars = filter_to_load_week(raw, run_date)
    return _write_facts(bars, bar_counts(bars), warehouse, load_time)


def weekly_load(
    raw: DataFrame,
    warehouse: Warehouse,
    run_date: date,
    load_time: datetime,
    fact_types: Collection[str] = INSTRUMENT_TYPES,
) -> LoadReport:
    """Update both dimensions from last week's bars, then overwrite the partitions of `fact_types`."""
    bars = filter_to_load_week(raw, run_date)
    counts = _prepare_dimensions(bars, warehouse)
    type_filter = col("instrument_type").isin(list(fact_types))
    return _write_facts(
        bars.where(type_filter), counts.where(type_filter), warehouse, load_time
    )


def load_from_lake(
    lake: Lake | LandedFiles,
    warehouse: Warehouse,
    run_date: date,
    load_time: datetime,
    markets: Sequence[Market] = WEEKLY_MARKETS,
    interval: str = MINUTE_BARS,
) -> LoadReport:
    """Load last week's bars from the lake for the given markets and interval.

    Only files containing bars for that week are parsed, including late-arriving ones. Facts do not
    record their interval, so each instrument type's partitions hold the interval loaded last.
    """
    raw = lake.raw_bars(markets, interval, get_load_range(run_date))
    bars = materialize(filter_to_load_week(raw, run_date), "parsed-bars")
    counts = _prepare_dimensions(bars, warehouse)
    found_types = {
        name for (name,) in counts.select("instrument_type").distinct().collect()
    }
    missing_types = tuple(
        sorted({market.instrument_type for market in markets} - found_types)
    )
    if missing_types:
        log.warning(
            "last week has no %s bars of the types: %s",
            interval,
            ", ".join(missing_types),
        )
    return replace(
        _write_facts(bars, counts, warehouse, load_time),
        types_without_bars=missing_types,
    )


def backfill(
    raw: DataFrame,
    warehouse: Warehouse,
    load_time: datetime,
    date_range: DateRange | None = None,
) -> LoadReport:
    """Load every weekday in the lake, or in `date_range`, in a single write.

    Loading week by week would lose data: a partition with bars from two weeks keeps only those of
    the later load. For the same reason, every partition that `date_range` affects is fully rebuilt.
    """
    bars = raw.where(is_weekday(leading_date("date_str")))
    if date_range is not None:
        partition_columns = list(warehouse.facts.partition_columns)
        affected_partitions = (
            bars.where(is_date_prefix_in_range("date_str", date_range))
            .select(*partition_columns)
            .distinct()
        )
        # Small enough to broadcast: one row per instrument type and day.
        bars = bars.join(broadcast(affected_partitions), partition_columns, "left_semi")
    warehouse.create()
    return load_bars(bars, warehouse, load_time)


def load_files(
    files: LandedFiles, warehouse: Warehouse, run_date: date, load_time: datetime
) -> FileLoadReport:
    """Load last week from CSVs in any root or layout, reporting skipped files and dropped records."""
    warehouse.create()
    skipped_files = files.skipped_files()
    run_load = partial(load_from_lake, files, warehouse, run_date, load_time, MARKETS)
    steps = [run_load, files.n_records, skipped_files.count]
    report, n_records, n_skipped = run_concurrently(warehouse.spark, steps)
    n_dropped = n_records - report.n_bars + report.n_unmatched
    log.info(
        "skipped %d files and dropped %d of %d records", n_skipped, n_dropped, n_records
    )
    return FileLoadReport(report, skipped_files, n_dropped)


def load_bars(bars: DataFrame, warehouse: Warehouse, load_time: datetime) -> LoadReport:
    """Update both dimensions from all dated `bars`, then overwrite the affected fact partitions."""
    return _write_facts(
        bars, _prepare_dimensions(bars, warehouse), warehouse, load_time
    )


def catch_up(
    raw: DataFrame, warehouse: Warehouse, run_date: date, load_time: datetime
) -> DataFrame:
    """For each instrument type, load the weekdays before this week that have raw bars but no facts.

    Facts are appended because their partitions may also contain other days. Any interrupted append
    is completed first, or its days would be treated as already loaded. Returns each missed type
    and day with its bar count, and the fact count and volume now stored for it.
    """
    table = warehouse.facts
    join_keys = ["instrument_type", "date_key"]
    table.finish_appends("catch-up-*")
    past_bars = raw.where(col("date_str") < get_week_start(run_date).isoformat())
    counts = materialize(
        bar_counts(past_bars)
        .where(is_weekday("full_date"))
        .withColumn("date_key", date_key("full_date"))
        .join(table.read().select(*join_keys).distinct(), join_keys, "left_anti"),
        "missed-bar-counts",
    )
    missed_counts = counts.groupBy(*join_keys, "full_date").agg(
        F.sum("n_bars").alias("n_bars")
    )
    missed_days = missed_counts.select(
        "instrument_type", col("full_date").cast("string").alias("date_str")
    )
    # Small enough to broadcast: one row per instrument type and day.
    bars = past_bars.withColumn("date_str", extract_date_prefix("date_str")).join(
        broadcast(missed_days), ["instrument_type", "date_str"], "left_semi"
    )

    extend_dimensions(counts, warehouse)
    append = partial(table.append_once, token=f"catch-up-{uuid.uuid4().hex}")
    _write_facts(bars, counts.drop("date_key"), warehouse, load_time, append)
    totals = count("*").alias("n_facts"), F.sum("volume").alias("volume")
    fact_totals = table.read().groupBy(*join_keys).agg(*totals)
    return (
        missed_counts.drop("full_date").join(fact_totals, join_keys, "left").fillna(0)
    )


def _append_if_nonempty(dimension: Dimension, new_rows: DataFrame) -> None:
    """Append `new_rows`, if any. Most runs have none and should not write an empty file."""
    with cached(new_rows) as n_rows:
        if n_rows:
            dimension.append(new_rows)
    log.info("added %d rows to %s", n_rows, dimension.name)


def _prepare_dimensions(bars: DataFrame, warehouse: Warehouse) -> DataFrame:
    counts = materialize(bar_counts(bars), "bar-counts")
    extend_dimensions(counts, warehouse)
    return counts


def _write_facts(
    bars: DataFrame,
    counts: DataFrame,
    warehouse: Warehouse,
    load_time: datetime,
    write: Callable[[DataFrame], None] | None = None,
) -> LoadReport:
    write = write or warehouse.facts.write
    dimensions = warehouse.dim_instrument.read(), warehouse.dim_date.read()
    totals = total("n_bars"), sum_where(col("reason") != MULTIPLIED, "n_bars")
    _, (n_bars, n_unmatched), n_shared_keys = run_concurrently(
        warehouse.spark,
        [
            lambda: write(build_facts(bars, *dimensions, load_time)),
            lambda: with_mismatch_reason(counts, *dimensions).agg(*totals).first(),
            lambda: _count_shared_keys(warehouse),
        ],
    )
    level = logging.WARNING if n_unmatched else logging.INFO
    log.log(
        level,
        "%d of %d bars match no dimension row and give no fact",
        n_unmatched,
        n_bars,
    )
    return LoadReport(n_bars, n_unmatched, n_shared_keys)


def _count_shared_keys(warehouse: Warehouse) -> int:
    n_keys = find_shared_keys(warehouse.dim_instrument.read()).count()
    if n_keys:
        log.warning("%d instrument keys stand for more than one symbol", n_keys)
    return n_keys
