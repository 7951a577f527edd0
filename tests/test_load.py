"""Tests for star schema loads: a hand-computed week, reruns, restarts, backfills and corrections."""

from datetime import date, timedelta

import pytest

from barhouse import schemas
from barhouse.functions.symbols import wide_instrument_key
from barhouse.markets import PRIME
from barhouse.plans import load
from barhouse.plans.corrections import merge_corrections
from barhouse.sources import storage
from barhouse.sources.landed import LandedFiles
from barhouse.sources.layouts import WITH_TICKER
from barhouse.sources.warehouse import Dimension, PartitionedTable, Warehouse
from barhouse.weeks import DateRange
from tests.building import (
    LOAD_TIME,
    RUN_DATE,
    TYPED_RAW,
    at,
    make_fact,
    read_files,
    make_dataframe,
    make_instrument,
    make_raw_bar,
    write_files,
)
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.failing import stopping_after


@pytest.fixture
def week(spark):
    bars = [
        make_raw_bar("7203.T", "2025-01-06 09:00:00+09:00"),
        make_raw_bar("7203.T", "2025-01-06 09:00:00+09:00"),
        make_raw_bar("AAPL", "2025-01-07"),
        make_raw_bar("9984.T", "2025-01-03 09:00:00"),
        make_raw_bar("USDJPY=X", "2025-01-10 23:59:00+00:00", instrument_type="forex"),
        make_raw_bar("EURUSD=X", "2025-01-11 00:00:00+00:00", instrument_type="forex"),
        make_raw_bar("CNY=X", "2025-01-06 00:00:00+00:00", instrument_type="forex"),
        make_raw_bar("^N225", "2025-01-06T09:00:00", instrument_type="index"),
        make_raw_bar("^FTSE", "2025-01-07 08:00:00+00:00", instrument_type="index"),
    ]
    return make_dataframe(spark, TYPED_RAW, bars)


def collect_warehouse_rows(warehouse):
    return [collect_sorted_rows(table.read()) for table in warehouse.star]


def test_weekly_load_populates_empty_warehouse(week, warehouse):
    assert load.weekly_load(week, warehouse, RUN_DATE, LOAD_TIME) == load.LoadReport(
        7, 0, 0
    )
    facts = warehouse.facts.read()
    assert_same_rows(
        facts.select(
            "instrument_key", "date_key", "datetime", "instrument_type", "day"
        ),
        [
            (1622259844, 20250106, at("2025-01-06 09:00"), "stock", 6),
            (1622259844, 20250106, at("2025-01-06 09:00"), "stock", 6),
            (2001436, 20250107, None, "stock", 7),
            (480978216, 20250110, at("2025-01-10 23:59"), "forex", 10),
            (64287113, 20250106, at("2025-01-06 00:00"), "forex", 6),
            (89184325, 20250106, None, "index", 6),
            (88979710, 20250107, at("2025-01-07 08:00"), "index", 7),
        ],
    )
    values = facts.select(*schemas.OHLCV, "load_timestamp").distinct()
    assert values.collect() == [(10.0, 13.0, 9.0, 12.0, 100, LOAD_TIME)]
    days = warehouse.dim_date.read().select("date_key", "day_name")
    assert collect_sorted_rows(days) == [
        (20250106, "Monday"),
        (20250107, "Tuesday"),
        (20250110, "Friday"),
    ]
    assert warehouse.dim_instrument.read().count() == 6


def test_weekly_load_is_idempotent_and_preserves_other_weeks(week, warehouse):
    load.weekly_load(week, warehouse, RUN_DATE, LOAD_TIME)
    initial_rows = collect_warehouse_rows(warehouse)
    dimension_files = read_files(warehouse.path, "dim_*/part-*")
    load.weekly_load(week, warehouse, RUN_DATE, LOAD_TIME)
    assert collect_warehouse_rows(warehouse) == initial_rows
    assert read_files(warehouse.path, "dim_*/part-*") == dimension_files
    load.weekly_load(week, warehouse, RUN_DATE - timedelta(weeks=1), LOAD_TIME)
    for before, after in zip(initial_rows, collect_warehouse_rows(warehouse)):
        assert set(before) < set(after) and len(after) == len(before) + 1


def test_individual_steps_match_weekly_load(spark, week, warehouse, tmp_path):
    load.upsert_dates(week, warehouse, RUN_DATE)
    for instrument_type in ("stock", "forex", "index"):
        raw_bars = week.where(week.instrument_type == instrument_type)
        load.upsert_instruments(raw_bars, warehouse, RUN_DATE)
        load.load_facts(raw_bars, warehouse, RUN_DATE, LOAD_TIME)
    reference_warehouse = Warehouse(spark, str(tmp_path / "at once"))
    load.weekly_load(week, reference_warehouse, RUN_DATE, LOAD_TIME)
    assert collect_warehouse_rows(warehouse) == collect_warehouse_rows(
        reference_warehouse
    )


@pytest.mark.parametrize("failing", ["dim_date", "dim_instrument", "fact_market_data"])
def test_rerun_recovers_from_write_failure_in_any_table(
    week, warehouse, monkeypatch, failing
):
    def inject_failure(write):
        def wrapper(table, *args):
            if table.name == failing:
                raise OSError("disk full")
            write(table, *args)

        return wrapper

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Dimension, "append", inject_failure(Dimension.append))
        patch.setattr(PartitionedTable, "write", inject_failure(PartitionedTable.write))
        load.weekly_load(week, warehouse, RUN_DATE, LOAD_TIME)
    assert warehouse.facts.read().isEmpty()
    load.weekly_load(week, warehouse, RUN_DATE, LOAD_TIME)
    assert list(map(len, collect_warehouse_rows(warehouse))) == [3, 6, 7]


def test_reports_key_collisions_and_unmatched_bars_without_failing(spark, warehouse):
    bars = [
        make_raw_bar(symbol, "2025-01-06 09:00:00")
        for symbol in ("1310.T", "130O.T", None)
    ]
    bars.append(make_raw_bar("1310.T", "2025-01-06 09:00:00", instrument_type="index"))
    report = load.weekly_load(
        make_dataframe(spark, TYPED_RAW, bars), warehouse, RUN_DATE, LOAD_TIME
    )
    assert report == load.LoadReport(n_bars=4, n_unmatched=2, n_shared_keys=1)
    instruments = warehouse.dim_instrument.read().select("symbol", "instrument_type")
    assert_same_rows(instruments, [("1310.T", "stock"), ("130O.T", "stock")])


def test_wide_keys_avoid_collisions_and_preserve_existing_keys(spark, warehouse):
    bars = [
        make_raw_bar(symbol, "2025-01-06 09:00:00") for symbol in ("1310.T", "130O.T")
    ]
    load.weekly_load(
        make_dataframe(spark, TYPED_RAW, bars[:1]), warehouse, RUN_DATE, LOAD_TIME
    )
    wide_key_warehouse = Warehouse(spark, warehouse.path, key_of=wide_instrument_key)
    report = load.weekly_load(
        make_dataframe(spark, TYPED_RAW, bars), wide_key_warehouse, RUN_DATE, LOAD_TIME
    )
    keys = {row.instrument_key for row in wide_key_warehouse.facts.read().collect()}
    assert report.n_shared_keys == 0 and len(keys) == 2 and 1451435367 in keys


def test_partial_backfill_keeps_other_bars_in_affected_partitions(spark, warehouse):
    bars = [
        make_raw_bar("1.T", "2025-01-06 09:00:00"),
        make_raw_bar("1.T", "2025-01-03 09:00:00", folder="2025-01-06"),
        make_raw_bar("1.T", "2025-01-07 09:00:00"),
    ]
    friday = DateRange.including(date(2025, 1, 3), date(2025, 1, 3))
    for _ in range(2):
        load.backfill(
            make_dataframe(spark, TYPED_RAW, bars), warehouse, LOAD_TIME, friday
        )
        assert_same_rows(
            warehouse.facts.read().select("date_key"), [(20250103,), (20250106,)]
        )


def test_catch_up_is_idempotent_and_preserves_existing_facts(spark, warehouse):
    warehouse.facts.write(
        make_dataframe(spark, schemas.FACTS, [make_fact(5, "2025-01-06 09:00")])
    )
    days = ["2025-01-03", "2025-01-04", "2025-01-06", "2025-01-13"]
    raw_bars = make_dataframe(
        spark,
        TYPED_RAW,
        [make_raw_bar("1.T", day, folder="2025-01-06") for day in days],
    )
    missed_days = load.catch_up(raw_bars, warehouse, RUN_DATE, LOAD_TIME)
    assert missed_days.collect() == [("stock", 20250103, 1, 1, 100)]
    assert load.catch_up(raw_bars, warehouse, RUN_DATE, LOAD_TIME).isEmpty()
    stored_facts = warehouse.facts.read().select("date_key", "day")
    assert collect_sorted_rows(stored_facts) == [(20250103, 6), (20250106, 6)]


def test_catch_up_rerun_completes_partially_loaded_day(spark, warehouse, monkeypatch):
    folders = ["2025-01-03", "2025-01-06"]
    raw_bars = make_dataframe(
        spark,
        TYPED_RAW,
        [make_raw_bar("1.T", "2025-01-03", folder) for folder in folders],
    )
    with stopping_after(monkeypatch, storage, "publish"):
        load.catch_up(raw_bars, warehouse, RUN_DATE, LOAD_TIME)
    assert warehouse.facts.read().count() == 1
    load.catch_up(raw_bars, warehouse, RUN_DATE, LOAD_TIME)
    assert collect_sorted_rows(warehouse.facts.read().select("day")) == [(3,), (6,)]


def test_loads_nine_column_stock_files(spark, warehouse, tmp_path):
    records = ["t,1,2,3,4,5,1.T,1.T,2025-01-06", "t,1,2,3,4,5,,1.T,2025-01-06", "t,1,2"]
    files = {
        "data.csv": "\n".join([WITH_TICKER.header, *records]),
        "notes.txt": "no bars",
    }
    write_files(tmp_path / "lake" / PRIME.root / "year=2025/month=01/day=06", files)
    landed_files = LandedFiles.under(spark, str(tmp_path / "lake"))
    report = load.load_files(landed_files, warehouse, RUN_DATE, LOAD_TIME)
    assert warehouse.facts.read().select(*schemas.OHLCV).collect() == [
        (4.0, 2.0, 3.0, 1.0, 5)
    ]
    assert report.n_dropped_records == 2 and report.skipped_files.count() == 1


def test_corrections_relocate_bars_and_rewrite_only_changed_partitions(
    spark, warehouse
):
    warehouse.dim_instrument.append(
        make_dataframe(spark, schemas.DIM_INSTRUMENT, [make_instrument(1, "1.T")])
    )
    stored_facts = [
        make_fact(1, "2025-01-06 09:00", day=9),
        make_fact(1, "2025-01-02 09:00"),
    ]
    warehouse.facts.write(make_dataframe(spark, schemas.FACTS, stored_facts))
    unaffected_files = read_files(warehouse.facts.location(), "day=2/part-*")
    revisions = [
        make_raw_bar("1.T", "2025-01-06 09:00:00", volume=volume)
        for volume in (None, 7, 5)
    ]
    raw_bars = make_dataframe(
        spark, TYPED_RAW, [*revisions, make_raw_bar("1.T", "2025-01-11 09:00:00")]
    )

    actions = merge_corrections(raw_bars, warehouse, LOAD_TIME)
    assert [row.action for row in actions.orderBy("datetime").collect()] == [
        "replaced",
        "inserted",
    ]
    assert_same_rows(
        warehouse.facts.read().select("day", "volume"), [(2, 100), (6, 7), (11, 100)]
    )
    assert collect_sorted_rows(warehouse.dim_date.read().select("date_key")) == [
        (20250106,),
        (20250111,),
    ]
    files_after_merge = read_files(warehouse.facts.location())
    assert unaffected_files and unaffected_files.items() <= files_after_merge.items()

    merge_corrections(raw_bars, warehouse, LOAD_TIME + timedelta(days=1))
    assert read_files(warehouse.facts.location()) == files_after_merge
