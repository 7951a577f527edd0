"""Tests for dimension maintenance, daily bars, lake rewrites and validation."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barhouse import schemas
from barhouse.markets import GROWTH, PRIME
from barhouse.plans import upkeep
from barhouse.plans.sql import INSTRUMENT_HISTORY
from barhouse.quality.validation import validate_raw_bars, validate_files
from barhouse.sources.landed import LandedFiles
from barhouse.sources.layouts import CANONICAL, DAILY, MANAGED_PATH_RULE, WITH_TICKER
from barhouse.sources.snapshot import Snapshot
from barhouse.sources.sql import RAW_CSV_SCAN
from barhouse.weeks import DateRange
from tests.building import (
    make_daily_facts,
    make_dataframe,
    make_instrument,
    listed,
    write_files,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    collect_sorted_rows,
    query_snapshot,
)

DAY = f"{PRIME.root}/year=2025/month=01/day=06"


def test_incremental_history_merges_with_replays_match_full_merge(
    spark, awkward_dir, warehouse
):
    listing_df = Snapshot(spark, awkward_dir)["exchange_listing"]
    for snapshot_date in (
        "2024-10-07",
        "2024-10-14",
        "2024-10-14",
        "2025-01-13",
        "2024-10-07",
    ):
        upkeep.update_stock_history(
            listing_df.where(col("snapshot_date") == snapshot_date), warehouse
        )
    assert_matches_sql(warehouse.stock_history.read(), awkward_dir, INSTRUMENT_HISTORY)


def test_enrich_instruments_is_idempotent(spark, warehouse):
    rows = [make_instrument(1, "1.T"), make_instrument(2, "1.T", "index")]
    warehouse.dim_instrument.append(make_dataframe(spark, schemas.DIM_INSTRUMENT, rows))
    listing_df = make_dataframe(
        spark, schemas.LISTING, [listed("1", name="One", segment=GROWTH.segment)]
    )
    for n_changed in (1, 0):
        assert (
            upkeep.enrich_instruments(listing_df, warehouse).where("changed").count()
            == n_changed
        )
        stored_df = warehouse.dim_instrument.read().select(
            "instrument_key", "name", "market"
        )
        assert collect_sorted_rows(stored_df) == [
            (1, "One", "growth"),
            (2, None, "prime"),
        ]
    assert warehouse.dim_instrument.version() == 1


def test_complete_calendar_is_idempotent(spark, awkward_dir, warehouse):
    snapshot = Snapshot(spark, awkward_dir)
    upkeep.complete_calendar(
        snapshot.raw_bars(), snapshot["market_holidays"], warehouse
    )
    initial_rows = warehouse.dim_date.read().collect()
    upkeep.complete_calendar(
        snapshot.raw_bars(), snapshot["market_holidays"], warehouse
    )
    assert initial_rows
    assert_same_rows(warehouse.dim_date.read(), initial_rows)


def test_refresh_daily_bars_preserves_rows_outside_date_range(spark, warehouse):
    upkeep.refresh_daily_bars(
        make_dataframe(spark, schemas.FACTS, make_daily_facts(1, [1, 2, 3])), warehouse
    )
    revised_df = make_dataframe(spark, schemas.FACTS, make_daily_facts(1, [10, 20, -1]))
    date_range = DateRange.including(date(2024, 10, 2), date(2024, 10, 3))
    upkeep.refresh_daily_bars(revised_df, warehouse, date_range)
    stored_df = warehouse.daily_bars.read().select("date_key", "close")
    assert collect_sorted_rows(stored_df) == [(20241001, 1.0), (20241002, 20.0)]


@pytest.fixture
def mixed_lake(lake):
    # The malformed values and lines are synthetic test data.
    files = {
        "a.csv": f'{CANONICAL.header}\nt,n/a,2,3,4,5," A,\\"1\\"",d\nshort\n{CANONICAL.header}\n',
        "b.csv": f"{WITH_TICKER.header}\r\nt,1,2,3,4,100.0,B,B,2025-01-06\r\n",
        "c.csv": f"{DAILY.header}\n2025-01-06,1,2,3,4,12.5,C,surplus",
        "upload.csv.tmp": "unfinished",
    }
    write_files(f"{lake.path}/{DAY}", files)
    return lake


def collect_raw_records(lake):
    records_df = LandedFiles.under(lake.spark, lake.path, MANAGED_PATH_RULE).records()
    return collect_sorted_rows(records_df.select(*schemas.RAW.names))


def with_integer_volumes(records):
    return collect_sorted_rows(
        tuple("100" if field == "100.0" else field for field in row) for row in records
    )


def test_validation_accepts_or_rejects_every_bar_and_record(
    spark, awkward_dir, tmp_path
):
    snapshot = Snapshot(spark, awkward_dir)
    bar_result = validate_raw_bars(
        snapshot.raw_bars(), str(tmp_path / "clean"), str(tmp_path / "bad")
    )
    combined_df = bar_result.accepted.unionByName(bar_result.rejected.drop("reason"))
    assert_same_rows(combined_df, snapshot.raw_bars().select(*combined_df.columns))
    assert bar_result.counts.agg(F.sum("n_rows")).first()[0] == combined_df.count()

    file_result = validate_files(
        snapshot["lake_files"], str(tmp_path / "good"), str(tmp_path / "aside")
    )
    n_records = (
        file_result.accepted.count() + file_result.rejected.where("line_no > 0").count()
    )
    assert n_records == len(query_snapshot(awkward_dir, RAW_CSV_SCAN))
    assert file_result.accepted.drop("root").schema == schemas.RAW
