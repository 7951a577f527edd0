"""Tests for symbol universes, data providers and bar ingestion jobs."""

import time
from datetime import date
from pathlib import Path

import pandas as pd
import pytest

from barhouse import schemas
from barhouse.markets import ETF, FOREX, INDEX, PRIME, STANDARD
from barhouse.operators.bars import to_raw_bars, union_feeds
from barhouse.operators.universe import build_stock_universe
from barhouse.plans import ingest
from barhouse.plans.load import load_from_lake
from barhouse.plans.weekly import run_week
from barhouse.sources.listing import (
    build_default_watchlist,
    read_listing_csv,
    create_symbols_df,
    build_watchlist,
)
from barhouse.sources.live import LiveProvider
from barhouse.sources.providers import TickArchive, extract
from tests.building import (
    LOAD_TIME,
    RUN_DATE,
    at,
    read_files,
    make_dataframe,
    listed,
    make_raw_bar,
    make_tick,
)
from tests.comparing import assert_same_rows, collect_sorted_rows

WEEK = date(2025, 1, 6), date(2025, 1, 12)


@pytest.fixture
def ticks(spark):
    rows = [
        make_tick(2, "1.T", "2025-01-06 09:00:10", 12.0),
        make_tick(1, "1.T", "2025-01-06 09:00:10", 10.0),
        make_tick(1, "1.T", "2025-01-06 09:00:10", 10.0),
        make_tick(3, "1.T", "2025-01-07 09:00:00", 11.0, size=None),
        make_tick(4, "2.T", "2025-01-06 09:00:00", 20.0),
        make_tick(5, "2.T", "2025-01-07 09:00:00", 21.0, error="timed out"),
        make_tick(6, "4.T", "2025-01-06 09:00:00", 40.0),
        make_tick(7, "EURUSD=X", "2025-01-11 09:30:00", 1.1),
        make_tick(8, "^N225", "2025-01-06 09:30:00", 39_000.0),
    ]
    return make_dataframe(spark, schemas.TICKS, rows)


@pytest.fixture
def listing(spark):
    rows = [listed("1"), listed("2"), listed("3"), listed("4", segment=ETF.segment)]
    return make_dataframe(spark, schemas.LISTING, rows)


def test_builds_stock_universe_from_exchange_listing_csv(spark, tmp_path):
    csv_path = tmp_path / "issues.csv"
    lines = [
        "日付,コード,市場・商品区分",
        f"0,1301,{PRIME.segment}",
        f"0,130A,{STANDARD.segment}",
        "0,9,REIT",
    ]
    csv_path.write_text("\n".join(lines), encoding="utf-8")
    universe_df = build_stock_universe(read_listing_csv(spark, str(csv_path), RUN_DATE))
    assert_same_rows(
        universe_df, [("1301.T", "stock", "prime"), ("130A.T", "stock", "standard")]
    )


def test_custom_watchlist_overrides_defaults_even_if_empty(spark):
    assert build_default_watchlist(spark).count() == 64
    assert build_watchlist(spark, "forex", ["A=X"]).collect() == [("A=X", "forex")]
    assert build_watchlist(spark, "forex", []).isEmpty()


def test_union_feeds_matches_columns_by_name(spark):
    first_df = spark.sql("SELECT 1 a, 2 b")
    second_df = spark.sql("SELECT 3 b")
    assert_same_rows(
        union_feeds(first_df, None, second_df, first_df), [(1, 2), (1, 2), (None, 3)]
    )
    assert union_feeds(None) is None


def test_bar_date_falls_back_to_bar_start_then_run_date(spark):
    schema = schemas.table(
        bar_interval=schemas.STRING, bar_start=schemas.TIME, bar_date=schemas.DATE
    )
    timestamped_bar = {"bar_interval": "1m", "bar_start": at("2025-01-06 09:00")}
    bars_df = make_dataframe(
        spark,
        schema,
        [timestamped_bar | {"bar_date": date(2025, 1, 5)}, timestamped_bar, {}],
    )
    dates_df = to_raw_bars(bars_df, undated=RUN_DATE).select("date_str")
    assert dates_df.collect() == [("2025-01-05",), ("2025-01-06",), ("2025-01-15",)]


def test_extract_returns_no_bars_for_empty_symbol_list(spark, ticks):
    assert extract(
        TickArchive(ticks), create_symbols_df(spark, []), *WEEK
    ).bars.isEmpty()


def test_ingest_isolates_symbol_failures_and_is_idempotent(ticks, listing, lake):
    for _ in range(2):
        report = ingest.ingest_stocks(TickArchive(ticks), lake, listing, RUN_DATE)
        assert collect_sorted_rows(
            lake.root(PRIME).table.read().drop(*schemas.DAY_PARTITION)
        ) == [
            ("2025-01-06 09:00:00", 12.0, 12.0, 10.0, 10.0, 200, "1.T", "2025-01-06"),
            ("2025-01-07 09:00:00", 11.0, 11.0, 11.0, 11.0, 0, "1.T", "2025-01-07"),
        ]
    assert report.counts == {"ok": 1, "empty": 1, "error": 1}
    without_bars_df = report.without_bars().select("symbol", "status", "error")
    assert_same_rows(
        without_bars_df, [("2.T", "error", "timed out"), ("3.T", "empty", None)]
    )
    assert_same_rows(
        lake.fetch_log.read().select(*report.status.columns), report.status
    )


def test_ingest_writes_etfs_to_etf_root_and_rejects_unknown_segments(
    ticks, listing, lake
):
    ingest.ingest_stocks(TickArchive(ticks), lake, listing, RUN_DATE, segment="eft")
    for segment in ("premium", "forex"):
        with pytest.raises(ValueError, match="unknown market"):
            ingest.ingest_stocks(TickArchive(ticks), lake, listing, RUN_DATE, segment)
    assert [path.split("/year=")[0] for path in read_files(lake.path, "*.csv")] == [
        ETF.root
    ]


def test_forex_and_index_ingest_use_default_symbols_and_intervals(ticks, lake):
    ingest.ingest_watchlist(TickArchive(ticks), lake, "forex", RUN_DATE, symbols=[])
    assert not read_files(lake.path, "*.csv")
    for instrument_type in ("forex", "index"):
        ingest.ingest_watchlist(TickArchive(ticks), lake, instrument_type, RUN_DATE)
    assert lake.root(FOREX, "1h").read().first().datetime_str == "2025-01-11 09:00:00"
    assert lake.root(INDEX, "1d").read().first().datetime_str == "2025-01-06"


def test_default_forex_bars_load_only_with_matching_interval(spark, lake, warehouse):
    provider = TickArchive(
        make_dataframe(
            spark, schemas.TICKS, [make_tick(1, "JPY=X", "2025-01-06 09:30", 2.0)]
        )
    )
    ingest.ingest_watchlist(provider, lake, "forex", RUN_DATE)
    load_args = lake, warehouse, RUN_DATE, LOAD_TIME, [FOREX]
    assert load_from_lake(*load_args).types_without_bars == ("forex",)
    assert load_from_lake(*load_args, interval="1h").types_without_bars == ()
    assert collect_sorted_rows(warehouse.facts.read().select("datetime")) == [
        (at("2025-01-06 09:00"),)
    ]


def test_response_without_timestamps_is_written_to_run_date_partition(lake):
    provider = LiveProvider(lambda symbol, **_: pd.DataFrame({"Close": [2.0]}), 1_000)
    ingest.ingest_watchlist(provider, lake, "index", RUN_DATE, symbols=["^A"])
    landed_df = lake.root(INDEX, "1d").read().select("datetime_str", "date_str", "day")
    assert landed_df.collect() == [(None, "2025-01-15", "15")]


def test_backfill_is_idempotent_and_skips_failed_days(spark, ticks, lake):
    root = lake.root(PRIME)
    symbols_df = create_symbols_df(spark, ["1.T", "2.T"])
    root.write_filed(
        make_dataframe(
            spark, schemas.RAW, [make_raw_bar("1.T", "2025-01-06", folder="2025-01-07")]
        )
    )
    appended_df = ingest.backfill_missing_days(ticks, root, symbols_df)
    assert_same_rows(
        appended_df.select("symbol", "day"), [("1.T", "07"), ("2.T", "06")]
    )
    assert ingest.backfill_missing_days(ticks, root, symbols_df).isEmpty()
    assert root.read().count() == 3


def test_run_week_is_idempotent(spark, ticks, listing, lake, warehouse):
    sources = TickArchive(ticks), listing, build_default_watchlist(spark)
    snapshots = []
    for _ in range(2):
        run_week(*sources, lake, warehouse, RUN_DATE, LOAD_TIME)
        snapshots.append(
            [collect_sorted_rows(table.read()) for table in warehouse.star]
        )
    assert snapshots[0] == snapshots[1]
    assert list(map(len, snapshots[0])) == [2, 2, 3]


def test_live_provider_normalizes_responses_and_reports_failures(spark, tmp_path):
    call_log_dir = str(tmp_path)

    def fake_download(symbol, start, end, interval):
        """Log the call and simulate the provider behavior named by the symbol."""
        log_path = Path(call_log_dir, symbol)
        is_first_call = not log_path.exists()
        with log_path.open("a") as log_file:
            log_file.write(f"{start} {end} {interval}\n")
        index = pd.DatetimeIndex(["2025-01-06 09:00"], tz="Asia/Tokyo")
        response = pd.DataFrame(
            {"Volume": 7.9, "Close": 2, "Open": float("inf"), "Note": "x"}, index
        )
        if symbol == "broken" or (symbol == "flaky" and is_first_call):
            raise ConnectionError("refused")
        if symbol == "hanging":
            time.sleep(600)
        responses_by_symbol = {
            "none": None,
            "empty": response[:0],
            "untimed": response.reset_index(drop=True),
            "levels": response.set_axis(
                pd.MultiIndex.from_product([response.columns, ["T"]]), axis=1
            ),
        }
        return responses_by_symbol.get(symbol, response)

    expected_statuses = {
        "flat": "ok",
        "levels": "ok",
        "flaky": "ok",
        "none": "empty",
        "empty": "empty",
    }
    expected_statuses |= {"broken": "error", "hanging": "error", "untimed": "ok"}
    symbols_df = create_symbols_df(spark, [*expected_statuses, "flat"])
    provider = LiveProvider(fake_download, 1_000, wave_seconds=0.004, timeout_seconds=2)
    result = extract(provider, symbols_df, *WEEK, "1h")
    status_df = result.status()
    assert dict(status_df.select("symbol", "status").collect()) == expected_statuses
    assert (
        status_df.where("symbol = 'broken'").first().error == "ConnectionError: refused"
    )
    bar = ("1h", at("2025-01-06 09:00"), None, None, None, 2.0, 7)
    timestamped_bars = [(symbol, *bar) for symbol in ("flat", "levels", "flaky")]
    assert_same_rows(
        result.bars, [*timestamped_bars, ("untimed", "1h", None, *bar[2:])]
    )
    assert (tmp_path / "flat").read_text() == "2025-01-06 2025-01-12 1h\n"


def test_rate_limit_is_enforced_across_tasks(spark):
    def fake_download(symbol, start, end, interval):
        return pd.DataFrame({"Close": [time.time()]}, pd.DatetimeIndex([start]))

    provider = LiveProvider(fake_download, requests_per_second=10, connections=2)
    symbols_df = create_symbols_df(spark, [str(i) for i in range(30)])
    request_times = sorted(
        bar.close for bar in extract(provider, symbols_df, *WEEK).bars.collect()
    )
    # Allow 10 requests per second, plus at most one per connection at the window boundaries.
    assert len(request_times) == 30 and all(
        later - earlier > 1 for earlier, later in zip(request_times, request_times[12:])
    )
