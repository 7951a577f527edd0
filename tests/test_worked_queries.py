"""Tests for queries on a small snapshot, with hand-calculated expected rows."""

from datetime import date
from math import hypot, inf, log

import pytest

from barhouse.analytics import queries as analytics
from barhouse.operators import queries as operators
from barhouse.plans import queries as plans
from barhouse.quality import queries as quality
from barhouse.sources import queries as sources
from tests.building import (
    at,
    make_fact,
    make_instrument,
    listed,
    make_raw_bar,
    make_tick,
    write_snapshot,
)
from tests.comparing import assert_same_rows

# Thursday and Friday of one week, then Monday to Wednesday of the next week and month.
THU = 20250130
FRI = 20250131
MON = 20250203
TUE = 20250204
WED = 20250205


def day(day_of_month, month=1):
    return date(2025, month, day_of_month)


def make_calendar_row(full_date):
    date_key = int(full_date.strftime("%Y%m%d"))
    return {
        "date_key": date_key,
        "full_date": full_date,
        "year": 2025,
        "month": full_date.month,
    }


def make_provider_frame(frame_id, requested, times, *series):
    columns = [dict(zip(("field", "ticker", "cells"), entry)) for entry in series]
    request_fields = {
        "frame_id": frame_id,
        "requested": requested,
        "bar_interval": "1m",
    }
    return request_fields | {
        "fetched_at": at("2025-01-08 12:00"),
        "times": times,
        "series": columns or None,
    }


TABLES = {
    "quote_ticks": [
        make_tick(2, "^N225", "2025-01-06 09:00:10", 12.0, size=1),
        make_tick(
            1,
            "^N225",
            "2025-01-06 09:00:10",
            10.0,
            size=2,
            received_at=at("2025-01-06 09:00"),
        ),
        make_tick(
            3,
            "^N225",
            "2025-01-06 09:04",
            9.0,
            size=None,
            received_at=at("2025-01-06 11:04"),
        ),
        make_tick(
            3,
            "^N225",
            "2025-01-06 09:04",
            9.0,
            size=None,
            received_at=at("2025-01-06 11:04"),
        ),
        make_tick(4, "^N225", "2025-01-06 09:05", 11.0, size=4),
        make_tick(
            5,
            "^DJI",
            "2025-01-07 09:00",
            None,
            error="down",
            received_at=at("2025-01-09 09:00"),
        ),
    ],
    "provider_frames": [
        make_provider_frame(
            1,
            "A B",
            [at("2025-01-06 09:00"), at("2025-01-07 09:00")],
            ("Volume", "B", [7.9, None]),
            ("Close", "A", [1.0, inf]),
            ("Open", "B", [3.0, 4.0]),
        ),
        make_provider_frame(
            2, "A", None, ("Close", None, [5.0]), ("Adj Close", None, [6.0])
        ),
        make_provider_frame(3, "B", None),
        make_provider_frame(4, "B", [], ("Close", None, [])),
    ],
    "raw_stock_data": [
        *[make_raw_bar("1.T", "2025-01-06 09:00:00")] * 2,
        make_raw_bar("1.T", "2025-01-06 09:00:00", volume=150, open=11.0),
        make_raw_bar(
            "1.T", "2025-01-06 09:05:00+09:00", "2025-01-07", high=20.0, close=15.0
        ),
        make_raw_bar("1.T", "2025-01-07"),
        make_raw_bar(" 1.t", "2025-01-07"),
        make_raw_bar("2.T", "2025-01-06"),
        make_raw_bar(None, "2025-01-06"),
        make_raw_bar("Aa", "2025-01-06", date_str="junk"),
    ],
    "raw_forex_data": [
        make_raw_bar("BB", "2025-01-11"),
        make_raw_bar("BB", "2025-01-12"),
        make_raw_bar("2.T", "2025-01-06"),
    ],
    "dim_instrument": [
        make_instrument(1, "1.T", exchange="TSE"),
        *[make_instrument(2, "2.T", market="growth")] * 2,
        make_instrument(4, "4.T"),
    ],
    "dim_date": [
        make_calendar_row(full_date)
        for full_date in (day(6), day(30), day(31), day(3, 2), day(4, 2))
    ],
    "exchange_listing": [
        listed("1", "2025-01-27", name="One", segment="upper", industry="Rail"),
        listed("1", "2025-02-03", name="One", segment="lower", industry="Rail"),
        listed("2", "2025-02-03", name="Two", segment="lower", industry="Rail"),
    ],
    "market_holidays": [{"holiday_date": day(4, 2), "exchange": "TSE"}],
    "fact_market_data": [
        make_fact(1, "2025-01-30 09:00", 8.0),
        make_fact(1, "2025-01-30 09:29", 4.0),
        make_fact(1, "2025-01-30 15:00", 10.0, volume=200),
        *[make_fact(1, "2025-01-31 15:00", 20.0)] * 2,
        make_fact(1, "2025-02-03 15:00", 15.0, volume=-5),
        make_fact(1, "2025-02-05 15:00", 15.0, volume=400),
        make_fact(2, "2025-01-30 15:00", 50.0),
        make_fact(2, "2025-02-03 15:00", 25.0, day=5),
        make_fact(3, "2025-01-30 15:00", 1.0, datetime=None),
    ],
}


def make_stock_bar(interval, time, *values):
    return interval, "stock", "1.T", at(f"2025-01-06 {time}"), *values


def make_index_bar(interval, time, *values):
    return interval, "^N225", at(f"2025-01-06 {time}"), *values


WEEK = day(6), day(10), day(12), day(13)

EXPECTED = {
    sources.flatten_frames: [
        (1, "A", 0, at("2025-01-06 09:00"), day(6), None, None, None, 1.0, None),
        (1, "A", 1, at("2025-01-07 09:00"), day(7), None, None, None, None, None),
        (1, "B", 0, at("2025-01-06 09:00"), day(6), 3.0, None, None, None, 7),
        (1, "B", 1, at("2025-01-07 09:00"), day(7), 4.0, None, None, None, None),
        (2, "A", 0, None, day(8), None, None, None, 5.0, None),
    ],
    plans.ingest_provider_answers: [
        (
            "1m",
            time,
            close,
            None,
            None,
            open_price,
            volume,
            symbol,
            date_str,
            *date_str.split("-"),
        )
        for time, close, open_price, volume, symbol, date_str in [
            (None, 5.0, None, None, "A", "2025-01-15"),
            ("2025-01-06 09:00:00", None, 3.0, 7, "B", "2025-01-06"),
            ("2025-01-07 09:00:00", None, 4.0, None, "B", "2025-01-07"),
        ]
    ],
    operators.resample_ticks: [
        make_index_bar("1m", "09:00", 10.0, 12.0, 10.0, 12.0, 3, 2),
        make_index_bar("1m", "09:04", 9.0, 9.0, 9.0, 9.0, 0, 1),
        make_index_bar("1m", "09:05", 11.0, 11.0, 11.0, 11.0, 4, 1),
        make_index_bar("5m", "09:00", 10.0, 12.0, 9.0, 9.0, 3, 3),
        make_index_bar("5m", "09:05", 11.0, 11.0, 11.0, 11.0, 4, 1),
        make_index_bar("1h", "09:00", 10.0, 12.0, 9.0, 11.0, 7, 4),
        make_index_bar("1d", "00:00", 10.0, 12.0, 9.0, 11.0, 7, 4),
    ],
    operators.resample_bars: [
        make_stock_bar("5m", "09:00", 11.0, 13.0, 9.0, 12.0, 150, 1),
        make_stock_bar("5m", "09:05", 10.0, 20.0, 9.0, 15.0, 100, 1),
        make_stock_bar("1h", "09:00", 11.0, 20.0, 9.0, 15.0, 250, 2),
    ],
    analytics.daily_returns: [
        (1, THU, 10.0, None, None, None, 0.0),
        (1, FRI, 20.0, THU, 1.0, log(2), 1.0),
        (1, MON, 15.0, FRI, -0.25, log(0.75), 0.5),
        (1, WED, 15.0, MON, 0.0, 0.0, 0.5),
        (2, THU, 50.0, None, None, None, 0.0),
        (2, MON, 25.0, THU, -0.5, log(0.5), -0.5),
    ],
    analytics.top_movers: [
        (FRI, "up", 1, 1, "1.T", 20.0, 1.0),
        (MON, "down", 1, 2, "2.T", 25.0, -0.5),
        (MON, "down", 2, 1, "1.T", 15.0, -0.25),
    ],
    analytics.market_breadth: [
        (THU, 2, 0, 0, 0, 0, 0, 0),
        (FRI, 1, 1, 0, 0, 1, 0, 1),
        (MON, 2, 0, 2, 0, 0, 1, -1),
        (WED, 1, 0, 0, 1, 0, 0, -1),
    ],
    analytics.volume_rollup: [
        (0, "stock", "prime", 202501, 5, 1, 600),
        (0, "stock", "prime", 202502, 1, 1, 0),
        (0, "stock", "growth", 202501, 1, 1, 100),
        (0, "stock", "growth", 202502, 1, 1, 100),
        (1, "stock", "prime", None, 6, 1, 600),
        (1, "stock", "growth", None, 2, 1, 200),
        (2, "stock", None, None, 8, 2, 800),
        (3, None, None, None, 8, 2, 800),
    ],
    analytics.turnover_by_listed_segment: [
        (THU, "upper", 1, 400, 3_200.0),
        (THU, None, 2, 200, 5_100.0),
        (FRI, "upper", 1, 200, 4_000.0),
        (MON, "lower", 1, 100, 2_500.0),
        (WED, "lower", 1, 400, 6_000.0),
    ],
    analytics.industry_indices: [
        ("Rail", FRI, 1, 2.0, 200.0),
        ("Rail", MON, 2, 0.625, 125.0),
        ("Rail", WED, 1, 1.0, 125.0),
    ],
    analytics.filled_daily_closes: [
        (1, THU, 10.0, THU, False),
        (1, FRI, 20.0, FRI, False),
        (1, MON, 15.0, MON, False),
        (1, TUE, 15.0, MON, True),
        (2, THU, 50.0, THU, False),
        (2, FRI, 50.0, THU, True),
        (2, MON, 25.0, MON, False),
    ],
    analytics.weekly_monthly_bars: [
        (period, period_start, *bar)
        for period_starts, bars in [
            (
                (day(27), day(1)),
                [(1, 8.0, 20.0, 4.0, 20.0, 500, 2), (2, *[50.0] * 4, 100, 1)],
            ),
            (
                (day(3, 2), day(1, 2)),
                [(1, *[15.0] * 4, 0, 1), (2, *[25.0] * 4, 100, 1)],
            ),
        ]
        for period, period_start in zip(("week", "month"), period_starts)
        for bar in bars
    ],
    analytics.intraday_volume_profile: [
        (1, "09:00", 200, 1, 0.2, 0.2),
        (1, "15:00", 800, 3, 0.8, 1.0),
        (2, "15:00", 200, 2, 1.0, 1.0),
    ],
    analytics.realized_volatility: [(1, THU, 2, hypot(log(0.5), log(2.5)), log(2.5))],
    quality.missing_trading_days: [(2, day(31), None, day(30))],
    quality.instrument_freshness: [
        (1, "1.T", 7, 4, THU, WED, 0),
        (2, "2.T", 2, 2, THU, MON, 1),
        (4, "4.T", 0, 0, None, None, None),
    ],
    quality.fact_integrity_audit: [
        ("stock", 2025, 1, 30, 5, 1, 1, 0, 0, 1, 0),
        ("stock", 2025, 1, 31, 2, 0, 0, 0, 0, 0, 1),
        ("stock", 2025, 2, 3, 1, 0, 0, 0, 0, 0, 0),
        ("stock", 2025, 2, 5, 2, 0, 1, 1, 1, 0, 0),
    ],
    quality.facts_by_listing_version: [
        ("1.T", 1, "One", "upper", 5, day(30), day(31)),
        ("1.T", 2, "One", "lower", 2, day(3, 2), day(5, 2)),
        ("2.T", None, None, None, 1, day(30), day(30)),
        ("2.T", 1, "Two", "lower", 1, day(3, 2), day(3, 2)),
    ],
    quality.raw_partition_audit: [
        ("stock", day(6), 6, 3, 1, 1, 0, 3, 1),
        ("stock", day(7), 3, 2, 0, 0, 1, 2, 0),
        *(
            ("forex", day(day_of_month), 1, 1, 0, 0, 0, 1, 0)
            for day_of_month in (6, 11, 12)
        ),
    ],
    quality.load_window_coverage: [
        ("stock", *WEEK, 8, 8, 0, 0),
        ("stock", None, None, None, None, 1, 0, 0, 0),
        ("forex", *WEEK, 3, 1, 1, 1),
    ],
    quality.unmatched_bars: [
        ("stock", "1.T", "unknown_date", 1, day(7), day(7)),
        ("stock", " 1.t", "unknown_symbol", 1, day(7), day(7)),
        ("stock", "2.T", "multiplied", 1, day(6), day(6)),
        ("stock", None, "null_symbol", 1, day(6), day(6)),
        ("forex", "2.T", "other_type", 1, day(6), day(6)),
    ],
    quality.instrument_key_collisions: [("Aa", 2112, 2, 1), ("BB", 2112, 2, 2)],
    quality.symbol_variants: [(" 1.t", "1.T", 1)],
    quality.late_bar_profile: [
        ("stock", 0, 7, 0.875),
        ("stock", 1, 1, 1.0),
        ("forex", 0, 3, 1.0),
    ],
    quality.feed_lateness: [
        (day(6), 5, 1, 2, 2, 0, 7_200.0),
        (day(7), 1, 0, 1, 1, 1, 172_800.0),
    ],
}


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("tiny"), TABLES)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, tiny_dir, query):
    assert_same_rows(query(spark, tiny_dir), EXPECTED[query])


def test_builtin_symbol_status_is_ok_error_or_empty(spark, tiny_dir):
    status_df = sources.builtin_symbol_status(spark, tiny_dir)
    expected_rows = [
        ("^N225", "index", "ok", 3, None),
        ("^DJI", "index", "error", 0, "down"),
    ]
    assert_same_rows(status_df.where("status != 'empty'"), expected_rows)
    assert_same_rows(
        status_df.groupBy("instrument_type").count(), [("forex", 23), ("index", 41)]
    )


def test_reconciliation_reports_matching_mismatched_and_missing_days(spark, tmp_path):
    tables = {
        "raw_stock_data": [
            make_raw_bar("1.T", f"2025-01-{day_of_month}")
            for day_of_month in ("06", "07", "08", "11")
        ],
        "dim_instrument": [make_instrument(1, "1.T"), make_instrument(2, "2.T")],
        "fact_market_data": [
            *(
                make_fact(instrument_key, "2025-01-06 09:00")
                for instrument_key in (1, 2, 3)
            ),
            make_fact(1, "2025-01-07 09:00", volume=None),
            make_fact(1, "2025-01-09 09:00"),
        ],
    }
    assert_same_rows(
        quality.lake_warehouse_reconcile(spark, write_snapshot(tmp_path, tables)),
        [
            ("stock", "1.T", 20250106, 1, 1, 100, 100, "match"),
            ("stock", "2.T", 20250106, 0, 1, 0, 100, "warehouse_only"),
            ("stock", "1.T", 20250107, 1, 1, 100, 0, "differs"),
            ("stock", "1.T", 20250108, 1, 0, 100, 0, "lake_only"),
        ],
    )


def test_momentum_backtest_compounds_returns_without_lookahead(spark, tmp_path):
    fridays = ["01-03", "01-10", "01-31", "02-07", "02-14"]
    closes = {1: [10, 10, 20, 40, 20], 2: [10, 10, 10, 50, None], 3: [10, 10, 5, 4, 8]}
    closes[4] = [None, None, None, None, 1]
    facts = [
        make_fact(instrument_key, f"2025-{friday} 15:00", float(close))
        for instrument_key, instrument_closes in closes.items()
        for friday, close in zip(fridays, instrument_closes)
        if close
    ]
    assert_same_rows(
        analytics.momentum_backtest(
            spark, write_snapshot(tmp_path, {"fact_market_data": facts})
        ),
        [
            (day(3, 2), 1, 1, 1, 0.8, 0.8),
            (day(3, 2), 2, 1, 1, 5.0, 5.0),
            (day(3, 2), 4, 1, 1, 2.0, 2.0),
            (day(10, 2), 1, 1, 0, 2.0, 1.6),
            (day(10, 2), 2, 1, 1, 0.5, 2.5),
            (day(10, 2), 4, 1, 1, 1.0, 2.0),
        ],
    )


def test_clean_tick_feed_flags_isolated_spike_but_not_level_shift(spark, tmp_path):
    prices = {
        "1.T": [10.0, 12.0, 100.0, 14.0],
        "2.T": [1.0] * 6 + [9.0] * 6,
        "3.T": [1.0, 99.0],
    }
    time = at("2025-01-06 09:00")
    quotes = [
        (symbol, price)
        for symbol, symbol_prices in prices.items()
        for price in symbol_prices
    ]
    ticks = [
        make_tick(tick_id, symbol, time, price)
        for tick_id, (symbol, price) in enumerate(quotes)
    ]
    ticks += [
        make_tick(20, "1.T", time, None, error="down"),
        make_tick(21, "1.T", time, 0.0, size=-1),
    ]
    ticks += [make_tick(22, "1.T", time, 500.0, size=-1)]
    assert_same_rows(
        quality.clean_tick_feed(
            spark, write_snapshot(tmp_path, {"quote_ticks": ticks * 2})
        ),
        [
            (2, "1.T", time, 100.0, 100, "spike", 13.0),
            (20, "1.T", time, None, 100, "error", None),
            (21, "1.T", time, 0.0, -1, "bad_price", None),
            (22, "1.T", time, 500.0, -1, "bad_size", None),
        ],
    )
