"""Tests for column expressions, weekly date ranges and market configuration."""

from ctypes import c_int8, c_int32
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from barhouse import schemas
from barhouse.functions import symbols, times, values
from barhouse.markets import (
    DEFAULT_SYMBOLS,
    ETF,
    MARKETS,
    validate_interval,
    market_named,
)
from barhouse.operators.dimensions import build_dim_date_rows
from barhouse.weeks import DateRange, get_fetch_range, get_load_range
from tests.building import at, make_dataframe


def evaluate(spark, column_fn, inputs, data_type=schemas.STRING):
    df = make_dataframe(
        spark, schemas.table(value=data_type), [{"value": value} for value in inputs]
    )
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def assert_outputs(spark, column_fn, cases, data_type=schemas.STRING):
    assert dict(zip(cases, evaluate(spark, column_fn, cases, data_type))) == cases


@pytest.mark.parametrize("day", range(13, 20))
def test_run_dates_in_same_week_map_to_same_previous_week(day):
    assert get_fetch_range(date(2025, 1, day)) == DateRange(
        date(2025, 1, 6), date(2025, 1, 12)
    )
    assert get_load_range(date(2025, 1, day)) == DateRange.including(
        date(2025, 1, 6), date(2025, 1, 10)
    )


def test_load_range_can_span_year_boundary():
    assert get_load_range(date(2025, 1, 6)) == DateRange.including(
        date(2024, 12, 30), date(2025, 1, 3)
    )


def test_date_range_rejects_end_before_start():
    with pytest.raises(ValueError, match="before its start"):
        DateRange(date(2025, 1, 2), date(2025, 1, 1))


def test_validates_markets_and_intervals():
    assert market_named("eft") is market_named("etf") is ETF
    assert len({market.root for market in MARKETS}) == len(MARKETS) == 6
    with pytest.raises(ValueError, match="unknown market"):
        market_named("premium")
    with pytest.raises(ValueError, match="unknown interval"):
        validate_interval("2m")


def test_default_symbols_are_distinct():
    distinct_counts = {
        instrument_type: len(set(defaults))
        for instrument_type, defaults in DEFAULT_SYMBOLS.items()
    }
    assert distinct_counts == {"forex": 23, "index": 41}


def test_parses_timestamps_without_timezone_conversion(spark):
    nine_am = at("2025-01-06 09:00")
    cases = {"2025-01-06 09:00:00+09:00": nine_am, "2025-01-06 09:00:00.750": nine_am}
    cases["2025-03-09 02:30:00"] = at("2025-03-09 02:30")
    invalid_inputs = [
        "2025-01-06",
        "2025-01-06T09:00:00",
        "2025-01-06 09:00",
        "2025-02-30 09:00:00",
    ]
    assert_outputs(
        spark,
        times.leading_time,
        cases | dict.fromkeys([*invalid_inputs, "junk", None]),
    )


def test_parses_only_complete_valid_date_prefixes(spark):
    cases = {"2024-02-29": date(2024, 2, 29), "2025-01-06 00:00:00": date(2025, 1, 6)}
    invalid_inputs = [
        "2025-02-29",
        "1301",
        "1301.T",
        "2025-1-6",
        " 2025-01-06",
        "",
        None,
    ]
    assert_outputs(spark, times.leading_date, cases | dict.fromkeys(invalid_inputs))


@pytest.mark.parametrize(
    ("minutes", "start"), [(1, "02:37"), (5, "02:35"), (60, "02:00"), (1440, "00:00")]
)
def test_period_start_ignores_session_timezone_dst(spark, minutes, start):
    cases = {
        at(f"{day} 02:37:59.9"): at(f"{day} {start}")
        for day in ("2025-03-09", "1965-05-05")
    }
    assert_outputs(
        spark, lambda ts: times.period_start(ts, minutes), cases, schemas.TIME
    )


@settings(max_examples=5, deadline=None, database=None)
@given(moments=st.lists(st.datetimes(datetime(1600, 1, 1)), min_size=20))
def test_epoch_micros_uses_wall_clock_time(spark, moments):
    expected = [(ts - datetime(1970, 1, 1)) // datetime.resolution for ts in moments]
    assert evaluate(spark, times.epoch_micros, moments, schemas.TIME) == expected


def test_instrument_key_matches_known_values(spark):
    cases = {
        "1301.T": 1451406537,
        "AAPL": 2001436,
        "^125904-USD-STRD": -260692928,
        "": 0,
    }
    collision_cases = {"1310.T": 1451435367, "130O.T": 1451435367}
    assert_outputs(spark, symbols.instrument_key, cases | collision_cases)


@settings(max_examples=5, deadline=None, database=None)
@given(texts=st.lists(st.text(), min_size=20))
def test_instrument_key_hashes_signed_bytes(spark, texts):
    def compute_expected_key(text):
        key = 0
        for byte in text.encode():
            key = c_int32(31 * key + c_int8(byte).value).value
        return key

    assert evaluate(spark, symbols.instrument_key, texts) == list(
        map(compute_expected_key, texts)
    )


@pytest.mark.parametrize(
    ("instrument_type", "cases"),
    [
        (
            "stock",
            {"7203.T": ["prime", "JPY", "TSE"], "AAPL": ["unknown", "JPY", "TSE"]},
        ),
        (
            "forex",
            {"EURGBP=X": ["forex", "GBP", "FX"], "JPY=X": ["forex", "JPY", "FX"]},
        ),
        ("forex", {"CNY=X": ["forex", None, "FX"], "^N225": ["forex", None, "FX"]}),
        (
            "index",
            {"^TPX": ["index", "JPY", "TSE"], "^DJI": ["index", "USD", "NYSE/NASDAQ"]},
        ),
        ("index", {"^FTSE": ["index", None, None], "7203.T": ["index", None, None]}),
    ],
)
def test_classifies_instruments_by_symbol_and_type(spark, instrument_type, cases):
    def classify(symbol):
        return array(
            *symbols.classify_instrument(symbol, lit(instrument_type)).values()
        )

    assert_outputs(spark, classify, cases)


def test_whole_number_parses_only_exact_int64_values(spark):
    cases = {"100": 100, "100.0": 100, "-1e3": -1000, "9007199254740993": 2**53 + 1}
    cases["0e-999999999"] = 0
    invalid_inputs = [
        "12.5",
        "1,200",
        "1e19",
        "1e999999999",
        " 1",
        "1\n",
        "NaN",
        "",
        None,
    ]
    assert_outputs(spark, values.whole_number, cases | dict.fromkeys(invalid_inputs))


def test_dim_date_uses_iso_weeks_starting_on_monday(spark):
    days = [{"full_date": date(2024, 12, 29)}, {"full_date": date(2024, 12, 30)}]
    assert build_dim_date_rows(
        make_dataframe(spark, schemas.table(full_date=schemas.DATE), days)
    ).collect() == [
        (20241229, date(2024, 12, 29), 2024, 12, 29, 7, "Sunday", 52, 4, True, False),
        (20241230, date(2024, 12, 30), 2024, 12, 30, 1, "Monday", 1, 4, False, False),
    ]
