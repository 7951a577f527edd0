"""A small snapshot of edge-case rows. All data, including the malformed text, is synthetic."""

import random
from datetime import date, timedelta
from itertools import count
from math import inf, nan

from barhouse.markets import ETF, GROWTH, PRIME, STANDARD
from barhouse.sources.layouts import CANONICAL, DAILY, WITH_TICKER
from tests.building import (
    at,
    make_daily_facts,
    make_fact,
    make_instrument,
    listed,
    make_raw_bar,
    make_tick,
)

# Falls in the daylight saving gap, so it does not exist in the test session's time zone.
DST_GAP_TIME = "2025-03-09 02:30:00"
EDGE_CASE_SYMBOLS = [
    "",
    " 1.T",
    "1.T ",
    "1.t",
    "１．Ｔ",
    'a,"b"\\',
    "two\nlines",
    "😀.T",
    "Aa",
    "BB",
]
EDGE_CASE_PRICES = [None, nan, inf, -inf, 0.0, -1.0]
EDGE_CASE_TIMES = [
    "2025-01-07",
    "2025-01-07T09:00:00Z",
    "2025-01-07 09:00",
    "2025-01-07 09:00.5",
    "2025-01-07 09:00:00.999-00:30",
    "2025-01-07 24:00:00",
    "2025-01-07 09:60:00",
    "2025-01-07 23:59:60",
    "2025-01-07 9:00:00",
    "2025-01-07 09:00:00\n",
    "2025-01-07 09:00:00 JST",
    "2025-02-30 09:00:00+01:00",
    "２０２５-01-07 09:00:00",
    "",
    None,
]
EDGE_CASE_DATES = [
    "2025-1-7",
    "2025-01-0x",
    "2025-01-071",
    " 2025-01-07",
    "2025",
    "2025-02-30",
    "",
    None,
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    return {
        "quote_ticks": _ticks(),
        "provider_frames": _make_provider_frames(),
        "exchange_listing": _listing(),
        "watchlist": _watchlist(),
        "market_holidays": _make_holidays(),
        "raw_stock_data": _raw_bars("1.T", "2.T", "NEW.T"),
        "raw_forex_data": _raw_bars("USDJPY=X", "EUR=X", "NEW.T"),
        "raw_index_data": _raw_bars("^N225", "^GSPC", "1.T"),
        "lake_files": _files(),
        "dim_date": _make_calendar(),
        "dim_instrument": _make_instruments(),
        "fact_market_data": _make_facts(),
    }


def _ticks() -> list[dict]:
    ids = count(-20)
    times = [
        "1969-12-31 23:59:59.5",
        "2025-01-05 23:59:59.999999",
        "2025-01-06 00:00:00",
        "2025-01-06 00:05:00",
        "2025-01-06 00:10:00.000001",
        "2025-01-07 09:00:00",
        "2025-01-07 09:00:00",
        "2025-01-09 09:00:59.999999",
        "2025-01-11 23:59:59",
        "2025-01-12 00:00:00",
        DST_GAP_TIME,
    ]
    symbols = [
        "1.T",
        "2.T",
        "3.T",
        "4.T",
        "6.T",
        "^N225",
        "USDJPY=X",
        *EDGE_CASE_SYMBOLS,
    ]
    rng = random.Random(1)
    ticks = [
        make_tick(
            next(ids), symbol, time, 100.0 + i, size=[100, None, 0, -5, 2**40][i % 5]
        )
        | {"received_at": at("2025-01-06") + timedelta(hours=rng.randrange(99))}
        for symbol in symbols
        for i, time in enumerate(times)
    ]
    ticks += [
        make_tick(next(ids), "1.T", "2025-01-08 10:00", price)
        for price in EDGE_CASE_PRICES
    ]
    ticks += [
        make_tick(next(ids), "2.T", "2025-01-09 10:00", 5.0, error="later\nfailure"),
        make_tick(next(ids), "2.T", "2025-01-08 10:00", None, error=""),
        make_tick(next(ids), "1.T", "2025-01-12 10:00", None, error="outside the week"),
        make_tick(next(ids), "USDJPY=X", "2025-01-07 00:00", 150.0, utc_offset_min=0),
        make_tick(next(ids), "1.T", "1960-01-01 00:00", 1.0),
    ]
    pairs = "EURUSD=X USDEUR=X EUR=X GBP=X USDGBP=X EURGBP=X EUREUR=X USD=X AAAEUR=X GBPAAA=X"
    pairs = [*pairs.split(), "BBBAAA=X", "XXXYYY=X", "eurusd=X", "EURUSD=X\n", "ABCD=X"]
    ticks += [
        make_tick(next(ids), pair, "2025-01-07", 1.1 + i)
        for i, pair in enumerate(pairs)
    ]
    return ticks + ticks[::3]


def _make_provider_frames() -> list[dict]:
    def make_series(field, ticker, *cells):
        return {"field": field, "ticker": ticker, "cells": list(cells)}

    two_times = [at(DST_GAP_TIME), None]
    payloads = [
        (None, None),
        ([], []),
        ([], [make_series("Close", None)]),
        (two_times, [None, {"field": "Close", "ticker": "A", "cells": None}]),
        (
            None,
            [
                make_series("Close", None, 1.0, nan),
                make_series("Volume", None, -2.9, 1e30),
            ],
        ),
        (
            two_times,
            [make_series("Adj Close", "B", 1.0, 2.0), make_series(None, "C", 1.0, 2.0)],
        ),
        (
            two_times,
            [
                make_series("Volume", "B", 7.9, None),
                make_series("Close", "A B", 3.0, 4.0),
                make_series("Open", None, inf, 2.0),
                make_series("close", "B", 9.0, 9.0),
                make_series("Close", "B", 5.0, -6.0),
            ],
        ),
    ]
    return [
        {
            "frame_id": frame_id,
            "requested": "A B",
            "bar_interval": "1d" if frame_id % 2 else "1m",
            "fetched_at": at("2025-01-13") + timedelta(hours=5 * frame_id),
            "times": times,
            "series": series,
        }
        for frame_id, (times, series) in enumerate(2 * payloads)
    ]


def _listing() -> list[dict]:
    rows = [
        listed("1", "2024-10-07", name="One", industry="steel"),
        listed(
            "1", "2024-10-14", name="One", industry="steel", segment=STANDARD.segment
        ),
        listed("1", name=None, industry="steel"),
        listed("2", "2024-10-07", industry="steel"),
        listed("2", industry="steel"),
        listed("3", name="Three", industry="steel", segment=GROWTH.segment),
        listed("4", industry="steel", segment=ETF.segment),
        listed("5", name="", industry="steel", segment=f" {PRIME.segment}"),
        listed("6", "2024-10-14", segment=None),
        listed("😀"),
        listed("7"),
    ]
    return rows + rows[::2]


def _watchlist() -> list[dict]:
    entries = [("USDJPY=X", "forex"), ("USDJPY=X", "forex"), ("USDJPY=X", "index")]
    entries += [
        ("^N225", "index"),
        ("1.T", "index"),
        ("two\nlines", "forex"),
        ("4.T", "bond"),
    ]
    entries += [("Aa", "index"), ("BB", "index")]
    return [{"symbol": symbol, "instrument_type": kind} for symbol, kind in entries]


def _make_holidays() -> list[dict]:
    days = [("2024-10-03", "TSE"), ("2024-10-03", "TSE"), ("2024-10-05", "TSE")]
    days += [("2024-10-08", "tse"), ("2024-10-09", "FX"), ("2030-01-01", "TSE")]
    return [
        {"holiday_date": date.fromisoformat(day), "exchange": venue}
        for day, venue in days
    ]


def _raw_bars(main_symbol: str, *other_symbols: str) -> list[dict]:
    default_ts = "2025-01-07 09:00:00+09:00"
    days = [
        "2024-12-31",
        "2025-01-05",
        "2025-01-06",
        "2025-01-10",
        "2025-01-11",
        "2025-01-13",
    ]
    times = ["09:00:00", "09:30:59", "10:01:00", "11:15:00", "12:45:00", "15:00:00"]
    bars = [
        make_raw_bar(symbol, default_ts)
        for symbol in [main_symbol, *other_symbols, None, *EDGE_CASE_SYMBOLS]
    ]
    bars += [
        make_raw_bar(main_symbol, f"{day} {time}") for day in days for time in times
    ]
    bars += [
        make_raw_bar(main_symbol, default_ts, datetime_str=time)
        for time in EDGE_CASE_TIMES
    ]
    bars += [
        make_raw_bar(main_symbol, default_ts, date_str=day) for day in EDGE_CASE_DATES
    ]
    bars += [
        make_raw_bar(main_symbol, default_ts, close=price)
        for price in [*EDGE_CASE_PRICES, 14.0, 1e-300]
    ]
    bars += [
        make_raw_bar(other_symbols[0], default_ts, volume=volume)
        for volume in (None, -1, 0, 2**53 + 1)
    ]
    bars += [
        make_raw_bar(main_symbol, DST_GAP_TIME),
        make_raw_bar(main_symbol, "2025-01-08 09:00:00", folder="2025-02-03"),
        make_raw_bar(main_symbol, "2025-01-08 09:01:00", folder="2024-10-02"),
        make_raw_bar(main_symbol, "2025-01-03 09:00:00", folder="2025-01-06"),
        make_raw_bar(None, "2025-01-09 09:00:00"),
    ]
    return bars + bars[::4]


def _files() -> list[dict]:
    def csv_row(close="1.5", volume="7", symbol="1.T", day="2025-01-07"):
        return f"2025-01-07 09:00:00+09:00,{close},2,1,1.25,{volume},{symbol},{day}"

    numbers = [
        "",
        "n/a",
        "NaN",
        "inf",
        " 1",
        "1d",
        "0x1",
        ".5",
        "+1e2",
        "-0.0",
        "12.5",
        '"1,200"',
    ]
    numbers += ["9.3e-05", "9007199254740993", "1e19"]
    lines = [
        CANONICAL.header,
        csv_row(),
        "",
        " ",
        ",",
        CANONICAL.header,
        CANONICAL.header,
    ]
    lines += [
        DAILY.header,
        csv_row() + ",",
        csv_row() + ",more",
        "#short,1",
        csv_row(day="2025/1/7"),
    ]
    lines += [
        csv_row(symbol=text)
        for text in ("", '""', " x ", '"a, \\"b\\" \\\\"', "Aa", "BB")
    ]
    lines += [csv_row(close=text) for text in numbers] + [
        csv_row(volume=text) for text in numbers
    ]
    valid_csv = f"{CANONICAL.header}\n{csv_row()}\n"
    partition = "year=2025/month=01/day=07"
    contents = {
        f"stock/price/jp_prime/{partition}/a.csv": "\n".join(lines),
        f"stock/price/jp_prime/{partition}/b.csv": "\r\n".join(lines) + "\r\n",
        f"stock/price/jp_etf/{partition}/a.csv": f"{WITH_TICKER.header}\n{csv_row(symbol='4.T,4.T')}",
        f"forex/price/main/{partition}/header-only.csv": CANONICAL.header,
        f"index/value/main/{partition}/a.csv": f"{DAILY.header}\n2025-01-06 10:00:00,4,5,3,4,0,^N225\n",
        "index/value/main/year=2025/month=02/day=03/late.csv": valid_csv,
        f"index/value/main/{partition}/empty.csv": "",
        f"index/value/main/{partition}/blank-first.csv": f"\n{valid_csv}",
        f"index/value/main/{partition}/marked.csv": f"\N{BYTE ORDER MARK}{valid_csv}",
        f"index/value/main/{partition}/a.csv.tmp": valid_csv,
        f"index/value/main/{partition}/a.csv.gz": valid_csv,
        f"index/value/main/{partition}/a b%20é.csv": valid_csv,
        f"index/value/main/{partition}/_SUCCESS": "",
        f"index/value/main/{partition}/old/a.csv": valid_csv,
        "index/value/main/year=2025/month=02/day=30/a.csv": valid_csv,
        f"bond/price/main/{partition}/a.csv": valid_csv,
        "../outside.csv": valid_csv,
    }
    return [
        {
            "path": path,
            "content": content,
            "modified_at": at("2025-01-10") + timedelta(days=i),
        }
        for i, (path, content) in enumerate(contents.items())
    ]


def _make_calendar() -> list[dict]:
    days = [
        date(2024, 10, 1) + timedelta(days=offset)
        for offset in range(40)
        if offset != 8
    ]
    return [
        {
            "date_key": int(day.strftime("%Y%m%d")),
            "full_date": day,
            "year": day.year,
            "month": day.month,
            "day": day.day,
            "day_of_week": day.isoweekday(),
            "day_name": day.strftime("%A"),
            "week_of_year": day.isocalendar().week,
            "quarter": (day.month + 2) // 3,
            "is_weekend": False,
            "is_holiday": True,
        }
        for day in [*days, date(2025, 1, 7), date(2025, 1, 8)]
        if day.weekday() < 5
    ]


def _make_instruments() -> list[dict]:
    return [
        make_instrument(1, "1.T", name="By hand", exchange="TSE"),
        make_instrument(1, "1.T", name="By hand", exchange="TSE"),
        make_instrument(2, "2.T", exchange="TSE"),
        make_instrument(3, "3.T"),
        make_instrument(4, "4.T", market="unknown"),
        make_instrument(4, "3.T"),
        make_instrument(5, "5.T"),
        make_instrument(5, "4.T"),
        make_instrument(6, None),
        make_instrument(7, "^N225", "index"),
        make_instrument(8, "USDJPY=X", "forex", exchange="FX"),
        make_instrument(-9, "EUR=X", "index"),
    ]


def _make_facts() -> list[dict]:
    rng = random.Random(2)
    closes = [100 + rng.uniform(-5, 5) for _ in range(75)]
    closes_with_gaps = [
        None if day % 6 == 2 else close + rng.random()
        for day, close in enumerate(closes)
    ]
    facts = (
        make_daily_facts(1, closes)
        + make_daily_facts(2, closes_with_gaps)
        + make_daily_facts(3, [50] * 75)
    )
    facts += make_daily_facts(4, [200 - close for close in closes]) + make_daily_facts(
        5, closes[:30]
    )
    facts += make_daily_facts(6, [100, 100, 50, 100, 50, 100, 9.6, 2.4, 2.4, 0.1])
    facts += [
        fact | {"instrument_type": "index"} for fact in make_daily_facts(7, closes)
    ]
    facts += [
        make_fact(1, "2024-10-02 15:00", price) for price in [*EDGE_CASE_PRICES, 1.0]
    ]
    facts += [
        make_fact(1, "2024-11-20 09:00", volume=volume)
        for volume in (None, -1, 0, 2**40)
    ]
    facts += [
        make_fact(99, at(DST_GAP_TIME) + timedelta(minutes=15 * n), 30.0 - n)
        for n in range(25)
    ]
    facts += [
        make_fact(1, "2024-10-04 10:00", datetime=None),
        make_fact(1, "2024-10-04 10:00", date_key=20241007, instrument_type="forex"),
        make_fact(1, "2025-01-07 09:00"),
        make_fact(1, "2025-01-06 09:00", month=3, day=1),
        make_fact(2, "2025-01-07 09:00", day=9),
    ]
    return facts + facts[::7]
