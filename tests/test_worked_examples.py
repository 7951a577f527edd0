"""Tests for reports on small inputs, with hand-calculated expected results."""

from datetime import date

from barhouse import schemas
from barhouse.analytics import currencies, market, prices, volumes
from barhouse.operators.bars import deduplicate
from barhouse.operators.clocks import with_utc_times
from barhouse.quality import lake_audits
from tests.building import (
    RUN_DATE,
    TYPED_RAW,
    at,
    make_daily_facts,
    make_fact,
    make_dataframe,
    make_instrument,
    make_raw_bar,
    make_tick,
)
from tests.comparing import assert_same_rows


def test_max_drawdown_reports_first_peak_and_first_trough(spark):
    facts = make_daily_facts(1, [80, 100, 100, 75, 90, 75, 100]) + make_daily_facts(
        2, [1, 2, 2]
    )
    facts += make_daily_facts(3, [10, 5, 9])
    assert_same_rows(
        prices.compute_max_drawdowns(make_dataframe(spark, schemas.FACTS, facts)),
        [
            (1, 0.25, 20241002, 20241004, 20241007),
            (2, 0.0, None, None, None),
            (3, 0.5, 20241001, 20241002, None),
        ],
    )


def test_split_adjustment_compounds_ratios_and_ignores_price_crash(spark):
    facts_df = make_dataframe(
        spark, schemas.FACTS, make_daily_facts(1, [600, 306, 100, 60])
    )
    adjusted_df = prices.adjust_for_splits(facts_df).orderBy("date_key")
    ratios_and_closes = adjusted_df.select("split_ratio", "adjusted_close").collect()
    assert ratios_and_closes == [(1, 100.0), (2, 102.0), (3, 100.0), (1, 60.0)]


def test_beta_is_two_when_stock_returns_are_twice_index_returns(spark):
    index_facts = [
        row | {"instrument_type": "index"}
        for row in make_daily_facts(9, [100, 110, 99, 99])
    ]
    facts = (
        index_facts
        + make_daily_facts(1, [100, 120, 96, 96])
        + make_daily_facts(2, [5, 5, 5, 5])
    )
    instruments_df = make_dataframe(
        spark, schemas.DIM_INSTRUMENT, [make_instrument(9, "^N225", "index")]
    )
    betas_df = market.compute_betas(
        make_dataframe(spark, schemas.FACTS, facts), instruments_df, min_days=3
    )
    assert_same_rows(betas_df, [(1, 3, 2.0, 0.0, 1.0), (2, 3, 0.0, 0.0, None)])


def test_volume_spike_must_exceed_three_times_trailing_median(spark):
    daily_volumes = [900, 10, 20, 45, 98]
    facts = [
        row | {"volume": volume}
        for row, volume in zip(make_daily_facts(1, 5 * [1]), daily_volumes)
    ]
    spikes_df = volumes.find_volume_spikes(
        make_dataframe(spark, schemas.FACTS, facts), n_days=2
    )
    assert_same_rows(spikes_df, [(1, 20241005, 98, 32.5, 98 / 32.5)])


def test_implied_cross_rate_uses_most_direct_usd_rates(spark):
    rates = {
        "EURUSD=X": 1.2,
        "EUR=X": 9.0,
        "GBP=X": 0.625,
        "EURGBP=X": 0.9,
        "EURCHF=X": 1.0,
    }
    ticks = [
        make_tick(i, pair, "2025-01-06", rate)
        for i, (pair, rate) in enumerate(rates.items())
    ]
    gaps_df = currencies.compute_cross_rate_gaps(
        make_dataframe(spark, schemas.TICKS, ticks)
    )
    assert_same_rows(gaps_df, [("EURGBP=X", date(2025, 1, 6), 0.9, 0.75, 1.2)])


def test_intraday_gaps_exclude_lunch_break_only_for_stocks(spark):
    bars = [
        make_raw_bar("A", f"2025-01-06 {time}:00", instrument_type=instrument_type)
        for instrument_type in ("stock", "index")
        for time in ("11:29", "12:30", "13:01")
    ]
    gaps_df = lake_audits.find_intraday_gaps(make_dataframe(spark, TYPED_RAW, bars))
    durations_df = gaps_df.select("instrument_type", "missing_minutes")
    assert_same_rows(durations_df, [("stock", 30), ("index", 60), ("index", 30)])


def test_deduplicate_takes_all_values_from_highest_volume_revision(spark):
    original = make_raw_bar("A", "2025-01-06 09:00:00+09:00", high=99.0)
    revised = make_raw_bar("A", "2025-01-06 09:00:00", folder="2025-01-07", volume=101)
    (bar,) = deduplicate(
        make_dataframe(spark, TYPED_RAW, [original, revised, original])
    ).collect()
    assert (bar.high, bar.volume, bar.n_rows, bar.n_versions) == (13.0, 101, 3, 2)


def test_missing_utc_offset_defaults_to_smallest_modal_offset(spark):
    times = ["2025-01-06 09:00:00+09:00", "2025-01-06T09:00-03:30", "2025-01-06 22:00"]
    bars_df = with_utc_times(
        make_dataframe(spark, TYPED_RAW, [make_raw_bar("A", time) for time in times])
    )
    expected_utc = [
        at("2025-01-06 00:00"),
        at("2025-01-06 12:30"),
        at("2025-01-07 01:30"),
    ]
    assert_same_rows(
        bars_df.select("datetime_str", "utc_time"), zip(times, expected_utc)
    )


def test_preview_load_reports_late_fact_lost_on_overwrite(spark):
    raw_df = make_dataframe(
        spark, TYPED_RAW, 3 * [make_raw_bar("NEW.T", "2025-01-06 09:00:00")]
    )
    stored_facts = [
        make_fact(1, "2025-01-06 09:00"),
        make_fact(1, "2025-01-03 09:00", day=6),
    ]
    facts_df = make_dataframe(spark, schemas.FACTS, stored_facts)
    instruments_df = make_dataframe(spark, schemas.DIM_INSTRUMENT, [])
    (partition,) = lake_audits.preview_load(
        raw_df, facts_df, instruments_df, RUN_DATE
    ).collect()
    assert (partition.n_new, partition.n_stored, partition.n_lost) == (3, 2, 1)
