"""Tests that splitting long time series into blocks does not change the results."""

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, count, spark_partition_id

from barhouse.analytics import intraday, sql
from barhouse.analytics.currencies import convert_trades_to_usd
from barhouse.analytics.macd import macd
from barhouse.functions.times import epoch_seconds
from barhouse.operators.ranks import with_ranks
from barhouse.operators.series import with_blocks, with_neighbourhoods
from barhouse.sources.snapshot import Snapshot
from tests.building import at, make_fact, make_tick, write_snapshot
from tests.comparing import assert_matches_sql, assert_same_rows, query_snapshot


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Return a snapshot of a short series and a long one with bursts, gaps, ties and duplicates."""
    rng = random.Random(3)
    steps = rng.choices(
        [0, 0.000001, 1, 60, 600, 3_600, 200_000], [2, 1, 3, 20, 8, 3, 1], k=600
    )
    times = [
        at("2025-03-08 23:00") + timedelta(seconds=offset)
        for offset in accumulate(steps)
    ]
    facts = [make_fact(1, time, rng.uniform(90, 110)) for time in times]
    facts += [
        make_fact(2, time, rng.uniform(1, 2)) for time in times[:4]
    ] + 300 * facts[100:101]
    ticks = [
        make_tick(
            -i,
            rng.choice(["1.T", "1.T", "1.T", "USDJPY=X"]),
            time,
            rng.uniform(90, 110),
        )
        for i, time in enumerate(times)
    ]
    tables = {"fact_market_data": facts, "quote_ticks": ticks + 300 * ticks[100:101]}
    return Snapshot(spark, write_snapshot(tmp_path_factory.mktemp("skewed"), tables))


def test_only_long_series_are_split_and_block_size_is_bounded(skewed):
    closes = intraday.get_minute_closes(skewed["fact_market_data"], block_rows=50)
    sizes = (
        closes.groupBy("instrument_key", "block")
        .agg(count("*").alias("size"))
        .collect()
    )
    assert [block for key, block, _ in sizes if key == 2] == [None]
    assert len(sizes) > 10 and max(size for _, _, size in sizes) < 100


@pytest.mark.parametrize("block_rows", [5, 50, 10_000])
def test_moving_averages_span_block_boundaries(skewed, block_rows):
    result = intraday.compute_moving_averages(skewed["fact_market_data"], block_rows)
    assert_matches_sql(result, skewed.folder, sql.MOVING_AVERAGES)


@pytest.mark.parametrize("n_keys", [100, 400])
def test_moving_average_task_size_stays_bounded_as_series_count_grows(
    spark, tmp_path, n_keys
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    times = [at("2025-01-06 09:45") + timedelta(minutes=minute) for minute in range(25)]
    facts = [
        make_fact(key, time, 100.0 + time.minute % 7)
        for key in range(n_keys)
        for time in times
    ]
    snapshot = Snapshot(session, write_snapshot(tmp_path, {"fact_market_data": facts}))
    result = intraday.compute_moving_averages(
        snapshot["fact_market_data"], block_rows=250
    )
    rows = result.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in rows).values()) <= 3 * 250
    assert_matches_sql(result, snapshot.folder, sql.MOVING_AVERAGES)


@pytest.mark.parametrize("block_rows", [1, 7])
def test_running_vwap_spans_block_boundaries(skewed, block_rows):
    result = intraday.compute_running_vwap(skewed["quote_ticks"], block_rows)
    assert_matches_sql(result, skewed.folder, sql.RUNNING_VWAP)


def test_burst_within_one_second_is_split_in_trade_order(spark, tmp_path):
    market_open = at("2025-01-06 09:00")
    offsets = [0] * 200 + [0.5] * 100 + list(range(-20, 20))
    random.Random(4).shuffle(offsets)
    rows = [
        make_tick(
            tick_id, "1.T", market_open + timedelta(seconds=offset), 100.0 + tick_id % 7
        )
        for tick_id, offset in enumerate(offsets)
    ]
    snapshot = Snapshot(
        spark, write_snapshot(tmp_path, {"quote_ticks": rows + rows[:50]})
    )
    ticks = snapshot["quote_ticks"]
    order_by = ["ts", "tick_id"]
    ticks_with_blocks = with_blocks(
        ticks.distinct(), ["symbol"], epoch_seconds("ts"), order_by, block_rows=25
    )
    blocks = [
        row.block
        for row in sorted(ticks_with_blocks.select(*order_by, "block").collect())
    ]
    assert blocks == sorted(blocks) and max(map(blocks.count, blocks)) < 50
    assert_matches_sql(
        intraday.compute_running_vwap(ticks, 25), snapshot.folder, sql.RUNNING_VWAP
    )


@pytest.mark.parametrize("part_rows", [1, 10_000])
def test_fx_rates_forward_fill_to_all_partitions_of_later_buckets_and_days(
    skewed, part_rows
):
    result = convert_trades_to_usd(skewed["quote_ticks"], part_rows)
    assert_matches_sql(result, skewed.folder, sql.STOCK_TICKS_IN_USD)


@pytest.mark.parametrize("block_rows", [1, 7, 60])
def test_neighbourhoods_span_block_boundaries(skewed, block_rows):
    ticks = skewed["quote_ticks"].select("symbol", "ts", "tick_id").distinct()
    result = with_neighbourhoods(
        ticks,
        ["symbol"],
        ["ts", "tick_id"],
        epoch_seconds("ts"),
        "tick_id",
        5,
        block_rows,
    )
    expected = []
    for _, series in groupby(sorted(ticks.collect()), key=lambda row: row.symbol):
        ids = [row.tick_id for row in series]
        expected += [
            (tick_id, ids[max(i - 5, 0) : i + 6]) for i, tick_id in enumerate(ids)
        ]
    assert_same_rows(result.select("tick_id", "neighbourhood"), expected)


def test_ranks_are_consecutive_across_partitions_of_large_group(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1_000).withColumn("is_small", col("id") >= 990)
    ranks = with_ranks(df, ["is_small"], ["id"]).select("id", "rank", "n_ranked")
    assert_same_rows(
        ranks, [(n, n % 990 + 1, 990 if n < 990 else 10) for n in range(1_000)]
    )


def compute_reference_macd(folder):
    closes = [row[:3] for row in query_snapshot(folder, sql.MOVING_AVERAGES)]
    for _, series in groupby(sorted(closes), key=lambda row: row[0]):
        fast = slow = signal = None
        for key, time, close in series:
            fast = close if fast is None else fast + (close - fast) * 2 / 13
            slow = close if slow is None else slow + (close - slow) * 2 / 27
            signal = 0.0 if signal is None else signal + (fast - slow - signal) * 2 / 10
            yield key, time, close, fast, slow, fast - slow, signal


@pytest.mark.parametrize("block_rows", [5, 50, 10_000])
def test_macd_propagates_state_across_blocks(skewed, block_rows):
    assert_same_rows(
        macd(skewed["fact_market_data"], block_rows),
        compute_reference_macd(skewed.folder),
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_macd_matches_sequential_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    assert_same_rows(
        macd(Snapshot(spark, folder)["fact_market_data"]),
        compute_reference_macd(folder),
    )
