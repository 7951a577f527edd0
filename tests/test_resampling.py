"""Tests that bars are resampled per day and task size stays bounded as the table grows."""

from collections import Counter
from datetime import timedelta
from itertools import product

import pytest
from pyspark.sql.functions import spark_partition_id

from barhouse.operators import sql
from barhouse.operators.bars import resample
from barhouse.operators.ticks import build_bars_at_all_intervals
from barhouse.sources.snapshot import Snapshot
from tests.building import at, make_raw_bar, make_tick, write_snapshot
from tests.comparing import assert_matches_sql


def from_bars(tables, **options):
    return resample(tables.raw_bars(), **options)


def from_ticks(tables, **options):
    return build_bars_at_all_intervals(tables["quote_ticks"], **options)


@pytest.fixture(scope="module")
def overnight(spark, tmp_path_factory):
    """Return a snapshot of synthetic symbols trading across midnight, using two shuffle partitions."""
    times = [at("2025-03-08 23:50") + timedelta(minutes=minute) for minute in range(20)]
    quotes = list(enumerate(product([f"{code}.T" for code in range(200)], times)))
    bars = [
        make_raw_bar(symbol, str(time), close=9.0 + n % 3)
        for n, (symbol, time) in quotes
    ]
    ticks = [make_tick(n, symbol, time, 9.0 + n % 3) for n, (symbol, time) in quotes]
    revisions = [bar | {"volume": 200, "high": 14.0} for bar in bars[::7]]
    tables = {"raw_stock_data": bars + revisions, "quote_ticks": ticks + ticks[::7]}
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return Snapshot(
        session, write_snapshot(tmp_path_factory.mktemp("overnight"), tables)
    )


def collect_resampled_bars_with_tasks(bars):
    rows = bars.withColumn("task", spark_partition_id()).collect()
    return [bar for bar in rows if bar.bar_interval != "1m"]


@pytest.mark.parametrize("resampled", [from_bars, from_ticks])
def test_resampling_uses_single_task_per_symbol_and_day(overnight, resampled):
    bars = collect_resampled_bars_with_tasks(resampled(overnight))
    assert (
        len({(bar.symbol, bar.bar_start.date(), bar.task) for bar in bars}) == 200 * 2
    )


@pytest.mark.parametrize(
    ("resampled", "statement"),
    [(from_bars, sql.RESAMPLE_BARS), (from_ticks, sql.RESAMPLE_TICKS)],
    ids=["bars", "ticks"],
)
def test_resampling_limits_rows_per_task_without_dropping_bars(
    overnight, resampled, statement
):
    result = resampled(overnight, task_rows=100)
    rows_per_task = Counter(
        bar.task for bar in collect_resampled_bars_with_tasks(result)
    )
    assert max(rows_per_task.values()) <= 100
    assert_matches_sql(result, overnight.folder, statement)
