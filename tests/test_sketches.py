"""Tests comparing estimates with exact results, including on feeds that exceed sketch capacity."""

from collections import defaultdict
from math import ceil, floor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, lit, randn, sqrt, when

from barhouse.analytics import queries
from barhouse.functions.sql import TICKS
from tests.building import write_snapshot
from tests.comparing import query_snapshot


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write ticks with one hot symbol (a third of rows), some frequent ones and 100,000 singletons."""
    folder = tmp_path_factory.mktemp("crowded")
    tick_id = col("id")
    symbol = (
        when(tick_id % 3 == 0, -1)
        .when(tick_id % 3 == 1, -2 - F.floor(sqrt(tick_id % 1_000)))
        .otherwise(tick_id)
    )
    ticks = spark.range(300_000).select(
        tick_id.alias("tick_id"),
        symbol.cast("string").alias("symbol"),
        expr(
            "timestampadd(SECOND, id DIV 20, TIMESTAMP_NTZ '2025-01-05 22:00:00')"
        ).alias("ts"),
        lit(0).alias("utc_offset_min"),
        exp(randn(6)).alias("price"),
        (tick_id % 7).alias("size"),
    )
    write_snapshot(folder, {})
    pq.write_table(
        ticks.toArrow(), folder / "quote_ticks.parquet", row_group_size=20_000
    )
    return str(folder)


@pytest.fixture(params=["sample_dir", "awkward_dir", "crowded_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_active_symbol_counts_are_within_five_percent(spark, folder):
    statement = f"""
        WITH {TICKS}, periods (period) AS (VALUES ('hour'), ('day'), ('week'))
        SELECT period, date_trunc(period, ts), count(DISTINCT symbol)
        FROM ticks, periods GROUP BY ALL
    """
    exact = {row[:2]: row[2] for row in query_snapshot(folder, statement)}
    estimates = {
        row[:2]: row[2]
        for row in queries.approx_active_symbols(spark, folder).collect()
    }
    assert estimates == pytest.approx(exact, rel=0.05)


def test_trade_quantile_rank_error_is_within_half_a_percent(spark, folder):
    values = defaultdict(list)
    statement = (
        f"WITH {TICKS} SELECT symbol, price * size FROM ticks WHERE size > 0 ORDER BY 2"
    )
    for symbol, value in query_snapshot(folder, statement):
        values[symbol].append(value)
    result = queries.approx_trade_quantiles(spark, folder).collect()
    assert sorted(row.symbol for row in result) == sorted(values)
    for symbol, n, *estimates in result:
        assert n == len(values[symbol])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(floor((quantile - 0.005) * n), 1)
            max_rank = min(ceil((quantile + 0.005) * n), n)
            assert (
                values[symbol][min_rank - 1] <= estimate <= values[symbol][max_rank - 1]
            )


def test_busiest_symbols_include_all_heavy_hitters_and_exclude_rare_symbols(
    spark, folder
):
    statement = """
        SELECT *, sum(n) OVER (PARTITION BY day)
        FROM (SELECT ts::DATE AS day, symbol, count(*) AS n FROM quote_ticks GROUP BY ALL)
    """
    heavy_hitters = {
        row[:2]: row for row in queries.approx_busiest_symbols(spark, folder).collect()
    }
    for day, symbol, n, day_total in query_snapshot(folder, statement):
        row = heavy_hitters.pop((day, symbol), None)
        if row is None:
            assert n < 0.01 * day_total
        else:
            assert n >= 0.005 * day_total and row.day_total == day_total
            assert abs(row.n_messages - n) <= 0.001 * day_total
    assert not heavy_hitters
