"""Brute-force checks of tiled correlations, connected components, nearest neighbours and FX chains."""

import random
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from barhouse import schemas
from barhouse.analytics import correlation, sql
from barhouse.analytics.currencies import compute_usd_rates
from barhouse.analytics.neighbours import find_nearest_stocks
from barhouse.analytics.reach import assign_candidate_cells
from barhouse.functions.sql import STOCK_CLOSES
from barhouse.operators.components import find_connected_components
from barhouse.sources.snapshot import Snapshot
from tests.building import (
    make_daily_facts,
    make_dataframe,
    make_instrument,
    listed,
    make_tick,
    write_snapshot,
)
from tests.comparing import assert_matches_sql, assert_same_rows, query_snapshot


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    """Return sector-correlated stocks with missing days; a third are identical and some are constant."""
    rng = np.random.default_rng(4)
    sector_returns = rng.normal(0, 0.01, (10, 40))
    returns = [sector_returns[key % 10] + rng.normal(0, 0.007, 40) for key in range(80)]
    closes = [list(100 * np.cumprod(1 + series)) for series in returns]
    closes = [
        [None if rng.random() < 0.05 else close for close in series]
        for series in closes
    ]
    closes += 40 * closes[:1] + [
        [7] * 40,
        [7] * 30 + [8, 9, 7],
        closes[1][:28],
        [5],
        [5, 6],
    ]
    keys = range(len(closes))
    tables = {
        "fact_market_data": [
            row for key in keys for row in make_daily_facts(key, closes[key])
        ],
        "dim_instrument": [make_instrument(key, f"{key}.T") for key in keys],
        "exchange_listing": [
            listed(str(key), industry="small" if key < 5 else "") for key in keys
        ],
    }
    return Snapshot(spark, write_snapshot(tmp_path_factory.mktemp("market"), tables))


@pytest.mark.parametrize("part_size", [4, 30])
def test_tiled_industry_correlations_return_each_pair_once(market, part_size):
    tables = (
        market["fact_market_data"],
        market["dim_instrument"],
        market["exchange_listing"],
    )
    result = correlation.compute_industry_correlations(*tables, part_size=part_size)
    assert_matches_sql(result, market.folder, sql.INDUSTRY_CORRELATIONS)


def test_correlated_groups_and_edge_counts_are_independent_of_tiling(market):
    result = correlation.find_correlated_groups(
        market["fact_market_data"], part_size=15
    )
    assert_matches_sql(result, market.folder, sql.COMOVEMENT_GROUPS)


@pytest.mark.parametrize(
    ("noise", "missing", "most_compared"),
    [(0.2, 0.01, 0.5), (0.6, 0.25, 1)],
    ids=["tight sectors", "loose sectors with many gaps"],
)
def test_candidate_pruning_keeps_all_correlated_pairs(
    spark, noise, missing, most_compared
):
    rng = np.random.default_rng(6)
    returns = rng.normal(size=(6, 200))[np.arange(400) % 6] + rng.normal(
        0, noise, (400, 200)
    )
    returns[rng.random(returns.shape) < missing] = np.nan
    # Stocks 0 and 6 correlate only because stock 6 has no return on the day stock 0 crashes.
    returns[0, 0], returns[6, 0] = -500, np.nan
    rows = [
        (
            key,
            np.flatnonzero(values == values).tolist(),
            values[values == values].tolist(),
        )
        for key, values in enumerate(returns)
    ]
    series = spark.createDataFrame(
        rows, "instrument_key long, days array<int>, returns array<double>"
    )
    join_sides = (
        side.select("instrument_key", "cell").toPandas()
        for side in assign_candidate_cells(series, 0.7)
    )
    candidate_pairs = pd.merge(*join_sides, on="cell")
    is_candidate = np.zeros((400, 400), bool)
    is_candidate[
        candidate_pairs["instrument_key_x"], candidate_pairs["instrument_key_y"]
    ] = True
    is_candidate |= is_candidate.T
    is_correlated = pd.DataFrame(returns.T).corr().to_numpy() >= 0.7
    assert (
        is_correlated.sum() > 4_000
        and is_candidate[is_correlated].all()
        and is_candidate.mean() <= most_compared
    )


def test_most_correlated_peers_are_independent_of_tiling(market):
    tables = (
        market["fact_market_data"],
        market["dim_instrument"],
        market["exchange_listing"],
    )
    result = correlation.find_most_correlated_peers(*tables, part_size=30)
    assert_matches_sql(result, market.folder, sql.INDUSTRY_PEERS)


def test_connected_components_handle_long_chains_in_random_order(spark):
    nodes = random.Random(5).sample(range(-100, 100), 200)
    chains = [nodes[:150], nodes[150:199], nodes[199:] * 2]
    edges = [{"a": a, "b": b} for chain in chains for a, b in zip(chain, chain[1:])]
    roots = find_connected_components(
        make_dataframe(spark, schemas.table(a=schemas.BIGINT, b=schemas.BIGINT), edges)
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(roots, expected)


def test_currency_chains_have_no_length_limit(spark):
    chain = ["USD", *(3 * letter for letter in "ABCDEFGHIJKL")]
    pairs = (f"{base}{quote}=X" for quote, base in zip(chain, chain[1:]))
    ticks = [
        make_tick(tick_id, pair, "2025-01-06", 2.0)
        for tick_id, pair in enumerate(pairs)
    ]
    rates = compute_usd_rates(make_dataframe(spark, schemas.TICKS, ticks)).drop(
        "via_symbol"
    )
    assert_same_rows(
        rates, [(code, hops, 2.0**hops) for hops, code in enumerate(chain)]
    )


def compute_cosine_matrix(folder):
    statement = (
        f"WITH {STOCK_CLOSES} SELECT instrument_key, date_key, daily_return FROM closes"
    )
    returns = pd.DataFrame(query_snapshot(folder, statement)).pivot(
        index=0, columns=1, values=2
    )
    returns = returns[
        (returns.count(axis=1) >= 20) & (returns.abs().sum(axis=1) > 0)
    ].fillna(0)
    vectors = returns.div(np.linalg.norm(returns, axis=1), axis=0)
    return vectors @ vectors.T


def compute_recall(result, folder):
    cosine_matrix = compute_cosine_matrix(folder)
    neighbours_by_key = defaultdict(list)
    for row in sorted(result.collect()):
        neighbours_by_key[row.instrument_key].append(row)
    assert set(neighbours_by_key) == set(cosine_matrix.index)
    hits = []
    for key, rows in neighbours_by_key.items():
        similarities = cosine_matrix[key].drop(key)
        top_k = similarities.nlargest(5)
        assert [row.rank for row in rows] == list(range(1, len(top_k) + 1))
        assert rows == sorted(
            rows, key=lambda row: (-row.similarity, row.neighbour_key)
        )
        assert len({row.neighbour_key for row in rows}) == len(rows)
        for row in rows:
            assert row.similarity == pytest.approx(
                similarities[row.neighbour_key], abs=1e-12
            )
            hits.append(row.similarity >= top_k.min() - 1e-9)
    return np.mean(hits)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_neighbour_search_has_high_recall_on_snapshots(spark, request, tables):
    folder = request.getfixturevalue(tables)
    result = find_nearest_stocks(Snapshot(spark, folder)["fact_market_data"])
    assert compute_recall(result, folder) >= 0.95


def test_neighbour_search_stops_early_with_high_recall_on_clustered_data(
    market, caplog
):
    with caplog.at_level("INFO", "barhouse"):
        result = find_nearest_stocks(market["fact_market_data"])
    assert compute_recall(result, market.folder) >= 0.95
    (n_stocks, depth, n_cells), *later_rounds = (
        record.args for record in caplog.records
    )
    assert (
        depth < n_cells
        and sum(round_stats[0] for round_stats in later_rounds) < n_stocks / 4
    )


def test_neighbour_search_has_high_recall_on_random_data(spark, tmp_path):
    closes = 100 * np.cumprod(
        1 + np.random.default_rng(7).normal(0, 0.01, (2_000, 50)), axis=1
    )
    facts = [
        row
        for key, series in enumerate(closes)
        for row in make_daily_facts(key, list(series))
    ]
    snapshot = Snapshot(spark, write_snapshot(tmp_path, {"fact_market_data": facts}))
    assert (
        compute_recall(
            find_nearest_stocks(snapshot["fact_market_data"]), snapshot.folder
        )
        >= 0.9
    )


def test_neighbour_search_returns_all_pairs_when_k_exceeds_stock_count(market):
    result = find_nearest_stocks(market["fact_market_data"], n_neighbours=500)
    n_stocks = len(compute_cosine_matrix(market.folder))
    pairs = result.select("instrument_key", "neighbour_key").distinct()
    assert pairs.count() == n_stocks**2 - n_stocks
