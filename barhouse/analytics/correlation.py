"""Correlation analysis of daily stock returns."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, desc, row_number, size

from barhouse.analytics.reach import assign_candidate_cells
from barhouse.operators.components import find_connected_components
from barhouse.operators.daily import compute_stock_returns
from barhouse.operators.dimensions import get_attributes_by_key
from barhouse.operators.joins import join_lookup
from barhouse.operators.tiles import PART_SIZE, compare_across, compare_within
from barhouse.operators.universe import get_current_listing
from barhouse.operators.vectors import compute_correlations, return_series
from barhouse.sources.storage import materialize

MIN_COMMON_DAYS = 20


def compute_industry_correlations(
    facts: DataFrame,
    dim_instrument: DataFrame,
    listing: DataFrame,
    min_days: int = MIN_COMMON_DAYS,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Correlate each pair of stocks in the same industry with at least `min_days` in common.

    The output is quadratic in industry size, unlike that of `find_most_correlated_peers`.
    The computation is tiled, so a very large industry is distributed across many tasks.
    """

    def correlate_tile(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        n_days, correlation = compute_correlations(left, right)
        rows, columns = np.nonzero(
            _deduplicate_pairs(n_days >= min_days, left is right)
        )
        keys = (
            left["instrument_key"].to_numpy()[rows],
            right["instrument_key"].to_numpy()[columns],
        )
        return pd.DataFrame(
            {
                "key_a": np.minimum(*keys),
                "key_b": np.maximum(*keys),
                "industry": left["industry"].iat[0],
                "n_days": n_days[rows, columns].astype("int64"),
                "correlation": correlation[rows, columns],
            }
        )

    members = _get_industry_return_series(facts, dim_instrument, listing, min_days)
    schema = (
        "key_a bigint, key_b bigint, industry string, n_days bigint, correlation double"
    )
    return compare_within(members, ["industry"], correlate_tile, schema, part_size)


def find_most_correlated_peers(
    facts: DataFrame,
    dim_instrument: DataFrame,
    listing: DataFrame,
    n_peers: int = 5,
    min_days: int = MIN_COMMON_DAYS,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Return each stock's top `n_peers` industry peers, ranked by return correlation.

    Correlations are rounded to 12 decimal places, with ties broken by the smaller key. Each tile
    emits only the top candidates per stock, which limits the shuffle size.
    """

    def find_top_peers_in_tile(
        stocks: pd.DataFrame, peers: pd.DataFrame
    ) -> pd.DataFrame:
        peers = peers.sort_values("instrument_key")
        keys = stocks["instrument_key"].to_numpy()
        peer_keys = peers["instrument_key"].to_numpy()
        n_days, correlation = compute_correlations(stocks, peers)
        correlation = np.round(correlation, 12)
        correlation[(n_days < min_days) | (keys[:, None] == peer_keys)] = np.nan
        top_indices = np.argsort(-correlation, axis=1, kind="stable")[:, :n_peers]
        rows = np.repeat(np.arange(len(keys)), top_indices.shape[1])
        columns = top_indices.ravel()
        top_peers = {
            "instrument_key": keys[rows],
            "peer_key": peer_keys[columns],
            "industry": stocks["industry"].iat[0],
            "correlation": correlation[rows, columns],
        }
        return pd.DataFrame(top_peers).dropna()

    members = _get_industry_return_series(facts, dim_instrument, listing, min_days)
    schema = (
        "instrument_key bigint, peer_key bigint, industry string, correlation double"
    )
    candidates = compare_across(
        members, members, ["industry"], find_top_peers_in_tile, schema, part_size
    )
    rank_window = Window.partitionBy("instrument_key").orderBy(
        desc("correlation"), "peer_key"
    )
    return candidates.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= n_peers
    )


def _get_industry_return_series(
    facts: DataFrame, dim_instrument: DataFrame, listing: DataFrame, min_days: int
) -> DataFrame:
    listed_stocks = get_attributes_by_key(dim_instrument, "symbol").join(
        get_current_listing(listing), "symbol"
    )
    industries = listed_stocks.select("instrument_key", "industry").dropna()
    series = return_series(compute_stock_returns(facts)).where(size("days") >= min_days)
    return materialize(series.join(industries, "instrument_key"), "industry-members")


def find_correlated_groups(
    facts: DataFrame,
    min_correlation: float = 0.7,
    min_days: int = MIN_COMMON_DAYS,
    part_size: int = PART_SIZE,
) -> DataFrame:
    """Group stocks from all industries into connected components of the correlation graph.

    Similar stocks are clustered into cells, and candidate cells are pruned with an exact bound, so
    no edge is missed. Pruning needs tight clusters and few missing days; otherwise the computation
    stays quadratic. The output is never quadratic: each tile emits one row per stock, with its edge
    count and the minimum key of its connected component within the tile.
    """

    def find_tile_components(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        n_days, correlation = compute_correlations(left, right)
        adjacency = (n_days >= min_days) & (correlation >= min_correlation)
        probe_keys = left["instrument_key"].to_numpy()
        member_keys = right["instrument_key"].to_numpy()
        # Stocks in the same cell are compared in both directions, so count each pair only once.
        is_cross_cell = (left["home"] != left["cell"]).to_numpy()
        adjacency &= is_cross_cell[:, None] | (probe_keys[:, None] < member_keys)
        keys = np.concatenate([probe_keys, member_keys])
        n_links = np.concatenate([adjacency.sum(axis=1), adjacency.sum(axis=0)])
        tile_edges = pd.DataFrame(
            {
                "a": keys,
                "b": _label_connected_components(adjacency, keys),
                "n_links": n_links,
            }
        )
        return tile_edges[n_links > 0]

    stocks = materialize(return_series(compute_stock_returns(facts)), "return-series")
    probes, members = assign_candidate_cells(
        stocks.where(size("days") >= min_days), min_correlation
    )
    schema = "a bigint, b bigint, n_links bigint"
    edges = compare_across(
        probes, members, ["cell"], find_tile_components, schema, part_size
    )
    edges = materialize(edges, "links")
    degrees = edges.groupBy("a").sum("n_links").toDF("instrument_key", "n_links")
    components = find_connected_components(edges).toDF("instrument_key", "group_key")
    group_sizes = components.groupBy("group_key").agg(
        (count("*") + 1).alias("group_size")
    )
    stock_groups = (
        stocks.join(components, "instrument_key", "left")
        .join(degrees, "instrument_key", "left")
        .withColumn("group_key", coalesce("group_key", "instrument_key"))
    )
    return (
        join_lookup(stock_groups, group_sizes, ["group_key"], "instrument_key", "left")
        .select("instrument_key", "group_key", "group_size", "n_links")
        .fillna({"group_size": 1, "n_links": 0})
    )


def _deduplicate_pairs(pair_mask: np.ndarray, is_self_comparison: bool) -> np.ndarray:
    return np.triu(pair_mask, k=1) if is_self_comparison else pair_mask


def _label_connected_components(adjacency: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Label each row, then each column, of `adjacency` with the minimum key in its component."""
    rows, columns = np.nonzero(adjacency)
    columns = columns + len(adjacency)
    labels = keys.copy()
    while (labels[rows] != labels[columns]).any():
        np.minimum.at(labels, rows, labels[columns])
        np.minimum.at(labels, columns, labels[rows])
    return labels
