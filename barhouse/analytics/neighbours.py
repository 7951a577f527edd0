"""Approximate nearest neighbour search over daily stock returns.

K-means clusters the return vectors into cells. Each stock probes the cells nearest first, doubling
the probe depth each round, until the depth is several times that of its deepest neighbour. A stock
in a tight cluster therefore converges in one round, while an outlier probes as many cells as
needed. All reported cosine similarities are exact.
"""

import logging
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    lit,
    posexplode,
    row_number,
    size,
)

from barhouse import schemas
from barhouse.operators.cells import Cells, normalize_rows
from barhouse.operators.daily import compute_stock_returns
from barhouse.operators.tiles import compare_across
from barhouse.operators.vectors import get_distinct_days, return_series, to_matrix
from barhouse.sources.storage import empty, materialize

log = logging.getLogger(__name__)

INITIAL_PROBE_CELLS = 8
# A factor of 2 misses 20% of the neighbours when returns are pure noise.
DEPTH_FACTOR = 4

# `probe` is the zero-based rank of the neighbour's cell by distance from the stock.
_CANDIDATE_SCHEMA = schemas.table(
    instrument_key=schemas.BIGINT,
    neighbour_key=schemas.BIGINT,
    similarity=schemas.DOUBLE,
    probe=schemas.INT,
)


def find_nearest_stocks(
    facts: DataFrame, n_neighbours: int = 5, min_days: int = 20
) -> DataFrame:
    """Rank the top `n_neighbours` by similarity for each stock with at least `min_days` returns."""
    pending = _build_unit_vectors(facts, min_days)
    cells = Cells.fit(pending)
    members = materialize(_assign_probe_cells(pending, cells, 0, 1), "cell-members")
    candidates = empty(facts.sparkSession, _CANDIDATE_SCHEMA)
    converged = []
    depth = 0
    while n_pending := pending.count():
        start = depth
        depth = max(2 * depth, INITIAL_PROBE_CELLS)
        log.info(
            "%d stocks search up to %d of %d cells",
            n_pending,
            depth,
            len(cells.centres),
        )
        new_candidates = _search(
            _assign_probe_cells(pending, cells, start, depth), members, n_neighbours
        )
        stock_window = Window.partitionBy("instrument_key")
        is_deep_enough = (F.max("probe").over(stock_window) + 1) * DEPTH_FACTOR <= depth
        is_done = (count("*").over(stock_window) == n_neighbours) & is_deep_enough
        candidates = _best(candidates.union(new_candidates), n_neighbours).withColumn(
            "is_done", is_done
        )
        candidates = materialize(candidates, "neighbours")
        converged.append(candidates.where("is_done").select(*_CANDIDATE_SCHEMA.names))
        pending = pending.join(converged[-1], "instrument_key", "left_anti")
        pending = pending.where(lit(depth < len(cells.centres)))
        candidates = candidates.where("NOT is_done").select(*_CANDIDATE_SCHEMA.names)
    ranked = _best(reduce(DataFrame.union, converged, candidates), n_neighbours)
    return ranked.select("instrument_key", "rank", "neighbour_key", "similarity")


def _build_unit_vectors(facts: DataFrame, min_days: int) -> DataFrame:
    is_eligible = (size("days") >= min_days) & exists("returns", lambda x: x != 0)
    series = materialize(
        return_series(compute_stock_returns(facts)).where(is_eligible), "return-series"
    )
    days = get_distinct_days(series)

    def normalize_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["instrument_key"]].assign(
                vector=list(normalize_rows(to_matrix(batch, days)))
            )

    vectors = series.mapInPandas(
        normalize_batches, "instrument_key bigint, vector array<double>"
    )
    return materialize(vectors, "return-vectors")


def _assign_probe_cells(
    vectors: DataFrame, cells: Cells, start: int, end: int
) -> DataFrame:
    """Explode vectors to one row per `cell` whose distance rank (`probe`) is in [start, end)."""
    cell_lists = materialize(
        vectors.withColumn("cells", cells.nearest(start, end)), "cell-lists"
    )
    probes = cell_lists.select(
        *vectors.columns, posexplode("cells").alias("probe", "cell")
    )
    return probes.withColumn("probe", col("probe") + start)


def _best(candidates: DataFrame, n_neighbours: int) -> DataFrame:
    rank_window = Window.partitionBy("instrument_key").orderBy(
        desc("similarity"), "neighbour_key"
    )
    ranked = candidates.withColumn("rank", row_number().over(rank_window))
    return ranked.where(col("rank") <= n_neighbours)


def _search(probes: DataFrame, members: DataFrame, n_neighbours: int) -> DataFrame:
    """Return each probe's top `n_neighbours` candidates from every tile of its cell."""

    def find_nearest_in_tile(
        stocks: pd.DataFrame, tile_members: pd.DataFrame
    ) -> pd.DataFrame:
        tile_members = tile_members.sort_values("instrument_key")
        keys = stocks["instrument_key"].to_numpy()
        member_keys = tile_members["instrument_key"].to_numpy()
        # Round so identical vectors tie even if the matrix product sums them in different orders.
        similarities = np.round(
            np.stack(stocks["vector"]) @ np.stack(tile_members["vector"]).T, 13
        )
        similarities[keys[:, None] == member_keys] = -np.inf
        rows, matches = np.arange(len(keys)), []
        for _ in range(n_neighbours):
            top_indices = similarities.argmax(axis=1)
            match_cols = (
                keys,
                member_keys[top_indices],
                similarities[rows, top_indices],
                stocks["probe"].to_numpy(),
            )
            matches.append(pd.DataFrame(dict(zip(_CANDIDATE_SCHEMA.names, match_cols))))
            similarities[rows, top_indices] = -np.inf
        candidates = pd.concat(matches)
        return candidates[candidates["similarity"] > -np.inf]

    return compare_across(
        probes, members, ["cell"], find_nearest_in_tile, _CANDIDATE_SCHEMA.toDDL()
    )
