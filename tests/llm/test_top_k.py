"""Tests for cover trees and exact top-k search, using brute force as the reference."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from barhouse.llm.cover_tree import BASE, CoverTree, DualTreeSearch
from barhouse.llm.top_k import quantize, build_candidate_tiles, top_inner_products
from tests.comparing import assert_same_rows


def brute_force_top_k(queries, data, k):
    rows = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i) for i, v in data if i != query_id
        ]
        rows += [
            (query_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


def generate_clustered_vectors(n, dimensions, spread, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-1_000, 1_000, (20, dimensions))
    return centres[rng.integers(0, 20, n)] + rng.integers(
        -spread, spread + 1, (n, dimensions)
    )


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    points = generate_clustered_vectors(1_000, 5, 100)
    tree = CoverTree(points)
    assert sorted(tree.order) == list(range(len(points)))
    for node, centre in enumerate(tree.centre):
        members = tree.members(np.array([node]))
        assert (
            np.linalg.norm(points[members] - points[centre], axis=1).max()
            <= tree.radius[node]
        )
        children = tree.first_child[node] + np.arange(tree.n_children[node])
        if len(children):
            centres = points[tree.centre[children]]
            max_child_radius = tree.radius[node] / BASE
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)
            assert (
                tree.centre[children[0]] == centre
                and (tree.radius[children] <= max_child_radius).all()
            )
            assert (
                distances[~np.eye(len(children), dtype=bool)] > max_child_radius
            ).all()
            assert tree.members(children).tolist() == members.tolist()


@pytest.mark.parametrize(
    "points",
    [
        generate_clustered_vectors(600, 4, 50),
        generate_clustered_vectors(600, 40, 2_000),
        generate_clustered_vectors(600, 3, 0),
        np.random.default_rng(1).integers(-1, 2, (600, 4)),
        generate_clustered_vectors(300, 3, 2) + 2**30,
        np.zeros((60, 2), np.int64),
        generate_clustered_vectors(4, 2, 9),
    ],
    ids=[
        "clusters",
        "no structure",
        "copies",
        "ties",
        "beyond doubles",
        "zeros",
        "few",
    ],
)
def test_dual_tree_search_matches_brute_force(points):
    ids = np.random.default_rng(2).permutation(len(points)) - 10
    result = DualTreeSearch(ids[::3], points[::3], ids, points, 7).run()
    rows = list(zip(ids.tolist(), points.tolist()))
    expected = [
        (query_id, i, score)
        for query_id, _, i, score in brute_force_top_k(rows[::3], rows, 7)
    ]
    assert_same_rows(zip(*(column.tolist() for column in result)), expected)


def test_dual_tree_search_prunes_most_pairs_on_clustered_data():
    points = generate_clustered_vectors(8_000, 8, 30)
    ids = np.arange(8_000)
    search = DualTreeSearch(ids[::4], points[::4], ids, points, 5)
    search.run()
    assert search.n_scored < 0.15 * 2_000 * 8_000


def test_blocked_search_matches_brute_force_with_edge_case_vectors(spark):
    rows = list(enumerate(generate_clustered_vectors(200, 3, 1).tolist())) + [
        (200, []),
        (201, [5]),
        (202, [1] * 9),
    ]
    excluded_rows = [
        (None, [1]),
        (300, None),
        (301, [1, None]),
        (302, [2**40]),
        (201, [4]),
        rows[0],
    ]
    vectors_df = spark.createDataFrame(
        rows + excluded_rows, "vec_id long, vector array<long>"
    )
    assert_same_rows(
        top_inner_products(vectors_df, vectors_df, 12, block_rows=50),
        brute_force_top_k(rows, rows, 12),
    )


def test_dual_tree_search_drops_scores_below_per_query_threshold():
    points = generate_clustered_vectors(400, 4, 50)
    ids = np.arange(400)
    rows = list(zip(ids.tolist(), points.tolist()))
    top_k = brute_force_top_k(rows, rows, 7)
    thresholds = np.array([score for _, rank, _, score in top_k if rank == 3])
    result = DualTreeSearch(ids, points, ids, points, 7, thresholds).run()
    expected = [
        (query_id, i, score)
        for query_id, _, i, score in top_k
        if score >= thresholds[query_id]
    ]
    assert_same_rows(zip(*(column.tolist() for column in result)), expected)


def test_candidate_tiles_prune_distant_blocks_and_cap_block_size_under_skew(spark):
    points = generate_clustered_vectors(1_200, 16, 10)
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    queries_df = vectors_df.where("vec_id % 2 = 0")
    tiles_df = build_candidate_tiles(queries_df, vectors_df, 3, block_rows=60)
    side_counts = tiles_df.groupBy("query_block", "block", "is_query").count().collect()
    assert max(row["count"] for row in side_counts) <= 60
    assert len(side_counts) / 2 < 0.5 * (600 / 60) * (1_800 / 60)
    assert_same_rows(
        top_inner_products(queries_df, vectors_df, 3, block_rows=60),
        brute_force_top_k(rows[::2], rows, 3),
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.5, -0.01, 0.0],
        [1.0, None],
        [float("nan")],
        [float("-inf")],
        [1e30],
        None,
        [],
    ]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "v array<float>"
    )
    result = [row[0] for row in vectors_df.select(quantize(col("v"), 64)).collect()]
    assert result == [[32, -1, 0], None, None, None, None, None, []]
