"""Tests for the Jaccard similarity join and its R-tree against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest

from barhouse.llm.count_tree import CountTreeJoin
from barhouse.llm.jaccard import JaccardJoin
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
)


def get_shingles(text, n):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - n + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + n]) for start in starts)


def brute_force_similar_pairs(shingle_sets, threshold_percent):
    return [
        (a, b)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and 100 * len(x & y) >= threshold_percent * len(x | y)
    ]


def label_connected_components(n_nodes, edges):
    labels = list(range(n_nodes))
    for a, b in edges:
        low, high = sorted([labels[a], labels[b]])
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def make_near_duplicate_texts():
    """Build near-duplicates around the threshold, chained edits, truncations and boilerplate."""
    base_text = generate_text(1, 120)
    edit_chain = [generate_text(2, 100)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 1 + step % 2))
    texts = [
        *(apply_random_edits(base_text, seed, seed % 5) for seed in range(90)),
        *(
            apply_random_edits(generate_text(3, 200), seed, 2 + seed % 3)
            for seed in range(40)
        ),
        *(" ".join(base_text.split()[:n]) for n in range(1, 120, 4)),
        *(
            f"{generate_text(4, 40)} {generate_text(seed, seed % 12)}"
            for seed in range(100, 150)
        ),
        *(generate_text(seed, 12, n_distinct=2) for seed in range(40)),
        *edit_chain,
        *EDGE_CASE_TEXTS * 2,
        base_text.upper(),
    ]
    random.Random(0).shuffle(texts)
    return texts


def run_tree_join(shingle_sets, spanning):
    tokens = [np.array(sorted(shingles)) for shingles in shingle_sets]
    indices = np.arange(len(shingle_sets))
    join = CountTreeJoin(
        tokens, np.array(list(map(len, shingle_sets))), indices, 80, spanning
    )
    return join, [(min(a, b), max(a, b)) for a, b, _ in join.links(indices, indices)]


def test_tree_join_finds_each_pair_once_with_few_false_candidates():
    shingle_sets = [
        {hash(shingle) for shingle in get_shingles(text, 5)}
        for text in make_near_duplicate_texts()
    ]
    shingle_sets = list(filter(None, shingle_sets))
    join, edges = run_tree_join(shingle_sets, spanning=False)
    assert sorted(edges) == brute_force_similar_pairs(shingle_sets, 80)
    assert join.n_verified - len(edges) < 0.05 * len(shingle_sets) ** 2 / 2


def test_near_duplicate_cluster_needs_one_verification_per_member():
    join, edges = run_tree_join(
        [{*range(100), -n} for n in range(1, 2_001)], spanning=True
    )
    assert join.n_verified == len(edges) == 1_999


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(chunk_shingles=1_000),
        JaccardJoin(2, 55, chunk_shingles=3_000),
    ],
    ids=["usual", "divided cells", "other threshold"],
)
def test_components_match_brute_force(spark, join):
    texts = make_near_duplicate_texts()
    shingle_sets = [get_shingles(text, join.shingle_words) for text in texts]
    labels = label_connected_components(
        len(texts), brute_force_similar_pairs(shingle_sets, join.percent)
    )
    expected = zip(range(len(texts)), map(len, shingle_sets), labels)
    assert_same_rows(join.components(documents(spark, texts)), expected)


def test_pairs_include_all_edges_between_distinct_shingle_sets(spark):
    texts = make_near_duplicate_texts()
    shingle_sets = [get_shingles(text, 5) for text in texts]
    expected = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in brute_force_similar_pairs(shingle_sets, 80)
        if shingle_sets.index(shingle_sets[a]) == a
        and shingle_sets.index(shingle_sets[b]) in (a, b)
    ]
    assert_same_rows(
        JaccardJoin(chunk_shingles=2_000).pairs(documents(spark, texts)), expected
    )


def test_threshold_boundary_is_exact_at_every_set_size(spark):
    texts, expected = [], []
    for n in range(1, 60):
        words = generate_text(n, 5 * n + 4, n_distinct=10**9).split()
        other_words = generate_text(-n - 100, 5 * n + 5, n_distinct=10**9).split()
        texts += map(
            " ".join, [words, words[: 4 * n + 4], other_words, other_words[: 4 * n + 4]]
        )
        expected += [len(expected) + offset for offset in (0, 0, 2, 3)]
    components_df = JaccardJoin().components(documents(spark, texts))
    assert_same_rows(
        components_df.select("doc_id", "component_id"), enumerate(expected)
    )


def test_handles_null_ids_duplicate_ids_and_long_texts(spark):
    long_text = generate_text(1, 200_000)
    short_text = generate_text(2, 50)
    ids = [1, 1, 2, 3, 3, 4, None, None, 5, 6]
    texts = [
        long_text,
        long_text,
        long_text + " end",
        long_text[5:],
        short_text,
        short_text,
        short_text,
        short_text,
        None,
        None,
    ]
    docs_df = documents(spark, texts, ids)
    components_df = JaccardJoin().components(docs_df).select("doc_id", "component_id")
    assert_same_rows(components_df, zip(ids, [1, 1, 1, 1, 1, 1, None, None, 5, 6]))
    expected = [
        (1, long_text),
        (None, short_text),
        (None, short_text),
        (5, None),
        (6, None),
    ]
    assert_same_rows(JaccardJoin().deduplicate(docs_df), expected)
