"""Tests for benchmark decontamination against a brute-force sliding-window search."""

import re

import pytest

from barhouse.llm import decontamination
from barhouse.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)


def words_of(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlaps(text, items, window):
    words = words_of(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in enumerate(map(words_of, items)):
        width = min(window, len(item_words))
        windows = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + width]) in windows:
                hit_positions.update(range(i, i + width))
                item_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(item_ids)


def benchmark(spark, texts, ids=None):
    return documents(spark, texts, ids).withColumnRenamed("doc_id", "item_id")


def assert_matches_brute_force(spark, texts, items, window=10, gram=6):
    result_df = find_contamination(
        documents(spark, texts), benchmark(spark, items), window, gram
    )
    for row, text in zip(collect_sorted_by_id(result_df), texts, strict=True):
        hit_positions = [
            position for span in row.spans for position in range(span.start, span.end)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == brute_force_overlaps(
            text, items, window
        )
        assert row.n_hit == len(hit_positions)
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))


def test_finds_all_overlaps_of_at_least_ten_words_and_ignores_shorter_ones(spark):
    item_words = generate_text(1, 40).split()
    excerpts = [" ".join(item_words[i : i + n]) for i in range(31) for n in (9, 10, 17)]
    texts = [
        f"{generate_text(n + 2, n % 7)} {excerpt.upper()}, {generate_text(n + 200, n % 3)}"
        for n, excerpt in enumerate(excerpts)
    ]
    assert_matches_brute_force(spark, texts, ["; ".join(item_words)])


@pytest.mark.parametrize(("window", "gram"), [(10, 6), (10, 1), (10, 10), (4, 2)])
def test_handles_repetitive_texts_and_short_items(spark, window, gram):
    texts = [
        generate_text(seed, seed, n_distinct=2) for seed in range(80)
    ] + EDGE_CASE_TEXTS
    items = [
        generate_text(100 + seed, seed, n_distinct=2) for seed in range(5, 25)
    ] + EDGE_CASE_TEXTS
    assert_matches_brute_force(spark, texts, items, window, gram)


def test_saturated_filter_misses_no_matches(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "FILTER_BITS", 6)
    items = [generate_text(seed, 60) for seed in range(20)]
    assert_matches_brute_force(
        spark, [generate_text(seed, 30) for seed in range(10, 30)], items
    )


def test_phrase_shared_by_many_items_and_documents_avoids_join_explosion(spark):
    instruction, n = generate_text(1, 30), 30_000
    texts = [f"{instruction} document{i}" for i in range(n)] + [generate_text(2, 30)]
    benchmark_df = benchmark(spark, [f"{instruction} item{i}" for i in range(n)])
    assert_same_rows(
        drop_contaminated(documents(spark, texts), benchmark_df), [(n, texts[n])]
    )
    repetitive_df = documents(spark, [f"{instruction} and " * 2_000])
    (row,) = find_contamination(repetitive_df, benchmark_df).collect()
    assert (row.n_hit, len(row.spans), row.item_ids) == (60_000, 2_000, list(range(n)))


def test_checks_full_text_of_each_row_independently(spark):
    leaked_text = generate_text(1, 12)
    clean_text = generate_text(2, 200_000)
    rows = [
        (1, leaked_text),
        (1, clean_text),
        (None, leaked_text),
        (None, None),
        (2, f"{clean_text} {leaked_text}"),
        (3, ""),
        (3, ""),
    ]
    docs_df = documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    benchmark_df = benchmark(
        spark, [leaked_text, leaked_text, leaked_text], [7, 7, None]
    )
    contaminated_df = (
        find_contamination(docs_df, benchmark_df)
        .where("n_hit > 0")
        .select("doc_id", "n_hit", "item_ids")
    )
    assert_same_rows(contaminated_df, [(1, 12, [7]), (None, 12, [7]), (2, 12, [7])])
    assert_same_rows(
        drop_contaminated(docs_df, benchmark_df),
        [(1, clean_text), (None, None), (3, ""), (3, "")],
    )
