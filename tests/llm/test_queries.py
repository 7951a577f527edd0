"""Tests for all corpus queries and the pipeline on sample data, edge cases and empty tables."""

import re

import pytest

import corpus_pipeline
from barhouse.llm import queries, sql
from barhouse.llm.tables import read_table, stage_table
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    write_corpus,
)
from tests.planning import executed_plans

ONE_ROW_PER_DOCUMENT = [
    queries.sentencepiece_round_trip,
    queries.license_scan,
    queries.jaccard_components,
    queries.stratified_shards,
    queries.word_piece_counts,
    queries.benchmark_contamination,
    queries.quality_scores,
    queries.personal_data_spans,
]
QUERIES = [*ONE_ROW_PER_DOCUMENT, queries.exact_top_k, queries.packed_sequences]
NATIVE_QUERIES = [queries.stratified_shards, queries.personal_data_spans]

# The email address is synthetic.
EDGE_CASE_ROWS = [
    *((doc_id, text, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    *[(-1, "write to kim@example.com", "a"), (None, "no id", "a"), (None, None, None)]
    * 2,
    (2**63 - 1, generate_text(1, 100_000), ""),
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    labels = [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (None, 1), (99, 0)]
    benchmark = [(1, "two words"), (1, "two words"), (2, None), (None, "one"), (3, "")]
    vectors = [
        (0, [1.0, 2.0]),
        (1, [1.0]),
        (1, [1.0]),
        (20, None),
        (None, [1.0]),
        (2, [None]),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), EDGE_CASE_ROWS, labels, benchmark, vectors
    )


@pytest.fixture(scope="module")
def no_rows_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no-rows"), [])


@pytest.mark.parametrize(
    "name", ["exact_top_k", "jaccard_components", "benchmark_contamination"]
)
def test_queries_match_reference_sql(spark, sample_dir, name):
    result_df = getattr(queries, name)(spark, sample_dir)
    assert_matches_sql(result_df, sample_dir, getattr(sql, name.upper()))


@pytest.mark.parametrize("query", QUERIES)
def test_queries_handle_edge_case_rows_with_scalable_plans(
    spark, model, odd_dir, query
):
    with executed_plans(spark) as plans:
        rows = query(spark, odd_dir).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) if query in ONE_ROW_PER_DOCUMENT else rows
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", "".join(plans)
    )
    assert query not in NATIVE_QUERIES or not re.search(
        "Python|Pandas|Arrow", "".join(plans)
    )


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, model, no_rows_dir, query):
    assert query(spark, no_rows_dir).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_preserve_columns(
    spark, model, odd_dir, name, stage
):
    docs_df = read_table(spark, odd_dir, "documents")
    result_df = stage(spark, docs_df, odd_dir)
    rows = result_df.collect()
    assert rows if name != "sentencepiece" else len(rows) == len(EDGE_CASE_ROWS)
    if name != "sentencepiece":
        assert result_df.dtypes == docs_df.dtypes
        assert {value for r in rows for value in r[4:]} == {"extra"}


def test_each_stage_removes_only_the_expected_data(spark, model, tmp_path):
    clean_texts = [generate_text(n, 150 + n) for n in range(60)]
    low_quality_texts = [
        generate_text(n, 150).upper().replace(" ", "!! ") for n in range(100, 130)
    ]
    # The email address is synthetic.
    benchmark_text = generate_text(200, 12)
    pii_text = generate_text(201, 160) + " kim@example.com"
    injected_texts = [
        clean_texts[0],
        apply_random_edits(clean_texts[1], 1, 1),
        f"{generate_text(202, 150)} {benchmark_text}",
        pii_text,
    ]
    rows = [
        (doc_id, text, "web")
        for doc_id, text in enumerate(clean_texts + low_quality_texts + injected_texts)
    ]
    labels = [(doc_id, int(text not in low_quality_texts)) for doc_id, text, _ in rows]
    corpus_dir = write_corpus(tmp_path, rows, labels, [(0, benchmark_text)])

    docs_df, remaining_ids = read_table(spark, corpus_dir, "documents"), set(
        range(len(rows))
    )
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [range(60, 90), [90, 91], [92], [], []]
    ):
        docs_df, remaining_ids = stage_table(
            stage(spark, docs_df, corpus_dir), name
        ), remaining_ids - set(removed_ids)
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(
            remaining_ids
        ), name
    decoded = {
        row.doc_id: model.processor().decode(row.ids) for row in docs_df.collect()
    }
    assert decoded == dict(enumerate(clean_texts)) | {
        93: pii_text.replace("kim@example.com", "[EMAIL]")
    }
