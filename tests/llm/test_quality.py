"""Tests for document statistics and the discriminant analysis quality classifier."""

import math
import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from barhouse.llm.quality import MIN_VARIANCE, fit_quality, score_quality
from barhouse.llm.queries import quality_scores
from barhouse.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)


def collect_statistics(docs_df):
    rows = collect_sorted_by_id(
        docs_df.select("doc_id", text_statistics(col("text")).alias("point"))
    )
    return np.array([row.point for row in rows])


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int")


def test_statistics_match_hand_computed_example(spark):
    features = collect_statistics(
        documents(spark, ["go go go Home!\nat 42.", None, "go"])
    )
    stats = dict(zip(STATISTICS, features[0]))
    assert (stats["words"], stats["word_length"]) == pytest.approx(
        np.log1p([6, 16 / 6])
    )
    ratios = {
        name: math.sin(stats[name]) ** 2 for name in STATISTICS[2:] if stats[name]
    }
    byte_counts = {"upper_case": 1, "digits": 2, "full_stops": 1, "exclamations": 1}
    word_counts = {
        "lines": 2,
        "short_words": 5,
        "doubled_words": 2,
        "commonest_word": 3,
    }
    word_counts |= {"repeated_words": 2, "repeated_pairs": 1}
    expected = {k: v / 16 for k, v in byte_counts.items()} | {
        k: v / 6 for k, v in word_counts.items()
    }
    assert ratios == pytest.approx(expected) and not features[1].any()


def test_scores_match_regularised_discriminant_formula(spark):
    docs_df = documents(
        spark,
        [generate_text(n, 20 + n % 40, 60 + 40 * (n % 3 > 0)) for n in range(150)],
    )
    labels = np.array([int(n % 3 > 0) for n in range(150)])
    model = fit_quality(
        docs_df, make_labels_df(spark, enumerate(labels.tolist())), 0.3, 0.1
    )
    features = collect_statistics(docs_df)
    n_features = len(STATISTICS)
    samples_by_class = [features[labels == label] for label in (0, 1)]
    scatter_matrices = [
        np.cov(samples.T, bias=True) * len(samples) for samples in samples_by_class
    ]
    pooled_cov = sum(scatter_matrices) / 150
    densities = []
    for samples, scatter in zip(samples_by_class, scatter_matrices):
        blended_cov = (
            0.7 * (scatter + n_features * pooled_cov) / (len(samples) + n_features)
            + 0.3 * pooled_cov
        )
        covariance = 0.9 * blended_cov + np.diag(
            0.1 * blended_cov.diagonal() + MIN_VARIANCE
        )
        deviations = features - samples.mean(axis=0)
        distances = (deviations @ np.linalg.inv(covariance) * deviations).sum(axis=1)
        densities.append(
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.linalg.det(covariance) ** 0.5
        )
    scores = [row.score for row in collect_sorted_by_id(score_quality(docs_df, model))]
    assert scores == pytest.approx(densities[1] / sum(densities), abs=1e-6)


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(0, 1), (0, 1), (1, 1), (2, None), (None, 0), (3, 7)], 0.75)],
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    scored_df = score_quality(
        docs_df, fit_quality(docs_df, make_labels_df(spark, labels))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx(
        [score] * len(EDGE_CASE_TEXTS)
    )


def test_scores_all_edge_case_texts_with_one_example_per_class(spark):
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, generate_text(1, 300_000)])
    rows = collect_sorted_by_id(
        score_quality(
            docs_df, fit_quality(docs_df, make_labels_df(spark, [(1, 0), (6, 1)]))
        )
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert rows[0].score == rows[1].score < rows[6].score


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    rows = collect_sorted_by_id(quality_scores(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    predictions = {row.doc_id: row.predicted for row in rows if row.held_out}
    held_out = [label for label in labels if label["doc_id"] in predictions]
    for quality in (0, 1):
        class_predictions = [
            predictions[label["doc_id"]]
            for label in held_out
            if label["quality"] == quality
        ]
        assert class_predictions.count(quality) >= 0.9 * len(class_predictions) > 0

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    rescored_rows = collect_sorted_by_id(quality_scores(spark, str(tmp_path)))
    assert [row.score for row in rescored_rows] == pytest.approx(
        [row.score for row in rows], abs=1e-9
    )
