"""Tests for word tokenization, hashing and text batching."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex

from barhouse.llm import texts as module
from barhouse.llm.texts import ALPHANUMERIC, NOT_SPACE, Texts, WordCache, map_texts
from tests.llm.corpora import collect_sorted_by_id, documents


@given(st.lists(st.text("aAb0_é \n\x00😀", max_size=30), min_size=1, max_size=5))
def test_words_match_regex_and_map_one_to_one_to_hashes(texts):
    batch = Texts.of([text.encode() for text in texts])
    for flags, pattern in [(NOT_SPACE, r"[^ \n]+"), (ALPHANUMERIC, r"[^_ \n\x00]+")]:
        words = batch.words(flags)
        expected = [re.findall(pattern, text) for text in texts]
        strings = words.strings().to_pylist()
        assert strings == sum(expected, []) and words.counts.tolist() == list(
            map(len, expected)
        )
        hashes = words.hashes().tolist()
        assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


def test_long_word_hashes_depend_on_chunk_order_and_length():
    a, b = b"a" * 8, b"b" * 8
    words = Texts.of([a + a + b, a + b + a, b + a + a, a + b, a + b + b"\0"]).words(
        NOT_SPACE
    )
    assert len(set(words.hashes())) == 5


def test_word_cache_computes_each_word_once_and_handles_overflow(monkeypatch):
    computed_words = []

    def compute_lengths(words):
        computed_words.extend(words)
        return pa.array(map(len, words), pa.int64())

    cache = WordCache(compute_lengths)
    assert cache(pa.array(["a", "bb", "a"])).to_pylist() == [1, 2, 1]
    assert cache(pa.array(["ccc", "bb"])).to_pylist() == [3, 2]
    assert computed_words == ["a", "bb", "ccc"]
    monkeypatch.setattr(module, "CACHE_BYTES", 40)
    for size in range(1, 20):
        assert cache(pa.array(["x" * size, "bb", "y" * size])).to_pylist() == [
            size,
            2,
            size,
        ]


def test_map_texts_preserves_length_and_order_across_batches(spark):
    sizes = [0, 5, 3 * module.BATCH_BYTES, 0, module.BATCH_BYTES - 1, 2, 0]
    df = documents(spark, ["x" * size for size in sizes] + [None]).coalesce(1)
    size = map_texts(
        col("text"),
        lambda batches: (pa.array(np.diff(batch.offsets)) for batch in batches),
        "long",
    )
    assert [
        row.size
        for row in collect_sorted_by_id(df.select("doc_id", size.alias("size")))
    ] == [*sizes, 0]


def test_map_texts_replaces_invalid_utf8(spark):
    # This byte sequence is deliberately invalid UTF-8.
    malformed_col = unhex(lit("61FF62")).cast("string")
    round_trip_col = map_texts(
        malformed_col,
        lambda batches: (batch.cut(batch.offsets) for batch in batches),
        "string",
    )
    assert spark.range(1).select(round_trip_col).first()[0] == "a�b"
