"""Tests for best-fit-decreasing packing and for unpacking sequences into documents."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from barhouse.llm.packing import SEGMENT_TOKENS, SequencePacker, best_fit_decreasing
from barhouse.llm.queries import packed_sequences
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

TEXTS = EDGE_CASE_TEXTS + [generate_text(seed, seed) for seed in range(60)]


@given(
    st.integers(1, 33).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n)))
    )
)
def test_best_fit_decreasing_matches_naive_implementation(case):
    capacity, sizes = case
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + size <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + size)
    assignments = best_fit_decreasing(np.array(sizes, np.int64), capacity)
    assert sorted(np.bincount(assignments, sizes)) == sorted(bin_loads)


def unpack_sequences(packer, table):
    """Return token IDs by document, asserting that each sequence's columns are consistent."""
    chunks_by_doc = defaultdict(list)
    matrices = packer.matrix(table["input_ids"]), packer.matrix(table["position_ids"])
    for row, ids, positions in zip(table.to_pylist(), *matrices, strict=True):
        bounds = row["cu_seqlens"]
        n_tokens = row["n_tokens"]
        assert (bounds[0], bounds[-1]) == (0, n_tokens) and not (
            ids[n_tokens:] | positions[n_tokens:]
        ).any()
        segments = zip(
            row["doc_ids"], row["doc_offsets"], bounds[:-1], bounds[1:], strict=True
        )
        for doc_id, offset, start, end in segments:
            assert positions[start:end].tolist() == list(range(end - start))
            chunks_by_doc[doc_id].append((offset, ids[start:end].tolist()))
    assert len(table.group_by(["pack_group", "sequence"]).aggregate([])) == len(table)
    return {
        doc_id: [i for _, ids in sorted(chunks) for i in ids]
        for doc_id, chunks in chunks_by_doc.items()
    }


@pytest.mark.parametrize(("length", "item_bytes"), [(64, 2), (1, 2), (70_000, 4)])
def test_written_sequences_round_trip_all_documents(
    spark, model, tmp_path, length, item_bytes
):
    packer = SequencePacker(model, length, group_tokens=2_000)
    packer.write(documents(spark, TEXTS), str(tmp_path / "packed"))
    expected = model.processor().encode([text or "" for text in TEXTS], add_eos=True)
    assert packer.dtype.itemsize == item_bytes
    assert unpack_sequences(packer, pq.read_table(tmp_path / "packed")) == dict(
        enumerate(expected)
    )


def test_packing_is_independent_of_input_partitioning(spark, model):
    packer = SequencePacker(model, 64, group_tokens=2_000)
    docs_df = documents(spark, TEXTS)
    assert_same_rows(
        packer.pack(docs_df.repartition(5)), packer.pack(docs_df.coalesce(1))
    )


def test_packs_many_duplicate_null_id_rows_in_batches(spark, model):
    packer = SequencePacker(model, 16, group_tokens=10)
    table = packer.pack(documents(spark, [None] * 500, [None] * 500)).toArrow()
    assert unpack_sequences(packer, table) == {None: [model.processor().eos_id()] * 500}


def test_group_size_is_bounded_for_tiny_documents(spark, model):
    packer = SequencePacker(model, 16, group_tokens=100 * SEGMENT_TOKENS)
    groups_df = (
        packer.pack(documents(spark, [""] * 3_000))
        .groupBy("pack_group")
        .sum("n_tokens")
    )
    sizes = [n_documents for _, n_documents in groups_df.collect()]
    assert sum(sizes) == 3_000 and max(sizes) < 150


def test_query_preserves_all_tokens_with_little_padding(
    spark, model, sample_dir, sample_texts
):
    packer = SequencePacker(model)
    table = packed_sequences(spark, sample_dir).toArrow()
    expected = model.processor().encode(sample_texts, add_eos=True)
    assert [
        ids for _, ids in sorted(unpack_sequences(packer, table).items())
    ] == expected
    assert sum(map(len, expected)) > 0.99 * len(table) * packer.length
