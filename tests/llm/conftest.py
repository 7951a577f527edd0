"""Shared fixtures for the corpus tests."""

import os

import pyarrow.parquet as pq
import pytest

from barhouse.llm.pieces import PieceModel


@pytest.fixture(scope="session")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name the folder of the tokenizers")
    return PieceModel.load()


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Return the sample corpus texts, sorted by `doc_id`."""
    return (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
