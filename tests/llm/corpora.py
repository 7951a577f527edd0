"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c",
    "one",
    "Two  words",
    "  Leading and trailing spaces   ",
    "a\x00b \x1f c d e\u0085f",
    "ÄÖÜ İstanbul ǅ ß ΣΑΣ é ﻿mark �",
    "漢字かな交じり文 😀 👩‍👩‍👧 𝔘𝔫𝔦 \U0010ffff",
    "▁ a▁b ▁▁c ▁",
    "<s> </s> <unk> <0x41> ##ing",
    "x" * 3_000,
    "la " * 2_000,
    "a" + " " * 70 + "b",
]


def generate_text(seed, n_words, n_distinct=5_000):
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(n_distinct)) for _ in range(n_words))


def _make_word(number):
    syllables = ("ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "vu", "we")
    return "".join(syllables[int(digit)] for digit in str(number))


def apply_random_edits(text, seed, n_edits):
    """Return the text with words randomly replaced, inserted or deleted."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        replacement = generate_text(rng.random(), rng.choice([0, 1, 1])).split()
        words[index : index + rng.choice([0, 1, 1])] = replacement
    return " ".join(words)


def documents(spark, texts, ids=None):
    """Create a `(doc_id, text)` DataFrame, with IDs starting at 0 unless `ids` is given."""
    ids = range(len(texts)) if ids is None else ids
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table)


def collect_sorted_by_id(df):
    """Collect the rows of a DataFrame, sorted by `doc_id`."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


# Column names that the operators use internally, plus some that require quoting.
CONFLICTING_COLUMNS = "row result score ids spans key rank range shard label size count salt a.b `c".split()


def write_corpus(corpus_dir, rows, labels=(), benchmark=(), vectors=()):
    """Write a corpus of `(doc_id, text, source)` rows, adding conflicting columns to each table."""

    def write_parquet(name, records, **column_types):
        columns = {
            column: pa.array([row[i] for row in records], dtype)
            for i, (column, dtype) in enumerate(column_types.items())
        }
        extra_columns = {
            column: pa.array(["extra"] * len(records), pa.string())
            for column in CONFLICTING_COLUMNS
        }
        pq.write_table(
            pa.table(columns | extra_columns), corpus_dir / f"{name}.parquet"
        )

    long_type, string_type = pa.int64(), pa.string()
    rows = [(*row, row[1] and len(row[1]) or None) for row in rows]
    write_parquet(
        "documents",
        rows,
        doc_id=long_type,
        text=string_type,
        source=string_type,
        n_chars=long_type,
    )
    write_parquet("labels", labels, doc_id=long_type, quality=pa.int32())
    write_parquet("benchmark", benchmark, item_id=long_type, text=string_type)
    write_parquet(
        "embeddings", vectors, vec_id=long_type, embedding=pa.list_(pa.float32())
    )
    return str(corpus_dir)
