"""Tests for stratified sharding."""

import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from barhouse.llm.queries import stratified_shards
from barhouse.llm.sharding import assign_shards, write_shards
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import collect_sorted_by_id

SOURCES = ["hot"] * 1_000 + ["warm"] * 333 + [None] * 100 + ["null"] * 50 + ["rare"] * 3


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(list(enumerate(SOURCES)), "doc_id long, source string")


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_shards_are_balanced_and_prefixes_match_source_distribution(rows):
    shards = group_by_shard(assign_shards(rows, 7).collect())
    assert sorted(map(len, shards.values())) == [212] * 5 + [213] * 2
    for prefix in (shard[:end] for shard in shards.values() for end in (20, 100, None)):
        counts = Counter(row.source for row in prefix)
        for source, total in Counter(SOURCES).items():
            assert abs(counts[source] - len(prefix) * total / len(SOURCES)) < 2.5


def test_order_depends_only_on_seed(spark, rows):
    baseline_rows = collect_sorted_rows(assign_shards(rows, 7))
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    reordered_df = other_session.createDataFrame(
        list(enumerate(SOURCES))[::-1], rows.schema
    ).repartition(5)
    assert_same_rows(assign_shards(reordered_df, 7), baseline_rows)
    assert (
        len(
            set(collect_sorted_rows(assign_shards(rows, 7, seed=1)))
            & set(baseline_rows)
        )
        < 20
    )


def test_handles_duplicate_rows_null_ids_and_more_shards_than_rows(spark):
    edge_case_df = spark.createDataFrame(
        [(1, "a")] * 3 + [(None, None)] * 2, "doc_id long, source string"
    )
    assert sorted(
        map(len, group_by_shard(assign_shards(edge_case_df, 2).collect()).values())
    ) == [2, 3]
    assert (
        list(
            map(len, group_by_shard(assign_shards(edge_case_df, 24).collect()).values())
        )
        == [1] * 5
    )


def test_written_shards_are_sorted_by_slot(rows, tmp_path):
    write_shards(assign_shards(rows, 3), str(tmp_path / "shards"))
    for shard, size in enumerate([496, 495, 495]):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(size))


def test_manifest_has_size_and_checksum_for_every_document(
    spark, sample_dir, sample_texts
):
    rows = collect_sorted_by_id(stratified_shards(spark, sample_dir))
    contents = [text.encode() for text in sample_texts]
    assert [(r.size, r.text_crc32) for r in rows] == [
        (len(c) + 8, zlib.crc32(c)) for c in contents
    ]
    sizes = list(map(len, group_by_shard(rows).values()))
    assert len(sizes) == 24 and max(sizes) - min(sizes) <= 1
