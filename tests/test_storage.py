"""Tests for working directories and for interrupted and retried warehouse writes."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when, xxhash64

from barhouse import schemas
from barhouse.session import run_concurrently
from barhouse.sources import storage
from barhouse.sources.catalog import create_temp_database
from barhouse.sources.warehouse import Warehouse
from tests.building import make_fact, make_dataframe, make_instrument
from tests.comparing import assert_same_rows
from tests.failing import stopping_after


def mock_cluster_session(conf):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_dir_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert storage.get_shared_dir(session) == "hdfs:///shared"


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_dir(mock_cluster_session({}))


def test_temporary_work_deletes_only_dirs_created_in_scope(spark):
    outer_dir = storage.create_temp_dir(spark, "lasting")
    with storage.temporary_work():
        scoped_dir = storage.create_temp_dir(spark, "passing")
    assert storage.exists(spark, outer_dir) and not storage.exists(spark, scoped_dir)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(5).count, spark.range(2).count]) == [
        5,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(5).count, lambda: 1 / 0])


def test_append_ignores_uncommitted_files_from_aborted_write(spark, warehouse):
    table = warehouse.dim_instrument
    df = make_dataframe(spark, schemas.DIM_INSTRUMENT, [make_instrument(1, "1.T")])
    df.write.parquet(f"{table.location()}/_temporary/0/task_202501150000_0001_m_000000")
    assert table.read().isEmpty()
    table.append(df)
    assert_same_rows(table.read(), df)


def test_failed_replace_preserves_existing_dimension(spark, tmp_path):
    table = Warehouse(
        spark, str(tmp_path / "it's here"), create_temp_database(spark)
    ).dim_instrument
    table.append(
        make_dataframe(
            spark, schemas.DIM_INSTRUMENT, [make_instrument(1, "1.T", name="old")]
        )
    )
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn("name", raise_error("symbol").cast("string"))
        )
    assert (
        table.read().first().name == table.catalog_table().read().first().name == "old"
    )

    table.replace(table.read().withColumn("name", lit("new")))
    table.append(
        make_dataframe(
            spark, schemas.DIM_INSTRUMENT, [make_instrument(2, "2.T", name="added")]
        )
    )
    for stored_df in (table.read(), table.catalog_table().read()):
        assert_same_rows(stored_df.select("name"), [("new",), ("added",)])


def test_replace_commits_with_success_markers_disabled(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    table = Warehouse(session, str(tmp_path)).dim_instrument
    table.replace(
        make_dataframe(session, schemas.DIM_INSTRUMENT, [make_instrument(1, "1.T")])
    )
    assert table.read().count() == 1


@pytest.mark.parametrize("path", ["", "instrument_type=stock", "../dim_date"])
def test_write_empty_requires_single_partition_path(warehouse, path):
    with pytest.raises(ValueError, match="not a single partition"):
        warehouse.facts.write_empty([path])


def test_append_once_is_idempotent_after_partial_publish(spark, warehouse, monkeypatch):
    batch_df = make_dataframe(
        spark,
        schemas.FACTS,
        [make_fact(1, "2025-01-06 09:00"), make_fact(1, "2025-01-07 09:00")],
    )
    with stopping_after(monkeypatch, storage, "publish"):
        warehouse.facts.append_once(batch_df, "first")
    for _ in range(2):
        warehouse.facts.append_once(batch_df, "first")
        assert_same_rows(warehouse.facts.read(), batch_df)
    warehouse.facts.append_once(batch_df, "second")
    assert warehouse.facts.read().count() == 4


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    session.conf.set("spark.sql.shuffle.partitions", "200")
    skewed_day = when(col("id") % 3 == 0, 0).otherwise(col("id") % 50 + 1)
    df = session.range(1_500_000, numPartitions=8).withColumns(
        {"id": xxhash64("id"), "d": skewed_day}
    )
    storage.create_partitioned_writer(df, ["d"], "overwrite").parquet(str(tmp_path))
    assert len(list(tmp_path.glob("d=0/part-*"))) > 1
    assert len(list(tmp_path.glob("d=1/part-*"))) == 1
