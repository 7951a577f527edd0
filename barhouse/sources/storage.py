"""Hadoop file system utilities and temporary storage that survives executor loss."""

import secrets
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, Literal

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from barhouse.session import default_settings

WriteMode = Literal["overwrite", "append", "errorifexists"]

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
COALESCE_BEFORE_CACHING = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

_scoped_temp_dirs: ContextVar[list[tuple[Any, Any]] | None] = ContextVar(
    "made_in_block", default=None
)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    if not filesystem.mkdirs(hadoop_path):
        raise OSError(f"cannot create the folder {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including its file system's scheme and authority."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return `path` as an absolute, percent-encoded URI."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()


def glob(spark: SparkSession, pattern: str, folders_only: bool = False) -> list[str]:
    """Return the paths that match a glob pattern."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, pattern)
    statuses = filesystem.globStatus(hadoop_path) or []
    return [
        status.getPath().toString()
        for status in statuses
        if not folders_only or status.isDirectory()
    ]


def list_committed_versions(spark: SparkSession, prefix: str) -> list[int]:
    """Return each version N with a committed write at `<prefix>N`, in ascending order."""
    name_prefix = prefix.rpartition("/")[2]
    dir_names = (path.split("/")[-2] for path in glob(spark, f"{prefix}*/_SUCCESS"))
    suffixes = (dir_name.removeprefix(name_prefix) for dir_name in dir_names)
    return sorted(int(suffix) for suffix in suffixes if suffix.isdigit())


def publish(spark: SparkSession, staged_path: str, target: str) -> None:
    """Move a staged file or directory to `target`, which must not already exist."""
    filesystem, source = _resolve_hadoop_path(spark, staged_path)
    _, destination = _resolve_hadoop_path(spark, target)
    filesystem.mkdirs(destination.getParent())
    if filesystem.exists(destination) or not filesystem.rename(source, destination):
        raise OSError(f"cannot publish {staged_path} as {target}")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="barhouse-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory under the shared directory, deleted on application exit."""
    temp_dir = f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"
    make_dirs(spark, temp_dir)
    filesystem, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    filesystem.deleteOnExit(hadoop_path)
    if (temp_dirs := _scoped_temp_dirs.get()) is not None:
        temp_dirs.append((filesystem, hadoop_path))
    return temp_dir


@contextmanager
def temporary_work() -> Iterator[None]:
    """Delete this block's temporary directories on exit. Intended for long-running applications."""
    temp_dirs: list[tuple[Any, Any]] = []
    reset_token = _scoped_temp_dirs.set(temp_dirs)
    try:
        yield
    finally:
        _scoped_temp_dirs.reset(reset_token)
        for filesystem, hadoop_path in temp_dirs:
            filesystem.delete(hadoop_path, True)
            filesystem.cancelDeleteOnExit(hadoop_path)


def save_parquet(
    df: DataFrame, path: str, mode: WriteMode = "errorifexists"
) -> DataFrame:
    """Write `df` to `path` as Parquet and read it back. By default, fail if `path` exists."""
    create_writer(df, mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize `df` as Parquet in a temporary directory.

    This truncates the lineage and gives Spark accurate size statistics for join planning.
    """
    return save_parquet(df, f"{create_temp_dir(df.sparkSession, prefix)}/rows")


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate the lineage of `df` with a reliable checkpoint in the shared directory."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[int]:
    """Eagerly cache `df` for the duration of the block and yield its row count."""
    with default_settings(df.sparkSession, COALESCE_BEFORE_CACHING):
        df.persist()
    try:
        yield df.count()
    finally:
        df.unpersist()


def empty(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognises as an empty relation."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with `schema`, or return an empty DataFrame if `path` is missing."""
    if not exists(spark, path):
        return empty(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def create_writer(df: DataFrame, mode: WriteMode) -> DataFrameWriter:
    """Create a writer that emits `_SUCCESS` and never commits files left by a killed write."""
    options = {
        # Versions and batches need the marker to count as committed, so override cluster settings.
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
        # Hadoop commits everything under _temporary/<attempt>, and the attempt ID defaults to 0.
        "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30),
    }
    return df.write.mode(mode).options(**options)


def create_partitioned_writer(
    df: DataFrame, columns: Sequence[str], mode: WriteMode
) -> DataFrameWriter:
    """Create a writer that uses dynamic partition overwrite and writes few files per partition.

    Rebalancing splits large partitions across multiple tasks according to their size.
    """
    df = df.hint("rebalance", *columns)
    return (
        create_writer(df, mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*columns)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the session's broadcast threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    n_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return n_bytes <= sql_conf.autoBroadcastJoinThreshold()
