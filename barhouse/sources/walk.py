"""Recursive file listing, distributed across the executors."""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from barhouse import schemas
from barhouse.sources import storage

FILE_LISTING_SCHEMA = schemas.table(
    path=schemas.STRING, size=schemas.BIGINT, modified_ns=schemas.BIGINT
)


def arrow_uri(spark: SparkSession, directory: str) -> str:
    """Return a directory URI that tasks can open with Arrow, mapping Hadoop's `s3a` to `s3`."""
    return re.sub("^s3a:", "s3:", storage.as_uri(spark, directory))


def list_files(spark: SparkSession, base_dir: str, subdir: str = "") -> DataFrame:
    """List the relative `path`, `size` and `modified_ns` of files in `base_dir` or its `subdir`.

    Unlike Spark's readers, this includes empty and hidden files. A single task discovers the day
    partitions, whose count is bounded by the date range, and they are then listed in parallel.
    """
    uri = arrow_uri(spark, base_dir)

    def list_entries(directory: str, stop_at_days: bool) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        base_path = base_path.rstrip("/")
        pending_dirs = [directory]
        entries = []
        while pending_dirs:
            selector = fs.FileSelector(
                f"{base_path}/{pending_dirs.pop()}", allow_not_found=True
            )
            for info in filesystem.get_file_info(selector):
                path = info.path.removeprefix(base_path).lstrip("/")
                if info.is_file or (stop_at_days and info.base_name.startswith("day=")):
                    entries.append(
                        {"path": path, "size": info.size, "modified_ns": info.mtime_ns}
                    )
                else:
                    pending_dirs.append(path)
        yield pa.RecordBatch.from_pylist(entries, to_arrow_schema(FILE_LISTING_SCHEMA))

    def expand_day_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(batch["size"].is_valid())
            for directory in batch["path"].filter(batch["size"].is_null()).to_pylist():
                yield from list_entries(directory, stop_at_days=False)

    entries_df = spark.range(1, numPartitions=1).mapInArrow(
        lambda _: list_entries(subdir, True), FILE_LISTING_SCHEMA
    )
    repartitioned_df = entries_df.repartition(spark.sparkContext.defaultParallelism)
    return repartitioned_df.mapInArrow(expand_day_partitions, FILE_LISTING_SCHEMA)
