"""Unpack a table of whole files, such as a backup or export, into a directory."""

import logging
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barhouse.sources import storage
from barhouse.sources.walk import arrow_uri

log = logging.getLogger(__name__)

# Matches absolute paths, segments such as `..`, and characters not allowed in Hadoop paths.
UNSAFE_PATH = r"(^|/)\.{0,2}(/|\z)|[:\\\p{Cntrl}]"


def unpack_files(files: DataFrame, output_dir: str) -> DataFrame:
    """Write each row's `content`, byte for byte, to its `path` under `output_dir`.

    Executors write each file to a hidden temporary path and then rename it, so task retries are
    idempotent and streams never read a partial file. Unsafe paths are skipped with a warning to
    prevent path traversal. Returns the `path` of each rejected file.
    """
    spark = files.sparkSession
    storage.make_dirs(spark, output_dir)
    uri = arrow_uri(spark, output_dir)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_dir = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                target_path = f"{base_dir}/{path}"
                parent_dir = target_path.rpartition("/")[0]
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
                filesystem.create_dir(parent_dir)
                with filesystem.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                filesystem.move(temp_path, target_path)
            yield batch.select(["path"])

    is_unsafe = col("path").rlike(UNSAFE_PATH)
    safe_files = files.where(~is_unsafe).select("path", "content")
    safe_files.mapInArrow(write_batches, "path string").write.format("noop").mode(
        "append"
    ).save()
    rejected = files.where(is_unsafe).select("path")
    if n_rejected := rejected.count():
        log.warning("%d files have unsafe paths and were not unpacked", n_rejected)
    return rejected
