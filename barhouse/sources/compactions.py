"""Lake compaction metadata: current locations of compacted partitions and the files they replace.

Run `N` writes its daily partitions to `_compacted/<root>/run=N/` and commits atomically once its
manifest of replaced files, `_compacted/replaced-N`, is complete. No file is moved or deleted.
"""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from barhouse import schemas
from barhouse.sources import storage
from barhouse.sources.layouts import COMPACTED

_REPLACED_FILES_SCHEMA = schemas.table(path=schemas.STRING, size=schemas.BIGINT)


@dataclass(frozen=True)
class CompactionStore:
    """Tracks the compaction runs of the lake in the directory `area`."""

    spark: SparkSession
    area: str

    def runs(self) -> list[int]:
        """Return the committed run IDs in order."""
        return storage.list_committed_versions(self.spark, self._lists)

    def start_run(self) -> int:
        """Reserve a run ID that no earlier run has used, including aborted runs."""
        manifest_paths = storage.glob(self.spark, f"{self._lists}[0-9]*")
        run_id = 1 + max(
            (int(path.rpartition("-")[2]) for path in manifest_paths), default=0
        )
        storage.make_dirs(self.spark, f"{self._lists}{run_id}")
        return run_id

    def finish_run(self, run_id: int, replaced_files: DataFrame) -> None:
        """Commit a run by writing a manifest with the `path` and `size` of each replaced file."""
        manifest = replaced_files.select(*_REPLACED_FILES_SCHEMA.names).hint(
            "rebalance"
        )
        storage.create_writer(manifest, "append").parquet(f"{self._lists}{run_id}")

    def base(self, root: str) -> str:
        """Return the directory that contains the compacted `run=` partitions of `root`."""
        return f"{self.area}/{COMPACTED}/{root}"

    def current_runs(self, root: str) -> dict[str, int]:
        """The run that has each compacted day of a root, such as year=2025/month=01/day=06."""
        committed_runs = set(self.runs())
        paths = (
            storage.glob(self.spark, f"{self.base(root)}/run=*/year=*/*/*")
            if committed_runs
            else []
        )
        matches = (
            re.search(r"/run=(\d+)/(year=[^/]*/[^/]*/[^/]*)$", path) for path in paths
        )
        run_partitions = sorted((int(match[1]), match[2]) for match in matches)
        return {
            partition: run_id
            for run_id, partition in run_partitions
            if run_id in committed_runs
        }

    def in_force(self, files: DataFrame) -> DataFrame:
        """Return the active files, excluding replaced files and the output of uncommitted runs."""
        committed_runs = self.runs()
        file_run_id = regexp_extract("path", rf"^{COMPACTED}/.*/run=(\d+)/", 1)
        files = files.where(file_run_id.isin("", *map(str, committed_runs)))
        if not committed_runs:
            return files
        manifest_paths = (f"{self._lists}{run_id}" for run_id in committed_runs)
        replaced_files = self.spark.read.schema(_REPLACED_FILES_SCHEMA).parquet(
            *manifest_paths
        )
        return files.join(replaced_files, _REPLACED_FILES_SCHEMA.names, "left_anti")

    @property
    def _lists(self) -> str:
        return f"{self.area}/{COMPACTED}/replaced-"
