"""A merge-on-read Parquet table, partitioned by day, for streaming upserts."""

import re
from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, max_by, to_date, when
from pyspark.sql.types import StructType

from barhouse import schemas
from barhouse.functions.times import EPOCH
from barhouse.session import PARTITION_DISCOVERY_SETTINGS, default_settings
from barhouse.sources import storage

_REVISION_PATH_PATTERN = re.compile(r"/day=([^/]+)/revision=(\d+)-(changes|whole)$")


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that stores per-batch revisions and resolves the latest row per key on read.

    Rows are partitioned by the date of the `time` column, which is part of the key. Without `time`,
    all rows share one partition. Each batch adds a revision directory to the partitions it changes.
    Once a partition has `max_revisions` directories to read, the next batch compacts it into a full
    snapshot, and readers skip earlier revisions. The cost of a batch therefore depends on the size
    of the affected partitions, not on the length of the history.

    Replaying a batch overwrites its directories, and readers ignore uncommitted batches, so a
    restart neither loses nor duplicates rows.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: tuple[str, ...]
    time: str | None = None
    max_revisions: int = 16

    def days_of(self, df: DataFrame) -> list[date]:
        """Return the distinct partition dates in `df`. Only one row per day is collected."""
        return [day for (day,) in df.select(self._day()).distinct().collect()]

    def upsert(self, df: DataFrame, batch_id: int, days: Collection[date]) -> None:
        """Upsert a batch with one row per key into `days`. A true `removed` deletes the key."""
        day_paths = self._folders(days, batch_id)
        days_to_compact = [
            day for day in day_paths if len(day_paths[day]) >= self.max_revisions
        ]
        revisions = self._marked(df, batch_id)
        if days_to_compact:
            unchanged = self.read(days_to_compact, batch_id).join(
                df, list(self.key), "left_anti"
            )
            revisions = revisions.union(self._marked(unchanged, batch_id))
        kind = when(self._day().isin(days_to_compact), "whole").otherwise("changes")
        partition_cols = {
            "day": self._day(),
            "revision": concat(lit(f"{batch_id}-"), kind),
        }
        writer = storage.create_partitioned_writer(
            revisions.withColumns(partition_cols), list(partition_cols), "overwrite"
        )
        writer.parquet(self.path)
        storage.make_dirs(self.spark, self._marker(batch_id))

    def read(
        self, days: Collection[date] | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the latest row per key, optionally limited to `days` and batch ids < `before`."""
        revisions = self.revisions(days, before)
        value_cols = [name for name in revisions.columns if name not in self.key]
        latest_values = (max_by(name, "batch_id").alias(name) for name in value_cols)
        current = (
            revisions.groupBy(*self.key).agg(*latest_values).where(~col("removed"))
        )
        return current.select(*self.schema.names)

    def revisions(
        self, days: Collection[date] | None = None, before: int | None = None
    ) -> DataFrame:
        """Like `read`, but include superseded rows and tombstones, which avoids a shuffle."""
        file_schema = schemas.extend_schema(
            self.schema, removed=schemas.BOOLEAN, batch_id=schemas.BIGINT
        )
        paths = [
            path
            for day_paths in self._folders(days, before).values()
            for path in day_paths
        ]
        if not paths:
            return storage.empty(self.spark, file_schema)
        with default_settings(self.spark, PARTITION_DISCOVERY_SETTINGS):
            return self.spark.read.schema(file_schema).parquet(*paths)

    def _day(self) -> Column:
        return to_date(self.time) if self.time else lit(EPOCH)

    def _marked(self, df: DataFrame, batch_id: int) -> DataFrame:
        removed = col("removed") if "removed" in df.columns else lit(False)
        metadata_cols = removed.alias("removed"), lit(batch_id).cast("bigint").alias(
            "batch_id"
        )
        return df.select(*self.schema.names, *metadata_cols)

    def _marker(self, batch_id: int) -> str:
        return f"{self.path}/_finished/{batch_id}"

    def _folders(
        self, days: Collection[date] | None, before: int | None
    ) -> dict[date, list[str]]:
        """Return each day's revision directories, starting from its latest full snapshot."""
        patterns = (
            f"{self.path}/day={day}/revision=*"
            for day in ("*" if days is None else days)
        )
        matches = [
            _REVISION_PATH_PATTERN.search(path)
            for pattern in patterns
            for path in storage.glob(self.spark, pattern)
        ]
        matches.sort(key=lambda match: int(match[2]))
        if before is None and matches:
            # Batches run sequentially, so only the last one can be uncommitted.
            last_id = int(matches[-1][2])
            before = (
                last_id + 1
                if storage.exists(self.spark, self._marker(last_id))
                else last_id
            )
        paths_by_day = defaultdict(list)
        for match in (m for m in matches if int(m[2]) < before):
            day_paths = paths_by_day[date.fromisoformat(match[1])]
            if match[3] == "whole":
                day_paths.clear()
            day_paths.append(match.string)
        return paths_by_day
