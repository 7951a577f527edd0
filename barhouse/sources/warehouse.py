"""The Parquet star schema. Supports one writer at a time; rerun an interrupted job to recover."""

import re
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, lit
from pyspark.sql.types import StructType

from barhouse import schemas
from barhouse.functions.symbols import instrument_key
from barhouse.functions.times import folder_date
from barhouse.session import run_concurrently
from barhouse.sources import storage
from barhouse.sources.catalog import ExternalTable
from barhouse.sources.journal import Journal

_PARTITION_LIST_SCHEMA = schemas.table(path=schemas.STRING)


class UnfinishedRewriteError(RuntimeError):
    """A table rewrite was interrupted, and its job must be rerun before any other write."""


@dataclass(frozen=True)
class StoredTable:
    """A Parquet table stored at `base/name`, registered in `database` if one is given."""

    spark: SparkSession
    base: str
    name: str
    schema: StructType
    partition_columns: tuple[str, ...] = ()
    database: str | None = None

    def location(self) -> str:
        """Return the table's data directory."""
        return f"{self.base}/{self.name}"

    def read(self) -> DataFrame:
        """Read the table's current contents."""
        return storage.read_parquet(self.spark, self.location(), self.schema)

    def catalog_table(self) -> ExternalTable:
        """Return the table's catalog entry."""
        if self.database is None:
            raise ValueError(f"{self.name} belongs to no database")
        return ExternalTable(
            self.spark,
            self.database,
            self.name,
            self.location(),
            self.schema,
            self.partition_columns,
        )

    def register(self) -> None:
        """Create the table if it does not exist, and sync the catalog with the stored data."""
        if self.database is None:
            storage.make_dirs(self.spark, self.location())
        else:
            self.catalog_table().register()


class Dimension(StoredTable):
    """An unpartitioned table that supports appends and occasional full replacement.

    Each replacement is written to a new sibling directory `<name>.v<N>` and becomes visible only
    once committed. Earlier versions are retained for active readers.
    """

    def version(self) -> int:
        """Return the latest committed version, or 0 if the table has never been replaced."""
        return max(
            storage.list_committed_versions(self.spark, self._version_prefix()),
            default=0,
        )

    def location(self) -> str:
        version = self.version()
        return f"{self._version_prefix()}{version}" if version else super().location()

    def append(self, df: DataFrame) -> None:
        """Append `df` without modifying existing rows."""
        storage.create_writer(self._arranged(df), "append").parquet(self.location())
        self.register()

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with `df` if they differ. `df` may read from this table."""
        df = storage.materialize(df.select(*self.schema.names), self.name)
        signed_rows = df.withColumn("surplus", lit(1)).union(
            self.read().select("*", lit(-1))
        )
        count_diffs = signed_rows.groupBy(*self.schema.names).agg(
            F.sum("surplus").alias("surplus")
        )
        if count_diffs.where(col("surplus") != 0).isEmpty():
            self.register()
        else:
            self.add_version(df)

    def add_version(self, df: DataFrame) -> None:
        """Write `df` as a new version without comparing it to the current contents."""
        version_dir = f"{self._version_prefix()}{self.version() + 1}"
        storage.create_writer(self._arranged(df), "overwrite").parquet(version_dir)
        self.register()

    def register(self) -> None:
        super().register()
        if self.database is not None and self.version():
            self.catalog_table().relocate(self.location())

    def _version_prefix(self) -> str:
        return f"{self.base}/{self.name}.v"

    def _arranged(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).hint("rebalance")


class PartitionedTable(StoredTable):
    """A table that supports partition-level writes."""

    def partition_path(self) -> Column:
        """Return each row's relative partition path, such as `year=2025/month=1`."""
        segments = (concat_ws("=", lit(name), name) for name in self.partition_columns)
        return concat_ws("/", *segments)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the partition paths in `df`. Their count is bounded by the date range."""
        partitions = df.select(*self.partition_columns).distinct()
        return {path for (path,) in partitions.select(self.partition_path()).collect()}

    def read_partitions(self, paths: Iterable[str]) -> DataFrame:
        """Read the given partitions, pruning all others."""
        return self.read().where(self.partition_path().isin(sorted(paths)))

    def write(self, df: DataFrame, mode: storage.WriteMode = "overwrite") -> None:
        """Overwrite or append to the partitions present in `df`, leaving the others unchanged."""
        self.check_writable()
        self._writer(df, mode).save(self.location())
        self.register()

    def write_empty(self, paths: Iterable[str]) -> None:
        """Truncate the given partitions, which the dynamic overwrite in `write` cannot do."""
        self.check_writable()
        self._empty(paths)
        self.register()

    def check_writable(self, job: str | None = None) -> None:
        """Raise if any job other than `job` has an unfinished rewrite."""
        if (
            pending_rewrite := self._rewrites().unfinished()
        ) and pending_rewrite.job != job:
            raise UnfinishedRewriteError(
                f"run {pending_rewrite.job} again before writing to {self.name}"
            )

    def rewrite(
        self,
        job: str,
        df: DataFrame,
        paths: Collection[str],
        after_write: Callable[[], None] = lambda: None,
    ) -> DataFrame:
        """Replace the partitions in `paths` with `df`, which may read from this table.

        The rows are journaled first, and the journaled copy is returned. From then until both the
        write and `after_write` complete, other writes are rejected and `finish_rewrite` can resume
        after an interruption.
        """
        self.check_writable()
        entry = self._rewrites().new_entry(job)
        storage.save_parquet(df, f"{entry.folder}/rows")
        path_col = explode(lit(sorted(paths)).cast("array<string>")).alias("path")
        storage.save_parquet(
            self.spark.range(1, numPartitions=1).select(path_col),
            f"{entry.folder}/paths",
        )
        entry.open()
        return self.finish_rewrite(job, after_write)

    def finish_rewrite(
        self, job: str, after_write: Callable[[], None] = lambda: None
    ) -> DataFrame | None:
        """Complete the pending rewrite for `job`, if any, and return its rows."""
        self.check_writable(job)
        entry = self._rewrites().unfinished()
        if entry is None:
            return None
        df = self.spark.read.parquet(f"{entry.folder}/rows")
        paths_df = storage.read_parquet(
            self.spark, f"{entry.folder}/paths", _PARTITION_LIST_SCHEMA
        )
        self._writer(df, "overwrite").save(self.location())
        self._empty({row.path for row in paths_df.collect()} - self.partitions_of(df))
        self.register()
        after_write()
        entry.close()
        return df

    def append_once(self, df: DataFrame, token: str) -> None:
        """Append a batch exactly once, using `token` as the idempotency key.

        The batch is staged in a hidden directory first. If staging already completed, a retry only
        publishes the remaining files.
        """
        self.check_writable()
        staging_dir = f"{self.location()}/_batches/{token}"
        if not storage.is_complete(self.spark, staging_dir):
            # Only a static overwrite writes the _SUCCESS marker.
            self._writer(df, "overwrite").options(partitionOverwriteMode="static").save(
                staging_dir
            )
        self.finish_appends(token)

    def finish_appends(self, token_pattern: str) -> None:
        """Publish the remaining files of fully staged batches whose token matches the glob."""
        self.check_writable()
        depth = len(self.partition_columns)

        def publish_file(staged_path: str) -> None:
            relative_path = "/".join(staged_path.split("/")[-depth - 1 :])
            storage.publish(
                self.spark, staged_path, f"{self.location()}/{relative_path}"
            )

        for marker in storage.glob(
            self.spark, f"{self.location()}/_batches/{token_pattern}/_SUCCESS"
        ):
            file_pattern = (
                f"{marker.removesuffix('_SUCCESS')}{'[a-z]*=*/' * depth}part-*"
            )
            staged_files = storage.glob(self.spark, file_pattern)
            run_concurrently(
                self.spark, (partial(publish_file, path) for path in staged_files)
            )
        self.register()

    def _rewrites(self) -> Journal:
        return Journal(self.spark, f"{self.base}/_rewrites/{self.name}")

    def _empty(self, paths: Iterable[str]) -> None:
        empty_df = storage.empty(self.spark, self.schema).drop(*self.partition_columns)
        partition_pattern = "/".join(f"{name}=[^/]+" for name in self.partition_columns)
        for path in paths:
            if not re.fullmatch(partition_pattern, path):
                raise ValueError(f"{path!r} is not a single partition of {self.name}")
            storage.create_writer(empty_df, "overwrite").parquet(
                f"{self.location()}/{path}"
            )

    def _writer(self, df: DataFrame, mode: storage.WriteMode) -> DataFrameWriter:
        output_df = df.select(*self.schema.names)
        return storage.create_partitioned_writer(
            output_df, self.partition_columns, mode
        ).format("parquet")


class Warehouse:
    """The star schema and its derived tables, stored under `path`.

    `key_of` generates surrogate keys for new instruments. It can be changed at any time because
    existing keys are preserved.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        database: str | None = None,
        key_of: Callable[[Column], Column] = instrument_key,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key_of = key_of
        make_dimension = partial(Dimension, spark, path, database=database)
        make_partitioned_table = partial(
            PartitionedTable, spark, path, database=database
        )
        self.dim_date = make_dimension("dim_date", schemas.DIM_DATE)
        self.dim_instrument = make_dimension("dim_instrument", schemas.DIM_INSTRUMENT)
        self.facts = make_partitioned_table(
            "fact_market_data", schemas.FACTS, schemas.FACT_PARTITION
        )
        self.stock_history = make_dimension("dim_stock_history", schemas.STOCK_HISTORY)
        self.daily_bars = make_partitioned_table(
            "daily_bars", schemas.DAILY_BARS, ("date_key",)
        )

    @property
    def star(self) -> tuple[StoredTable, ...]:
        """The two dimensions and the fact table."""
        return self.dim_date, self.dim_instrument, self.facts

    def create(self) -> None:
        """Create any missing star schema tables."""
        run_concurrently(self.spark, (table.register for table in self.star))

    def row_counts(self) -> DataFrame:
        """Return `n_rows` per dimension and per fact partition (such as `stock/2025-01-06`)."""

        def count_rows(table: StoredTable, partition_label: Column) -> DataFrame:
            counts = table.read().groupBy(*table.partition_columns).count()
            return counts.select(lit(table.name), partition_label, "count")

        return (
            count_rows(self.facts, concat_ws("/", "instrument_type", folder_date()))
            .union(count_rows(self.dim_date, lit("")))
            .union(count_rows(self.dim_instrument, lit("")))
            .toDF("table_name", "folder", "n_rows")
        )
