"""The raw lake: CSV bars partitioned by market and day, with all symbols in each partition.

Compaction relocates a partition. Reads, writes and catalog tables all use the new location.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    raise_error,
)

from barhouse import schemas
from barhouse.functions.times import date_partition_columns, leading_date
from barhouse.functions.values import first_matching_label, whole_number
from barhouse.markets import (
    INTERVAL_MINUTES,
    MARKETS,
    MINUTE_BARS,
    WEEKLY_MARKETS,
    Market,
)
from barhouse.session import (
    PARTITION_DISCOVERY_SETTINGS,
    default_settings,
    run_concurrently,
)
from barhouse.sources import layouts, storage
from barhouse.sources.catalog import ExternalTable
from barhouse.sources.compactions import CompactionStore
from barhouse.sources.index import FileIndex, may_contain_days
from barhouse.sources.landed import LandedFiles
from barhouse.sources.lines import collect_paths
from barhouse.sources.walk import list_files
from barhouse.sources.warehouse import PartitionedTable
from barhouse.weeks import DateRange

log = logging.getLogger(__name__)

WRITE_OPTIONS = layouts.DIALECT | {"header": "true"}
# Fields may contain newlines, so files are not splittable. Writes keep files small to compensate.
READ_OPTIONS = WRITE_OPTIONS | {"multiLine": "true"}
DATA_FILE_NAME = f"^{layouts.MANAGED_FILE_NAME}"
MAX_BARS_PER_FILE = 2_000_000


def read_canonical(
    spark: SparkSession,
    base_path: str,
    partition_columns: Iterable[str],
    check_headers: bool = True,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Read data files under `base_path`, or only `files`, as raw columns plus partition columns.

    A file with another layout fails the read, as parsing by position would silently lose its bars.
    """
    partition_types = dict.fromkeys(partition_columns, schemas.STRING)
    if not (storage.exists(spark, base_path) if files is None else files):
        return storage.empty(
            spark, schemas.extend_schema(schemas.RAW_FILE, **partition_types)
        )
    file_schema = schemas.extend_schema(layouts.CANONICAL.schema, **partition_types)
    reader = spark.read.schema(file_schema).options(
        enforceSchema=not check_headers, **READ_OPTIONS
    )
    with default_settings(spark, PARTITION_DISCOVERY_SETTINGS):
        records = (
            reader.option("basePath", base_path).csv(list(files))
            if files
            else reader.csv(base_path)
        )
    records = records.where(col("_metadata.file_name").rlike(DATA_FILE_NAME))
    records = records.select(*file_schema.names).toDF(
        *schemas.RAW_FILE.names, *partition_types
    )
    # Use a plain cast so that NaN and infinite prices round-trip unchanged.
    prices = {name: col(name).try_cast("double") for name in schemas.PRICES}
    return records.withColumns(prices | {"volume": whole_number(col("volume"))})


def write_canonical(
    bars: DataFrame,
    base_path: str,
    partition_columns: Sequence[str],
    mode: storage.WriteMode,
) -> None:
    """Write bars under `base_path`, overwriting or appending to only the affected partitions."""
    writer = storage.create_partitioned_writer(
        bars.select(*layouts.file_columns(), *partition_columns),
        partition_columns,
        mode,
    )
    writer.options(maxRecordsPerFile=MAX_BARS_PER_FILE, **WRITE_OPTIONS).csv(base_path)


def _day_path() -> Column:
    return concat_ws(
        "/", *(concat(lit(f"{name}="), name) for name in schemas.DAY_PARTITION)
    )


@dataclass(frozen=True)
class LakeRoot:
    """The day partitions for one market and interval, with an optional catalog table."""

    lake: "Lake"
    name: str
    table: ExternalTable | None = None

    @property
    def path(self) -> str:
        """The base directory of the uncompacted partitions."""
        return f"{self.lake.path}/{self.name}"

    def read(self) -> DataFrame:
        """Read all stored bars in the raw schema. Empty strings are read as null."""
        in_place_bars = read_canonical(
            self.lake.spark, self.path, schemas.DAY_PARTITION
        )
        compacted_days = list(self.lake.compactions.current_runs(self.name))
        if not compacted_days:
            return in_place_bars
        compacted_bars = self.read_files(collect_paths(self._files_of(compacted_days)))
        return in_place_bars.where(~_day_path().isin(compacted_days)).union(
            compacted_bars
        )

    def read_files(self, paths: Iterable[str]) -> DataFrame:
        """Read bars from the lake-relative `paths` that belong to this root."""
        spark = self.lake.spark
        files = [f"{self.lake.path}/{path}" for path in paths]

        def read_from(base_path: str, *extra_partition_columns: str) -> DataFrame:
            matching_files = [
                file for file in files if file.startswith(f"{base_path}/")
            ]
            return read_canonical(
                spark,
                base_path,
                [*extra_partition_columns, *schemas.DAY_PARTITION],
                files=matching_files,
            )

        compacted_bars = read_from(self.lake.compactions.base(self.name), "run").drop(
            "run"
        )
        return read_from(self.path).union(compacted_bars)

    def write(
        self,
        bars: DataFrame | None,
        mode: storage.WriteMode = "overwrite",
        run_date: date | None = None,
    ) -> None:
        """Write bars partitioned by their own date, or all to the `run_date` partition.

        Columns are matched by name. `overwrite` replaces only the partitions in the batch, so
        an empty or missing batch changes nothing; `append` does not deduplicate.
        Without `run_date`, an unparseable date fails the write to avoid silent data loss.
        """
        if bars is None:
            return
        if run_date is None:
            invalid_date_error = raise_error(
                format_string("no day folder for the date '%s'", "date_str")
            )
            partition_date = coalesce(leading_date("date_str"), invalid_date_error)
        else:
            partition_date = lit(run_date)
        self.write_filed(
            bars.withColumn("folder", partition_date).withColumns(
                date_partition_columns("folder")
            ),
            mode,
        )

    def write_filed(
        self, bars: DataFrame, mode: storage.WriteMode = "overwrite"
    ) -> None:
        """Write bars to the partitions given by their year, month and day columns."""
        runs = self.lake.compactions.current_runs(self.name)
        if runs:
            bars = storage.materialize(bars.select(*schemas.RAW.names), "filed-bars")
            self._write_compacted(bars, runs, mode)
            bars = bars.where(~_day_path().isin(list(runs)))
        write_canonical(bars, self.path, schemas.DAY_PARTITION, mode)
        if self.table is not None:
            self.table.add_partitions(self._day_folders(runs))

    def register(self) -> DataFrame:
        """Register current partition locations and return the files the table reads incorrectly."""
        return self.lake.register_roots([self])

    def refresh_table(self) -> None:
        """If a database is configured, create the table and sync its partition locations."""
        if self.table is not None:
            runs = self.lake.compactions.current_runs(self.name)
            locations = self._day_folders(runs)
            self.table.add_partitions(locations)
            for day in runs:
                self.table.relocate(locations[day], day)

    def _day_folders(self, runs: dict[str, int]) -> dict[str, str]:
        partition_dirs = storage.glob(
            self.lake.spark, f"{self.path}/year=*/month=*/day=*", folders_only=True
        )
        compacted_base = self.lake.compactions.base(self.name)
        original_locations = {
            "/".join(path.split("/")[-3:]): path for path in partition_dirs
        }
        return original_locations | {
            day: f"{compacted_base}/run={run}/{day}" for day, run in runs.items()
        }

    def _files_of(self, days: list[str]) -> DataFrame:
        """List active files for compacted days, including later uploads to the old locations."""
        spark, area = self.lake.spark, self.lake.path
        in_place_files, compacted_files = (
            list_files(spark, area, f"{prefix}{self.name}")
            for prefix in ("", layouts.COMPACTED + "/")
        )
        files = layouts.with_partition_columns(
            self.lake.compactions.in_force(in_place_files.union(compacted_files)),
            layouts.MANAGED_PATH_RULE,
        )
        return files.where(col("is_data_path") & _day_path().isin(days))

    def _write_compacted(
        self, bars: DataFrame, runs: dict[str, int], mode: storage.WriteMode
    ) -> None:
        compactions = self.lake.compactions
        # Safe to collect: there is at most one row per calendar day.
        days = [
            day
            for (day,) in bars.select(_day_path()).distinct().collect()
            if day in runs
        ]
        for run in {runs[day] for day in days}:
            run_bars = bars.where(
                _day_path().isin([day for day in days if runs[day] == run])
            )
            write_canonical(
                run_bars,
                f"{compactions.base(self.name)}/run={run}",
                schemas.DAY_PARTITION,
                mode,
            )
        if days and mode == "overwrite":
            uploads = self._files_of(days).where(~layouts.is_compacted())
            if not uploads.isEmpty():
                compactions.finish_run(compactions.start_run(), uploads)


@dataclass(frozen=True)
class Lake:
    """A lake under `path`. If `database` is set, each root maintains a raw table in it."""

    spark: SparkSession
    path: str
    database: str | None = None

    @property
    def reports(self) -> str:
        """The directory of the lake's metadata tables, hidden from readers of bar data."""
        return f"{self.path}/{layouts.REPORTS}"

    @property
    def fetch_log(self) -> PartitionedTable:
        """The per-symbol status of the latest fetch for each `since` date, market and interval."""
        partition_columns = ("since", "market", "bar_interval")
        return PartitionedTable(
            self.spark, self.reports, "fetch_log", schemas.FETCH_LOG, partition_columns
        )

    @property
    def compactions(self) -> CompactionStore:
        """The store that tracks the locations of compacted partitions."""
        return CompactionStore(self.spark, self.path)

    def files(self) -> LandedFiles:
        """Update the lake's file index and return the active files."""
        index = FileIndex(
            self.spark, self.path, self.reports, layouts.MANAGED_PATH_RULE
        )
        return LandedFiles(self.path, index.update())

    def root(self, market: Market, interval: str = MINUTE_BARS) -> LakeRoot:
        """Return a market's root. Intervals are stored separately so none overwrites another."""
        name = market.root_at(interval)
        if self.database is None:
            return LakeRoot(self, name)
        table = ExternalTable(
            self.spark,
            self.database,
            (
                market.raw_table
                if interval == MINUTE_BARS
                else f"{market.raw_table}_{interval}"
            ),
            f"{self.path}/{name}",
            schemas.RAW,
            partition_columns=schemas.DAY_PARTITION,
            file_format="csv",
            options=READ_OPTIONS,
            data_files=DATA_FILE_NAME,
        )
        return LakeRoot(self, name, table)

    def roots_of(self, files: DataFrame) -> list[LakeRoot]:
        """Return the roots that contain the given indexed files."""
        root_names = {row.root for row in files.select("root").distinct().collect()}
        all_roots = (
            self.root(market, interval)
            for market in MARKETS
            for interval in INTERVAL_MINUTES
        )
        return [root for root in all_roots if root.name in root_names]

    def register(self, markets: Iterable[Market] = MARKETS) -> DataFrame:
        """Register the minute-bar roots of the given markets. See `register_roots`."""
        return self.register_roots([self.root(market) for market in markets])

    def register_roots(self, roots: Sequence[LakeRoot]) -> DataFrame:
        """Create any missing tables for the roots and register all partitions on disk.

        A table reads one directory per day, by position and with fixed types. Returns the `path`
        and `reason` for each file it reads incorrectly, and logs a warning. The table's view
        skips files with a bad path; compaction fixes every other issue except unknown headers.
        """
        tasks = [self.files, *(root.refresh_table for root in roots)]
        files = run_concurrently(self.spark, tasks)[0].files
        root_pattern = "|".join(root.name for root in roots)
        visible_path_pattern = rf"^({layouts.COMPACTED}/)?({root_pattern})/(run=\d+/)?year=.*/day=[^/]*/[^_./][^/]*\z"
        files = files.where(col("path").rlike(visible_path_pattern) & (col("size") > 0))
        compacted_partitions = (
            files.where(layouts.is_compacted())
            .select(*layouts.PARTITION_COLUMNS)
            .distinct()
        )
        files = files.join(
            compacted_partitions.withColumn("has_moved", lit(True)),
            list(layouts.PARTITION_COLUMNS),
            "left",
        )
        issue_conditions = {
            **{
                status: col("status") == status
                for status in ("bad_path", "unknown_header")
            },
            "other_layout": col("layout") != layouts.CANONICAL.name,
            "volume_not_an_integer": col("n_loose_volumes") > 0,
            "uploaded_after_compaction": col("has_moved") & ~layouts.is_compacted(),
        }
        misread_files = files.select(
            "path", first_matching_label(issue_conditions).alias("reason")
        ).dropna()
        if counts := dict(misread_files.groupBy("reason").count().collect()):
            log.warning("the raw tables misread some files; by reason: %s", counts)
        return misread_files

    def registered_folders(self, markets: Iterable[Market] = MARKETS) -> DataFrame:
        """Return the root, year, month and day of the raw tables' currently registered partitions."""
        market_partitions = (
            self.root(market)
            .table.partitions()
            .select(lit(market.root).alias("root"), "*")
            for market in markets
        )
        return reduce(DataFrame.unionByName, market_partitions)

    def raw_bars(
        self,
        markets: Sequence[Market] = WEEKLY_MARKETS,
        interval: str = MINUTE_BARS,
        days: DateRange | None = None,
    ) -> DataFrame:
        """Read the bars of the given markets at one interval, adding `instrument_type`.

        With `days`, only files that may contain those days are read, in full and regardless of
        their partition. Non-data files are skipped with a warning.
        """
        files = self.files()
        if counts := dict(files.skipped_files().groupBy("reason").count().collect()):
            log.warning(
                "some lake files are not data and are skipped; by reason: %s", counts
            )
        roots = [self.root(market, interval) for market in markets]
        file_filter = col("root").isin(
            [root.name for root in roots]
        ) & may_contain_days(days)
        paths = collect_paths(files.files.where(file_filter))
        market_bars = (
            root.read_files(paths).withColumn(
                "instrument_type", lit(market.instrument_type)
            )
            for root, market in zip(roots, markets)
        )
        return reduce(DataFrame.unionByName, market_bars)
