"""File index for the lake, used to prune the files a job reads and report those it skips."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barhouse import schemas
from barhouse.functions.values import first_matching_label
from barhouse.sources import layouts, lines, storage
from barhouse.sources.compactions import CompactionStore
from barhouse.sources.walk import FILE_LISTING_SCHEMA, list_files
from barhouse.sources.warehouse import Dimension
from barhouse.weeks import DateRange

DATA = "data"


def overlaps_date_range(days: DateRange) -> Column:
    """Return whether an indexed file's min/max date range overlaps `days`."""
    return _overlaps("first_date", "last_date", days)


def may_contain_days(days: DateRange | None) -> Column:
    """Return a filter for data files that may contain a bar with a date or timestamp in `days`."""
    is_data = col("status") == DATA
    if days is None:
        return is_data
    timestamps_overlap = _overlaps("first_time_date", "last_time_date", days)
    return is_data & (
        overlaps_date_range(days) | timestamps_overlap | col("may_span_lines")
    )


def _overlaps(min_col: str, max_col: str, days: DateRange) -> Column:
    return ((col(min_col) < days.end) & (col(max_col) >= days.start)).eqNullSafe(True)


@dataclass(frozen=True)
class FileIndex:
    """An index with one `schemas.FILE_INDEX` row per file under `area`, stored in `kept_in`.

    A file's `status` is the first match among bad_path (according to `rule`), empty_file,
    unknown_header and data. Its dates come from its records, not from its partition path.
    """

    spark: SparkSession
    area: str
    kept_in: str
    rule: layouts.PathRule = layouts.UPLOAD_PATH_RULE

    def read(self) -> DataFrame:
        """Read the latest stored version of the index."""
        return self._table().read()

    def update(self, rejected_files: DataFrame | None = None) -> DataFrame:
        """Incrementally update and return the index. Only new and changed files are read.

        `rejected_files` holds the `path` of each upload rejected from the area, to be indexed too.
        """
        listing = CompactionStore(self.spark, self.area).in_force(
            list_files(self.spark, self.area)
        )
        listing = listing.where(~col("path").rlike(self.rule.bookkeeping))
        if rejected_files is not None:
            listing = listing.union(rejected_files.select("path", lit(0), lit(0)))
        listing = storage.materialize(listing, "listed-files")
        index = self.read()
        added = listing.join(index, FILE_LISTING_SCHEMA.names, "left_anti")
        removed = index.join(listing, FILE_LISTING_SCHEMA.names, "left_anti").select(
            *FILE_LISTING_SCHEMA.names
        )
        if added.union(removed).isEmpty():
            return index
        unchanged = index.join(listing, FILE_LISTING_SCHEMA.names, "left_semi")
        self._table().add_version(unchanged.unionByName(self._described(added)))
        return self.read()

    def _described(self, files: DataFrame) -> DataFrame:
        files = layouts.with_partition_columns(files, self.rule)
        readable_paths = lines.collect_paths(
            files.where(col("is_data_path") & (col("size") > 0))
        )
        profiles = lines.profile_files(
            self.area, lines.read_listed(self.spark, self.area, readable_paths)
        )
        status_conditions = {
            "bad_path": ~col("is_data_path"),
            "empty_file": col("size") == 0,
            "unknown_header": col("layout").isNull(),
            DATA: lit(True),
        }
        profiled_files = files.join(profiles, "path", "left")
        profiled_files = profiled_files.withColumn(
            "status", first_matching_label(status_conditions)
        )
        return profiled_files.select(*schemas.FILE_INDEX.names)

    def _table(self) -> Dimension:
        return Dimension(self.spark, self.kept_in, "file_index", schemas.FILE_INDEX)
