"""Read a landing area that may contain mixed layouts, unexpected files and malformed lines.

The area's file index gives each file's layout, which is used to parse its lines into records.
"""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, explode, lit, when

from barhouse import schemas
from barhouse.functions.values import lookup, total
from barhouse.markets import MARKETS, MINUTE_BARS, Market
from barhouse.operators.joins import join_lookup
from barhouse.sources import layouts, lines, storage
from barhouse.sources.index import DATA, FileIndex, may_contain_days
from barhouse.weeks import DateRange


@dataclass(frozen=True)
class LandedFiles:
    """The indexed `files` of an `area`, with access to the records in its data files.

    A data file is in a day partition of a known root and starts with a known header. Its lines are
    read on demand, unless a stream has already supplied them in `delivered`.
    """

    area: str
    files: DataFrame
    delivered: DataFrame | None = None

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        area: str,
        rule: layouts.PathRule = layouts.UPLOAD_PATH_RULE,
        refused: DataFrame | None = None,
    ) -> "LandedFiles":
        """Index the files currently under `area`, storing the index in a temporary directory."""
        index = FileIndex(spark, area, storage.create_temp_dir(spark, "index"), rule)
        return cls(area, index.update(refused))

    @classmethod
    def arrived(
        cls, area: str, batch_lines: DataFrame, rule: layouts.PathRule
    ) -> "LandedFiles":
        """Identify the data files from the lines of a streaming micro-batch."""
        profiled_files = layouts.with_partition_columns(
            lines.profile_files(area, batch_lines), rule
        )
        files = profiled_files.where("is_data_path").withColumn("status", lit(DATA))
        return cls(area, storage.materialize(files, "data-files"), batch_lines)

    @property
    def data_files(self) -> DataFrame:
        """The index rows of the data files."""
        return self.files.where(col("status") == DATA)

    def where(self, condition: Column) -> "LandedFiles":
        """Return the files whose index rows match `condition`."""
        return replace(self, files=self.files.where(condition))

    def n_records(self) -> int:
        """Return the total record count across all data files."""
        return self.data_files.agg(total("n_records")).first()[0]

    def skipped_files(self) -> DataFrame:
        """Return the `path` of each non-data file and the `reason` it is skipped."""
        skipped = self.files.where(col("status") != DATA)
        return skipped.select("path", col("status").alias("reason"))

    def records(self) -> DataFrame:
        """Parse the non-empty lines after each data file's header into string fields."""
        spark = self.files.sparkSession
        columns = ["path", *layouts.PARTITION_COLUMNS, "layout"]
        raw_lines = self.delivered
        if raw_lines is None:
            raw_lines = lines.read_listed(
                spark, self.area, lines.collect_paths(self.data_files)
            )
        raw_lines = raw_lines.select(
            lines.relative_path(spark, self.area).alias("path"), "line"
        )
        header = layouts.get_layout_header(col("layout"))
        # Line numbers are unavailable, so drop every header line, then add back all but one.
        data_lines = join_lookup(
            raw_lines, self.data_files.select(*columns), ["path"], "line"
        )
        data_lines = data_lines.where((col("line") != "") & (col("line") != header))
        repeated_headers = self.data_files.where(col("n_headers") > 1).select(
            *columns, explode(array_repeat(header, (col("n_headers") - 1).cast("int")))
        )
        return layouts.split_fields(
            data_lines.select(*columns, "line").union(repeated_headers)
        )

    def scan(self) -> DataFrame:
        """Return the records in the raw schema, each with its source file `path`."""
        return layouts.cast_numeric_columns(self.records()).select(
            "path", *schemas.RAW.names
        )

    def raw_bars(
        self,
        markets: Iterable[Market] = MARKETS,
        interval: str = MINUTE_BARS,
        days: DateRange | None = None,
    ) -> DataFrame:
        """Read the markets' raw bars, adding `instrument_type`. Daily bars have a null timestamp.

        With `days`, only files that may contain those days are read; their rows are not filtered.
        """
        type_by_root = {
            market.root_at(interval): market.instrument_type for market in markets
        }
        records = self.where(
            col("root").isin(list(type_by_root)) & may_contain_days(days)
        ).records()
        datetime_str = when(col("layout") != layouts.DAILY.name, col("datetime_str"))
        derived_columns = {
            "datetime_str": datetime_str,
            "instrument_type": lookup(col("root"), type_by_root),
        }
        bars = layouts.cast_numeric_columns(records).withColumns(derived_columns)
        return bars.select(*schemas.RAW.names, "instrument_type")
