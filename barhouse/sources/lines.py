"""Read lake files as lines of text and profile each file in a single pass."""

from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    from_csv,
    get,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from barhouse import schemas
from barhouse.functions.times import leading_date
from barhouse.functions.values import lookup, whole_number
from barhouse.session import PARTITION_DISCOVERY_SETTINGS, default_settings
from barhouse.sources import layouts, storage

_LINES = schemas.table(
    uri=schemas.STRING,
    file_size=schemas.BIGINT,
    block_start=schemas.BIGINT,
    line_size=schemas.INT,
    line=schemas.STRING,
)
_DATE_PLACES = [layout.fields.index("Date") for layout in layouts.LAYOUTS]
_VOLUME_PLACE = layouts.CANONICAL.fields.index("Volume")


def read_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read all lines of the CSV files at or under `paths`. Large files are split across tasks."""
    options = {"recursiveFileLookup": True, "pathGlobFilter": "*.csv", "lineSep": "\n"}
    text = col("value")
    line = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)
    metadata_columns = (
        col(f"_metadata.{name}")
        for name in ("file_path", "file_size", "file_block_start")
    )
    lines = reader.load(paths, "text", "value string", **options)
    return lines.select(*metadata_columns, octet_length(text), line).toDF(*_LINES.names)


def read_listed(spark: SparkSession, area: str, paths: Sequence[str]) -> DataFrame:
    """Read the lines of the given `paths`, relative to `area`. No other file is opened."""
    if not paths:
        return storage.empty(spark, _LINES)
    with default_settings(spark, PARTITION_DISCOVERY_SETTINGS):
        return read_lines(spark.read, [f"{area}/{path}" for path in paths])


def collect_paths(files: DataFrame) -> list[str]:
    """Collect the file paths to scan. Spark keeps such a list on the driver for any scan anyway."""
    return [row.path for row in files.select("path").collect()]


def relative_path(spark: SparkSession, area: str) -> Column:
    """Convert the `uri` column to a path relative to `area`."""
    depth = urlsplit(storage.as_uri(spark, area)).path.rstrip("/").count("/")
    return regexp_replace("uri", rf"^[^:]+:(//[^/]*)?(/[^/]+){{{depth}}}/", "")


def profile_files(area: str, lines: DataFrame) -> DataFrame:
    """Return the `path` and `schemas.FILE_CONTENT` statistics of each file with a known header.

    The layout is unknown until aggregation, so dates are profiled at every layout's date position.
    """
    layout_indices = range(len(layouts.LAYOUTS))
    header_index = lookup(
        col("line"), {layouts.LAYOUTS[i].header: i for i in layout_indices}
    )
    position = when(col("block_start") == 0, monotonically_increasing_id())
    # A generator stops Spark from re-parsing the line for each reference to its fields.
    parsed_lines = lines.withColumns(
        {"header": header_index, "position": position}
    ).withColumn("fields", explode(array(_parse_csv_fields(col("line")))))
    volume = get("fields", _VOLUME_PLACE)
    volume_needs_coercion = when(
        volume.try_cast("bigint").isNull(), whole_number(volume).isNotNull()
    )
    lines_with_dates = parsed_lines.withColumns(
        {f"date_{i}": leading_date(get("fields", i)) for i in _DATE_PLACES}
    )

    def aggregate_dates(field_index: int) -> Column:
        date_col = col(f"date_{field_index}")
        bounds = F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date")
        return struct(count(date_col).alias("n_dated"), *bounds)

    files = lines_with_dates.groupBy("uri", "file_size").agg(
        min_by("header", "position").alias("header"),
        array(*(count_if(col("header") == i) for i in layout_indices)).alias("copies"),
        array(*map(aggregate_dates, _DATE_PLACES)).alias("dates"),
        F.min("date_0").alias("first_time_date"),
        F.max("date_0").alias("last_time_date"),
        (count_if(col("line") != "") - 1).alias("n_records"),
        count_if(volume_needs_coercion).alias("n_loose_volumes"),
        bool_or(_has_unclosed_quote(col("line"))).alias("may_span_lines"),
        F.sum(col("line_size") + 1).alias("bytes_read"),
    )
    # A byte-order mark invalidates the header, but the text reader strips it, so detect it by size.
    has_bom = col("bytes_read") < col("file_size")
    layout_columns = {
        "layout": get(lit([layout.name for layout in layouts.LAYOUTS]), "header"),
        "n_headers": get("copies", "header"),
        "dates": get("dates", "header"),
    }
    valid_files = files.where(col("header").isNotNull() & ~has_bom).withColumns(
        layout_columns
    )
    path = relative_path(lines.sparkSession, area).alias("path")
    return valid_files.select("*", "dates.*").select(path, *schemas.FILE_CONTENT.names)


def _parse_csv_fields(line: Column) -> Column:
    names = [f"field_{i}" for i in range(max(_DATE_PLACES) + 1)]
    record = from_csv(
        line, ", ".join(f"{name} string" for name in names), layouts.DIALECT
    )
    parsed = transform(
        array(record), lambda fields: array(*(fields[name] for name in names))
    )
    return when(line.contains('"'), parsed[0]).otherwise(split(line, ","))


def _has_unclosed_quote(line: Column) -> Column:
    unescaped_quotes = regexp_replace(line, r'(?s)\\.|[^"]', "")
    return when(line.contains('"'), length(unescaped_quotes) % 2 == 1).otherwise(False)
