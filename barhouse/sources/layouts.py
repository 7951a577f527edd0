"""The lake's CSV dialect, its three file layouts, and the path rules for data files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_csv,
    inline,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.types import StructType

from barhouse import schemas
from barhouse.functions.times import folder_date
from barhouse.functions.values import parse_double, lookup, whole_number
from barhouse.markets import INTERVAL_MINUTES, MARKETS

DIALECT = {
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class Layout:
    """A CSV file layout, identified by its header line."""

    name: str
    header: str

    @property
    def fields(self) -> list[str]:
        """The field names, in file order."""
        return self.header.split(",")

    @property
    def schema(self) -> StructType:
        """An all-string schema, so that one malformed field does not affect the others."""
        return schemas.table(**dict.fromkeys(self.fields, schemas.STRING))

    @property
    def raw_fields(self) -> dict[str, str]:
        """The mapping from raw column to source field. The first field is always the bar's time."""
        return dict(
            zip(schemas.RAW_FILE.names, [self.fields[0], *CANONICAL.fields[1:]])
        )


# The library writes the canonical layout. The other two come from legacy writers.
CANONICAL = Layout("canonical", "Datetime,Close,High,Low,Open,Volume,Symbol,Date")
WITH_TICKER = Layout(
    "with_ticker", "Datetime,Close,High,Low,Open,Volume,Symbol,Ticker,Date"
)
DAILY = Layout("daily", "Date,Close,High,Low,Open,Volume,Symbol")
LAYOUTS = (CANONICAL, WITH_TICKER, DAILY)

PARTITION_COLUMNS = ("root", *schemas.DAY_PARTITION)
# The leading underscore hides these directories from readers of bar data.
REPORTS, COMPACTED = "_reports", "_compacted"

_PLAIN_NAME = "[A-Za-z0-9-]+"
_SPARK_PART_NAME = r"part-\d{5,}-[0-9a-f-]{36}\.c\d{3,}"
MANAGED_FILE_NAME = rf"(?:{_PLAIN_NAME}|{_SPARK_PART_NAME})\.csv\z"
_DAY_PARTITION_PATTERN = r"year=(\d{4})/month=(\d\d)/day=(\d\d)"


@dataclass(frozen=True)
class PathRule:
    """Relative path regexes for `data` files and for `bookkeeping` files, which go unreported.

    The `data` pattern captures a file's root, year, month and day.
    """

    data: str
    bookkeeping: str = "(?!)"


# Upload areas allow only minute-bar roots and plain file names.
UPLOAD_PATH_RULE = PathRule(
    rf"^({'|'.join(market.root for market in MARKETS)})/{_DAY_PARTITION_PATTERN}/{_PLAIN_NAME}\.csv\z"
)
# Managed lakes also allow other intervals, compacted partitions and Spark part files.
_MANAGED_ROOTS = "|".join(
    market.root_at(interval) for market in MARKETS for interval in INTERVAL_MINUTES
)
MANAGED_PATH_RULE = PathRule(
    rf"^(?:{COMPACTED}/(?=.*/run=)|(?!.*/run=))"
    rf"({_MANAGED_ROOTS})/(?:run=\d+/)?{_DAY_PARTITION_PATTERN}/{MANAGED_FILE_NAME}",
    rf"^({REPORTS}/|{COMPACTED}/replaced-)|(^|/)(_SUCCESS|\.[^/]*\.crc)\z",
)


def with_partition_columns(
    files: DataFrame, rule: PathRule = UPLOAD_PATH_RULE
) -> DataFrame:
    """Extract root, year, month and day from `path`, and set `is_data_path` for valid dates."""
    partition_columns = {
        name: regexp_extract("path", rule.data, group)
        for group, name in enumerate(PARTITION_COLUMNS, 1)
    }
    return files.withColumns(partition_columns).withColumn(
        "is_data_path", folder_date().isNotNull()
    )


def is_compacted() -> Column:
    """Return whether `path` is under the directory of compacted partitions."""
    return col("path").startswith(f"{COMPACTED}/")


def detect_layout(first_line: Column) -> Column:
    """Return the name of the layout whose header exactly matches `first_line`, or null."""
    return lookup(first_line, {layout.header: layout.name for layout in LAYOUTS})


def get_layout_header(layout_name: Column) -> Column:
    """Return the header of the named layout."""
    return lookup(layout_name, {layout.name: layout.header for layout in LAYOUTS})


def split_fields(lines: DataFrame) -> DataFrame:
    """Parse each `line` using the schema of its `layout`.

    Adds the eight raw columns as strings, null where missing or empty, and two diagnostic columns:
    `is_ragged`, true if the field count differs from the header's, and `date_by_position`, the
    field that a positional reader assuming the canonical layout would read as the date.
    """
    options = DIALECT | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "ragged"}
    date_position = CANONICAL.fields.index("Date")

    def parse_line(layout: Layout) -> Column:
        schema = schemas.extend_schema(
            layout.schema, ragged=schemas.STRING
        ).simpleString()
        record = when(col("layout") == layout.name, from_csv("line", schema, options))
        return record.alias(layout.name)

    def coalesce_fields(field_by_layout: dict[Layout, str]) -> Column:
        return coalesce(
            *(col(layout.name)[field] for layout, field in field_by_layout.items())
        )

    columns = {
        column: coalesce_fields(
            {layout: layout.raw_fields[column] for layout in LAYOUTS}
        )
        for column in schemas.RAW_FILE.names
    }
    columns["is_ragged"] = coalesce_fields(dict.fromkeys(LAYOUTS, "ragged")).isNotNull()
    columns["date_by_position"] = coalesce_fields(
        {
            layout: layout.fields[date_position]
            for layout in LAYOUTS
            if len(layout.fields) > date_position
        }
    )
    # A generator blocks predicate pushdown, so each line is parsed once instead of once per filter.
    records = lines.select("*", inline(array(struct(*map(parse_line, LAYOUTS)))))
    return records.withColumns(columns).drop(*(layout.name for layout in LAYOUTS))


def cast_numeric_columns(records: DataFrame) -> DataFrame:
    """Cast price and volume strings to their declared types; unparseable values become null."""
    prices = {name: parse_double(col(name)) for name in schemas.PRICES}
    return records.withColumns(prices | {"volume": whole_number(col("volume"))})


def file_columns() -> list[Column]:
    """Return the eight raw columns, aliased and ordered to match the canonical header."""
    return [col(column).alias(field) for column, field in CANONICAL.raw_fields.items()]
