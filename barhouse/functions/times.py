"""Column functions for dates and timezone-naive timestamps.

Unparseable strings return null, even in ANSI mode. Values are never converted to timezone-aware
timestamps, which would shift times that fall in a daylight-saving gap of the session time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    dayofmonth,
    hour,
    lit,
    make_date,
    minute,
    month,
    regexp_extract,
    substring,
    timestamp_add,
    to_date,
    trunc,
    weekday,
    year,
)

from barhouse.schemas import DAY_PARTITION, TIME
from barhouse.weeks import DateRange

DATE_PATTERN = r"\d{4}-\d\d-\d\d"
EPOCH = date(1970, 1, 1)

ColumnOrName = Column | str


def _to_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def extract_date_prefix(text: ColumnOrName) -> Column:
    """Extract the date prefix of `text` as a string, to compare dates without parsing them."""
    return substring(text, 1, len("yyyy-MM-dd"))


def leading_date(text: ColumnOrName) -> Column:
    """Parse the yyyy-MM-dd prefix of `text` as a date."""
    return regexp_extract(text, f"^{DATE_PATTERN}", 0).try_cast("date")


def leading_time(text: ColumnOrName) -> Column:
    """Parse the yyyy-MM-dd HH:mm:ss prefix of `text`, ignoring fractional seconds and UTC offset."""
    return regexp_extract(text, rf"^{DATE_PATTERN} \d\d:\d\d:\d\d", 0).try_cast(TIME)


def is_date_prefix_in_range(text: ColumnOrName, date_range: DateRange) -> Column:
    """Check whether `text` starts with a date in range. String bounds allow predicate pushdown."""
    text = _to_column(text)
    in_bounds = (text >= date_range.start.isoformat()) & (
        text < date_range.end.isoformat()
    )
    return in_bounds & leading_date(text).isNotNull()


def is_timestamp_in_range(time: ColumnOrName, date_range: DateRange) -> Column:
    """Check whether `time` falls within `date_range`."""
    time = _to_column(time)
    return (time >= timestamp_literal(date_range.start)) & (
        time < timestamp_literal(date_range.end)
    )


def is_date_key_in_range(key: ColumnOrName, date_range: DateRange) -> Column:
    """Check whether an integer yyyyMMdd key falls within `date_range`."""
    key = _to_column(key)
    return (key >= date_key(lit(date_range.start))) & (
        key < date_key(lit(date_range.end))
    )


def timestamp_literal(value: date | datetime) -> Column:
    """Create a timezone-naive timestamp literal. A date is treated as midnight."""
    return lit(value.isoformat()).cast(TIME)


def format_timestamp(time: ColumnOrName) -> Column:
    """Format `time` as yyyy-MM-dd HH:mm:ss."""
    return substring(_to_column(time).cast("string"), 1, 19)


def date_key(date_col: ColumnOrName) -> Column:
    """Convert a date to an integer yyyyMMdd key."""
    return year(date_col) * 10_000 + month(date_col) * 100 + dayofmonth(date_col)


def date_key_to_date(key: ColumnOrName) -> Column:
    """Convert an integer yyyyMMdd key to a date."""
    key = _to_column(key)
    return make_date(
        (key / 10_000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def date_partition_columns(date_col: ColumnOrName) -> dict[str, Column]:
    """Return the lake's zero-padded year, month and day partition columns for a date."""
    date_str = _to_column(date_col).cast("string")
    return {
        "year": date_str.substr(1, 4),
        "month": date_str.substr(6, 2),
        "day": date_str.substr(9, 2),
    }


def folder_date() -> Column:
    """Build a date from the year, month and day partition columns, or null if it is invalid."""
    return concat_ws("-", *DAY_PARTITION).try_cast("date")


def week_monday(date_col: ColumnOrName) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date_col, "week")


def is_weekday(date_col: ColumnOrName) -> Column:
    """Check whether a date falls on Monday through Friday."""
    return weekday(date_col) < 5


def minute_of_day(time: ColumnOrName) -> Column:
    """Return the number of whole minutes since midnight."""
    return hour(time) * 60 + minute(time)


def period_start(time: ColumnOrName, period_minutes: Column | int) -> Column:
    """Floor `time` to a multiple of `period_minutes`, counted from midnight."""
    elapsed = minute_of_day(time)
    return timestamp_add(
        "MINUTE", elapsed - elapsed % period_minutes, to_date(time).cast(TIME)
    )


def to_utc(time: ColumnOrName, offset_minutes: ColumnOrName) -> Column:
    """Convert a local time that is `offset_minutes` ahead of UTC to a naive UTC timestamp."""
    return timestamp_add("MINUTE", -_to_column(offset_minutes), time)


def epoch_seconds(time: ColumnOrName) -> Column:
    """Return whole seconds since the epoch, ignoring time zones. Non-decreasing in `time`."""
    return (_to_column(time) - timestamp_literal(EPOCH)).cast("bigint")


def epoch_micros(time: ColumnOrName) -> Column:
    """Return microseconds since the epoch, ignoring time zones."""
    seconds = (_to_column(time) - timestamp_literal(EPOCH)).cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("bigint")
