"""Normalize bar timestamps from all venues to UTC."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, left, min_by, struct, when

from barhouse.functions.times import DATE_PATTERN, to_utc
from barhouse.operators.dimensions import INSTRUMENT_NATURAL_KEY
from barhouse.operators.joins import join_lookup
from barhouse.schemas import TIME
from barhouse.sources.storage import materialize

_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
TIMESTAMP_PATTERN = (
    rf"^{DATE_PATTERN}[ T]{_HOUR_MINUTE}(:[0-5]\d(\.\d+)?)?(Z|[+-]{_HOUR_MINUTE})?\z"
)


def with_utc_times(raw_bars: DataFrame) -> DataFrame:
    """Add `local_time`, `offset_min` and `utc_time`, parsing more formats than the load job does.

    A `T` may separate date and time, and seconds are optional. A timestamp without a UTC offset
    defaults to its instrument's most frequent offset, with ties broken by the smallest.
    """
    datetime_str = col("datetime_str")
    local_time = col("local_time")
    explicit_offset = col("written_offset")
    parsed = raw_bars.withColumn("local_time", _parse_local_time(datetime_str))
    parsed = parsed.withColumn(
        "written_offset", when(local_time.isNotNull(), _parse_utc_offset(datetime_str))
    )
    sort_key = when(explicit_offset.isNotNull(), struct(-col("count"), explicit_offset))
    default_offsets = (
        parsed.groupBy(*INSTRUMENT_NATURAL_KEY, explicit_offset)
        .count()
        .groupBy(*INSTRUMENT_NATURAL_KEY)
        .agg(min_by(explicit_offset, sort_key).alias("usual_offset"))
    )
    offset = when(local_time.isNotNull(), coalesce(explicit_offset, "usual_offset"))
    return (
        join_lookup(
            parsed,
            materialize(default_offsets, "usual-offsets"),
            INSTRUMENT_NATURAL_KEY,
            "datetime_str",
            "left",
        )
        .withColumn("offset_min", offset)
        .withColumn("utc_time", to_utc(local_time, "offset_min"))
        .select(*raw_bars.columns, local_time, "offset_min", "utc_time")
    )


def _parse_local_time(datetime_str: Column) -> Column:
    truncated = left(
        datetime_str, when(datetime_str.substr(17, 1) == ":", 19).otherwise(16)
    )
    return when(datetime_str.rlike(TIMESTAMP_PATTERN), truncated.try_cast(TIME))


def _parse_utc_offset(valid_str: Column) -> Column:
    sign = valid_str.substr(-6, 1)
    hours = valid_str.substr(-5, 2)
    minutes = valid_str.substr(-2, 2)
    total_minutes = hours.try_cast("int") * 60 + minutes.try_cast("int")
    is_utc = valid_str.endswith("Z")
    return (
        when(is_utc, 0)
        .when(sign == "+", total_minutes)
        .when(sign == "-", -total_minutes)
    )
