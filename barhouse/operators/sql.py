"""DuckDB SQL reference implementations of the queries in this package."""

from barhouse.functions.sql import (
    TICK_BAR_AGGREGATES,
    HAS_VALID_OHLC,
    LATEST_REVISION_FIRST,
    RAW,
    TICKS,
)

RESAMPLE_TICKS = f"""
WITH {TICKS},
intervals (bar_interval, minutes) AS (VALUES ('1m', 1), ('5m', 5), ('1h', 60), ('1d', 1440))
SELECT bar_interval, symbol, time_bucket(to_minutes(minutes), ts) AS bar_start,
       {TICK_BAR_AGGREGATES}, count(*) AS n_ticks
FROM ticks, intervals GROUP BY ALL
"""

RESAMPLE_BARS = f"""
WITH {RAW},
intervals (bar_interval, minutes) AS (VALUES ('5m', 5), ('1h', 60)),
bars AS (
    FROM raw WHERE symbol IS NOT NULL AND datetime IS NOT NULL AND {HAS_VALID_OHLC}
    QUALIFY row_number() OVER (
        PARTITION BY instrument_type, symbol, datetime ORDER BY {LATEST_REVISION_FIRST}
    ) = 1
)
SELECT bar_interval, instrument_type, symbol,
       time_bucket(to_minutes(minutes), datetime) AS bar_start,
       first(open ORDER BY datetime) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY datetime) AS close, sum(coalesce(volume, 0))::BIGINT AS volume,
       count(*) AS n_bars
FROM bars, intervals GROUP BY ALL
"""

DEDUPE_BARS = f"""
WITH {RAW}
SELECT instrument_type, symbol, datetime, open, high, low, close, volume,
       count(*) OVER bar AS n_rows,
       count(DISTINCT (open, high, low, close, volume)) OVER bar AS n_versions
FROM raw WHERE symbol IS NOT NULL AND datetime IS NOT NULL
WINDOW bar AS (PARTITION BY instrument_type, symbol, datetime)
QUALIFY row_number() OVER (bar ORDER BY {LATEST_REVISION_FIRST}) = 1
"""

_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d\d-\d\d)[ T]((?:[01]\d|2[0-3]):[0-5]\d)(?:(:[0-5]\d)(?:\.\d+)?)?"
    r"(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?$"
)

BAR_TIMES_TO_UTC = f"""
WITH {RAW},
parts AS (
    SELECT instrument_type, symbol, datetime_str, unnest(
        regexp_extract(datetime_str, '{_TIMESTAMP_PATTERN}', ['date', 'clock', 'seconds', 'zone'])
    )
    FROM raw
),
written AS (
    SELECT *,
           try_cast(date || ' ' || clock || coalesce(nullif(seconds, ''), ':00') AS TIMESTAMP)
               AS local_time,
           CASE WHEN local_time IS NULL OR zone = '' THEN NULL
                WHEN zone = 'Z' THEN 0
                ELSE zone[1:3]::INTEGER * 60 + (zone[1] || zone[5:6])::INTEGER END AS stated
    FROM parts
),
usual AS (
    SELECT instrument_type, symbol, first(stated ORDER BY n DESC, stated) AS usual_offset
    FROM (
        SELECT instrument_type, symbol, stated, count(*) AS n
        FROM written WHERE stated IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT instrument_type, symbol, datetime_str, local_time,
       CASE WHEN local_time IS NOT NULL THEN coalesce(stated, usual_offset) END AS offset_min,
       local_time - to_minutes(offset_min) AS utc_time
FROM written LEFT JOIN usual USING (instrument_type, symbol)
"""
