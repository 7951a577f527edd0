"""DuckDB SQL equivalents of the queries in this package."""

from barhouse.functions.sql import (
    TICK_BAR_AGGREGATES,
    FRAME_BARS,
    IN_FETCH_WEEK,
    RECORDS,
    TICKS,
    UNIVERSE,
)
from barhouse.markets import DEFAULT_SYMBOLS

SYMBOL_UNIVERSE = (
    f"WITH {UNIVERSE} SELECT symbol, instrument_type, market FROM universe"
)

_IN_RANGE = "ts >= TIMESTAMP '2024-12-23' AND ts < TIMESTAMP '2025-01-14'"

FETCH_BARS = f"""
WITH {TICKS}
SELECT symbol, ts::DATE AS bar_date, {TICK_BAR_AGGREGATES}, symbol AS ticker
FROM ticks
WHERE {_IN_RANGE}
  AND symbol IN (SELECT code || '.T' FROM exchange_listing)
  AND symbol NOT IN (SELECT symbol FROM quote_ticks WHERE error IS NOT NULL AND {_IN_RANGE})
GROUP BY symbol, bar_date
"""


def _fetch_status_sql(universe_cte: str) -> str:
    return f"""
WITH {TICKS}, {universe_cte},
errors AS (
    SELECT symbol, first(error ORDER BY ts, tick_id) AS error
    FROM quote_ticks WHERE error IS NOT NULL AND {IN_FETCH_WEEK} GROUP BY symbol
),
minutes AS (
    SELECT symbol, count(DISTINCT date_trunc('minute', ts)) AS n
    FROM ticks WHERE {IN_FETCH_WEEK} GROUP BY symbol
)
SELECT symbol, instrument_type,
       CASE WHEN error IS NOT NULL THEN 'error' WHEN n > 0 THEN 'ok' ELSE 'empty' END AS status,
       CASE WHEN error IS NULL THEN coalesce(n, 0) ELSE 0 END AS n_bars, error
FROM universe LEFT JOIN errors USING (symbol) LEFT JOIN minutes USING (symbol)
WHERE market IN ('prime', 'forex', 'index')
"""


FETCH_STATUS = _fetch_status_sql(UNIVERSE)

BUILTIN_SYMBOL_STATUS = _fetch_status_sql(f"""
universe (symbol, instrument_type, market) AS (
    SELECT unnest({DEFAULT_SYMBOLS["forex"]}), 'forex', 'forex'
    UNION SELECT unnest({DEFAULT_SYMBOLS["index"]}), 'index', 'index'
)""")

FLATTEN_FRAMES = f"WITH {FRAME_BARS} SELECT * EXCLUDE (bar_interval) FROM frame_bars"

RAW_CSV_SCAN = f"""
WITH {RECORDS}
SELECT path, datetime_str, close, high, low, open, volume, symbol, date_str, year, month, day
FROM records
"""

LAKE_FILE_INDEX = f"""
WITH {RECORDS},
contents AS (
    SELECT path, data_files.layout, count(line) AS n_records, count(bar_date) AS n_dated,
           min(bar_date) AS first_date, max(bar_date) AS last_date
    FROM data_files LEFT JOIN records USING (path) GROUP BY ALL
)
SELECT path,
       CASE WHEN folder_date IS NULL THEN 'bad_path' WHEN content = '' THEN 'empty_file'
            WHEN contents.layout IS NULL THEN 'unknown_header' ELSE 'data' END AS status,
       contents.* EXCLUDE (path),
       (first_date <= DATE '2025-01-10' AND last_date >= DATE '2025-01-06') IS TRUE AS needed
FROM described_files LEFT JOIN contents USING (path)
"""

RECOVER_PARTITIONS = f"""
WITH {RECORDS}
SELECT root, year, month, day, count(*) AS n_files,
       min(modified_at) >= TIMESTAMP '2025-01-13' AS is_new
FROM described_files WHERE folder_date IS NOT NULL GROUP BY ALL
"""


def _table_profile_sql(table: str, *partition_columns: str) -> str:
    return f"""
SELECT '{table}' AS table_name, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type)
       END AS data_type,
       list_contains({list(partition_columns)}::VARCHAR[], column_name) AS is_partition,
       (SELECT count(*) FROM {table}) AS n_rows, n_filled
FROM (DESCRIBE {table}) JOIN (
    UNPIVOT (SELECT count(nullif(COLUMNS(*)::VARCHAR, '')) FROM {table})
    ON COLUMNS(*) INTO NAME column_name VALUE n_filled
) USING (column_name)
"""


DECLARE_TABLES = "UNION ALL".join(
    [
        _table_profile_sql("raw_stock_data", "year", "month", "day"),
        _table_profile_sql("raw_forex_data", "year", "month", "day"),
        _table_profile_sql("raw_index_data", "year", "month", "day"),
        _table_profile_sql("dim_date"),
        _table_profile_sql("dim_instrument"),
        _table_profile_sql(
            "fact_market_data", "instrument_type", "year", "month", "day"
        ),
    ]
)
