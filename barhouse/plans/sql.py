"""DuckDB SQL equivalents of the queries in this package."""

from barhouse.functions.sql import (
    TICK_BAR_AGGREGATES,
    HAS_VALID_OHLC,
    FRAME_BARS,
    IN_FETCH_WEEK,
    IN_LOAD_WEEK,
    LATEST_REVISION_FIRST,
    LISTED,
    RAW,
    RECORDS,
    VALID_FACTS,
    TICKS,
    TYPE_RANK,
    UNIVERSE,
    date_key,
    instrument_key,
    parse_date_prefix,
)

_FETCHED = f"""{TICKS}, {UNIVERSE},
fetched AS (
    FROM ticks WHERE {IN_FETCH_WEEK}
    AND symbol NOT IN (SELECT symbol FROM quote_ticks WHERE error IS NOT NULL AND {IN_FETCH_WEEK})
)"""


def _minute_bars_sql(ticks_table: str) -> str:
    return f"""
SELECT strftime(bar_start, '%Y-%m-%d %H:%M:%S') AS datetime_str, close, high, low, open, volume,
       symbol, strftime(bar_start, '%Y-%m-%d') AS date_str, strftime(bar_start, '%Y') AS year,
       strftime(bar_start, '%m') AS month, strftime(bar_start, '%d') AS day
FROM (
    SELECT symbol, date_trunc('minute', ts) AS bar_start, {TICK_BAR_AGGREGATES} FROM {ticks_table} GROUP BY ALL
)
"""


def _ingest_sql(market: str) -> str:
    market_ticks_cte = f"wanted AS (FROM fetched JOIN universe USING (symbol) WHERE market = '{market}')"
    return f"WITH {_FETCHED}, {market_ticks_cte} {_minute_bars_sql('wanted')}"


INGEST_STOCK = _ingest_sql("prime")
INGEST_FOREX = _ingest_sql("forex")
INGEST_INDEX = _ingest_sql("index")

INGEST_ALL_ROOTS = f"""
WITH {_FETCHED}
SELECT CASE market WHEN 'forex' THEN 'forex/price/main' WHEN 'index' THEN 'index/value/main'
                   ELSE 'stock/price/jp_' || market END AS root,
       symbol,
       CASE market WHEN 'forex' THEN strftime(ts, '%Y-%m-%d %H:00:00')
                   WHEN 'index' THEN strftime(ts, '%Y-%m-%d')
                   ELSE strftime(ts, '%Y-%m-%d %H:%M:00') END AS datetime_str,
       {TICK_BAR_AGGREGATES}, strftime(ts, '%Y-%m-%d') AS date_str
FROM fetched JOIN universe USING (symbol) GROUP BY ALL
"""

INGEST_PROVIDER_ANSWERS = f"""
WITH {FRAME_BARS}
SELECT bar_interval,
       if(bar_interval = '1d', strftime(ts, '%Y-%m-%d'), strftime(ts, '%Y-%m-%d %H:%M:%S'))
           AS datetime_str,
       close, high, low, open, volume, symbol,
       coalesce(strftime(ts, '%Y-%m-%d'), '2025-01-15') AS date_str,
       date_str[1:4] AS year, date_str[6:7] AS month, date_str[9:10] AS day
FROM frame_bars JOIN (SELECT frame_id, fetched_at FROM provider_frames) USING (frame_id)
QUALIFY rank() OVER (PARTITION BY bar_interval, symbol ORDER BY fetched_at DESC, frame_id DESC) = 1
"""

REFETCH_MISSING_DAYS = f"""
WITH {TICKS}, {LISTED},
excluded AS (
    SELECT symbol, date_str[:10] AS day FROM raw_stock_data
    UNION SELECT symbol, strftime(ts, '%Y-%m-%d') FROM quote_ticks WHERE error IS NOT NULL
),
wanted AS (
    FROM (SELECT *, strftime(ts, '%Y-%m-%d') AS day FROM ticks)
    SEMI JOIN listed USING (symbol) ANTI JOIN excluded USING (symbol, day)
)
{_minute_bars_sql("wanted")}
"""


def _dim_date_columns_sql(is_holiday_expr: str) -> str:
    return f"""
    {date_key("full_date")} AS date_key, full_date, year(full_date)::INTEGER AS year,
    month(full_date)::INTEGER AS month, day(full_date)::INTEGER AS day,
    isodow(full_date)::INTEGER AS day_of_week, dayname(full_date) AS day_name,
    weekofyear(full_date)::INTEGER AS week_of_year, quarter(full_date)::INTEGER AS quarter,
    isodow(full_date) > 5 AS is_weekend, {is_holiday_expr} AS is_holiday"""


UPSERT_DIM_DATE = f"""
WITH {RAW}
SELECT date_key, * EXCLUDE (date_key) FROM dim_date
UNION ALL BY NAME
SELECT {_dim_date_columns_sql("false")}
FROM (
    SELECT bar_date AS full_date FROM raw WHERE {IN_LOAD_WEEK} EXCEPT SELECT full_date FROM dim_date
)
"""

HOLIDAY_CALENDAR = f"""
WITH {RAW},
known AS (SELECT full_date FROM dim_date UNION SELECT folder_date FROM raw),
closed AS (SELECT holiday_date FROM market_holidays WHERE exchange = 'TSE')
SELECT {_dim_date_columns_sql("full_date IN (FROM closed)")}
FROM (
    SELECT unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE
           AS full_date
    FROM known
)
"""


def _upsert_instruments_sql(instrument_type: str, attributes: str) -> str:
    return f"""
WITH {RAW}
FROM dim_instrument
UNION ALL BY NAME
SELECT {instrument_key("symbol")} AS instrument_key, symbol, instrument_type, {attributes}
FROM (
    SELECT DISTINCT symbol, instrument_type FROM raw ANTI JOIN dim_instrument USING (symbol)
    WHERE instrument_type = '{instrument_type}' AND symbol IS NOT NULL AND {IN_LOAD_WEEK}
)
"""


UPSERT_DIM_STOCK = _upsert_instruments_sql(
    "stock",
    "if(suffix(symbol, '.T'), 'prime', 'unknown') AS market, 'JPY' AS currency, 'TSE' AS exchange",
)

UPSERT_DIM_FOREX = _upsert_instruments_sql(
    "forex",
    """'forex' AS market, nullif(regexp_extract(symbol, '(USD|JPY|EUR|GBP)=X$', 1), '') AS currency,
       'FX' AS exchange""",
)

UPSERT_DIM_INDEX = _upsert_instruments_sql(
    "index",
    """'index' AS market,
       MAP {'^N225': 'JPY', '^TPX': 'JPY', '^GSPC': 'USD', '^DJI': 'USD', '^IXIC': 'USD'}[symbol]
           AS currency,
       MAP {'JPY': 'TSE', 'USD': 'NYSE/NASDAQ'}[currency] AS exchange""",
)

# Shared load CTEs: `bars` holds the raw input bars and `instruments` the dimension to join to.

_FIRST_SEEN = f"""
first_seen AS (
    SELECT {instrument_key("symbol")} AS instrument_key, symbol,
           arg_min(instrument_type, {TYPE_RANK}) AS instrument_type
    FROM bars WHERE symbol IS NOT NULL GROUP BY symbol
)"""

_INITIAL_INSTRUMENTS = f"{_FIRST_SEEN}, instruments AS (FROM first_seen)"

_EXTENDED_INSTRUMENTS = f"""{_FIRST_SEEN},
instruments AS (
    SELECT instrument_key, symbol, instrument_type FROM dim_instrument
    UNION ALL FROM first_seen ANTI JOIN dim_instrument USING (symbol)
)"""

_NEW_FACTS = f"""
new_facts AS (
    SELECT {date_key("bar_date")} AS date_key, instrument_key, datetime, open, high, low, close,
           volume, TIMESTAMP '2025-01-15 14:40:00' AS load_timestamp, instrument_type,
           year::INTEGER AS year, month::INTEGER AS month, day::INTEGER AS day
    FROM bars JOIN instruments USING (symbol, instrument_type)
)"""

_FACTS_AFTER_OVERWRITE = f"""{_NEW_FACTS},
facts AS (
    FROM new_facts
    UNION ALL BY NAME
    FROM fact_market_data ANTI JOIN new_facts USING (instrument_type, year, month, day)
)"""


def _load_facts_sql(instrument_type: str) -> str:
    return f"""
WITH {RAW},
bars AS (FROM raw WHERE {IN_LOAD_WEEK} AND bar_date IN (SELECT full_date FROM dim_date)),
instruments AS (FROM dim_instrument), {_FACTS_AFTER_OVERWRITE}
FROM facts WHERE instrument_type = '{instrument_type}'
"""


LOAD_FACT_STOCK = _load_facts_sql("stock")
LOAD_FACT_FOREX = _load_facts_sql("forex")
LOAD_FACT_INDEX = _load_facts_sql("index")

_WEEKLY_LOAD = f"{RAW}, bars AS (FROM raw WHERE {IN_LOAD_WEEK}), {_EXTENDED_INSTRUMENTS}, {_FACTS_AFTER_OVERWRITE}"

WEEKLY_LOAD = f"WITH {_WEEKLY_LOAD} FROM facts"

WEEKLY_LOAD_RESTART = f"""
WITH {_WEEKLY_LOAD}
SELECT 'fact_market_data' AS table_name,
       instrument_type || '/' || make_date(year, month, day) AS folder, count(*) AS n_rows
FROM facts GROUP BY ALL
UNION ALL SELECT 'dim_instrument', '', count(*) FROM instruments
UNION ALL SELECT 'dim_date', '', count(*)
FROM (SELECT full_date FROM dim_date UNION SELECT bar_date FROM bars)
"""

WAREHOUSE_BACKFILL = f"""
WITH {RAW}, bars AS (FROM raw WHERE isodow(bar_date) <= 5), {_INITIAL_INSTRUMENTS}, {_NEW_FACTS}
FROM new_facts
"""

CATCH_UP_MISSED_DAYS = f"""
WITH {RAW},
bars AS (
    FROM (SELECT *, {date_key("bar_date")} AS date_key FROM raw)
    ANTI JOIN fact_market_data USING (instrument_type, date_key)
    WHERE isodow(bar_date) <= 5 AND bar_date < DATE '2025-01-13'
), {_EXTENDED_INSTRUMENTS}, {_NEW_FACTS}
SELECT instrument_type, date_key, n_bars, coalesce(n_facts, 0) AS n_facts,
       coalesce(volume, 0)::BIGINT AS volume
FROM (SELECT instrument_type, date_key, count(*) AS n_bars FROM bars GROUP BY ALL)
LEFT JOIN (
    SELECT instrument_type, date_key, count(*) AS n_facts, sum(volume) AS volume
    FROM new_facts GROUP BY ALL
) USING (instrument_type, date_key)
"""

CSV_LAKE_TO_WAREHOUSE = f"""
WITH {RECORDS}, bars AS (FROM records WHERE {IN_LOAD_WEEK}), {_INITIAL_INSTRUMENTS}, {_NEW_FACTS}
SELECT * EXCLUDE (load_timestamp) FROM new_facts
"""

PROVIDER_TO_WAREHOUSE = f"""
WITH {_FETCHED},
instruments AS (
    SELECT {instrument_key("symbol")} AS instrument_key, symbol,
           arg_min(instrument_type, {TYPE_RANK}) AS instrument_type
    FROM universe WHERE market IN ('prime', 'forex', 'index') GROUP BY symbol
)
SELECT {date_key("ts")} AS date_key, instrument_key, date_trunc('minute', ts) AS datetime,
       {TICK_BAR_AGGREGATES}, instrument_type
FROM fetched JOIN instruments USING (symbol) WHERE ts < TIMESTAMP '2025-01-11'
GROUP BY symbol, instrument_key, instrument_type, date_key, datetime
"""

HOURLY_DAILY_TO_WAREHOUSE = f"""
WITH {_FETCHED},
instruments AS (
    SELECT {instrument_key("symbol")} AS instrument_key, symbol,
           arg_min(instrument_type, {TYPE_RANK}) AS instrument_type
    FROM universe WHERE market IN ('forex', 'index') GROUP BY symbol
)
SELECT {date_key("ts")} AS date_key, instrument_key,
       CASE instrument_type WHEN 'forex' THEN date_trunc('hour', ts) END AS datetime,
       {TICK_BAR_AGGREGATES}, instrument_type
FROM fetched JOIN instruments USING (symbol) WHERE ts < TIMESTAMP '2025-01-11'
GROUP BY symbol, instrument_key, instrument_type, date_key, datetime
"""

REFILE_LATE_FACTS = """
SELECT date_key, instrument_key, datetime, open, high, low, close, volume, load_timestamp,
       instrument_type, date_key // 10000 AS year, date_key // 100 % 100 AS month,
       date_key % 100 AS day
FROM fact_market_data
"""

MERGE_BAR_CORRECTIONS = f"""
WITH {RAW},
instruments AS (
    SELECT symbol, instrument_type, min(instrument_key) AS instrument_key
    FROM dim_instrument GROUP BY ALL
),
winners AS (
    SELECT instrument_type, instrument_key, datetime, {date_key("datetime")} AS date_key,
           open, high, low, close, volume
    FROM raw JOIN instruments USING (symbol, instrument_type)
    WHERE datetime IS NOT NULL AND {HAS_VALID_OHLC}
    QUALIFY row_number() OVER (
        PARTITION BY instrument_type, instrument_key, datetime ORDER BY {LATEST_REVISION_FIRST}
    ) = 1
)
SELECT *, 'replaced' AS action
FROM winners SEMI JOIN fact_market_data USING (instrument_type, instrument_key, datetime)
UNION ALL
SELECT *, 'inserted'
FROM winners ANTI JOIN fact_market_data USING (instrument_type, instrument_key, datetime)
UNION ALL
SELECT instrument_type, instrument_key, datetime, date_key, open, high, low, close, volume, 'kept'
FROM fact_market_data ANTI JOIN winners USING (instrument_type, instrument_key, datetime)
"""

INSTRUMENT_HISTORY = """
WITH snapshots AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS place,
           lead(snapshot_date) OVER (ORDER BY snapshot_date) AS following
    FROM (SELECT DISTINCT snapshot_date FROM exchange_listing)
),
entries AS (
    SELECT *, place - row_number() OVER (PARTITION BY code, name, segment, industry ORDER BY place)
              AS run
    FROM (SELECT DISTINCT * FROM exchange_listing) JOIN snapshots USING (snapshot_date)
),
versions AS (
    SELECT code, name, segment, industry, min(snapshot_date) AS effective_start_date,
           last(following ORDER BY place) - 1 AS effective_end_date
    FROM entries GROUP BY code, name, segment, industry, run
)
SELECT code || '.T' AS symbol,
       row_number() OVER (PARTITION BY code ORDER BY effective_start_date)::INTEGER AS version,
       * EXCLUDE (code), effective_end_date IS NULL AS is_current
FROM versions
"""

ENRICH_DIM_INSTRUMENT = f"""
WITH {LISTED}
SELECT d.* REPLACE (coalesce(l.name, d.name) AS name, coalesce(l.market, d.market) AS market),
       coalesce(l.name, d.name) IS DISTINCT FROM d.name
           OR coalesce(l.market, d.market) <> d.market AS changed
FROM dim_instrument d LEFT JOIN listed l ON l.symbol = d.symbol AND d.instrument_type = 'stock'
"""

MERGE_DUPLICATE_INSTRUMENTS = """
WITH moves AS (
    SELECT own.instrument_key, min(twin.instrument_key) AS new_key
    FROM dim_instrument own JOIN dim_instrument twin USING (symbol, instrument_type) GROUP BY ALL
),
repaired AS (
    SELECT coalesce(new_key, instrument_key) AS instrument_key, instrument_key AS old_key, date_key
    FROM fact_market_data LEFT JOIN moves USING (instrument_key)
)
SELECT instrument_key, count(*) AS n_facts, count(*) FILTER (instrument_key <> old_key) AS n_moved,
       count(DISTINCT old_key) AS n_old_keys, min(date_key) AS first_date_key,
       max(date_key) AS last_date_key
FROM repaired GROUP BY instrument_key
"""

DAILY_BARS_MART = f"""
WITH {VALID_FACTS}
SELECT instrument_key, date_key, first(open ORDER BY datetime) AS open, max(high) AS high,
       min(low) AS low, last(close ORDER BY datetime) AS close, sum(volume)::BIGINT AS volume,
       count(*) AS n_bars, sum(close * volume) / nullif(sum(volume), 0) AS vwap
FROM sound_facts GROUP BY instrument_key, date_key
"""

LAKE_LAYOUT_MIGRATION = f"""
WITH {RECORDS}
SELECT root, folder_date, layout, count(DISTINCT path) AS n_files, count(line) AS n_records,
       count({parse_date_prefix("fields[8]")}) AS n_dated_before, count(bar_date) AS n_dated_after
FROM data_files LEFT JOIN records USING (path, root, folder_date, layout) GROUP BY ALL
"""

# Assumes each daily partition fits in a single file.
LAKE_COMPACTION = f"""
WITH {RECORDS}
SELECT root, folder_date, count(DISTINCT path) AS files_before, 1::BIGINT AS files_after,
       count(line) AS n_records, count(DISTINCT symbol) AS n_symbols,
       coalesce(sum(volume), 0)::BIGINT AS volume
FROM data_files LEFT JOIN records USING (path, root, folder_date)
GROUP BY root, folder_date HAVING n_records > 0
"""
