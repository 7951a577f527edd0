"""Building blocks for the DuckDB statements in the `sql` modules.

Those statements are plain SQL reference implementations of each snapshot query with its default
arguments, run against views named after the snapshot's tables. They share no code with the Spark
jobs, and the tests compare the two. Each constant here is a SQL fragment or one or more CTEs.
"""


def parse_date_prefix(text: str) -> str:
    """Return SQL that parses the yyyy-MM-dd prefix of `text`, or yields NULL if invalid."""
    return rf"try_cast(regexp_extract({text}, '^\d{{4}}-\d\d-\d\d') AS DATE)"


def parse_timestamp_prefix(text: str) -> str:
    """Return SQL that parses the yyyy-MM-dd HH:mm:ss prefix of `text`, or yields NULL if invalid."""
    pattern = r"^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return f"try_cast(regexp_extract({text}, '{pattern}') AS TIMESTAMP)"


def date_key(date_expr: str) -> str:
    """Return SQL that converts a date to an integer yyyyMMdd key."""
    return f"strftime({date_expr}, '%Y%m%d')::INTEGER"


def date_key_to_date(key: str) -> str:
    """Return SQL that converts an integer yyyyMMdd key to a date."""
    return f"strptime({key}::VARCHAR, '%Y%m%d')::DATE"


def is_valid_price(*columns: str) -> str:
    """Return a SQL predicate that checks that all columns are finite and positive."""
    return " AND ".join(f"isfinite({name}) AND {name} > 0" for name in columns)


def instrument_key(symbol: str) -> str:
    """Return SQL for the 32-bit base-31 hash of a symbol's signed UTF-8 bytes."""
    signed_bytes = (
        f"[(('0x' || pair)::BIGINT + 128) % 256 - 128 "
        f"FOR pair IN regexp_extract_all(hex({symbol}), '..')]"
    )
    hash_step = "lambda key, byte: (key * 31 + byte + 4294967296) % 4294967296"
    unsigned_hash = f"list_reduce(list_prepend(0::BIGINT, {signed_bytes}), {hash_step})"
    return f"(({unsigned_hash} + 2147483648) % 4294967296 - 2147483648)::BIGINT"


HAS_VALID_OHLC = is_valid_price("open", "high", "low", "close")
TYPE_RANK = "list_position(['stock', 'forex', 'index'], instrument_type)"
LATEST_REVISION_FIRST = ", ".join(
    f"{name} DESC NULLS LAST" for name in ("volume", "close", "high", "low", "open")
)
IN_FETCH_WEEK = "ts >= TIMESTAMP '2025-01-06' AND ts < TIMESTAMP '2025-01-12'"
IN_LOAD_WEEK = "bar_date BETWEEN DATE '2025-01-06' AND DATE '2025-01-10'"

TICK_BAR_AGGREGATES = """
    first(price ORDER BY ts, tick_id) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY ts, tick_id) AS close, sum(coalesce(size, 0))::BIGINT AS volume"""

TICKS = f"""
ticks AS (
    SELECT DISTINCT tick_id, symbol, ts, ts - to_minutes(utc_offset_min) AS utc_time, price, size
    FROM quote_ticks WHERE {is_valid_price("price")}
)"""

RAW = f"""
raw AS (
    SELECT *, {parse_date_prefix("date_str")} AS bar_date, {parse_timestamp_prefix("datetime_str")} AS datetime,
           make_date(year::INTEGER, month::INTEGER, day::INTEGER) AS folder_date
    FROM (
        SELECT 'stock' AS instrument_type, * FROM raw_stock_data
        UNION ALL SELECT 'forex', * FROM raw_forex_data
        UNION ALL SELECT 'index', * FROM raw_index_data
    )
)"""

LISTED = """
listed AS (
    SELECT DISTINCT code || '.T' AS symbol, name, industry,
           CASE segment WHEN 'プライム（内国株式）' THEN 'prime'
                        WHEN 'スタンダード（内国株式）' THEN 'standard'
                        WHEN 'グロース（内国株式）' THEN 'growth'
                        WHEN 'ETF・ETN' THEN 'etf' END AS market
    FROM exchange_listing WHERE snapshot_date = (SELECT max(snapshot_date) FROM exchange_listing)
)"""

UNIVERSE = f"""{LISTED},
universe AS (
    SELECT symbol, 'stock' AS instrument_type, market FROM listed WHERE market IS NOT NULL
    UNION
    SELECT symbol, instrument_type, instrument_type FROM watchlist
    WHERE instrument_type IN ('forex', 'index')
)"""

KEYS = """
keys AS (
    SELECT instrument_key, min(symbol) AS symbol, min(market) AS market, min(exchange) AS exchange
    FROM dim_instrument GROUP BY instrument_key
)"""

VALID_FACTS = f"""
sound_facts AS (
    FROM (
        SELECT * REPLACE (if(volume > 0, volume, 0) AS volume)
        FROM fact_market_data WHERE datetime IS NOT NULL AND {HAS_VALID_OHLC}
    )
    QUALIFY row_number() OVER (
        PARTITION BY instrument_key, date_key, datetime ORDER BY {LATEST_REVISION_FIRST}
    ) = 1
)"""


def build_daily_closes_cte(condition: str = "true") -> str:
    """Build the `closes` CTE: daily closes and returns for the fact rows matching `condition`."""
    return f"""
closes AS (
    SELECT *, lag(close) OVER (PARTITION BY instrument_key ORDER BY date_key) AS previous,
           close / previous - 1 AS daily_return
    FROM (
        SELECT instrument_key, date_key, last(close ORDER BY datetime, close) AS close
        FROM fact_market_data WHERE datetime IS NOT NULL AND {is_valid_price("close")} AND {condition}
        GROUP BY instrument_key, date_key
    )
)"""


CLOSES = build_daily_closes_cte()
STOCK_CLOSES = build_daily_closes_cte("instrument_type = 'stock'")

FRAME_BARS = """
cells AS (
    SELECT frame_id, bar_interval, fetched_at, times, coalesce(s.ticker, requested) AS symbol,
           s.field AS field, unnest(s.cells) AS cell, generate_subscripts(s.cells, 1) AS place
    FROM (SELECT *, unnest(series) AS s FROM provider_frames)
),
frame_bars AS (
    SELECT frame_id, bar_interval, symbol, (place - 1)::INTEGER AS position, times[place] AS ts,
           coalesce(times[place], fetched_at)::DATE AS bar_date,
           max(cell) FILTER (field = 'Open' AND isfinite(cell)) AS open,
           max(cell) FILTER (field = 'High' AND isfinite(cell)) AS high,
           max(cell) FILTER (field = 'Low' AND isfinite(cell)) AS low,
           max(cell) FILTER (field = 'Close' AND isfinite(cell)) AS close,
           max(try_cast(trunc(cell) AS BIGINT)) FILTER (field = 'Volume') AS volume
    FROM cells GROUP BY ALL
)"""


def _parse_number(text: str) -> str:
    pattern = r"[+-]?\d+(\.\d+)?([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS DOUBLE) END"


_DATA_PATH = (
    r"^(stock/price/jp_(?:prime|standard|growth|etf)|forex/price/main|index/value/main)"
    r"/year=(\d{4})/month=(\d\d)/day=(\d\d)/[A-Za-z0-9-]+\.csv$"
)

RECORDS = rf"""
files AS (
    SELECT path, modified_at, content,
           unnest(regexp_extract(path, '{_DATA_PATH}', ['root', 'year', 'month', 'day'])),
           regexp_split_to_array(content, '\r?\n') AS lines
    FROM lake_files
),
described_files AS (
    SELECT *, try_cast(year || '-' || month || '-' || day AS DATE) AS folder_date,
           lines[1] AS header,
           CASE lines[1]
               WHEN 'Datetime,Close,High,Low,Open,Volume,Symbol,Date' THEN 'canonical'
               WHEN 'Datetime,Close,High,Low,Open,Volume,Symbol,Ticker,Date' THEN 'with_ticker'
               WHEN 'Date,Close,High,Low,Open,Volume,Symbol' THEN 'daily'
           END AS layout
    FROM files
),
data_files AS (FROM described_files WHERE folder_date IS NOT NULL AND layout IS NOT NULL),
split_lines AS (
    SELECT *, [
        nullif(CASE WHEN field[2] = '"' THEN regexp_replace(field[3:-2], '\\(["\\])', '\1', 'g')
                    ELSE field[2:] END, '')
        FOR field IN regexp_extract_all(',' || line, ',(?:"(?:[^"\\]|\\.)*"|[^,]*)')
    ] AS fields
    FROM (
        SELECT * EXCLUDE (content, lines), unnest(lines) AS line,
               generate_subscripts(lines, 1)::INTEGER AS line_no
        FROM data_files
    )
    WHERE line_no > 1 AND line <> ''
),
records AS (
    SELECT *, split_part(path, '/', 1) AS instrument_type, fields[1] AS datetime_str,
           {_parse_number("fields[2]")} AS close, {_parse_number("fields[3]")} AS high,
           {_parse_number("fields[4]")} AS low, {_parse_number("fields[5]")} AS open,
           CASE WHEN {_parse_number("fields[6]")} % 1 = 0
                THEN try_cast(fields[6] AS BIGINT) END AS volume,
           fields[7] AS symbol,
           fields[list_position(string_split(header, ','), 'Date')] AS date_str,
           {parse_date_prefix("date_str")} AS bar_date,
           CASE WHEN layout <> 'daily' THEN {parse_timestamp_prefix("datetime_str")} END AS datetime
    FROM split_lines
)"""
