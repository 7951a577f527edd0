"""DuckDB SQL equivalents of the queries in this package."""

from barhouse.functions.sql import (
    HAS_VALID_OHLC,
    IN_LOAD_WEEK,
    KEYS,
    RAW,
    RECORDS,
    date_key,
    instrument_key,
    is_valid_price,
    date_key_to_date,
)
from barhouse.plans.sql import INSTRUMENT_HISTORY, WEEKLY_LOAD

CSV_LINE_QUARANTINE = f"""
WITH {RECORDS},
checked AS (
    SELECT path, 0 AS line_no,
           CASE WHEN folder_date IS NULL THEN 'bad_path' WHEN content = '' THEN 'empty_file'
                WHEN layout IS NULL THEN 'unknown_header' END AS reason,
           NULL::VARCHAR AS line
    FROM described_files
    UNION ALL
    SELECT path, line_no,
           CASE WHEN line = header THEN 'repeated_header'
                WHEN len(fields) <> len(string_split(header, ',')) THEN 'field_count'
                WHEN symbol IS NULL THEN 'no_symbol'
                WHEN bar_date IS NULL THEN 'bad_date'
                WHEN list_count(fields[2:6]) <> list_count([close, high, low, open, volume])
                    THEN 'bad_number' END,
           line
    FROM records
)
FROM checked WHERE reason IS NOT NULL
"""

VALIDATE_BARS = f"""
WITH {RAW}
SELECT * EXCLUDE (bar_date, datetime, folder_date),
       CASE WHEN coalesce(symbol, '') = '' THEN 'no_symbol'
            WHEN bar_date IS NULL THEN 'bad_date'
            WHEN datetime IS NULL THEN 'bad_time'
            WHEN ({HAS_VALID_OHLC}) IS NOT TRUE THEN 'bad_price'
            WHEN open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high THEN 'bad_range'
            WHEN volume IS NULL OR volume < 0 THEN 'bad_volume' END AS reason
FROM raw WHERE reason IS NOT NULL
"""

LOAD_WINDOW_COVERAGE = f"""
WITH {RAW}
SELECT instrument_type, week_monday, week_monday + 4 AS load_friday,
       week_monday + 6 AS fetch_sunday, week_monday + 7 AS run_monday, count(*) AS n_rows,
       count(*) FILTER (isodow(bar_date) <= 5) AS n_weekday,
       count(*) FILTER (isodow(bar_date) = 6) AS n_saturday,
       count(*) FILTER (isodow(bar_date) = 7) AS n_sunday
FROM (SELECT *, date_trunc('week', bar_date)::DATE AS week_monday FROM raw) GROUP BY ALL
"""

RAW_PARTITION_AUDIT = f"""
WITH {RAW}
SELECT instrument_type, folder_date, count(*) AS n_rows, count(DISTINCT symbol) AS n_symbols,
       count(*) - count(symbol) AS n_null_symbol, count(*) - count(bar_date) AS n_bad_date,
       count(*) FILTER (bar_date <> folder_date) AS n_misfiled,
       count(*) - count(datetime) AS n_bad_time,
       count(*) - count(DISTINCT (datetime_str, close, high, low, open, volume, symbol, date_str))
           AS n_surplus
FROM raw GROUP BY ALL
"""

UNMATCHED_BARS = f"""
WITH {RAW},
explained AS (
    SELECT instrument_type, symbol, bar_date,
           CASE WHEN symbol IS NULL THEN 'null_symbol'
                WHEN NOT EXISTS (FROM dim_instrument d WHERE d.symbol = raw.symbol)
                    THEN 'unknown_symbol'
                WHEN n_matches IS NULL THEN 'other_type'
                WHEN bar_date NOT IN (SELECT full_date FROM dim_date) THEN 'unknown_date'
                WHEN n_matches > 1 THEN 'multiplied' END AS reason
    FROM raw LEFT JOIN (
        SELECT symbol, instrument_type, count(*) AS n_matches FROM dim_instrument GROUP BY ALL
    ) USING (symbol, instrument_type)
    WHERE {IN_LOAD_WEEK}
)
SELECT instrument_type, symbol, reason, count(*) AS n_bars, min(bar_date) AS first_date,
       max(bar_date) AS last_date
FROM explained WHERE reason IS NOT NULL GROUP BY ALL
"""

WEEKLY_LOAD_PREVIEW = f"""
SELECT instrument_type, year, month, day, n_new, count(date_key) AS n_stored,
       count(*) FILTER (date_key NOT BETWEEN 20250106 AND 20250110) AS n_lost
FROM (
    SELECT instrument_type, year, month, day, count(*) AS n_new
    FROM ({WEEKLY_LOAD}) WHERE load_timestamp = TIMESTAMP '2025-01-15 14:40:00' GROUP BY ALL
) LEFT JOIN fact_market_data USING (instrument_type, year, month, day)
GROUP BY ALL
"""

LATE_BAR_PROFILE = f"""
WITH {RAW}
SELECT *, sum(n_bars) OVER (of_type ORDER BY days_late) / sum(n_bars) OVER of_type AS share_filed
FROM (
    SELECT instrument_type, (folder_date - bar_date)::INTEGER AS days_late, count(*) AS n_bars
    FROM raw WHERE bar_date IS NOT NULL GROUP BY ALL
)
WINDOW of_type AS (PARTITION BY instrument_type)
"""

FEED_LATENESS = """
SELECT ts::DATE AS feed_date, count(*) AS n_messages, count(*) FILTER (received_at < ts) AS n_early,
       count(*) FILTER (received_at > ts + INTERVAL 1 MINUTE) AS n_over_minute,
       count(*) FILTER (received_at > ts + INTERVAL 1 HOUR) AS n_over_hour,
       count(*) FILTER (received_at > ts + INTERVAL 1 DAY) AS n_over_day,
       max(epoch_us(received_at) - epoch_us(ts)) / 1e6 AS max_delay
FROM quote_ticks GROUP BY ALL
"""

SYMBOL_VARIANTS = f"""
WITH {RAW}
SELECT symbol, upper(trim(array_to_string([
           CASE WHEN unicode(letter) = 12288 THEN ' '
                WHEN letter BETWEEN '！' AND '～' THEN chr(unicode(letter) - unicode('！') + 33)
                ELSE letter END
           FOR letter IN string_split(symbol, '')
       ], ''), ' ')) AS usual_symbol, n_bars
FROM (SELECT symbol, count(*) AS n_bars FROM raw GROUP BY symbol)
WHERE usual_symbol <> symbol AND usual_symbol IN (SELECT d.symbol FROM dim_instrument d)
"""

INSTRUMENT_KEY_COLLISIONS = f"""
WITH {RAW},
symbols AS (
    SELECT symbol, {instrument_key("symbol")} AS instrument_key, count(*) AS n_bars
    FROM raw WHERE symbol IS NOT NULL GROUP BY symbol
)
SELECT symbol, instrument_key, count(*) OVER (PARTITION BY instrument_key) AS n_symbols, n_bars
FROM symbols QUALIFY n_symbols > 1
"""

INTRADAY_GAPS = f"""
WITH {RAW},
steps AS (
    SELECT instrument_type, symbol, lag(first_after) OVER (
               PARTITION BY instrument_type, symbol, first_after::DATE ORDER BY first_after
           ) AS last_before, first_after
    FROM (
        SELECT DISTINCT instrument_type, symbol, date_trunc('minute', datetime) AS first_after
        FROM raw WHERE symbol IS NOT NULL AND datetime IS NOT NULL
    )
)
SELECT *, len([
    m FOR m IN range(hour(last_before) * 60 + minute(last_before) + 1,
                     hour(first_after) * 60 + minute(first_after))
    IF instrument_type <> 'stock' OR m NOT BETWEEN 11 * 60 + 30 AND 12 * 60 + 29
])::INTEGER AS missing_minutes
FROM steps WHERE missing_minutes >= 30
"""

FACT_INTEGRITY_AUDIT = f"""
SELECT instrument_type, year, month, day, count(*) AS n_facts,
       count(*) FILTER (n_matches IS NULL) AS n_no_instrument,
       count(*) FILTER (n_matches > 1) AS n_ambiguous,
       count(*) FILTER (date_key NOT IN (SELECT date_key FROM dim_date)) AS n_no_date,
       count(*) FILTER ({date_key_to_date("date_key")} <> make_date(year, month, day)) AS n_misfiled,
       count(*) - count(datetime) AS n_no_time,
       count(datetime) - count(DISTINCT (instrument_key, datetime)) FILTER (datetime IS NOT NULL)
           AS n_surplus
FROM fact_market_data
LEFT JOIN (SELECT instrument_key, count(*) AS n_matches FROM dim_instrument GROUP BY ALL)
    USING (instrument_key)
GROUP BY instrument_type, year, month, day
"""

LAKE_WAREHOUSE_RECONCILE = f"""
WITH {RAW}, {KEYS},
lake AS (
    SELECT instrument_type, symbol, {date_key("bar_date")} AS date_key, count(*) AS n,
           sum(coalesce(volume, 0))::BIGINT AS volume
    FROM raw WHERE symbol IS NOT NULL AND isodow(bar_date) <= 5 GROUP BY ALL
),
stored AS (
    SELECT instrument_type, symbol, date_key, count(*) AS n,
           sum(coalesce(volume, 0))::BIGINT AS volume
    FROM fact_market_data JOIN keys USING (instrument_key)
    WHERE symbol IS NOT NULL AND date_key IN (SELECT date_key FROM lake) GROUP BY ALL
)
SELECT instrument_type, symbol, date_key,
       coalesce(lake.n, 0) AS lake_rows, coalesce(stored.n, 0) AS fact_rows,
       coalesce(lake.volume, 0) AS lake_volume, coalesce(stored.volume, 0) AS fact_volume,
       CASE WHEN stored.n IS NULL THEN 'lake_only' WHEN lake.n IS NULL THEN 'warehouse_only'
            WHEN lake.n = stored.n AND lake.volume = stored.volume THEN 'match'
            ELSE 'differs' END AS status
FROM lake FULL JOIN stored USING (instrument_type, symbol, date_key)
"""

MISSING_TRADING_DAYS = f"""
WITH {KEYS},
present AS (SELECT DISTINCT instrument_key, {date_key_to_date("date_key")} AS seen FROM fact_market_data),
span AS (
    SELECT instrument_key,
           unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS missing_date
    FROM present GROUP BY instrument_key
)
SELECT span.instrument_key, missing_date, exchange, seen AS last_seen
FROM span
ASOF JOIN present ON span.instrument_key = present.instrument_key AND missing_date >= seen
LEFT JOIN keys ON keys.instrument_key = span.instrument_key
WHERE seen < missing_date AND isodow(missing_date) <= 5 AND NOT EXISTS (
    FROM market_holidays h WHERE h.holiday_date = missing_date AND h.exchange = keys.exchange
)
"""

INSTRUMENT_FRESHNESS = f"""
WITH {KEYS},
history AS (
    SELECT instrument_key, symbol, count(date_key) AS n_facts, count(DISTINCT date_key) AS n_days,
           min(date_key) AS first_date_key, max(date_key) AS last_date_key
    FROM keys LEFT JOIN fact_market_data USING (instrument_key) GROUP BY ALL
)
SELECT *, CASE WHEN n_facts > 0 THEN (SELECT count(*) FROM dim_date WHERE date_key > last_date_key)
          END AS days_behind
FROM history
"""

FACTS_BY_LISTING_VERSION = f"""
WITH {KEYS},
facts AS (
    SELECT symbol, {date_key_to_date("date_key")} AS full_date
    FROM fact_market_data JOIN keys USING (instrument_key)
    WHERE instrument_type = 'stock' AND symbol IS NOT NULL
)
SELECT facts.symbol, version, name, segment, count(*) AS n_facts, min(full_date) AS first_date,
       max(full_date) AS last_date
FROM facts LEFT JOIN ({INSTRUMENT_HISTORY}) history
    ON history.symbol = facts.symbol AND full_date >= effective_start_date
    AND full_date <= coalesce(effective_end_date, DATE 'infinity')
GROUP BY ALL
"""

CLEAN_TICK_FEED = f"""
WITH checked AS (
    SELECT DISTINCT tick_id, symbol, ts, price, size,
           CASE WHEN error IS NOT NULL THEN 'error'
                WHEN ({is_valid_price("price")}) IS NOT TRUE THEN 'bad_price'
                WHEN size < 0 THEN 'bad_size' END AS reason
    FROM quote_ticks
)
SELECT * REPLACE ('spike' AS reason), median(price) OVER near AS local_median
FROM checked WHERE checked.reason IS NULL
WINDOW near AS (PARTITION BY symbol ORDER BY ts, tick_id ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
QUALIFY count(*) OVER near >= 3 AND (price > 3 * local_median OR local_median > 3 * price)
UNION ALL BY NAME
FROM checked WHERE reason IS NOT NULL
"""
