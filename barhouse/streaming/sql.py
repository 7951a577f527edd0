"""DuckDB reference queries for each stream's expected output after all input is processed."""

from barhouse.functions.sql import (
    TICK_BAR_AGGREGATES,
    FRAME_BARS,
    RECORDS,
    TICKS,
    date_key,
)

STREAM_MINUTE_BARS = f"""
WITH {TICKS}
SELECT symbol, date_trunc('minute', ts) AS bar_start, {TICK_BAR_AGGREGATES}, count(*) AS n_ticks
FROM ticks GROUP BY ALL
"""

STREAM_LATEST_QUOTES = f"""
WITH {TICKS}
SELECT symbol, tick_id, ts, price, first(price) OVER (same_day ORDER BY ts, tick_id) AS day_open,
       max(price) OVER same_day AS day_high, min(price) OVER same_day AS day_low
FROM ticks WINDOW same_day AS (PARTITION BY symbol, ts::DATE)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, tick_id DESC) = 1
"""

STREAM_ACTIVITY_SESSIONS = f"""
WITH {TICKS},
pauses AS (SELECT *, ts - lag(ts) OVER (PARTITION BY symbol ORDER BY ts) AS pause FROM ticks),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 5 MINUTE) OVER (PARTITION BY symbol ORDER BY ts)
              AS session
    FROM pauses
)
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_ticks,
       sum(coalesce(size, 0))::BIGINT AS volume
FROM numbered GROUP BY symbol, session
"""

STREAM_PRICE_ALERTS = f"""
WITH {TICKS}, shifts (minutes) AS (VALUES (0), (5), (10))
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, ts) - to_minutes(minutes) AS window_start,
       max(price) AS high, min(price) AS low, max(price) / min(price) AS ratio
FROM ticks, shifts GROUP BY ALL HAVING ratio > 1.005
"""

STREAM_USD_TURNOVER = f"""
WITH {TICKS},
trades AS (
    SELECT symbol, date_trunc('hour', utc_time) AS utc_hour, count(*) AS n_trades,
           sum(price * size) AS turnover_jpy
    FROM ticks WHERE suffix(symbol, '.T') AND size > 0 GROUP BY ALL
),
rates AS (
    SELECT date_trunc('hour', utc_time) AS utc_hour, last(price ORDER BY utc_time, tick_id) AS rate
    FROM ticks WHERE symbol = 'USDJPY=X' GROUP BY ALL
)
SELECT *, turnover_jpy / rate AS turnover_usd FROM trades LEFT JOIN rates USING (utc_hour)
"""

STREAM_FRAMES_TO_LAKE = f"""
WITH {FRAME_BARS}
SELECT bar_interval,
       if(bar_interval = '1d', strftime(ts, '%Y-%m-%d'), strftime(ts, '%Y-%m-%d %H:%M:%S'))
           AS datetime_str,
       close, high, low, open, volume, symbol, strftime(bar_date, '%Y-%m-%d') AS date_str,
       strftime(bar_date, '%Y') AS year, strftime(bar_date, '%m') AS month,
       strftime(bar_date, '%d') AS day
FROM frame_bars WHERE close IS NOT NULL
"""

STREAM_LATE_FILES = f"""
WITH {RECORDS}
SELECT instrument_type, folder_date, {date_key("bar_date")} AS date_key, count(*) AS n_facts,
       count(datetime) AS n_timed, sum(coalesce(volume, 0))::BIGINT AS volume
FROM records WHERE symbol IS NOT NULL AND bar_date IS NOT NULL GROUP BY ALL
"""
