"""DuckDB reference SQL for this package's exact (non-approximate) queries."""

from barhouse.functions.sql import (
    CLOSES,
    KEYS,
    LISTED,
    VALID_FACTS,
    STOCK_CLOSES,
    TICKS,
    is_valid_price,
    date_key_to_date,
)

_DAILY_WINDOW = "PARTITION BY instrument_key ORDER BY date_key"
_HAS_TIME_AND_PRICE = f"datetime IS NOT NULL AND {is_valid_price('close')}"

WEEKLY_MONTHLY_BARS = f"""
WITH {VALID_FACTS}, periods (period) AS (VALUES ('week'), ('month'))
SELECT period, date_trunc(period, full_date)::DATE AS period_start, instrument_key,
       first(open ORDER BY date_key, datetime) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY date_key, datetime) AS close, sum(volume)::BIGINT AS volume,
       count(DISTINCT date_key) AS n_days
FROM sound_facts JOIN dim_date USING (date_key), periods GROUP BY ALL
"""

FILLED_DAILY_CLOSES = f"""
WITH {CLOSES},
days AS (
    SELECT instrument_key, date_key
    FROM (
        SELECT instrument_key, min(date_key) AS first_key, max(date_key) AS last_key
        FROM closes GROUP BY ALL
    ) JOIN dim_date ON date_key BETWEEN first_key AND last_key
)
SELECT days.instrument_key, days.date_key, close, closes.date_key AS source_date_key,
       closes.date_key < days.date_key AS is_filled
FROM days ASOF JOIN closes
    ON days.instrument_key = closes.instrument_key AND days.date_key >= closes.date_key
"""

SPLIT_ADJUSTED_CLOSES = f"""
WITH {STOCK_CLOSES},
splits AS (
    SELECT *, previous / close AS q, floor(q + 0.5) AS k,
           if(k BETWEEN 2 AND 10 AND q / k BETWEEN 0.9 AND 1.1, k, 1)::INTEGER AS split_ratio
    FROM closes
)
SELECT instrument_key, date_key, close, split_ratio, close / coalesce(
    product(split_ratio) OVER ({_DAILY_WINDOW} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1
) AS adjusted_close
FROM splits
"""

DAILY_RETURNS = f"""
WITH {CLOSES}
SELECT instrument_key, date_key, close, lag(date_key) OVER ({_DAILY_WINDOW}) AS previous_date_key,
       daily_return, ln(close / previous) AS log_return,
       close / first(close) OVER ({_DAILY_WINDOW}) - 1 AS cumulative_return
FROM closes
"""

MAX_DRAWDOWN = f"""
WITH {CLOSES},
troughs AS (
    SELECT instrument_key, date_key AS trough, peak, 1 - close / peak AS depth
    FROM (SELECT *, max(close) OVER ({_DAILY_WINDOW}) AS peak FROM closes)
    QUALIFY row_number() OVER (PARTITION BY instrument_key ORDER BY depth DESC, date_key) = 1
)
SELECT instrument_key, depth AS max_drawdown,
       min(date_key) FILTER (depth > 0 AND close = peak) AS peak_date_key,
       min(trough) FILTER (depth > 0) AS trough_date_key,
       min(date_key) FILTER (depth > 0 AND date_key > trough AND close >= peak) AS recovery_date_key
FROM closes JOIN troughs USING (instrument_key) GROUP BY instrument_key, depth
"""

TOP_MOVERS = f"""
WITH {STOCK_CLOSES}, {KEYS}
SELECT date_key, if(daily_return > 0, 'up', 'down') AS direction, row_number() OVER (
           PARTITION BY date_key, direction ORDER BY abs(daily_return) DESC, instrument_key
       )::INTEGER AS rank, instrument_key, symbol, close, daily_return
FROM closes LEFT JOIN keys USING (instrument_key) WHERE daily_return <> 0 QUALIFY rank <= 10
"""

MARKET_BREADTH = f"""
WITH {STOCK_CLOSES},
days AS (
    SELECT date_key, count(*) AS n_stocks, count(*) FILTER (close > previous) AS advancers,
           count(*) FILTER (close < previous) AS decliners,
           count(*) FILTER (close = previous) AS unchanged,
           count(*) FILTER (close > highest) AS new_highs,
           count(*) FILTER (close < lowest) AS new_lows
    FROM (
        SELECT *, max(close) OVER earlier AS highest, min(close) OVER earlier AS lowest
        FROM closes WINDOW earlier AS ({_DAILY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    GROUP BY date_key
)
SELECT *, sum(advancers - decliners) OVER (ORDER BY date_key)::BIGINT AS ad_line FROM days
"""

STOCK_BETA = f"""
WITH {CLOSES},
pairs AS (
    SELECT stock.instrument_key, stock.daily_return AS y, benchmark.daily_return AS x
    FROM closes stock JOIN closes benchmark USING (date_key)
    WHERE benchmark.instrument_key = (
              SELECT min(instrument_key) FROM dim_instrument WHERE symbol = '^N225'
          )
      AND stock.instrument_key IN (
              SELECT instrument_key FROM fact_market_data
              WHERE instrument_type = 'stock' AND {_HAS_TIME_AND_PRICE}
          )
      AND x IS NOT NULL AND y IS NOT NULL
)
SELECT instrument_key, count(*) AS n_days,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS beta,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS alpha,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation
FROM pairs GROUP BY instrument_key HAVING n_days >= 20
"""

VOLUME_ROLLUP = f"""
WITH {KEYS}, months AS (SELECT date_key, year * 100 + month AS year_month FROM dim_date)
SELECT bit_count(grouping(instrument_type, market, year_month))::INTEGER AS level,
       instrument_type, market, year_month, count(*) AS n_facts,
       count(DISTINCT instrument_key) AS n_instruments,
       sum(if(volume > 0, volume, 0))::BIGINT AS volume
FROM fact_market_data JOIN keys USING (instrument_key) JOIN months USING (date_key)
GROUP BY ROLLUP (instrument_type, market, year_month)
"""

TURNOVER_BY_LISTED_SEGMENT = f"""
WITH {KEYS},
listed AS (SELECT DISTINCT code || '.T' AS symbol, snapshot_date, segment FROM exchange_listing),
traded AS (
    SELECT *, (
        SELECT max(snapshot_date) FROM listed WHERE snapshot_date <= {date_key_to_date("date_key")}
    ) AS snapshot_date
    FROM fact_market_data LEFT JOIN keys USING (instrument_key)
    WHERE instrument_type = 'stock' AND {is_valid_price("close")} AND volume > 0
)
SELECT date_key, segment, count(DISTINCT instrument_key) AS n_instruments,
       sum(volume)::BIGINT AS volume, sum(close * volume) AS turnover
FROM traded LEFT JOIN listed USING (symbol, snapshot_date) GROUP BY date_key, segment
"""

INTRADAY_VOLUME_PROFILE = """
SELECT *, volume / sum(volume) OVER instrument AS share,
       sum(volume) OVER (instrument ORDER BY slot) / sum(volume) OVER instrument AS cumulative_share
FROM (
    SELECT instrument_key, strftime(time_bucket(INTERVAL 30 MINUTE, datetime), '%H:%M') AS slot,
           sum(volume)::BIGINT AS volume, count(DISTINCT date_key) AS n_days
    FROM fact_market_data WHERE datetime IS NOT NULL AND volume > 0 GROUP BY ALL
)
WINDOW instrument AS (PARTITION BY instrument_key)
"""

VOLUME_SPIKES = f"""
SELECT *, median(volume::DOUBLE) OVER recent AS median_volume, volume / median_volume AS ratio
FROM (
    SELECT instrument_key, date_key, sum(volume)::BIGINT AS volume
    FROM fact_market_data WHERE volume > 0 GROUP BY ALL
)
WINDOW recent AS ({_DAILY_WINDOW} ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 20 AND volume > 3 * median_volume
"""

MOVING_AVERAGES = f"""
SELECT *, if(count(*) OVER five = 5, avg(close) OVER five, NULL) AS sma_5,
       if(count(*) OVER twenty = 20, avg(close) OVER twenty, NULL) AS sma_20,
       sma_20 + 2 * stddev_pop(close) OVER twenty AS upper_band,
       sma_20 - 2 * stddev_pop(close) OVER twenty AS lower_band,
       max(close) OVER last_hour AS hour_high, min(close) OVER last_hour AS hour_low
FROM (
    SELECT instrument_key, datetime, max(close) AS close
    FROM fact_market_data WHERE {_HAS_TIME_AND_PRICE} GROUP BY ALL
)
WINDOW in_order AS (PARTITION BY instrument_key ORDER BY datetime),
       five AS (in_order ROWS 4 PRECEDING),
       twenty AS (in_order ROWS 19 PRECEDING),
       last_hour AS (in_order RANGE INTERVAL 60 MINUTE PRECEDING)
"""

REALIZED_VOLATILITY = f"""
WITH moves AS (
    SELECT instrument_key, date_key,
           ln(close / lag(close) OVER (PARTITION BY instrument_key, date_key ORDER BY datetime))
               AS move
    FROM (
        SELECT instrument_key, date_key, datetime, max(close) AS close
        FROM fact_market_data WHERE {_HAS_TIME_AND_PRICE} GROUP BY ALL
    )
)
SELECT instrument_key, date_key, count(*) AS n_returns, sqrt(sum(move * move)) AS volatility,
       max(abs(move)) AS largest_move
FROM moves WHERE move IS NOT NULL GROUP BY ALL
"""

RUNNING_VWAP = f"""
WITH {TICKS}
SELECT tick_id, symbol, ts, (sum(size) OVER so_far)::BIGINT AS day_volume,
       sum(price * size) OVER so_far / day_volume AS vwap
FROM ticks WHERE size > 0 WINDOW so_far AS (PARTITION BY symbol, ts::DATE ORDER BY ts, tick_id)
"""

STOCK_TICKS_IN_USD = f"""
WITH {TICKS},
rates AS (
    SELECT utc_time AS rate_time, arg_max(price, tick_id) AS rate
    FROM ticks WHERE symbol = 'USDJPY=X' GROUP BY ALL
)
SELECT tick_id, symbol, utc_time, price, rate, rate_time, price / rate AS price_usd
FROM (FROM ticks WHERE suffix(symbol, '.T')) ASOF LEFT JOIN rates ON utc_time >= rate_time
"""

_PAIR_TICKS = f"""{TICKS},
pair_ticks AS (
    SELECT *, if(len(symbol) = 5, 'USD', symbol[:3]) AS base, symbol[-5:-3] AS quote
    FROM ticks WHERE regexp_full_match(symbol, '([A-Z]{{3}}){{1,2}}=X')
)"""

FX_CROSS_RATE_GAPS = f"""
WITH {_PAIR_TICKS},
rates AS (
    SELECT symbol, base, quote, ts::DATE AS rate_date, last(price ORDER BY ts, tick_id) AS rate
    FROM pair_ticks GROUP BY ALL
),
days AS (SELECT rate_date, map_from_entries(list((symbol, rate))) AS of FROM rates GROUP BY ALL)
SELECT symbol, rate_date, rate AS quoted,
       coalesce(of[base || 'USD=X'], 1 / of['USD' || base || '=X'], 1 / of[base || '=X'])
       / coalesce(of[quote || 'USD=X'], 1 / of['USD' || quote || '=X'], 1 / of[quote || '=X'])
           AS implied,
       quoted / implied AS ratio
FROM rates JOIN days USING (rate_date) WHERE 'USD' NOT IN (base, quote) AND implied IS NOT NULL
"""

FX_CONVERSION_PATHS = f"""
WITH RECURSIVE {_PAIR_TICKS},
rates AS (
    SELECT symbol, base, quote, last(price ORDER BY ts, tick_id) AS rate
    FROM pair_ticks GROUP BY ALL
),
links AS (
    SELECT symbol, base AS source, quote AS target, rate FROM rates
    UNION ALL SELECT symbol, quote, base, 1 / rate FROM rates
),
reached (currency, hops, via_symbol, usd_value) USING KEY (currency) AS (
    SELECT 'USD', 0, NULL::VARCHAR, 1::DOUBLE
    UNION ALL
    SELECT source, min(hops) + 1, min(symbol), arg_min(rate * usd_value, symbol)
    FROM reached JOIN links ON target = currency
    WHERE source NOT IN (SELECT currency FROM recurring.reached) GROUP BY source
)
FROM (SELECT DISTINCT source AS currency FROM links) LEFT JOIN reached USING (currency)
"""

_CORRELATIONS = f"""{STOCK_CLOSES},
correlations AS (
    SELECT a.instrument_key AS key_a, b.instrument_key AS key_b, count(*) AS n_days,
           CASE WHEN min(a.daily_return) < max(a.daily_return)
                 AND min(b.daily_return) < max(b.daily_return)
                THEN corr(a.daily_return, b.daily_return) END AS correlation
    FROM closes a JOIN closes b ON a.date_key = b.date_key AND a.instrument_key < b.instrument_key
    WHERE a.daily_return IS NOT NULL AND b.daily_return IS NOT NULL
    GROUP BY ALL HAVING n_days >= 20
)"""

INDUSTRY_CORRELATIONS = f"""
WITH {_CORRELATIONS}, {KEYS}, {LISTED},
industries AS (SELECT instrument_key, industry FROM keys JOIN listed USING (symbol))
SELECT key_a, key_b, a.industry, n_days, correlation
FROM correlations
JOIN industries a ON a.instrument_key = key_a
JOIN industries b ON b.instrument_key = key_b AND b.industry = a.industry
"""

INDUSTRY_PEERS = f"""
SELECT *, row_number() OVER (
    PARTITION BY instrument_key ORDER BY round(correlation, 12) DESC, peer_key
)::INTEGER AS rank
FROM (
    SELECT unnest([key_a, key_b]) AS instrument_key, unnest([key_b, key_a]) AS peer_key,
           industry, correlation
    FROM ({INDUSTRY_CORRELATIONS}) WHERE correlation IS NOT NULL
)
QUALIFY rank <= 5
"""

INDUSTRY_INDICES = f"""
WITH {STOCK_CLOSES}, {KEYS},
listed AS (SELECT DISTINCT code || '.T' AS symbol, snapshot_date, industry FROM exchange_listing),
ratios AS (
    SELECT symbol, date_key, close / previous AS ratio, (
        SELECT max(snapshot_date) FROM listed WHERE snapshot_date <= {date_key_to_date("date_key")}
    ) AS snapshot_date
    FROM closes JOIN keys USING (instrument_key) WHERE previous IS NOT NULL
)
SELECT industry, date_key, count(*) AS n_members, avg(ratio) AS growth,
       100 * product(avg(ratio)) OVER (PARTITION BY industry ORDER BY date_key) AS level
FROM ratios JOIN listed USING (symbol, snapshot_date) WHERE industry IS NOT NULL
GROUP BY industry, date_key
"""

MOMENTUM_BACKTEST = f"""
WITH weekly AS (
    SELECT instrument_key, date_trunc('week', {date_key_to_date("date_key")})::DATE AS monday,
           last(close ORDER BY date_key, datetime, close) AS close
    FROM fact_market_data WHERE instrument_type = 'stock' AND {_HAS_TIME_AND_PRICE} GROUP BY ALL
),
signals AS (
    SELECT a.instrument_key, a.monday + 7 AS monday, a.close AS entry, a.close / b.close AS signal
    FROM weekly a JOIN weekly b ON a.instrument_key = b.instrument_key AND a.monday = b.monday + 28
    WHERE a.monday + 7 IN (SELECT monday FROM weekly)
),
holdings AS (
    SELECT *, (1 + 5 * (row_number() OVER (week ORDER BY signal, instrument_key) - 1)
                 // count(*) OVER week)::INTEGER AS portfolio
    FROM signals WINDOW week AS (PARTITION BY monday)
),
held AS (SELECT instrument_key, monday + 7 AS monday, portfolio, true AS stays FROM holdings)
SELECT *, product(growth) OVER (PARTITION BY portfolio ORDER BY week_monday) AS wealth
FROM (
    SELECT monday AS week_monday, portfolio, count(*) AS n_stocks,
           count(*) - count(stays) AS n_entered, avg(coalesce(close / entry, 1)) AS growth
    FROM holdings LEFT JOIN weekly USING (instrument_key, monday)
    LEFT JOIN held USING (instrument_key, monday, portfolio) GROUP BY ALL
)
"""

COMOVEMENT_GROUPS = f"""
WITH RECURSIVE {_CORRELATIONS},
links AS (
    SELECT unnest([key_a, key_b]) AS source, unnest([key_b, key_a]) AS target
    FROM correlations WHERE correlation >= 0.7
),
reach (instrument_key, other) AS (
    SELECT instrument_key, instrument_key FROM closes
    UNION SELECT instrument_key, target FROM reach JOIN links ON source = other
)
SELECT instrument_key, min(other) AS group_key, count(*) AS group_size,
       (SELECT count(*) FROM links WHERE source = instrument_key) AS n_links
FROM reach GROUP BY instrument_key
"""
