"""DuckDB SQL equivalents of the price queries, run against views named after the input tables."""

BAR_VALUE_COLUMNS = "open, high, low, close, volume, dividends, stock_splits"

RAW_BARS_SQL = """
SELECT * REPLACE (
           if(isfinite(open), open, NULL) AS open,
           if(isfinite(high), high, NULL) AS high,
           if(isfinite(low), low, NULL) AS low,
           if(isfinite(close), close, NULL) AS close,
           if(isfinite(dividends), dividends, NULL) AS dividends,
           if(isfinite(stock_splits), stock_splits, NULL) AS stock_splits),
       bar_time::DATE AS date,
       bar_time + to_minutes(utc_offset) AS exchange_time
FROM price_bars
"""

BARS_SQL = f"""
SELECT * FROM ({RAW_BARS_SQL}) QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY bar_id) = 1
"""

SESSIONS_SQL = f"""
SELECT *, exchange_time::DATE AS trade_date FROM ({RAW_BARS_SQL})
QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY bar_id) = 1
"""

BAR_TIMESTAMP_EXPR = """
strftime(exchange_time, '%Y-%m-%d %H:%M:%S')
    || printf('%s%02d:%02d', if(utc_offset < 0, '-', '+'), abs(utc_offset) // 60, abs(utc_offset) % 60)
"""

PRICE_HISTORY_SQL = f"""
SELECT bar_id, {BAR_TIMESTAMP_EXPR} AS bar_stamp, {BAR_VALUE_COLUMNS}, ticker
FROM ({RAW_BARS_SQL})
WHERE ticker IN (SELECT ticker FROM watchlist) AND exchange_time >= '2010-01-05' AND exchange_time < '2026-01-01'
"""

PREPARED_BARS_SQL = f"""
SELECT ticker, date, dense_rank() OVER (PARTITION BY ticker ORDER BY date) AS row_no, bar_id, {BAR_VALUE_COLUMNS},
       count(*) OVER (PARTITION BY ticker, date) AS deliveries
FROM ({RAW_BARS_SQL})
QUALIFY bar_id = min(bar_id) OVER (PARTITION BY ticker, date)
"""

FILLED_BARS_SQL = f"""
SELECT ticker, date, {BAR_VALUE_COLUMNS}, (list_count([{BAR_VALUE_COLUMNS}]) - present)::INTEGER AS filled
FROM (
    SELECT ticker, date, list_count([{BAR_VALUE_COLUMNS}]) AS present,
           last_value(COLUMNS('^(open|high|low|close|volume|dividends|stock_splits)$') IGNORE NULLS)
               OVER (PARTITION BY ticker ORDER BY date)
    FROM ({BARS_SQL}))
"""

QUOTE_HEADERS_SQL = r"""
SELECT file_id, string_split_regex(content, '\r?\n') AS lines,
       [trim(h, ' ') FOR h IN string_split(lines[1], ',')] AS header
FROM quote_files
"""

QUOTE_LINES_SQL = rf"""
WITH numbered AS (
    SELECT file_id, header, unnest(lines) AS text, generate_subscripts(lines, 1) AS line_no FROM ({QUOTE_HEADERS_SQL})
), split AS (
    SELECT *, [trim(f, ' ') FOR f IN string_split(text, ',')] AS fields FROM numbered WHERE line_no > 1 AND text != ''
), named AS (
    SELECT file_id, line_no, len(fields) = len(header) AS fits,
           nullif(fields[list_position(header, 'Ticker')], '') AS ticker,
           fields[list_position(header, 'Date')] AS stamp,
           [fields[list_position(header, h)]
            FOR h IN ['Open', 'High', 'Low', 'Close', 'Volume', 'Dividends', 'Stock Splits']] AS texts
    FROM split
), typed AS (
    SELECT *,
           [if(regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(t AS DOUBLE)),
               try_cast(t AS DOUBLE), NULL) FOR t IN texts] AS n,
           CASE WHEN regexp_full_match(stamp,
                    '\d\d\d\d-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d([+-]([01]\d|2[0-3])(:?[0-5]\d)?)?)?')
                THEN (try_cast(stamp[:19] AS TIMESTAMP) - to_minutes(if(len(stamp) > 19,
                      if(stamp[20] = '-', -1, 1) * (stamp[21:22]::INTEGER * 60
                          + if(len(stamp) > 22, stamp[-2:]::INTEGER, 0)), 0)))::DATE
           END AS any_offset_date,
           if(len(stamp) IN (10, 19, 25), any_offset_date, NULL) AS date
    FROM named
)
SELECT file_id, line_no, ticker, stamp, date, any_offset_date, n[1] AS open, n[2] AS high, n[3] AS low, n[4] AS close,
       if(n[5] = floor(n[5]), try_cast(texts[5] AS BIGINT), NULL) AS volume, n[6] AS dividends, n[7] AS stock_splits,
       len([t FOR t IN texts IF t != '']) AS given,
       CASE WHEN NOT fits THEN 'bad_width' WHEN ticker IS NULL THEN 'no_ticker' WHEN date IS NULL THEN 'bad_date'
            ELSE 'accepted' END AS verdict
FROM typed
"""

ACCEPTED_QUOTES_SQL = f"""
SELECT file_id, line_no, ticker, date, {BAR_VALUE_COLUMNS} FROM ({QUOTE_LINES_SQL}) WHERE verdict = 'accepted'
"""

QUOTE_FILE_AUDIT_SQL = f"""
SELECT file_id, count(verdict) AS data_lines,
       count(*) FILTER (verdict = 'accepted') AS accepted,
       count(*) FILTER (verdict = 'bad_width') AS bad_width,
       count(*) FILTER (verdict = 'no_ticker') AS no_ticker,
       count(*) FILTER (verdict = 'bad_date') AS bad_date,
       sum(if(verdict = 'accepted', given - list_count([{BAR_VALUE_COLUMNS}]), 0))::BIGINT AS coerced,
       (9 - len(list_intersect(any_value(header),
           ['Date', 'Open', 'High', 'Low', 'Close', 'Volume', 'Dividends', 'Stock Splits', 'Ticker'])))::INTEGER
           AS absent_columns,
       min(date) FILTER (verdict = 'accepted') AS first_date,
       max(date) FILTER (verdict = 'accepted') AS last_date
FROM ({QUOTE_HEADERS_SQL}) LEFT JOIN ({QUOTE_LINES_SQL}) USING (file_id)
GROUP BY file_id
"""

REVISED_BARS_SQL = f"""
SELECT ticker, date, bar_id, {BAR_VALUE_COLUMNS},
       CASE WHEN min(loaded_at) OVER day >= '2025-12-01' THEN 'inserted'
            WHEN loaded_at < '2025-12-01' THEN 'kept' ELSE 'updated' END AS action
FROM ({RAW_BARS_SQL})
WINDOW day AS (PARTITION BY ticker, date)
QUALIFY bar_id = max(bar_id) OVER day
"""

DOWNLOADED_BARS_SQL = f"""
SELECT ticker, date, {BAR_VALUE_COLUMNS}, file_id,
       CASE WHEN file_id IS NULL THEN 'kept'
            WHEN count(bar_id) OVER (PARTITION BY ticker, date) > 0 THEN 'updated' ELSE 'inserted' END AS action
FROM (({BARS_SQL}) UNION ALL BY NAME ({ACCEPTED_QUOTES_SQL}))
QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY file_id DESC NULLS LAST, line_no) = 1
"""

BAR_QUALITY_SQL = f"""
SELECT ticker, count(*) AS deliveries, count(DISTINCT date) AS days,
       count(DISTINCT date) FILTER (copies > 1) AS repeated_days,
       count(DISTINCT date) FILTER (closes > 1) AS conflicting_days,
       count(*) FILTER (open + high + low + close + volume IS NULL) AS missing_rows,
       count(*) FILTER (high < low OR open > high OR close > high OR open < low OR close < low) AS range_errors,
       count(*) FILTER (volume = 0) AS zero_volume,
       count(*) FILTER (loaded_at - bar_time > INTERVAL 48 HOUR) AS late_rows
FROM (
    SELECT *, count(*) OVER day AS copies, count(DISTINCT close) OVER day AS closes
    FROM ({RAW_BARS_SQL}) WINDOW day AS (PARTITION BY ticker, date))
GROUP BY ticker
"""

TICKER_COVERAGE_SQL = f"""
SELECT ticker, ticker IN (SELECT ticker FROM watchlist) AS watched, count(date) AS days,
       min(date) AS first_date, max(date) AS last_date, max(gap)::INTEGER AS longest_gap
FROM (SELECT ticker, date, date - lag(date) OVER (PARTITION BY ticker ORDER BY date) AS gap FROM ({BARS_SQL})
      UNION ALL BY NAME SELECT ticker FROM watchlist)
GROUP BY ticker
"""
