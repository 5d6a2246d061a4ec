"""DuckDB SQL equivalents of the indicator queries, with EMAs computed row by row in a recursive CTE."""

from tickertone.queries.prices_sql import (
    BARS_SQL,
    RAW_BARS_SQL,
    QUOTE_LINES_SQL,
    SESSIONS_SQL,
    BAR_VALUE_COLUMNS,
)

INDICATORS = "sma_14, ema_14, rsi_14, macd, macd_signal, macd_diff, bb_upper, bb_lower, momentum_10, obv"

# Compute the indicators for {rows}, which must have a series column and a 1-based row_no within each series.
SERIES_INDICATORS_SQL = """
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, close - lag(close) OVER w AS change, close - lag(close, 10) OVER w AS momentum_10,
           row_no - max(if(close IS NULL, NULL, row_no)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS steps
    FROM ({rows}) WINDOW w AS (PARTITION BY series ORDER BY row_no)
), averages(series, row_no, ema_14, fast, slow, macd_signal) AS (
    SELECT series, row_no, close, close, close, close - close FROM numbered WHERE row_no = 1
    UNION ALL
    SELECT series, row_no, ema_14, fast, slow, coalesce(0.8 * macd_signal + 0.2 * (fast - slow), fast - slow)
    FROM (
        SELECT n.series, n.row_no, a.macd_signal,
               coalesce((pow(13 / 15, steps) * a.ema_14 + 2 / 15 * close) / (pow(13 / 15, steps) + 2 / 15),
                        a.ema_14, close) AS ema_14,
               coalesce((pow(11 / 13, steps) * a.fast + 2 / 13 * close) / (pow(11 / 13, steps) + 2 / 13),
                        a.fast, close) AS fast,
               coalesce((pow(25 / 27, steps) * a.slow + 2 / 27 * close) / (pow(25 / 27, steps) + 2 / 27),
                        a.slow, close) AS slow
        FROM averages a JOIN numbered n ON n.series = a.series AND n.row_no = a.row_no + 1)
), moves AS (
    SELECT *, if(change > 0, change, 0) AS gain, if(change < 0, -change, 0) AS loss,
           CASE WHEN change > 0 THEN volume WHEN change < 0 THEN -volume ELSE 0 END AS signed_volume
    FROM numbered JOIN averages USING (series, row_no)
)
SELECT *, fast - slow AS macd, fast - slow - macd_signal AS macd_diff,
       if(count(close) OVER w14 = 14, avg(close) OVER w14, NULL) AS sma_14,
       if(row_no >= 14, 100 * sum(gain) OVER w14 / nullif(sum(gain + loss) OVER w14, 0), NULL) AS rsi_14,
       if(count(close) OVER w20 = 20, list_stddev_samp(list(close) OVER w20), NULL) AS deviation,
       avg(close) OVER w20 + 2 * deviation AS bb_upper,
       avg(close) OVER w20 - 2 * deviation AS bb_lower,
       if(count(signed_volume) OVER w = row_no, sum(signed_volume) OVER w, NULL)::BIGINT AS obv
FROM moves
WINDOW w AS (PARTITION BY series ORDER BY row_no),
       w14 AS (PARTITION BY series ORDER BY row_no ROWS 13 PRECEDING),
       w20 AS (PARTITION BY series ORDER BY row_no ROWS 19 PRECEDING)
"""

TICKER_SERIES_SQL = f"""
SELECT *, ticker AS series, row_number() OVER (PARTITION BY ticker ORDER BY date) AS row_no FROM ({BARS_SQL})
"""

BAR_INDICATORS_SQL = SERIES_INDICATORS_SQL.format(rows=TICKER_SERIES_SQL)
TECHNICAL_INDICATORS_SQL = f"SELECT date, {BAR_VALUE_COLUMNS}, ticker, {INDICATORS} FROM ({BAR_INDICATORS_SQL})"
SIMPLE_AVERAGE_SQL = f"SELECT ticker, date, close, sma_14 FROM ({BAR_INDICATORS_SQL})"
EXPONENTIAL_AVERAGE_SQL = (
    f"SELECT ticker, date, close, ema_14 FROM ({BAR_INDICATORS_SQL})"
)
RELATIVE_STRENGTH_SQL = (
    f"SELECT ticker, date, gain, loss, rsi_14 FROM ({BAR_INDICATORS_SQL})"
)
MACD_LINES_SQL = (
    f"SELECT ticker, date, macd, macd_signal, macd_diff FROM ({BAR_INDICATORS_SQL})"
)
BOLLINGER_BANDS_SQL = (
    f"SELECT ticker, date, close, bb_upper, bb_lower FROM ({BAR_INDICATORS_SQL})"
)
PRICE_MOMENTUM_SQL = (
    f"SELECT ticker, date, close, momentum_10 FROM ({BAR_INDICATORS_SQL})"
)
ON_BALANCE_VOLUME_SQL = (
    f"SELECT ticker, date, close, volume, obv FROM ({BAR_INDICATORS_SQL})"
)

UPDATED_INDICATORS_SQL = f"""
SELECT ticker, date, close, {INDICATORS},
       bool_or(loaded_at >= '2025-12-01') OVER (PARTITION BY ticker ORDER BY date) AS affected
FROM ({BAR_INDICATORS_SQL})
"""

QUOTE_LINES_WITH_TICKER_SQL = rf"""
SELECT * EXCLUDE (ticker), nullif(regexp_extract(file_name, '(?s)^(.*)_', 1), '') AS ticker
FROM ({QUOTE_LINES_SQL}) JOIN (SELECT file_id, file_name FROM quote_files) USING (file_id)
"""

IMPORTED_SERIES_SQL = f"""
SELECT ticker, any_offset_date AS date, file_id, line_no, {BAR_VALUE_COLUMNS}, ticker AS series,
       dense_rank() OVER (PARTITION BY ticker ORDER BY any_offset_date) AS row_no
FROM ({QUOTE_LINES_WITH_TICKER_SQL}) WHERE verdict != 'bad_width' AND ticker IS NOT NULL AND any_offset_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker, any_offset_date ORDER BY file_id, line_no) = 1
"""

IMPORTED_HISTORY_SQL = f"""
SELECT ticker, date, file_id, line_no, {BAR_VALUE_COLUMNS}, {INDICATORS}
FROM ({SERIES_INDICATORS_SQL.format(rows=IMPORTED_SERIES_SQL)})
"""

SINGLE_SERIES_SQL = f"""
SELECT *, 0 AS series, row_number() OVER (ORDER BY ticker, bar_time, bar_id) AS row_no FROM ({RAW_BARS_SQL})
"""

SINGLE_SERIES_INDICATORS_SQL = f"""
SELECT bar_id, row_no, ticker, {INDICATORS} FROM ({SERIES_INDICATORS_SQL.format(rows=SINGLE_SERIES_SQL)})
"""

ADJUSTED_SERIES_SQL = f"""
WITH events AS (
    SELECT *, if(stock_splits > 0, stock_splits, 1) AS ratio,
           lag(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY trade_date) AS last_close,
           dividends * ratio / nullif(last_close, 0) AS part,
           if(dividends > 0 AND part > 0 AND part < 1, part, 0) AS payout
    FROM ({SESSIONS_SQL.replace("price_bars", "unadjusted_bars")})
), factors AS (
    SELECT *, coalesce(product((1 - payout) / ratio) OVER later, 1) AS price_factor,
           coalesce(product(ratio) OVER later, 1) AS volume_factor
    FROM events
    WINDOW later AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
)
SELECT ticker, trade_date, price_factor, volume_factor, COLUMNS('^(open|high|low|close)$') * price_factor,
       volume * volume_factor AS volume, ticker AS series,
       row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS row_no
FROM factors
"""

# Ignore changes in adjusted close within floating-point tolerance. OBV isn't cast, as adjusted volumes are fractional.
TOLERANT_INDICATORS_SQL = SERIES_INDICATORS_SQL.replace(
    "::BIGINT AS obv", " AS obv"
).replace(
    "OVER w AS change",
    "OVER w AS move, if(abs(move) > 1e-9 * abs(close), move, 0) AS change",
)

ADJUSTED_INDICATORS_SQL = f"""
SELECT ticker, trade_date, price_factor, volume_factor, open, high, low, close, volume, {INDICATORS}
FROM ({TOLERANT_INDICATORS_SQL.format(rows=ADJUSTED_SERIES_SQL)})
"""
