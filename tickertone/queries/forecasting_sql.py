"""DuckDB SQL equivalents of the feature preparation and forecast inference queries."""

from tickertone.queries.indicators_sql import INDICATORS
from tickertone.queries.panel_sql import (
    CONTROL_TOTALS_SQL,
    EXPORT_TOTALS_SQL,
    PANEL_SQL,
)
from tickertone.queries.prices_sql import BARS_SQL
from tickertone.queries.sentiment_sql import MEASURE_COLUMNS

FEATURES = f"open, high, low, close, volume, {INDICATORS}, {MEASURE_COLUMNS}"
FEATURE_COLUMNS_SQL = "COLUMNS(* EXCLUDE (ticker, date))"

COMPLETE_ROWS_TEMPLATE_SQL = f"SELECT ticker, date, {FEATURES} FROM ({{panel}}) WHERE list_count([{FEATURES}]) = 20"
COMPLETE_ROWS_SQL = COMPLETE_ROWS_TEMPLATE_SQL.format(panel=PANEL_SQL)

FITTED_SCALER_SQL = f"""
WITH complete AS (SELECT {FEATURES} FROM ({COMPLETE_ROWS_SQL}))
SELECT unnest(string_split('{FEATURES}', ', ')) AS feature, unnest(range(20))::INTEGER AS feature_pos,
       unnest(lows) AS min_value, unnest(highs) AS max_value
FROM (SELECT (SELECT list_value(*COLUMNS(*)) FROM (SELECT min(COLUMNS(*)) FROM complete)) AS lows,
             (SELECT list_value(*COLUMNS(*)) FROM (SELECT max(COLUMNS(*)) FROM complete)) AS highs)
"""

SCALED_FEATURES_SQL = f"""
SELECT ticker, date,
       coalesce(({FEATURE_COLUMNS_SQL} - min({FEATURE_COLUMNS_SQL}) OVER ())
           / nullif(max({FEATURE_COLUMNS_SQL}) OVER () - min({FEATURE_COLUMNS_SQL}) OVER (), 0), 0)
FROM ({COMPLETE_ROWS_SQL})
"""

SLIDING_SEQUENCES_SQL = f"""
SELECT ticker, date, flatten(list([{FEATURES}]::FLOAT[]) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)) AS x,
       close::FLOAT AS y
FROM ({SCALED_FEATURES_SQL}) WINDOW w AS (PARTITION BY ticker ORDER BY date) QUALIFY row_number() OVER w > 30
"""

TIME_SPLIT_SQL = f"""
SELECT ticker, date,
       CASE WHEN 10 * count(*) OVER (ORDER BY date) <= 8 * count(*) OVER () THEN 'train'
            WHEN 10 * count(*) OVER (ORDER BY date) <= 9 * count(*) OVER () THEN 'validation' ELSE 'test' END AS split
FROM (FROM ({COMPLETE_ROWS_SQL}) QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date) > 30)
"""

LATEST_WINDOWS_SQL = f"""
SELECT ticker, (31 - row_number() OVER (PARTITION BY ticker ORDER BY date DESC))::INTEGER AS step, date, {FEATURES}
FROM ({COMPLETE_ROWS_SQL}) QUALIFY step >= 1 AND count(*) OVER (PARTITION BY ticker) >= 30
"""

STORED_SCALER_SQL = """
SELECT list(min_value ORDER BY feature_pos) AS lows,
       list(if(max_value = min_value, 1, max_value - min_value) ORDER BY feature_pos) AS widths,
       list(feature ORDER BY feature_pos) AS features
FROM scaler_ranges
"""

# Apply the saved scaler to the {complete} rows, adding the scaled features as a list column.
STORED_SCALING_SQL = f"""
SELECT *, [([{FEATURES}][i] - s.lows[i]) / s.widths[i] FOR i IN range(1, 21)] AS scaled
FROM (SELECT *, (SELECT s FROM ({STORED_SCALER_SQL}) s) AS s FROM ({{complete}}))
"""

# Forward pass of the saved network: maps the 600-element input x to prediction p for each ticker and date in {samples}.
NETWORK_OUTPUT_SQL = """
WITH samples AS MATERIALIZED ({samples}), units AS (
    SELECT w.tensor[2]::INTEGER AS layer, unit, w.weights[unit * w.shape[2] + 1:(unit + 1) * w.shape[2]]::DOUBLE[] AS w,
           b.weights[unit + 1] AS b
    FROM (SELECT *, unnest(range(shape[1])) AS unit FROM net_weights WHERE tensor LIKE 'w%') w
    JOIN net_weights b ON b.tensor = 'b' || w.tensor[2]
), first_layer AS (
    SELECT ticker, date, list(greatest(list_dot_product(x, w) + b, 0) ORDER BY unit) AS x
    FROM samples JOIN units ON layer = 1 GROUP BY ALL
), second_layer AS (
    SELECT ticker, date, list(greatest(list_dot_product(x, w) + b, 0) ORDER BY unit) AS x
    FROM first_layer JOIN units ON layer = 2 GROUP BY ALL
)
SELECT samples.*, list_dot_product(second_layer.x, w) + b AS p, p * s.widths[4] + s.lows[4] AS predicted_close
FROM samples JOIN second_layer USING (ticker, date) JOIN units ON layer = 3
"""

# Build each ticker's latest input window from the {complete} rows.
LATEST_INPUTS_SQL = f"""
SELECT ticker, max(date) AS date, any_value(s) AS s, flatten(list(scaled ORDER BY date)[-30:]) AS x
FROM ({STORED_SCALING_SQL}) GROUP BY ticker HAVING count(*) >= 30
"""

# Slide each window in {forecasts} forward one day, using the predicted close as the new day's OHLC prices.
AUTOREGRESSIVE_INPUTS_SQL = """
SELECT ticker, date, s, x[21:] || [(predicted_close - s.lows[i]) / s.widths[i] FOR i IN range(1, 5)] || x[585:] AS x,
       list_append(closes, predicted_close) AS closes
FROM ({forecasts})
"""

FIRST_DAY_SQL = NETWORK_OUTPUT_SQL.format(
    samples=f"SELECT *, []::DOUBLE[] AS closes FROM ({LATEST_INPUTS_SQL.format(complete=COMPLETE_ROWS_SQL)})"
)
SECOND_DAY_SQL = NETWORK_OUTPUT_SQL.format(
    samples=AUTOREGRESSIVE_INPUTS_SQL.format(forecasts=FIRST_DAY_SQL)
)
THIRD_DAY_SQL = NETWORK_OUTPUT_SQL.format(
    samples=AUTOREGRESSIVE_INPUTS_SQL.format(forecasts=SECOND_DAY_SQL)
)
FOURTH_DAY_SQL = NETWORK_OUTPUT_SQL.format(
    samples=AUTOREGRESSIVE_INPUTS_SQL.format(forecasts=THIRD_DAY_SQL)
)
FIFTH_DAY_SQL = NETWORK_OUTPUT_SQL.format(
    samples=AUTOREGRESSIVE_INPUTS_SQL.format(forecasts=FOURTH_DAY_SQL)
)

NEXT_DAY_FORECAST_SQL = f"SELECT ticker, date AS last_date, predicted_close AS next_day_close FROM ({FIRST_DAY_SQL})"

ORIGINAL_LAYOUT_TOTALS_SQL = f"""
WITH parts AS (
    SELECT ['Date', 'Open', 'High', 'Low', 'Close', 'Volume', 'Dividends', 'Stock Splits', 'Ticker', 'SMA_14', 'EMA_14',
            'RSI_14', 'MACD', 'MACD_signal', 'MACD_diff', 'BB_Upper', 'BB_Lower', 'Momentum_10', 'OBV'] AS bars,
           string_split('subreddit, {MEASURE_COLUMNS}', ', ') AS talk,
           ['subreddit', 'title', 'body', 'score', 'num_comments', 'timestamp', 'url', 'comments', 'cleaned_title',
            'cleaned_body', 'cleaned_comments'] AS posts
), layouts AS (
    SELECT unnest(['panel', 'indicators', 'sentiment', 'posts', 'forecasts']) AS table_name,
           unnest([bars || talk, bars, ['Date'] || talk, posts, ['Ticker', 'Next_Day_Close']]) AS headings
    FROM parts
), columns AS (
    SELECT table_name, generate_subscripts(headings, 1)::INTEGER AS position, unnest(headings) AS heading FROM layouts
)
SELECT table_name, position, heading, n_rows, missing, total
FROM (SELECT *, CASE heading WHEN 'subreddit' THEN 'channel' WHEN 'timestamp' THEN 'ts'
                             ELSE replace(lower(heading), ' ', '_') END AS column_name FROM columns)
JOIN ({EXPORT_TOTALS_SQL} UNION ALL {CONTROL_TOTALS_SQL.format(name="forecasts", rows=NEXT_DAY_FORECAST_SQL)})
    USING (table_name, column_name)
"""

FIVE_DAY_FORECAST_SQL = f"""
SELECT ticker, unnest([1, 2, 3, 4, 5]) AS horizon, date AS last_date,
       unnest(list_append(closes, predicted_close)) AS forecast_close
FROM ({FIFTH_DAY_SQL})
"""

HISTORY_INPUTS_SQL = f"""
SELECT ticker, date, close, s, scaled[4] AS actual_scaled,
       flatten(list(scaled) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)) AS x
FROM ({STORED_SCALING_SQL.format(complete=COMPLETE_ROWS_SQL)})
WINDOW w AS (PARTITION BY ticker ORDER BY date) QUALIFY row_number() OVER w > 30
"""

SCORED_HISTORY_SQL = f"""
SELECT ticker, date, close, predicted_close, actual_scaled, p AS predicted_scaled
FROM ({NETWORK_OUTPUT_SQL.format(samples=HISTORY_INPUTS_SQL)})
"""

FORECAST_INTERVALS_SQL = f"""
WITH misses AS MATERIALIZED (
    SELECT ticker, split, close - predicted_close AS miss, count(*) OVER (PARTITION BY ticker, split) AS n,
           row_number() OVER (PARTITION BY ticker, split ORDER BY miss) AS place
    FROM ({SCORED_HISTORY_SQL}) JOIN ({TIME_SPLIT_SQL}) USING (ticker, date)
), margins AS (
    SELECT ticker, count(*) AS n_val, max(miss) FILTER (place = (n + 1) // 20) AS low,
           max(miss) FILTER (place = n + 1 - (n + 1) // 20) AS high
    FROM misses WHERE split = 'validation' GROUP BY ticker
), record AS (
    SELECT ticker, count(*) AS n_test, avg((miss BETWEEN low AND high)::INTEGER) AS coverage,
           avg((miss < low)::INTEGER) AS share_below, avg((miss > high)::INTEGER) AS share_above
    FROM misses LEFT JOIN margins USING (ticker) WHERE split = 'test' GROUP BY ticker
)
SELECT ticker, last_date, next_day_close, next_day_close + low AS low_close, next_day_close + high AS high_close,
       coalesce(n_val, 0) AS n_val, coalesce(n_test, 0) AS n_test, coverage, share_below, share_above
FROM ({NEXT_DAY_FORECAST_SQL}) LEFT JOIN margins USING (ticker) LEFT JOIN record USING (ticker)
"""

SIGNAL_BACKTEST_SQL = f"""
WITH samples AS (
    SELECT *, predicted_close > base AS is_held,
           product(if(is_held, close / base, 1)) OVER (PARTITION BY ticker ORDER BY date) AS wealth
    FROM ({SCORED_HISTORY_SQL})
    JOIN (SELECT ticker, date, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS base FROM ({COMPLETE_ROWS_SQL}))
        USING (ticker, date)
    WHERE base > 0 AND close > 0
)
SELECT ticker, count(*) AS n, count(*) FILTER (is_held) AS held, count(*) FILTER (is_held = (close > base)) AS hits,
       arg_max(wealth, date) AS strategy_growth, product(close / base) AS hold_growth,
       max(1 - wealth / peak) AS max_drawdown
FROM (SELECT *, greatest(max(wealth) OVER (PARTITION BY ticker ORDER BY date), 1) AS peak FROM samples)
GROUP BY ticker
"""

# Point-in-time view of the complete rows, using only data ingested before the start of {as_of}.
AS_OF_ROWS_SQL = (
    COMPLETE_ROWS_SQL.replace(
        "FROM price_bars", "FROM (FROM price_bars WHERE loaded_at < '{as_of}')"
    )
    .replace("FROM forum_posts", "FROM (FROM forum_posts WHERE fetched_at < '{as_of}')")
    .replace(
        "FROM forum_comments", "FROM (FROM forum_comments WHERE fetched_at < '{as_of}')"
    )
)

ISSUED_FORECASTS_SQL = " UNION ALL ".join(
    f"""(WITH known AS MATERIALIZED ({AS_OF_ROWS_SQL.replace("{as_of}", as_of)})
         SELECT DATE '{as_of}' AS as_of, ticker, date AS last_date, close AS last_close,
                predicted_close AS next_day_close
         FROM ({NETWORK_OUTPUT_SQL.format(samples=LATEST_INPUTS_SQL.format(complete="FROM known"))})
         JOIN known USING (ticker, date))"""
    for as_of in ("2025-12-01", "2025-12-02", "2026-01-01")
)

SETTLED_FORECASTS_SQL = f"""
SELECT f.*, b.date AS target_date, b.close AS actual_close, next_day_close - b.close AS error
FROM ({ISSUED_FORECASTS_SQL}) f
ASOF LEFT JOIN (FROM ({BARS_SQL}) WHERE close IS NOT NULL) b ON f.ticker = b.ticker AND f.last_date < b.date
"""

# Error metrics per ticker and overall. {rows} must have a target column y and an error column e.
ERROR_METRICS_SQL = """
SELECT coalesce(ticker, '(all)') AS ticker, count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       CASE WHEN n < 2 THEN NULL WHEN min(y) = max(y) THEN if(mae = 0, 1, 0)
            ELSE 1 - sum(e * e) / (var_pop(y) * n) END AS r2,
       avg(if(abs(e) <= 1, e * e / 2, abs(e) - 0.5)) AS huber
FROM ({rows}) WHERE e IS NOT NULL GROUP BY ROLLUP (ticker) HAVING n > 0
"""

BACKTEST_METRICS_SQL = ERROR_METRICS_SQL.format(
    rows=f"SELECT ticker, actual_scaled AS y, predicted_scaled - actual_scaled AS e FROM ({SCORED_HISTORY_SQL})"
)

LAST_VALUE_ERRORS_SQL = f"""
SELECT ticker, close AS y, lag(close) OVER (PARTITION BY ticker ORDER BY date) - close AS e
FROM ({BARS_SQL}) WHERE close IS NOT NULL
"""

LAST_VALUE_METRICS_SQL = f"SELECT * EXCLUDE (huber) FROM ({ERROR_METRICS_SQL.format(rows=LAST_VALUE_ERRORS_SQL)})"

SCALER_DRIFT_SQL = f"""
SELECT feature, year, count(*) AS n,
       count(*) FILTER (value < -1e-9) AS below, count(*) FILTER (value > 1 + 1e-9) AS above,
       min(value) AS min_scaled, max(value) AS max_scaled
FROM (SELECT year(date)::INTEGER AS year, unnest(s.features) AS feature, unnest(scaled) AS value
      FROM ({STORED_SCALING_SQL.format(complete=COMPLETE_ROWS_SQL)}))
GROUP BY feature, year
"""
