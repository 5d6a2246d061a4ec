"""DuckDB SQL equivalents of the panel profiling, correlation and trend queries."""

from tickertone.queries.panel_sql import PANEL_SQL, SESSIONS_WITH_SENTIMENT_SQL
from tickertone.schemas import PANEL

PANEL_COLUMNS = ", ".join(
    f"('{name}', {pos}, '{dtype}')" for pos, (name, dtype) in enumerate(PANEL.items())
)

MISSING_REPORT_SQL = f"""
SELECT column_name, column_pos, data_type, non_null, total - non_null AS missing_count,
       100 * missing_count / nullif(total, 0) AS missing_percent
FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM ({PANEL_SQL}))
     UNPIVOT (non_null FOR column_name IN (COLUMNS(* EXCLUDE (total))))
JOIN (VALUES {PANEL_COLUMNS}) declared(column_name, column_pos, data_type) USING (column_name)
"""

UNPIVOTED_PANEL_SQL = f"""
FROM (SELECT row_number() OVER () AS row_id, (date - DATE '1970-01-01')::DOUBLE AS date,
             COLUMNS(* EXCLUDE (date, ticker, channel))::DOUBLE
      FROM ({PANEL_SQL}))
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
"""

DESCRIPTION_SQL = f"""
SELECT column_name, count(value) AS n, favg(value) AS mean_value,
       if(column_name = 'date', NULL, stddev_samp(value)) AS std_dev, min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max_value
FROM ({UNPIVOTED_PANEL_SQL}) GROUP BY column_name
"""

CORRELATION_MATRIX_SQL = f"""
WITH cells AS MATERIALIZED (SELECT * FROM ({UNPIVOTED_PANEL_SQL}) WHERE column_name != 'date')
SELECT column_x, column_y, count(x) AS n, if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS correlation
FROM (SELECT a.column_name AS column_x, b.column_name AS column_y,
             a.value + 0 * b.value AS x, b.value + 0 * a.value AS y
      FROM cells a JOIN cells b USING (row_id))
GROUP BY column_x, column_y
"""

# Select expressions for both rolling correlations. The enclosing query must define the window w.
WINDOW_CORRELATIONS = """
       if(count(close + positive_ratio) OVER w = 30 AND min(close) OVER w < max(close) OVER w
          AND min(positive_ratio) OVER w < max(positive_ratio) OVER w,
          corr(close, positive_ratio) OVER w, NULL) AS roll_corr_pos,
       if(count(close + activity_count) OVER w = 30 AND min(close) OVER w < max(close) OVER w
          AND min(activity_count) OVER w < max(activity_count) OVER w,
          corr(close, activity_count) OVER w, NULL) AS roll_corr_activity
"""

ROLLING_CORRELATION_SQL = f"""
SELECT ticker, date, {WINDOW_CORRELATIONS}
FROM ({PANEL_SQL}) WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 29 PRECEDING)
"""

SINGLE_SERIES_CORRELATION_SQL = f"""
SELECT row_number() OVER (ORDER BY date, ticker) AS row_no, date, ticker, {WINDOW_CORRELATIONS}
FROM ({PANEL_SQL}) WINDOW w AS (ORDER BY date, ticker ROWS 29 PRECEDING)
"""

MEAN_ROLLING_CORRELATION_SQL = f"""
SELECT date, count(roll_corr_pos) AS tickers_pos, avg(roll_corr_pos) AS mean_corr_pos,
       count(roll_corr_activity) AS tickers_activity, avg(roll_corr_activity) AS mean_corr_activity
FROM ({ROLLING_CORRELATION_SQL}) GROUP BY date
"""

DAILY_MEANS_SQL = f"""
SELECT date, count(*) AS tickers, count(close) AS closes, avg(close) AS mean_close,
       avg(count_negative) AS mean_negative, avg(count_positive) AS mean_positive, avg(count_total) AS mean_total,
       avg(positive_ratio) AS mean_ratio, avg(activity_count) AS mean_activity
FROM ({PANEL_SQL}) GROUP BY date
"""

TREND_LINES_SQL = f"""
SELECT coalesce(ticker, '(all)') AS ticker, measure, count(x) AS n,
       if(min(x) < max(x), regr_slope(close, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(close, x), NULL) AS intercept
FROM (SELECT ticker, close, unnest(['positive_ratio', 'activity_count', 'count_total']) AS measure,
             unnest([positive_ratio, activity_count, count_total]) + 0 * close AS x
      FROM ({PANEL_SQL}))
GROUP BY measure, ROLLUP (ticker)
"""

REPORT_FIGURES_SQL = f"""
WITH missing AS ({MISSING_REPORT_SQL})
SELECT 'shape' AS section, 'panel' AS item, unnest(['rows', 'columns']) AS stat,
       unnest([max(non_null + missing_count), count(*)])::DOUBLE AS value
FROM missing
UNION ALL
SELECT 'missing', column_name, unnest(['non_null', 'missing_count', 'missing_percent']),
       unnest([non_null, missing_count, missing_percent])
FROM missing
UNION ALL
SELECT 'describe', column_name, unnest(['n', 'mean', 'std', 'min', 'p25', 'p50', 'p75', 'max']),
       unnest([n, mean_value, std_dev, min_value, p25, p50, p75, max_value])
FROM ({DESCRIPTION_SQL}) WHERE column_name != 'date'
UNION ALL
SELECT 'correlation', column_x, column_y, correlation FROM ({CORRELATION_MATRIX_SQL})
UNION ALL
SELECT 'trend', measure, unnest(['slope', 'intercept']), unnest([slope, intercept])
FROM ({TREND_LINES_SQL}) WHERE ticker = '(all)'
"""

RETURN_CORRELATION_SQL = f"""
SELECT ticker, count(r) AS n,
       if(min(r) < max(r) AND min(ratio) < max(ratio), corr(r, ratio), NULL) AS corr_ratio,
       if(min(r) < max(r) AND min(activity) < max(activity), corr(r, activity), NULL) AS corr_activity
FROM (SELECT ticker,
             close / nullif(lag(close) OVER (PARTITION BY ticker ORDER BY trade_date), 0) - 1 + 0 * count_total AS r,
             positive_ratio + 0 * r AS ratio, activity_count + 0 * r AS activity
      FROM ({SESSIONS_WITH_SENTIMENT_SQL}))
GROUP BY ticker
"""
