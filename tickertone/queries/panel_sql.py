"""DuckDB SQL equivalents of the joins between price bars and sentiment."""

from tickertone.queries.forum_sql import (
    CLEANED_POSTS_SQL,
    EXPORTED_POSTS_SQL,
    POST_THREADS_SQL,
    POSTS_SQL,
)
from tickertone.queries.indicators_sql import TECHNICAL_INDICATORS_SQL
from tickertone.queries.prices_sql import BARS_SQL, RAW_BARS_SQL
from tickertone.queries.sentiment_sql import (
    DAILY_SENTIMENT_SQL,
    FIRST_CHANNEL_SENTIMENT_SQL,
    MEASURE_COLUMNS,
    POOLED_SENTIMENT_SQL,
    TICKER_SENTIMENT_SQL,
)

# As-of join {bars} to the latest {sentiment} row, then forward-fill nulls within each ticker.
FORWARD_FILL_JOIN_SQL = """
SELECT last_value(COLUMNS(*) IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date)
FROM (SELECT b.*, s.* EXCLUDE (date) FROM ({bars}) b ASOF LEFT JOIN ({sentiment}) s ON b.date >= s.date)
"""

PANEL_SQL = FORWARD_FILL_JOIN_SQL.format(
    bars=TECHNICAL_INDICATORS_SQL, sentiment=FIRST_CHANNEL_SENTIMENT_SQL
)

POOLED_PANEL_SQL = FORWARD_FILL_JOIN_SQL.format(
    bars=TECHNICAL_INDICATORS_SQL,
    sentiment=f"SELECT date, '(all)' AS channel, {MEASURE_COLUMNS} FROM ({POOLED_SENTIMENT_SQL})",
)

PROCESSED_POSTS_SQL = f"""
SELECT * EXCLUDE (top_level, comments_used)
FROM (SELECT DISTINCT * FROM ({EXPORTED_POSTS_SQL}))
JOIN ({POST_THREADS_SQL}) USING (post_id) JOIN ({CLEANED_POSTS_SQL}) USING (post_id)
"""

# Per-column control totals for {rows}, labeled with the table name {name}.
CONTROL_TOTALS_SQL = """
SELECT '{name}' AS table_name, column_name, count(*) AS n_rows, count(*) - count(cell.text) AS missing,
       coalesce(CASE any_value(cell.kind)
           WHEN 'VARCHAR' THEN sum(strlen(cell.text))
           WHEN 'DATE' THEN sum(try_cast(cell.text AS DATE) - DATE '1970-01-01')
           WHEN 'TIMESTAMP' THEN sum(epoch(try_cast(cell.text AS TIMESTAMP)))
           WHEN 'BIGINT' THEN sum(abs(try_cast(cell.text AS BIGINT)))
           ELSE fsum(abs(try_cast(cell.text AS DOUBLE))) END, 0) AS total
FROM (UNPIVOT (SELECT struct_pack(kind := typeof(COLUMNS(*)), text := nullif(COLUMNS(*)::VARCHAR, '')) FROM ({rows}))
      ON COLUMNS(*) INTO NAME column_name VALUE cell)
GROUP BY column_name
"""

EXPORT_TOTALS_SQL = " UNION ALL ".join(
    CONTROL_TOTALS_SQL.format(name=table_name, rows=query)
    for table_name, query in (
        ("indicators", TECHNICAL_INDICATORS_SQL),
        ("posts", PROCESSED_POSTS_SQL),
        ("sentiment", DAILY_SENTIMENT_SQL),
        ("panel", PANEL_SQL),
    )
)

BARS_WITH_SENTIMENT_SQL = f"""
SELECT ticker, b.date, close, s.date AS sentiment_date, (b.date - s.date)::INTEGER AS age_days, channel, {MEASURE_COLUMNS}
FROM ({BARS_SQL}) b ASOF LEFT JOIN ({FIRST_CHANNEL_SENTIMENT_SQL}) s ON b.date >= s.date
"""

SESSIONS_WITH_SENTIMENT_SQL = f"""
SELECT ticker, trade_date, close, s.date AS sentiment_date, {MEASURE_COLUMNS}
FROM (
    SELECT ticker, exchange_time::DATE AS trade_date, close, trade_date - to_minutes(utc_offset) AS begins
    FROM ({RAW_BARS_SQL}) QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY bar_id) = 1
) b ASOF LEFT JOIN (SELECT *, date + INTERVAL 1 DAY AS ends FROM ({POOLED_SENTIMENT_SQL})) s ON begins >= ends
"""

BARS_WITH_OWN_SENTIMENT_SQL = f"""
SELECT b.ticker, b.date, close, s.date AS sentiment_date, (b.date - s.date)::INTEGER AS age_days, {MEASURE_COLUMNS}
FROM ({BARS_SQL}) b ASOF LEFT JOIN ({TICKER_SENTIMENT_SQL}) s ON b.ticker = s.ticker AND b.date >= s.date
"""

JOIN_COUNTS_SQL = f"""
WITH posts AS ({POSTS_SQL}), bars AS ({BARS_SQL})
SELECT (SELECT count(*) FROM price_bars) AS raw_bars,
       (SELECT count(*) FROM bars) AS prepared_bars,
       (SELECT count(DISTINCT ticker) FROM price_bars) AS tickers,
       (SELECT count(*) FROM posts) AS posts,
       (SELECT count(DISTINCT (date, channel)) FROM posts) AS sentiment_rows,
       (SELECT count(DISTINCT date) FROM posts) AS sentiment_dates,
       (SELECT count(*) FROM (FROM posts QUALIFY channel = min(channel) OVER (PARTITION BY date))) AS posts_kept,
       count(*) AS joined_rows,
       count(*) FILTER (b.date = s.date) AS same_day,
       count(*) FILTER (b.date > s.date) AS older_day,
       count(*) FILTER (s.date IS NULL) AS unmatched,
       count(*) = (SELECT count(*) FROM bars) AS rows_match
FROM bars b ASOF LEFT JOIN (SELECT DISTINCT date FROM posts) s ON b.date >= s.date
"""
