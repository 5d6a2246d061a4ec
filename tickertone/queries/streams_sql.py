"""Expected final output of the streaming jobs, as DuckDB SQL batch queries over the full input tables."""

from tickertone.queries.forecasting_sql import (
    COMPLETE_ROWS_TEMPLATE_SQL,
    LATEST_INPUTS_SQL,
    NETWORK_OUTPUT_SQL,
)
from tickertone.queries.forum_sql import KEYWORD_HITS, THREADS_SQL
from tickertone.queries.indicators_sql import INDICATORS, SERIES_INDICATORS_SQL
from tickertone.queries.panel_sql import FORWARD_FILL_JOIN_SQL
from tickertone.queries.prices_sql import (
    ACCEPTED_QUOTES_SQL,
    BARS_SQL,
    RAW_BARS_SQL,
    BAR_VALUE_COLUMNS,
)
from tickertone.queries.sentiment_sql import (
    FIRST_CHANNEL_SENTIMENT_SQL,
    SCORED_TEXTS_SQL,
)

FIRST_BARS_SQL = f"SELECT ticker, date, bar_id, {BAR_VALUE_COLUMNS} FROM ({BARS_SQL})"

DOWNLOAD_SUMMARY_SQL = f"""
SELECT ticker, count(DISTINCT file_id) AS files, count(*) AS lines, count(*) - count(close) AS null_closes,
       min(date) AS first_date, max(date) AS last_date,
       first(close ORDER BY date DESC, file_id DESC, line_no) AS last_close
FROM ({ACCEPTED_QUOTES_SQL}) GROUP BY ticker
"""

ACCEPTED_BARS_SQL = f"""
SELECT *, ticker AS series, row_number() OVER (PARTITION BY ticker ORDER BY date) AS row_no
FROM (FROM ({RAW_BARS_SQL})
      QUALIFY (date <= max(date) OVER (PARTITION BY ticker ORDER BY bar_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT TRUE)
"""

ACCEPTED_BAR_INDICATORS_SQL = SERIES_INDICATORS_SQL.format(rows=ACCEPTED_BARS_SQL)

ARRIVAL_INDICATORS_SQL = (
    f"SELECT ticker, date, close, {INDICATORS} FROM ({ACCEPTED_BAR_INDICATORS_SQL})"
)

ARRIVAL_PANEL_SQL = FORWARD_FILL_JOIN_SQL.format(
    bars=ACCEPTED_BAR_INDICATORS_SQL, sentiment=FIRST_CHANNEL_SENTIMENT_SQL
)
ARRIVAL_INPUTS_SQL = LATEST_INPUTS_SQL.format(
    complete=COMPLETE_ROWS_TEMPLATE_SQL.format(panel=ARRIVAL_PANEL_SQL)
)

ARRIVAL_FORECASTS_SQL = f"""
SELECT ticker, date AS last_date, predicted_close AS next_day_close
FROM ({NETWORK_OUTPUT_SQL.format(samples=ARRIVAL_INPUTS_SQL)})
"""

THREAD_SENTIMENT_SQL = f"""
SELECT post_id, comments_used, tokens, top_label, top_score, sentiment
FROM ({SCORED_TEXTS_SQL.format(rows=THREADS_SQL, key="post_id", text="comments")})
"""

TICKER_MENTIONS_SQL = f"""
SELECT ticker, make_timestamp(created_utc * 1000000)::DATE AS date, count(DISTINCT comment_id) AS comments,
       count(DISTINCT post_id) AS threads
FROM forum_comments JOIN watchlist ON contains(lower(body), lower(keyword))
WHERE {KEYWORD_HITS.format(text="body")} > 0
GROUP BY ticker, date
"""
