"""DuckDB SQL equivalents of the queries for intermediate job results."""

from tickertone.queries.forecasting_sql import COMPLETE_ROWS_SQL
from tickertone.queries.forum_sql import (
    CLEANED_POSTS_SQL,
    KEYWORD_MENTIONS_SQL,
    POSTS_SQL,
    POSTS_WITH_THREADS_SQL,
    TOP_LEVEL_COMMENTS_SQL,
)
from tickertone.queries.prices_sql import (
    ACCEPTED_QUOTES_SQL,
    BAR_TIMESTAMP_EXPR,
    RAW_BARS_SQL,
    BAR_VALUE_COLUMNS,
)
from tickertone.queries.sentiment_sql import SCORED_COMMENTS_SQL

POSTS_ABOUT_WATCHLIST_SQL = f"""
SELECT post_id, channel, created_utc FROM ({POSTS_SQL}) SEMI JOIN ({KEYWORD_MENTIONS_SQL}) USING (post_id)
"""

FIRST_COMMENTS_SQL = f"SELECT * FROM ({TOP_LEVEL_COMMENTS_SQL}) WHERE rank <= 100"

POSTS_WITH_COMMENTS_SQL = f"""
SELECT post_id, channel, title, body, score, num_comments, ts, url, comments FROM ({POSTS_WITH_THREADS_SQL})
"""

TEXT_CLEANING_STEPS_SQL = rf"""
SELECT post_id, regexp_full_match(coalesce(body, ''), '[\pZ\x09-\x0d\x85]*') AS blank,
       lower(coalesce(body, '')) AS lowered,
       regexp_replace(lowered, '(http|www)[^\pZ\x09-\x0d\x85]+', '', 'g') AS without_links,
       regexp_replace(without_links, '[^a-z0-9\pZ\x09-\x0d\x85]', ' ', 'g') AS without_symbols,
       trim(regexp_replace(regexp_replace(without_symbols, '[^a-z0-9]+', ' ', 'g'),
           '\b(?:(can)(not)|(gim|lem)(me)|(gon|wan)(na)|(got)(ta))\b', '\1\3\5\7 \2\4\6\8', 'g')) AS tokens,
       cleaned_body AS cleaned
FROM ({POSTS_SQL}) JOIN ({CLEANED_POSTS_SQL}) USING (post_id)
"""

TONE_PROBABILITIES_SQL = f"""
SELECT comment_id, top_score * exp(logits[1] - list_max(logits)) AS p_neutral,
       top_score * exp(logits[2] - list_max(logits)) AS p_positive,
       top_score * exp(logits[3] - list_max(logits)) AS p_negative, top_label, sentiment
FROM ({SCORED_COMMENTS_SQL})
"""

BAR_CALENDAR_SQL = f"""
SELECT bar_id, {BAR_TIMESTAMP_EXPR} AS bar_stamp, exchange_time::DATE AS trade_date, date,
       trade_date BETWEEN '2010-01-05' AND '2025-12-31' AS in_lookback
FROM ({RAW_BARS_SQL})
"""

ALL_PRICE_ROWS_SQL = f"""
SELECT ticker, date, bar_id, {BAR_VALUE_COLUMNS} FROM ({RAW_BARS_SQL}) UNION ALL BY NAME ({ACCEPTED_QUOTES_SQL})
"""

FORECASTABLE_HISTORY_SQL = f"SELECT * FROM ({COMPLETE_ROWS_SQL}) QUALIFY count(*) OVER (PARTITION BY ticker) >= 30"
