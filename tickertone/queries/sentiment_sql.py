"""DuckDB SQL equivalents of the sentiment queries."""

from tickertone.queries.forum_sql import (
    CLEAN_TOKENS,
    KEYWORD_MENTIONS_SQL,
    POSTS_WITH_THREADS_SQL,
    STOP_LIST,
)

# Template that scores the tone of the {text} column in the {rows} query. {key} must be a unique key.
SCORED_TEXTS_SQL = f"""
WITH texts AS (
    SELECT * EXCLUDE (stop_list), {CLEAN_TOKENS} AS words FROM (SELECT *, {STOP_LIST} FROM ({{rows}}))
), sums AS (
    SELECT {{key}}, [sum(coalesce(w_neutral, 0)), sum(coalesce(w_positive, 0)), sum(coalesce(w_negative, 0))] AS logits
    FROM (SELECT {{key}}, unnest(words[:512]) AS token FROM texts) LEFT JOIN tone_lexicon USING (token)
    GROUP BY {{key}}
)
SELECT *, least(len(words), 512)::INTEGER AS tokens,
       ['Neutral', 'Positive', 'Negative'][list_position(logits, list_max(logits))] AS top_label,
       1 / list_sum([exp(logit - list_max(logits)) FOR logit IN logits]) AS top_score,
       CASE top_label WHEN 'Neutral' THEN if(top_score >= 0.65, 'Positive', 'Negative')
            ELSE coalesce(top_label, 'Negative') END AS sentiment
FROM texts LEFT JOIN sums USING ({{key}})
"""

MEASURE_COLUMNS = (
    "count_negative, count_positive, count_total, positive_ratio, activity_count"
)

MEASURE_AGGREGATES = """
count(*) FILTER (sentiment = 'Negative') AS count_negative, count(*) FILTER (sentiment = 'Positive') AS count_positive,
count(*) AS count_total, count_positive / count_total AS positive_ratio, count(*) AS activity_count
"""

SCORED_POSTS_SQL = SCORED_TEXTS_SQL.format(
    rows=POSTS_WITH_THREADS_SQL, key="post_id", text="comments"
)
SCORED_COMMENTS_SQL = SCORED_TEXTS_SQL.format(
    rows="SELECT DISTINCT * FROM forum_comments WHERE body IS NOT NULL",
    key="comment_id",
    text="body",
)

POST_SENTIMENT_SQL = (
    f"SELECT post_id, tokens, top_label, top_score, sentiment FROM ({SCORED_POSTS_SQL})"
)

COMMENT_SENTIMENT_SQL = f"""
SELECT comment_id, post_id, tokens, top_label, top_score, sentiment FROM ({SCORED_COMMENTS_SQL})
"""

DAILY_SENTIMENT_SQL = f"SELECT date, channel, {MEASURE_AGGREGATES} FROM ({SCORED_POSTS_SQL}) GROUP BY date, channel"

FIRST_CHANNEL_SENTIMENT_SQL = f"""
SELECT * FROM ({DAILY_SENTIMENT_SQL}) QUALIFY row_number() OVER (PARTITION BY date ORDER BY encode(channel)) = 1
"""

POOLED_SENTIMENT_SQL = f"""
SELECT date, count(DISTINCT channel) AS channels, {MEASURE_AGGREGATES} FROM ({SCORED_POSTS_SQL}) GROUP BY date
"""

TICKER_SENTIMENT_SQL = f"""
SELECT ticker, date, {MEASURE_AGGREGATES}
FROM ({SCORED_POSTS_SQL}) JOIN ({KEYWORD_MENTIONS_SQL}) USING (post_id)
GROUP BY ticker, date
"""

LABEL_RULE_AUDIT_SQL = f"""
SELECT channel,
       CASE WHEN tokens = 0 THEN 'blank' WHEN top_label = 'Neutral' THEN 'neutral_to_' || lower(sentiment)
            ELSE 'model_' || lower(top_label) END AS rule,
       count(*) AS posts, posts / sum(posts) OVER (PARTITION BY channel) AS share,
       count(*) FILTER (len(words) > 512) AS truncated, avg(top_score) AS mean_score
FROM ({SCORED_POSTS_SQL}) GROUP BY channel, rule
"""

TONE_CONFUSION_SQL = f"""
SELECT label, top_label, count(*) AS comments, comments / sum(comments) OVER (PARTITION BY label) AS share
FROM ({SCORED_COMMENTS_SQL}) JOIN tone_labels USING (comment_id) GROUP BY label, top_label
"""

PREVIOUS_SENTIMENT_SQL = DAILY_SENTIMENT_SQL.replace(
    "FROM forum_posts", "FROM (FROM forum_posts WHERE fetched_at < '2025-12-01')"
).replace(
    "FROM forum_comments", "FROM (FROM forum_comments WHERE fetched_at < '2025-12-01')"
)

UPDATED_SENTIMENT_SQL = f"""
SELECT latest.*, earlier.count_positive AS previous_positive, earlier.count_total AS previous_total
FROM ({DAILY_SENTIMENT_SQL}) latest LEFT JOIN ({PREVIOUS_SENTIMENT_SQL}) earlier USING (date, channel)
"""
