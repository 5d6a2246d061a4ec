"""DuckDB SQL equivalents of the forum queries."""

# Clean and tokenize {text}. Requires a stop_list column containing the stop words.
CLEAN_TOKENS = r"""
[word FOR word IN flatten([
    if(run IN ('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna'), [run[:3], run[4:]], [run])
    FOR run IN regexp_extract_all(
        regexp_replace(lower(coalesce({text}, '')), '(http|www)[^\pZ\x09-\x0d\x85]+', '', 'g'), '[a-z0-9]+')
]) IF NOT list_contains(stop_list, word)]
"""

STOP_LIST = "(SELECT coalesce(list(word), []) FROM stop_words) AS stop_list"

# Count case-insensitive, whole-word matches of the keyword in {text}.
KEYWORD_HITS = """
len([run FOR run IN regexp_extract_all(coalesce({text}, ''), '[A-Za-z0-9]+')
     IF lower(run) = lower(keyword) AND strlen(run) = strlen(keyword)])
"""

POSTS_SQL = """
SELECT DISTINCT *, make_timestamp(created_utc * 1000000) AS ts, ts::DATE AS date FROM forum_posts
"""

TOP_LEVEL_COMMENTS_SQL = """
SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY list_pos, comment_id)::INTEGER AS rank
FROM (SELECT DISTINCT post_id, list_pos, comment_id, body
      FROM forum_comments WHERE parent_id IS NULL AND body IS NOT NULL)
"""

THREADS_SQL = f"""
SELECT post_id, count(*) AS top_level, least(count(*), 100)::INTEGER AS comments_used,
       string_agg(body, ' ||| ' ORDER BY rank) FILTER (rank <= 100) AS comments
FROM ({TOP_LEVEL_COMMENTS_SQL}) GROUP BY post_id
"""

POSTS_WITH_THREADS_SQL = f"""
SELECT p.*, coalesce(top_level, 0) AS top_level, coalesce(comments_used, 0) AS comments_used,
       coalesce(comments, '') AS comments
FROM ({POSTS_SQL}) p LEFT JOIN ({THREADS_SQL}) USING (post_id)
"""

POST_THREADS_SQL = f"SELECT post_id, top_level, comments_used, comments FROM ({POSTS_WITH_THREADS_SQL})"

KEYWORD_MENTIONS_SQL = f"""
SELECT post_id, ticker, channel, {KEYWORD_HITS.format(text="title")} AS title_hits,
       {KEYWORD_HITS.format(text="body")} AS body_hits
FROM ({POSTS_SQL}) JOIN watchlist ON contains(lower(concat_ws(' ', title, body)), lower(keyword))
WHERE title_hits + body_hits > 0
"""

COLLECTED_POSTS_SQL = f"""
SELECT post_id, channel, title, body, score, num_comments, ts, url, comments
FROM ({POSTS_WITH_THREADS_SQL})
WHERE channel IN (SELECT channel FROM tracked_channels) AND date >= '2010-01-05'
  AND post_id IN (SELECT post_id FROM ({KEYWORD_MENTIONS_SQL}))
QUALIFY row_number() OVER (PARTITION BY channel ORDER BY created_utc DESC, post_id DESC) <= 3000
"""

EXPORTED_POSTS_SQL = """
SELECT post_id, nullif(channel, '') AS channel, nullif(title, '') AS title, nullif(body, '') AS body, score,
       num_comments, make_timestamp(created_utc * 1000000) AS ts, nullif(url, '') AS url
FROM forum_posts
"""

NEWEST_POSTS_SQL = f"""
SELECT post_id, channel,
       row_number() OVER (PARTITION BY channel ORDER BY created_utc DESC, post_id DESC)::INTEGER AS recency_rank,
       ts, title
FROM ({POSTS_SQL}) QUALIFY recency_rank <= 1000
"""

CLEANED_POSTS_SQL = f"""
SELECT post_id,
       coalesce(array_to_string({CLEAN_TOKENS.format(text="title")}, ' '), '') AS cleaned_title,
       coalesce(array_to_string({CLEAN_TOKENS.format(text="body")}, ' '), '') AS cleaned_body,
       coalesce(array_to_string({CLEAN_TOKENS.format(text="comments")}, ' '), '') AS cleaned_comments
FROM (SELECT *, {STOP_LIST} FROM ({POSTS_WITH_THREADS_SQL}))
"""
