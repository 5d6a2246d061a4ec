"""DuckDB SQL for the analytical studies."""

from tickertone.queries.forecasting_sql import (
    COMPLETE_ROWS_SQL,
    NETWORK_OUTPUT_SQL,
    STORED_SCALING_SQL,
    TIME_SPLIT_SQL,
)
from tickertone.queries.forum_sql import KEYWORD_MENTIONS_SQL, POSTS_SQL
from tickertone.queries.prices_sql import SESSIONS_SQL
from tickertone.queries.sentiment_sql import MEASURE_COLUMNS, TICKER_SENTIMENT_SQL
from tickertone.queries.streams_sql import TICKER_MENTIONS_SQL

RETURNS_SQL = f"""
SELECT ticker, trade_date, row_number() OVER w AS place, lag(trade_date) OVER w AS previous_date,
       close / nullif(lag(close) OVER w, 0) - 1 AS r
FROM ({SESSIONS_SQL}) WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
"""

# Count of rows where both the return r and {measure} are non-null, and the correlation between the two.
RETURN_CORRELATION_EXPRS = """
count(r + {measure}) AS n_{measure},
if(min(r + 0 * {measure}) < max(r + 0 * {measure}) AND min({measure} + 0 * r) < max({measure} + 0 * r),
   corr(r, {measure}), NULL) AS corr_{measure}
"""

LEAD_LAG_SQL = f"""
WITH sessions AS MATERIALIZED ({RETURNS_SQL}), talk AS (
    SELECT s.ticker, place, coalesce(sum(count_total), 0) AS activity, sum(count_positive) / sum(count_total) AS ratio
    FROM sessions s
    LEFT JOIN ({TICKER_SENTIMENT_SQL}) d ON d.ticker = s.ticker AND date > previous_date AND date <= trade_date
    WHERE place > 1 GROUP BY ALL
)
SELECT s.ticker, lag_sessions, {RETURN_CORRELATION_EXPRS.format(measure="ratio")},
       {RETURN_CORRELATION_EXPRS.format(measure="activity")}
FROM (SELECT *, unnest(range(-5, 6))::INTEGER AS lag_sessions FROM sessions) s
LEFT JOIN talk ON talk.ticker = s.ticker AND talk.place = s.place + lag_sessions
GROUP BY s.ticker, lag_sessions
"""

# Each sample vector z holds the intercept, two lagged returns, four lagged counts and the current return. After k
# elimination steps on the cross-product matrix, its last entry is the residual sum of squares of the regression on
# the first k terms.
GRANGER_TEST_SQL = f"""
WITH RECURSIVE talk AS (
    SELECT s.ticker, place, r, coalesce(sum(count_positive), 0) AS positive, coalesce(sum(count_total), 0) AS total
    FROM ({RETURNS_SQL}) s
    LEFT JOIN ({TICKER_SENTIMENT_SQL}) d ON d.ticker = s.ticker AND date > previous_date AND date <= trade_date
    GROUP BY ALL
), samples AS MATERIALIZED (
    SELECT ticker, [1, lag(r) OVER w, lag(r, 2) OVER w, lag(positive) OVER w, lag(positive, 2) OVER w,
                    lag(total) OVER w, lag(total, 2) OVER w, r]::DOUBLE[] AS z
    FROM talk WINDOW w AS (PARTITION BY ticker ORDER BY place)
), products AS MATERIALIZED (
    SELECT ticker, any_value(n) AS n, list(total ORDER BY cell) AS given
    FROM (SELECT ticker, cell, count(*) FILTER (list_count(z) = 8) AS n,
                 fsum(z[cell // 8 + 1] * z[cell % 8 + 1]) FILTER (list_count(z) = 8) AS total
          FROM samples, range(64) cells(cell) GROUP BY ticker, cell)
    GROUP BY ticker
), elimination(ticker, k, m) AS (
    SELECT ticker, 0, given FROM products
    UNION ALL
    SELECT ticker, k + 1,
           [m[cell + 1] - m[cell // 8 * 8 + k + 1] * m[8 * k + cell % 8 + 1] / m[9 * k + 1] FOR cell IN range(64)]
    FROM elimination JOIN products USING (ticker) WHERE k < 7 AND m[9 * k + 1] > 1e-10 * given[9 * k + 1]
), fits AS (
    SELECT ticker, n, max(rss) FILTER (k = 1) AS mean, max(rss) FILTER (k = 3) AS own,
           max(rss) FILTER (k = 7) AS with_talk, if(n > 7, with_talk / nullif(own, 0), NULL) AS x
    FROM (SELECT *, if(m[64] <= 1e-10 * given[64], 0, m[64]) AS rss FROM elimination JOIN products USING (ticker))
    GROUP BY ticker, n
)
SELECT ticker, n, 1 - own / nullif(mean, 0) AS r2_own, 1 - with_talk / nullif(mean, 0) AS r2_with_talk,
       (1 - x) / nullif(x, 0) * (n - 7) / 4 AS f_statistic,
       pow(x, (n - 7) / 2) * (1 + (n - 7) / 2 * (1 - x)) AS p_value
FROM fits
"""

MENTION_SPIKES_SQL = f"""
WITH daily AS MATERIALIZED (
    SELECT ticker, date, sum(texts)::BIGINT AS mentions
    FROM (SELECT ticker, date, 1 AS texts FROM ({KEYWORD_MENTIONS_SQL}) JOIN ({POSTS_SQL}) USING (post_id)
          UNION ALL SELECT ticker, date, comments FROM ({TICKER_MENTIONS_SQL}))
    GROUP BY ticker, date
), spikes AS (
    SELECT d.ticker, d.date, d.mentions, coalesce(sum(e.mentions), 0) AS earlier
    FROM daily d LEFT JOIN daily e ON e.ticker = d.ticker AND d.date - e.date BETWEEN 1 AND 30
    GROUP BY ALL HAVING d.mentions >= 3 AND 10 * d.mentions > earlier
), excesses AS (
    SELECT *, r - avg(r) OVER (PARTITION BY trade_date) AS excess FROM ({RETURNS_SQL})
), sessions AS (
    SELECT *, if(count(excess) OVER earlier = 5, sum(excess) OVER earlier, NULL) AS excess_before,
           if(count(excess) OVER later = 5, sum(excess) OVER later, NULL) AS excess_after
    FROM excesses
    WINDOW earlier AS (PARTITION BY ticker ORDER BY place ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY ticker ORDER BY place ROWS BETWEEN 1 FOLLOWING AND 5 FOLLOWING)
)
SELECT spikes.ticker, date, mentions, earlier / 30 AS baseline, trade_date AS event_date, excess_before,
       excess AS excess_event, excess_after
FROM spikes LEFT JOIN sessions ON sessions.ticker = spikes.ticker AND date > previous_date AND date <= trade_date
"""

# Each sample vector z holds the intercept, five lagged price differences and the current difference. The normal
# equations are solved by Gauss-Jordan elimination.
ARIMA_ERRORS_SQL = f"""
WITH RECURSIVE samples AS MATERIALIZED (
    SELECT ticker, split, [1] || [c[7 - k] - c[6 - k] FOR k IN [1, 2, 3, 4, 5, 0]] AS z
    FROM (SELECT ticker, date, list(close) OVER (PARTITION BY ticker ORDER BY date ROWS 6 PRECEDING) AS c
          FROM ({COMPLETE_ROWS_SQL}))
    JOIN ({TIME_SPLIT_SQL}) USING (ticker, date)
), equations AS MATERIALIZED (
    SELECT ticker, any_value(n) AS n_train, list(total ORDER BY cell) AS given
    FROM (SELECT ticker, cell, count(*) AS n, fsum(z[cell // 7 + 1] * z[cell % 7 + 1]) AS total
          FROM samples, range(42) cells(cell) WHERE split = 'train' GROUP BY ticker, cell)
    GROUP BY ticker
), elimination(ticker, k, m) AS (
    SELECT ticker, 0, given FROM equations WHERE n_train >= 30
    UNION ALL
    SELECT ticker, k + 1,
           [if(cell // 7 = k, m[cell + 1] / m[8 * k + 1],
               m[cell + 1] - m[cell // 7 * 7 + k + 1] * m[7 * k + cell % 7 + 1] / m[8 * k + 1]) FOR cell IN range(42)]
    FROM elimination JOIN equations USING (ticker) WHERE k < 6 AND m[8 * k + 1] > 1e-12 * given[8 * k + 1]
), tested AS (
    SELECT ticker, coalesce(n_train, 0) AS n_train, [coalesce(m[7 * i], 0) FOR i IN range(1, 7)] AS b, z[7] AS change,
           list_dot_product(z[:6], b) - change AS e, row_number() OVER (PARTITION BY ticker) = 1 AS once
    FROM samples LEFT JOIN equations USING (ticker) LEFT JOIN (FROM elimination WHERE k = 6) USING (ticker)
    WHERE split = 'test'
)
SELECT coalesce(ticker, '(all)') AS ticker, n_train, n_test, b[1] AS drift, b[2] AS ar_1, b[3] AS ar_2, b[4] AS ar_3,
       b[5] AS ar_4, b[6] AS ar_5, rmse, mae, baseline_rmse
FROM (SELECT ticker, sum(n_train) FILTER (once)::BIGINT AS n_train, count(*) AS n_test,
             CASE WHEN ticker IS NOT NULL THEN any_value(b) END AS b, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
             sqrt(avg(change * change)) AS baseline_rmse
      FROM tested GROUP BY ROLLUP (ticker) HAVING n_test > 0)
"""

# Replicate each sample once per masked feature group. The group is packed into the ticker struct so that the
# network's SQL processes each group separately.
MASKED_INPUTS_SQL = f"""
WITH rows AS MATERIALIZED ({STORED_SCALING_SQL.format(complete=COMPLETE_ROWS_SQL)}), means AS (
    SELECT ticker, list(mean ORDER BY i) AS means
    FROM (SELECT ticker, i, avg(scaled[i]) AS mean FROM rows, range(1, 21) features(i) GROUP BY ticker, i)
    GROUP BY ticker
), masked AS (
    SELECT struct_pack(ticker, hidden) AS ticker, date, close, s,
           [if(hidden = s.features[i] OR hidden = '(sentiment)' AND s.features[i] IN {MEASURE_COLUMNS.split(", ")},
               means[i], scaled[i]) FOR i IN range(1, 21)] AS scaled
    FROM (SELECT *, unnest(s.features || ['(sentiment)', '(none)']) AS hidden FROM rows) JOIN means USING (ticker)
)
SELECT ticker, date, close, s, flatten(list(scaled) OVER (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)) AS x
FROM masked WINDOW w AS (PARTITION BY ticker ORDER BY date) QUALIFY row_number() OVER w > 30
"""

FEATURE_IMPORTANCE_SQL = f"""
SELECT hidden, count(*) AS n, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, avg(abs(e - unhidden)) AS mean_shift
FROM (SELECT ticker.hidden, predicted_close - close AS e,
             max(if(ticker.hidden = '(none)', e, NULL)) OVER (PARTITION BY ticker.ticker, date) AS unhidden
      FROM ({NETWORK_OUTPUT_SQL.format(samples=MASKED_INPUTS_SQL)}))
GROUP BY hidden
"""
