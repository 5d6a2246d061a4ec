"""DuckDB SQL versions of the corpus queries, run against views named after the input tables."""

from string import ascii_lowercase, ascii_uppercase

# Counts every phrase, without any pruning.
TOP_COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS lowered,
                 unnest(string_split_regex(lowered, '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
), counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest(flatten([[words[i:i + size - 1] FOR i IN range(1, len(words) - size + 2)]
                                       FOR size IN range(1, 6)])) AS words FROM pieces)
    GROUP BY lang, words HAVING f >= 100
), parts AS (
    SELECT lang, f, words[i:j] AS words FROM counts, range(1, 6) starts(i), range(1, 6) ends(j)
    WHERE i < j AND j <= len(words) AND j - i + 1 < len(words)
), scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, c.f AS a, head.f AS l, rest.f AS r, n,
           (1000::HUGEINT * a * n // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM counts ANTI JOIN parts USING (lang, words, f)) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) totals ON totals.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, * EXCLUDE (lang)
FROM scored QUALIFY rank <= 2000
"""
