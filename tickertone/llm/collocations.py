"""Top-k collocation mining per language, using best-first branch-and-bound search over phrases.

A phrase that occurs ``a`` times among ``n`` words scores ``1000 * a * n / (l * r)`` at its lowest-scoring split, where
``l`` and ``r`` are the counts of the two parts. Since ``a <= r``, the score is bounded by ``1000 * n / l`` for every
prefix, and the first word gives the tightest bound. The frontier starts with all frequent words. Each iteration takes
a wave, the batch of frontier nodes with the highest bounds, and scans the corpus once to score those phrases and count
their extensions, which are added to the frontier. Nodes bounded below their language's top-k threshold are pruned.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    make_valid_utf8,
)

from tickertone.llm.phrase_counts import (
    BOUNDARY_TOKEN,
    SMALL_ARROW_BATCH_CONF,
    broadcast_bloom_filters,
    count_phrases,
    count_words,
    materialize_token_chunks,
)
from tickertone.llm.rows import SHUFFLE_CLEANUP_CONF
from tickertone.operators.lookup import broadcast_if_small
from tickertone.operators.ranking import with_global_row_number
from tickertone.session import configured
from tickertone.sources.tables import empty_table
from tickertone.workspace import materialize

SCORE_SCALE = 1000
UNKNOWN_LANGUAGE = "und"
# A wave includes words whose bound is within this factor of the best word's, plus all longer phrases above that cutoff.
WAVE_WIDTH = 32
BINS_PER_DOUBLING = 16

_SCORED_SCHEMA = {
    "lang": "string",
    "phrase": "string",
    **dict.fromkeys(("a", "l", "r", "n", "score"), "bigint"),
}
_THRESHOLD_SCHEMA = {"lang": "string", "mark": "bigint"}
# A node's ``prefixes`` are the counts of its first word, its first two words, and so on up to the full phrase.
_SUMMARY_EXPRS = (
    "count(*) AS size",
    "max(size(prefixes)) AS longest",
    "min(prefixes[0]) FILTER (WHERE size(prefixes) = 1) AS rarest",
)


def mine_collocations(
    docs_df: DataFrame,
    top: int = 2000,
    min_count: int = 100,
    max_words: int = 5,
    filter_bytes: int = 16 << 20,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return ``(lang, rank, phrase, a, l, r, n, score)`` for the exact ``top`` phrases of each language.

    Text is lowercased (A-Z only), split into segments at ``.,;:!?`` and line breaks, and tokenized on spaces and tabs.
    Candidates have 2 to ``max_words`` words from one segment and occur at least ``min_count`` times, including
    overlaps. A candidate that only occurs inside the same longer candidate is dropped. Scores are rounded down, and
    the first of any tied splits is used. Ties in score are broken by descending frequency, then by UTF-8 byte order.

    A null language becomes ``und``. Null and empty texts have no words, long texts are not truncated, and invalid UTF-8
    becomes U+FFFD. Duplicate rows are all counted, other columns are ignored, and empty input returns no rows.
    Each task holds four Bloom filters of at most ``filter_bytes``. Undersized filters only increase shuffle volume.
    """
    if min(top, min_count) < 1 or max_words < 2 or filter_bytes < 8:
        raise ValueError(
            "top and min_count must be positive, a phrase has two words or more, and a filter 8 bytes."
        )
    texts_df = docs_df.select(
        make_valid_utf8(
            coalesce(col(lang_col).cast("string"), lit(UNKNOWN_LANGUAGE))
        ).alias("lang"),
        make_valid_utf8(coalesce(col(text_col), lit(""))).alias("text"),
    )

    def get_filter_size(num_phrases: int) -> int:
        return 1 << min(num_phrases.bit_length(), (filter_bytes // 16).bit_length())

    with configured(
        docs_df.sparkSession, SHUFFLE_CLEANUP_CONF | SMALL_ARROW_BATCH_CONF
    ):
        chunks_df = materialize_token_chunks(texts_df)
        word_counts_df = _stored(
            count_words(chunks_df).filter(col("count") >= min_count)
        )
        words_df = word_counts_df.filter("phrase != ''")
        totals_df = word_counts_df.filter("phrase = ''").selectExpr(
            "lang", "count AS n"
        )
        frequent_word_filter = broadcast_bloom_filters(
            [words_df], get_filter_size(word_counts_df.count())
        )
        frontier_df = words_df.selectExpr(
            "lang", "phrase", "array(count) AS prefixes"
        ).join(_materialize_language_lookup(totals_df), "lang")
        scored_df, thresholds_df = (
            empty_table(docs_df.sparkSession, schema)
            for schema in (_SCORED_SCHEMA, _THRESHOLD_SCHEMA)
        )
        count_cutoff, upper_bound_sql = 0, _exact_ratio_sql(["n"], ["prefixes[0]"])
        while (frontier_stats := frontier_df.selectExpr(*_SUMMARY_EXPRS).first()).size:
            count_cutoff = (
                frontier_stats.rarest * WAVE_WIDTH
                if frontier_stats.rarest
                else count_cutoff
            )
            wave, deferred_df = (
                frontier_df.filter(f"prefixes[0] {op} {count_cutoff}")
                for op in ("<=", ">")
            )
            phrase_filters = broadcast_bloom_filters(
                _questions(wave), get_filter_size(frontier_stats.size)
            )
            phrase_counts_df = count_phrases(
                chunks_df, frequent_word_filter, phrase_filters, max_words
            )
            phrase_counts_df = _stored(
                phrase_counts_df.filter(
                    f"neighbours IS NOT NULL OR count >= {min_count}"
                )
            )
            phrase_filters.destroy()
            if frontier_stats.longest > 1:
                scored_df = _stored(
                    _filter_by_threshold(scored_df, "score", thresholds_df).union(
                        _score_candidates(wave, phrase_counts_df, words_df, max_words)
                    )
                )
                thresholds_df = _materialize_language_lookup(
                    _estimate_score_thresholds(scored_df, top)
                )
            frontier_df = _stored(
                _filter_by_threshold(
                    deferred_df.unionByName(_expand_frontier(wave, phrase_counts_df)),
                    upper_bound_sql,
                    thresholds_df,
                )
            )
        frequent_word_filter.destroy()
    return _with_rank(_filter_by_threshold(scored_df, "score", thresholds_df)).filter(
        col("rank") <= top
    )


def _exact_ratio_sql(numerator_cols: list[str], denominator_cols: list[str]) -> str:
    """Build SQL for the scaled ratio of two products, rounded down. Uses decimals, as products may exceed 64 bits."""
    numerator, denominator = (
        " * ".join(f"CAST({name} AS decimal(19))" for name in names)
        for names in (numerator_cols, denominator_cols)
    )
    return f"({SCORE_SCALE} * {numerator}) div ({denominator})"


def _with_suffixes(nodes_df: DataFrame) -> DataFrame:
    """Explode each multi-word phrase into its suffixes: ``rest`` omits the first ``k`` words, starting at ``k = 0``."""
    splits_df = nodes_df.filter("size(prefixes) > 1").withColumn(
        "k", F.expr("explode(sequence(0, size(prefixes) - 1))")
    )
    return splits_df.withColumn(
        "rest", F.expr("substring_index(phrase, ' ', k - size(prefixes))")
    )


def _questions(wave: DataFrame) -> list[DataFrame]:
    """Return the phrases to expand, those to count, and all their prefixes. A suffix may be in an unexpanded branch."""
    to_expand_df = wave.select("lang", "phrase")
    to_count_df = (
        _with_suffixes(wave)
        .filter("k < size(prefixes) - 1")
        .selectExpr("lang", "rest AS phrase")
    )
    prefixes_sql = "explode(transform(split(phrase, ' '), (word, n) -> substring_index(phrase, ' ', n + 1))) AS phrase"
    return [
        to_expand_df,
        to_count_df,
        to_expand_df.union(to_count_df).selectExpr("lang", prefixes_sql),
    ]


def _score_candidates(
    wave: DataFrame, phrase_counts_df: DataFrame, words_df: DataFrame, max_words: int
) -> DataFrame:
    """Score the wave's candidates, dropping those subsumed by an equally frequent longer candidate.

    Such a candidate exists if and only if all occurrences share the same preceding word or the same following word.
    """
    neighbour_exprs = (f"substring_index(neighbours, ' ', {side})" for side in (1, -1))
    is_subsumed_sql = " OR ".join(
        f"min({expr}) = max({expr}) AND min({expr}) != '{BOUNDARY_TOKEN}'"
        for expr in neighbour_exprs
    )
    by_suffix = phrase_counts_df.filter("neighbours IS NOT NULL").groupBy(
        "lang", col("phrase").alias("rest")
    )
    suffix_counts_df = by_suffix.agg(
        F.sum("count").alias("r"), F.expr(is_subsumed_sql).alias("enclosed")
    )
    splits_df = _with_suffixes(wave).join(
        suffix_counts_df.union(words_df.selectExpr("*", "false")), ["lang", "rest"]
    )
    splits_df = splits_df.selectExpr(
        "*", "element_at(prefixes, -1) AS a", "get(prefixes, k - 1) AS l"
    )
    score = _exact_ratio_sql(["a", "n"], ["l", "r"])
    candidates_df = splits_df.groupBy("lang", "phrase", "a", "n").agg(
        F.expr(f"min(struct({score} AS score, k, l, r)) FILTER (WHERE k > 0) AS cut"),
        F.expr(
            f"bool_or(k = 0 AND enclosed AND size(prefixes) < {max_words}) AS dropped"
        ),
    )
    return (
        candidates_df.filter("NOT dropped").select("*", "cut.*").select(*_SCORED_SCHEMA)
    )


def _expand_frontier(wave: DataFrame, phrase_counts_df: DataFrame) -> DataFrame:
    """Return the frequent extensions of the wave's phrases as new frontier nodes."""
    parent_sql = "left(phrase, length(phrase) - length(substring_index(phrase, ' ', -1)) - 1) AS parent"
    extensions_df = phrase_counts_df.filter("neighbours IS NULL").selectExpr(
        "lang", "phrase", "count", parent_sql
    )
    children_df = extensions_df.join(
        wave.withColumnRenamed("phrase", "parent"), ["lang", "parent"]
    )
    return children_df.selectExpr(
        "lang", "phrase", "array_append(prefixes, count) AS prefixes", "n"
    )


def _estimate_score_thresholds(scored_df: DataFrame, top: int) -> DataFrame:
    """Estimate the ``top``-th highest score per language from a histogram. The estimate is a close lower bound."""
    score_bin = floor(log2(col("score") + 1) * BINS_PER_DOUBLING)
    histogram_df = scored_df.groupBy("lang", score_bin).agg(
        F.min("score").alias("least"), count("*").alias("phrases")
    )
    cumulative_df = histogram_df.withColumn(
        "phrases", F.expr("sum(phrases) OVER (PARTITION BY lang ORDER BY least DESC)")
    )
    return (
        cumulative_df.filter(col("phrases") >= top)
        .groupBy("lang")
        .agg(F.max("least").alias("mark"))
    )


def _filter_by_threshold(
    rows: DataFrame, score: str, thresholds_df: DataFrame
) -> DataFrame:
    """Drop rows whose ``score`` is below their language's threshold. Ties are kept, as they may win the tie-break."""
    return (
        rows.join(thresholds_df, "lang", "left")
        .filter(f"mark IS NULL OR {score} >= mark")
        .drop("mark")
    )


def _with_rank(scored_df: DataFrame) -> DataFrame:
    """Add each phrase's ``rank`` within its language, range-partitioning to avoid sorting a language in one task."""
    keyed_df = scored_df.selectExpr("*", "-score AS weakness", "-a AS rarity")
    numbered_df, _ = with_global_row_number(
        keyed_df, ["lang", "weakness", "rarity", "phrase"]
    )
    offsets_df = _materialize_language_lookup(
        numbered_df.groupBy("lang").agg(F.min("row_no").alias("first_no"))
    )
    return numbered_df.join(offsets_df, "lang").selectExpr(
        "lang", "row_no - first_no + 1 AS rank", *list(_SCORED_SCHEMA)[1:]
    )


def _stored(rows: DataFrame) -> DataFrame:
    """Materialize an intermediate result. It is tiny compared with the corpus, so one file per core is enough."""
    return materialize(
        rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism), "phrases"
    )


def _materialize_language_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table so that the decision to broadcast it is based on its actual size."""
    return broadcast_if_small(_stored(rows))
