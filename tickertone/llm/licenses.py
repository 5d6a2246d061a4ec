"""Licence detection by the Dice coefficient of word bigrams, using only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    element_at,
    expr,
    floor,
    greatest,
    inline,
    length,
    lit,
    lower,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from tickertone.llm.license_templates import RIGHTS_RESERVED
from tickertone.operators.rows import union_all
from tickertone.workspace import materialize

SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"
WORD_PATTERN = r"[\p{L}\p{N}]+"
# Matches a line or sentence boundary between two words, but not the decimal point in "2.0".
SENTENCE_BREAK_PATTERN = r"[\n\r。！？]|[.!?][^.!?\s]*\s"
# Spelling variants that don't change a licence's terms.
SPELLING_VARIANTS = {"licence": "license", "https": "http", "&": " and "}
# Block size, in bigrams, for the overlap join. Blocking avoids comparing every pair of passages in a text.
BLOCK_BIGRAMS = 64


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    threshold: float = 0.85,
    id_col: str = "doc_id",
    text_col: str = "text",
    bigrams_per_scan: int = 2_000_000,
) -> DataFrame:
    """Return, per id, the best ``license``, its ``dice`` score, and ``matches``: each licence with its best score.

    Every run of consecutive sentences or lines is compared with ``templates``, a (license, text) DataFrame, as sets of
    word bigrams, ignoring case and punctuation. A passage may also start mid-sentence (e.g. after a copyright notice)
    at a template's first two words, or end mid-sentence at its last two. It matches if it reaches ``threshold`` and no
    better match covers most of it. Ties go to the longer passage, then to the licence that sorts first. Matches are
    sorted by descending score, except that "All rights reserved" comes last because it also precedes many licences.

    A document without a match, such as a null or empty one, gets a null licence and no matches. Rows with the same id,
    including null, are parts of one document. Templates with a null licence or fewer than two words are ignored, as are
    extra columns, and either input may be empty. Texts are never truncated or shuffled: the templates are broadcast in
    batches of about ``bigrams_per_scan`` bigrams, and the texts are scanned once per batch.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must lie above 0 and not above 1.")
    template_bigrams = materialize(
        _build_template_bigrams(templates, threshold), "license-bigrams"
    )
    num_scans = (
        template_bigrams.agg(F.sum(size("wording"))).first()[0] or 0
    ) // bigrams_per_scan + 1

    texts = docs.select(
        col(id_col).alias("id"), _normalise_text(col(text_col)).alias("text")
    )
    candidates = union_all(
        [
            _find_candidates(
                texts, template_bigrams.filter(f"pmod(template, {num_scans}) = {n}")
            )
            for n in range(num_scans)
        ]
    )
    passages = materialize(
        _find_matching_passages(_build_candidate_spans(candidates), threshold),
        "license-passages",
    )
    # Suppress overlaps per template first, or a licence match extending into an adjacent notice would hide that notice.
    best_passages = _suppress_overlaps(
        _suppress_overlaps(passages, "part", "template"), "part"
    )

    license_scores = best_passages.groupBy("id", "license").agg(
        (-F.max("dice")).alias("shortfall")
    )
    match_sql = f"struct(license = '{RIGHTS_RESERVED}' AS reserved, shortfall, license)"
    sorted_matches_sql = f"transform(sort_array(collect_list({match_sql})), found -> struct(found.license, -found.shortfall AS dice))"
    doc_matches = license_scores.groupBy(col("id").alias("found_id")).agg(
        expr(sorted_matches_sql).alias("matches")
    )
    ids = docs.select(col(id_col).alias("id")).distinct()
    return ids.join(doc_matches, expr("id <=> found_id"), "left").select(
        col("id").alias(id_col),
        col("matches")[0]["license"].alias("license"),
        col("matches")[0]["dice"].alias("dice"),
        coalesce("matches", array()).alias("matches"),
    )


def _normalise_text(text: Column) -> Column:
    text = lower(text)
    for variant, canonical in SPELLING_VARIANTS.items():
        text = replace(text, lit(variant), lit(canonical))
    return text


def _build_bigrams(combine: Callable[[Column, Column], Column]) -> Column:
    count = greatest(size("words") - 1, lit(0))
    return zip_with(F.slice("words", 1, count), F.slice("words", 2, count), combine)


def _with_bigrams(texts: DataFrame) -> DataFrame:
    """Tokenise ``text`` into ``words`` and hashed ``bigrams``, preserving order and duplicates."""
    tokenised = texts.withColumn(
        "words", array_remove(split("text", SEPARATOR_PATTERN), "")
    )
    # A non-nullable array stops Spark from inferring a filter that would compute the bigrams a second time.
    return tokenised.withColumn(
        "bigrams", coalesce(_build_bigrams(lambda a, b: xxhash64(a, b)), array())
    )


def _build_template_bigrams(templates: DataFrame, threshold: float) -> DataFrame:
    """Return each template's distinct bigrams as ``wording``, longest (so likely rarest) first, its ``opening`` and
    ``closing`` bigrams, and the ``smallest`` and ``largest`` passage sizes that could reach the threshold.

    An intersection is no larger than the smaller set, so matching sets differ in size by at most a factor (2 - t) / t.
    """
    normalised = (
        templates.select("license", _normalise_text(col("text")).alias("text"))
        .dropna()
        .distinct()
    )
    max_size_ratio = (2 - threshold) / threshold * (1 + 1e-12)
    bigrams_with_length = _build_bigrams(
        lambda a, b: struct(length(a) + length(b), xxhash64(a, b).alias("bigram"))
    )
    valid_templates = _with_bigrams(normalised).filter("size(words) > 1")
    return valid_templates.withColumn(
        "wording", array_distinct(sort_array(bigrams_with_length, asc=False)["bigram"])
    ).select(
        xxhash64("license", "text").alias("template"),
        "license",
        "wording",
        element_at("bigrams", 1).alias("opening"),
        element_at("bigrams", -1).alias("closing"),
        ceil(size("wording") / max_size_ratio).cast("int").alias("smallest"),
        floor(size("wording") * max_size_ratio).alias("largest"),
    )


def _find_candidates(texts: DataFrame, template_bigrams: DataFrame) -> DataFrame:
    """Pair each text with the templates it shares at least ``smallest`` bigrams with, as any match requires.

    Uses prefix filtering: such a text must contain one of the template's first ``size - smallest + 1`` bigrams, so only
    those are join keys. Keeping just the first hit deduplicates the pairs.
    """
    prefix_index = template_bigrams.selectExpr(
        "template",
        "posexplode(slice(wording, 1, size(wording) - smallest + 1)) AS (earlier, bigram)",
    )
    probes = _with_bigrams(texts).selectExpr(
        "id", "text", "bigrams", "explode(array_distinct(bigrams)) AS bigram"
    )
    return (
        probes.join(broadcast(prefix_index), "bigram")
        .join(broadcast(template_bigrams), "template")
        .filter("NOT arrays_overlap(slice(wording, 1, earlier), bigrams)")
        .filter("size(array_intersect(bigrams, wording)) >= smallest")
    )


def _build_candidate_spans(candidates: DataFrame) -> DataFrame:
    """Return one row per candidate passage ``start``, with the span's bigrams (``ahead``), flags for those that can end
    a passage (``ends``), and the number of bigrams before the next start (``lead``).

    A span is doubled until it reaches the end of the text, has too many distinct bigrams, or repeats all its leading
    bigrams, after which the next start yields the same sets. This keeps the cost linear on repetitive texts.
    """
    breaks = transform(
        split("text", WORD_PATTERN),
        lambda separator: separator.rlike(SENTENCE_BREAK_PATTERN),
    )
    with_boundaries = candidates.withColumns(
        {"part": xxhash64("id", "text"), "breaks": breaks, "total": size("bigrams")}
    )
    with_boundaries = with_boundaries.selectExpr(
        "*",
        "filter(sequence(0, total - 1), n -> n = 0 OR breaks[n] OR bigrams[n] = opening) AS starts",
        "transform(bigrams, (pair, n) -> n = total - 1 OR breaks[n + 2] OR pair = closing) AS endings",
        "transform(sequence(0, int(log2(total))), n -> int(least(total, largest * pow(2, n + 1)))) AS reaches",
    )
    stop_condition = """s.start + reach >= total
        OR size(array_distinct(slice(bigrams, s.start + 1, reach))) > largest
        OR reach > s.lead AND 0 = size(array_except(
            slice(bigrams, s.start + 1, s.lead), slice(bigrams, s.start + s.lead + 1, reach - s.lead)))"""
    span_length_sql = f"aggregate(reaches, 0, (found, reach) -> IF(found = 0 AND ({stop_condition}), reach, found))"
    bigrams_sql, end_flags_sql = (
        f"slice({name}, s.start + 1, s.reach)" for name in ("bigrams", "endings")
    )
    spans_sql = "transform(starts, (place, n) -> struct(place AS start, nvl(get(starts, n + 1), total) - place AS lead))"
    spans_sql = f"transform({spans_sql}, s -> struct(s.start, s.lead, {span_length_sql} AS reach))"
    spans_sql = f"filter({spans_sql}, s -> size(array_intersect({bigrams_sql}, wording)) >= smallest)"
    span_rows_sql = f"inline(transform({spans_sql}, s -> struct(s.start, s.lead, {bigrams_sql} AS ahead, {end_flags_sql} AS ends)))"
    return with_boundaries.selectExpr(
        "id",
        "part",
        "template",
        "license",
        "wording",
        "smallest",
        "largest",
        span_rows_sql,
    )


def _find_matching_passages(spans: DataFrame, threshold: float) -> DataFrame:
    """Return the ``start`` and ``length`` of passages that reach the threshold and are minimal for their bigram set.

    A passage's bigram set is the first ``size`` distinct bigrams from its start, so each ``size`` is scored only once.
    """
    dice_sql = (
        "2 * size(array_intersect(slice(seen, 1, n), wording)) / (n + size(wording))"
    )
    sizes_sql = "sequence(smallest, int(least(largest, size(seen))))"
    scores = expr(f"transform({sizes_sql}, n -> struct(n AS size, {dice_sql} AS dice))")
    return (
        spans.withColumn("seen", array_distinct("ahead"))
        .select("*", inline(F.filter(scores, lambda score: score["dice"] >= threshold)))
        .withColumn("filled", expr("int(array_position(ahead, seen[size - 1]))"))
        .withColumn(
            "length",
            expr(
                "filled - 1 + int(array_position(slice(ends, filled, size(ends)), true))"
            ),
        )
        .filter("size(array_distinct(slice(ahead, 1, length))) = size")
        .filter(
            "size(array_distinct(slice(ahead, lead + 1, greatest(length - lead, 0)))) < size"
        )
        .select("id", "part", "template", "license", "start", "length", "dice")
        .distinct()
    )


def _suppress_overlaps(passages: DataFrame, *keys: str) -> DataFrame:
    """Drop a passage if a higher-ranked one with the same ``keys`` covers over half of it, and hence its midpoint."""
    rank_sql = "struct(-dice AS shortfall, -length AS brevity, license)"
    blocks_sql = (
        f"sequence(start div {BLOCK_BIGRAMS}, (start + length) div {BLOCK_BIGRAMS})"
    )
    other_passages = passages.selectExpr(
        *(f"{key} AS rival_{key}" for key in keys),
        f"struct(start, start + length AS stop, {rank_sql} AS rank) AS rival",
        f"explode({blocks_sql}) AS block",
    )
    join_conditions = [
        *(f"{key} = rival_{key}" for key in keys),
        f"block = (start + length div 2) div {BLOCK_BIGRAMS}",
        f"rival.rank < {rank_sql}",
        "2 * (least(start + length, rival.stop) - greatest(start, rival.start)) > length",
    ]
    return passages.join(
        other_passages.hint("merge"), expr(" AND ".join(join_conditions)), "left_anti"
    )
