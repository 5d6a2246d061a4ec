import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_sorted_rows
from tickertone.llm import collocations
from tickertone.llm.collocations import mine_collocations
from tickertone.llm.queries import top_collocations
from tickertone.llm.queries_sql import TOP_COLLOCATIONS_SQL

TEXT_SCHEMA = "lang string, text string"


def reference_collocations(rows, top_k, min_count, max_words=5):
    """Rank collocations by brute force: count every n-gram and compare each candidate with all of its subphrases."""
    counts_by_lang, ranked = defaultdict(Counter), []
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            spans = (
                (start, start + size)
                for size in range(1, max_words + 1)
                for start in range(len(words) - size + 1)
            )
            counts_by_lang["und" if lang is None else lang].update(
                words[start:end] for start, end in spans
            )
    for lang, freq in sorted(counts_by_lang.items()):
        total_words = sum(count for words, count in freq.items() if len(words) == 1)
        candidates = {
            words
            for words, count in freq.items()
            if len(words) > 1 and count >= min_count
        }
        subphrase_pairs = (
            (p[i:j], p)
            for p in candidates
            for j in range(len(p) + 1)
            for i in range(j)
            if j - i < len(p)
        )
        scored = []
        for p in candidates - {
            subphrase
            for subphrase, phrase in subphrase_pairs
            if freq[phrase] >= freq[subphrase]
        }:
            score, k = min(
                (1000 * freq[p] * total_words // (freq[p[:k]] * freq[p[k:]]), k)
                for k in range(1, len(p))
            )
            scored.append(
                (" ".join(p), freq[p], freq[p[:k]], freq[p[k:]], total_words, score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranked += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return ranked


@pytest.mark.parametrize(
    ("top", "max_words", "filter_bytes"), [(25, 5, 1 << 20), (5000, 3, 8)]
)
def test_mining_matches_brute_force_even_with_saturated_filters(
    spark, top, max_words, filter_bytes
):
    rng = random.Random(top)
    parts = [
        "the",
        "THE",
        "É",
        "é",
        "a\xa0b",
        "\x1c",
        "\x00",
        "\U0001f680 ￮",
        *".,;:!?\n\v\f\r\t",
    ]
    parts += [
        " ".join(f"w{rng.randrange(60)}" for _ in range(rng.randint(1, 7)))
        for _ in range(60)
    ]
    weights = [300, *(rng.choice([1, 1, 3, 9]) for _ in parts[1:])]
    languages = rng.choices(["en", "en", "", "und", None], k=400)
    rows = [(lang, " ".join(rng.choices(parts, weights, k=30))) for lang in languages]
    rows += [
        ("en", None),
        ("en", ""),
        ("empty", "?! "),
        ("long", "la " * 300_000),
        *[("fr", "un deux,trois")] * 4,
    ]
    result_df = mine_collocations(
        with_conflicting_columns(make_df(spark, TEXT_SCHEMA, rows)),
        top,
        4,
        max_words,
        filter_bytes,
    )
    assert collect_sorted_rows(result_df) == reference_collocations(
        rows, top, 4, max_words
    )


def test_prunes_low_scoring_branches_but_expands_ties(spark, monkeypatch):
    monkeypatch.setattr(collocations, "WAVE_WIDTH", 1)
    # "tie breaker" reaches its upper bound, which equals the score of "rare pair", and wins the tie on frequency.
    texts = (
        ["rare pair"] * 2
        + ["pair"] * 6
        + ["three"] * 3
        + ["tie breaker"] * 8
        + ["of the"] * 50
    )
    rows = [("en", text) for text in texts]
    original_fn = collocations._questions
    expanded_phrases = set()

    def record_expansions(batch_df):
        expanded_phrases.update(
            phrase for (phrase,) in collect_sorted_rows(batch_df, "phrase")
        )
        return original_fn(batch_df)

    monkeypatch.setattr(collocations, "_questions", record_expansions)
    actual = collect_sorted_rows(
        mine_collocations(make_df(spark, TEXT_SCHEMA, rows), top=1, min_count=2)
    )
    assert (
        actual == reference_collocations(rows, 1, 2) and actual[0][2] == "tie breaker"
    )
    assert "rare pair" in expanded_phrases and not expanded_phrases & {
        "of",
        "the",
        "of the",
    }


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**12 + 7
    total_words = 3 * 10**13 + 1
    left_count = 2 * 10**12 + 3
    right_count = 5 * 10**12 + 9
    score_sql = collocations._exact_ratio_sql(
        [f"{phrase_count}L", f"{total_words}L"], [f"{left_count}L", f"{right_count}L"]
    )
    assert spark.sql(f"SELECT {score_sql}").first()[
        0
    ] == 1000 * phrase_count * total_words // (left_count * right_count)


def test_handles_empty_input_and_invalid_utf8(spark):
    assert mine_collocations(make_df(spark, TEXT_SCHEMA, [])).isEmpty()
    invalid_utf8_df = spark.range(2).selectExpr(
        "'en' AS lang", "concat('broken ', string(X'FF')) AS text"
    )
    assert collect_sorted_rows(
        mine_collocations(invalid_utf8_df, min_count=2), "phrase"
    ) == [("broken �",)]


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(TOP_COLLOCATIONS_SQL).to_arrow_table()
    assert expected.num_rows
    assert_same_rows(top_collocations(spark, sample_dir), expected)
