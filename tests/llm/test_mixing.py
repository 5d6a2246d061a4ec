from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    WORD_PATTERN,
    documents,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows
from tickertone.llm.mixing import mix_sources, permute_index
from tickertone.llm.queries import source_mix, build_standard_mix
from tickertone.operators import lookup

WEIGHT_SCHEMA = "source string, weight double"


def reference_targets(sizes):
    """Allocate tokens by weight, capping sources that exceed their limit and redistributing the remainder."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped
                if shares[source] > 2 * sizes[source]
            }
        ):
            return capped | shares
        capped |= newly_capped


def assert_usage_matches_targets(usage, rows):
    sizes, sampled_tokens = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(WORD_PATTERN.findall(text or ""))
    targets, usage = reference_targets(sizes), usage.collect()
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (doc_id, len(WORD_PATTERN.findall(text or ""))) for doc_id, text, _ in rows
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert (
            row.target // max(row.source_size, 1) * row.size
            <= row.taken
            <= 2 * row.size
        )
        sampled_tokens[row.source] += row.taken
    assert sampled_tokens == pytest.approx(targets, abs=0.5)


def test_sample_data_meets_token_targets(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in sample_rows(sample_dir, "documents")
    ]
    usage = source_mix(spark, sample_dir)
    assert_usage_matches_targets(usage, rows)
    assert not any(
        node in get_physical_plan(usage)
        for node in ("Python", "Arrow", "ExistingRDD", "NestedLoop")
    )


def test_edge_case_rows_meet_token_targets(spark):
    rows = [
        (1, None, "a"),
        (2, " \t\n", "empty"),
        (None, "x y z", None),
        (4, "w " * 50_000, "\U0001f680"),
    ]
    rows += [
        (5, "a b c " * 900, "￮"),
        (5, "a b c " * 900, "￮"),
        (6, "p q", "B"),
        (7, "r " * 7000, "a"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    mix = build_standard_mix(docs)
    assert_usage_matches_targets(mix.usage(), rows)
    mixed_df = mix.documents()
    assert mixed_df.columns == docs.columns
    assert (
        sum(len(WORD_PATTERN.findall(row.text)) for row in mixed_df.collect())
        == mix.usage().agg(F.sum("taken")).first()[0]
    )


def test_mix_is_deterministic_and_blocks_documents_and_usage_agree(spark):
    rows = [
        (n, " ".join(f"{n}:{i}" for i in range(n % 37)), "abc"[min(n % 5, 2)])
        for n in range(600)
    ]
    weights = make_df(
        spark, WEIGHT_SCHEMA, [("a", 3.0), ("b", 1.0), ("c", 1.0), ("absent", 9.0)]
    )
    mix, reordered_mix = (
        mix_sources(
            documents(spark, input_rows).repartition(num_partitions),
            weights,
            1,
            2.5,
            block_length=8,
            shard_blocks=50,
        )
        for input_rows, num_partitions in ((rows, 1), (rows[::-1], 5))
    )
    blocks = collect_sorted_rows(mix.blocks())
    assert blocks == collect_sorted_rows(reordered_mix.blocks())
    assert [block[:2] for block in blocks] == [
        divmod(i, 50) for i in range(len(blocks))
    ]
    assert sum(len(tokens) != 8 for *_, tokens in blocks) <= 6

    token_counts = Counter(token for *_, tokens in blocks for token in tokens)
    assert token_counts == Counter(
        token
        for (text,) in collect_sorted_rows(mix.documents(), "text")
        for token in text.split()
    )
    tokens_per_doc = Counter(
        int(token.partition(":")[0]) for token in token_counts.elements()
    )
    assert tokens_per_doc == dict(
        collect_sorted_rows(mix.usage().filter("taken > 0"), "doc_id", "taken")
    )
    for source, expected_counts in (("a", {2, 3}), ("b", {1, 2}), ("c", {0, 1})):
        assert {
            token_counts[token]
            for _, text, name in rows
            if name == source
            for token in text.split()
        } == expected_counts

    a_blocks_per_shard = np.bincount(
        [shard for shard, _, source, _ in blocks if source == "a"]
    )[: len(blocks) // 50]
    assert (
        a_blocks_per_shard.mean() == pytest.approx(25, abs=1)
        and 0.4 < a_blocks_per_shard.var() / (50 * 0.5 * 0.5) < 2
    )


@pytest.mark.parametrize("size", [1, 2, 1000])
def test_different_keys_give_uncorrelated_permutations(spark, size):
    permuted_df = spark.range(size).select(
        *(permute_index(col("id"), lit(size), lit(key)) for key in (1, 2))
    )
    first, second = zip(*permuted_df.collect())
    assert sorted(first) == sorted(second) == list(range(size))
    assert (
        size < 3
        or np.abs(np.corrcoef([first, second, range(size)]) - np.eye(3)).max() < 0.15
    )


@pytest.mark.parametrize("rows", [[], [(1, None, "a")], [(1, "no weight", "b")]])
def test_mix_is_empty_without_tokens_or_weights(spark, rows):
    mix = mix_sources(
        documents(spark, rows), make_df(spark, WEIGHT_SCHEMA, [("a", 1.0), ("b", None)])
    )
    assert (
        collect_sorted_rows(mix.usage(), "target", "taken") == [(0.0, 0)] * len(rows)
        and mix.blocks().count() == 0
    )


def test_blocks_match_reference_packing_and_partial_documents_are_prefixes(
    spark, monkeypatch
):
    monkeypatch.setattr(lookup, "LARGEST_BROADCAST_BYTES", 0)
    texts = {n: " ".join(f"{n}:{i}" for i in range(n * 7 % 90)) for n in range(200)}
    docs = documents(spark, [(n, text, "ab"[n % 2]) for n, text in texts.items()])
    mix = mix_sources(
        docs,
        make_df(spark, WEIGHT_SCHEMA, [("a", 3.0), ("b", 1.0)]),
        block_length=8,
        shard_blocks=50,
    )
    doc_order = collect_sorted_rows(mix.layout, "source.name", "first_token", "key.id")
    expected = []
    for source, target_tokens in collect_sorted_rows(
        mix.sources, "source.name", "wanted"
    ):
        stream = [
            token
            for name, _, doc_id in doc_order
            if name == source
            for token in texts[doc_id].split()
        ]
        for epoch in (
            stream[: target_tokens - offset]
            for offset in range(0, target_tokens, len(stream))
        ):
            expected += [
                (source, epoch[start : start + 8]) for start in range(0, len(epoch), 8)
            ]
    assert collect_sorted_rows(mix.blocks(), "source", "tokens") == sorted(expected)
    truncated = [
        (doc_id, text)
        for doc_id, text in collect_sorted_rows(mix.documents(), "doc_id", "text")
        if text != texts[doc_id]
    ]
    assert 0 < len(truncated) <= 2 and all(
        texts[doc_id].startswith(text) for doc_id, text in truncated
    )


def test_supports_one_source_per_document(spark):
    docs = spark.range(210_000).selectExpr(
        "id AS doc_id", "'a b c d e f' AS text", "string(id) AS source"
    )
    assert collect_sorted_rows(
        build_standard_mix(docs).usage().groupBy("taken").count()
    ) == [(5, 70_000), (10, 70_000), (12, 70_000)]
