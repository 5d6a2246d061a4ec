"""Tests for benchmark decontamination. The benchmark items are synthetic."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    documents,
    make_reference_matcher,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows
from tickertone.llm.__main__ import main
from tickertone.llm.decontamination import BenchmarkMatcher, mark_contamination
from tickertone.llm.queries import benchmark_overlap

BENCHMARK_SCHEMA = "item_id bigint, text string"
TEXT_STRATEGY = st.lists(
    st.sampled_from(["a ", "A,", "b\n", "b_", "ab ", "é "]), max_size=24
).map("".join)


@given(st.lists(TEXT_STRATEGY, max_size=5), TEXT_STRATEGY, st.integers(1, 6))
@settings(max_examples=1000, deadline=None, database=None)
def test_automaton_matches_brute_force(items, text, window_size):
    matcher = BenchmarkMatcher(
        [(str(index), item.encode()) for index, item in enumerate(items)], window_size
    )
    for doc_text in (text, text + "".join(items)[5:]):
        actual = matcher.overlap(doc_text.encode())
        assert (
            actual["n_words"],
            actual["n_hit"],
            actual["item_ids"],
        ) == make_reference_matcher(enumerate(items), window_size)(doc_text)


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    compute_overlap = make_reference_matcher(
        [tuple(row.values()) for row in sample_rows(sample_dir, "benchmark")], 13
    )
    expected = []
    for row in sample_rows(sample_dir, "documents"):
        n_words, n_hit, item_ids = compute_overlap(row["text"])
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                row["doc_id"],
                n_words,
                n_hit,
                len(item_ids),
                digest,
                n_hit > 0 and 20 * n_hit >= n_words,
            )
        )
    result_df = benchmark_overlap(spark, sample_dir).drop("spans")
    assert collect_sorted_rows(result_df) == sorted(expected) and any(
        row[-1] for row in expected
    )
    plan = get_physical_plan(result_df.filter("contaminated"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_cli_writes_job_output(spark, sample_dir, tmp_path):
    main(["contamination", sample_dir, f"{tmp_path}/out"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out")
    ) == collect_sorted_rows(benchmark_overlap(spark, sample_dir))


def test_span_offsets_refer_to_original_text(spark):
    items_df = make_df(
        spark,
        "item_id string, question string, answer string",
        [("q", "Who wrote Ödön?", "No one did")],
    )
    text = "\U0001f680 ... WHO\n\twrote -- Ödön!? Perhaps no-one did; no one didn't."
    (row,) = mark_contamination(
        documents(spark, [(1, text)]), items_df, item_texts=("question", "answer")
    ).collect()
    assert [text[start:end] for start, end in row.spans] == [
        "WHO\n\twrote -- Ödön",
        "no-one did",
    ]


def test_edge_case_rows_and_threshold_boundary(spark):
    passage = generate_text(0, 13)
    items_df = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [
            (10, passage),
            (9, passage),
            (9, passage),
            (None, "nameless"),
            (1, None),
            (2, "?!"),
        ],
    )
    texts = [
        None,
        "",
        f"{passage} {'x ' * 247}",
        f"{passage} {'x ' * 248}",
        f"{'x ' * 500_000}{passage}",
        "nameless",
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (5, "nameless"), (None, None)])
    )
    assert collect_sorted_rows(
        mark_contamination(docs_df, items_df),
        "doc_id",
        "n_words",
        "n_hit",
        "item_ids",
        "contaminated",
    ) == [
        *((doc_id, 0, 0, [], False) for doc_id in (None, 0, 1)),
        (2, 260, 13, ["10", "9"], True),
        (3, 261, 13, ["10", "9"], False),
        (4, 500_013, 13, ["10", "9"], False),
        *[(5, 1, 1, [""], True)] * 2,
    ]


def test_handles_empty_tables_and_rejects_oversized_benchmark(spark):
    docs_df = documents(spark, [(1, "some words")])
    items_df = make_df(spark, BENCHMARK_SCHEMA, [(1, "some words")])
    assert collect_sorted_rows(
        mark_contamination(docs_df, items_df.limit(0)), "n_words", "n_hit"
    ) == [(2, 0)]
    assert mark_contamination(docs_df.limit(0), items_df).count() == 0
    with pytest.raises(ValueError, match="exceeds 5 bytes"):
        mark_contamination(docs_df, items_df, most_benchmark_bytes=5)


def test_lookup_count_is_independent_of_number_of_items_sharing_a_prefix():
    class LookupCountingDict(dict):
        lookups = 0

        def __contains__(self, key):
            self.lookups += 1
            return super().__contains__(key)

    prefix = "which of the following is the most"
    text = " ".join(
        f"{prefix} {generate_text(seed, 30)}" for seed in range(50)
    ).encode()
    for num_items in (200, 20_000):
        matcher = BenchmarkMatcher(
            [
                (str(n), f"{prefix} {n} {generate_text(n, 12)}".encode())
                for n in range(num_items)
            ],
            13,
        )
        matcher.items_with = LookupCountingDict(matcher.items_with)
        assert (
            matcher.overlap(text)["n_hit"] == 0
            and matcher.items_with.lookups == 1 + 49 * 7
        )
