import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, struct

from tests.llm.support import documents, sample_rows, with_conflicting_columns
from tests.support import collect_sorted_rows
from tickertone.llm.queries import stratified_shards
from tickertone.llm.rows import row_key, uniform
from tickertone.llm.sharding import interleave_into_shards, write_shards
from tickertone.session import configured

ROWS = [
    (n, "text", "hot" if n % 3 == 0 else None if n % 50 == 1 else f"s{n % 7}")
    for n in range(2003)
]


def assert_balanced_and_contiguous(sharded_df, num_shards):
    assignments = collect_sorted_rows(sharded_df, "shard", "slot")
    sizes = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(num_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert assignments == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_shards_are_stratified_by_source(spark):
    sharded_df = interleave_into_shards(documents(spark, ROWS), 16)
    assert_balanced_and_contiguous(sharded_df, 16)
    counts = Counter(collect_sorted_rows(sharded_df, "shard", "source"))
    for source, total in Counter(source for *_, source in ROWS).items():
        assert all(abs(counts[shard, source] - total / 16) < 2 for shard in range(16))


def test_order_depends_only_on_seed(spark):
    baseline = collect_sorted_rows(interleave_into_shards(documents(spark, ROWS), 4))
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_rows(
                interleave_into_shards(documents(spark, ROWS[::-1]).repartition(5), 4)
            )
            == baseline
        )
    assert (
        len(
            set(
                collect_sorted_rows(
                    interleave_into_shards(documents(spark, ROWS), 4, seed=1)
                )
            )
            & set(baseline)
        )
        < 20
    )


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(None, None, None)] * 3 + [(1, "", "a"), (1, "", "a"), (1, "x" * 10**6, "a")],
    ],
)
def test_assigns_all_edge_case_rows_to_shards(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    sharded_df = interleave_into_shards(docs, 16)
    assert (
        sharded_df.columns == docs.columns
        and collect_sorted_rows(sharded_df, "doc_id", "text", "source") == rows
    )
    assert_balanced_and_contiguous(sharded_df, 16)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        interleave_into_shards(documents(spark, ROWS[:90]), 3), f"{tmp_path}/shards"
    )
    for shard in range(3):
        assert pq.read_table(tmp_path / f"shards/shard={shard}")[
            "slot"
        ].to_pylist() == list(range(30))


def test_reports_sizes_and_checksums_for_sample_data(spark, sample_dir):
    sharded_df = stratified_shards(spark, sample_dir)
    texts = sorted(
        (row["doc_id"], row["text"].encode())
        for row in sample_rows(sample_dir, "documents")
    )
    assert collect_sorted_rows(
        sharded_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts
    ]
    assert_balanced_and_contiguous(sharded_df, 16)


def test_assignments_match_reference_sort_by_fractional_rank(spark):
    docs = documents(spark, ROWS)
    random_sort_key = uniform(lit(0), row_key(docs, "doc_id"), lit(1).cast("long"))
    shuffled_rows = collect_sorted_rows(
        docs, random_sort_key, uniform(lit(0), struct("source")), "source", "doc_id"
    )
    sizes = Counter(source for *_, source in ROWS)
    ranks = Counter()
    fractional_ranks = []
    for _, offset, source, doc_id in shuffled_rows:
        fractional_ranks.append(((ranks[source] + offset) / sizes[source], doc_id))
        ranks[source] += 1
    expected = [
        (position * 16 // len(ROWS), doc_id)
        for position, (_, doc_id) in enumerate(sorted(fractional_ranks))
    ]
    assert [
        row[::2]
        for row in collect_sorted_rows(
            interleave_into_shards(docs, 16), "shard", "slot", "doc_id"
        )
    ] == expected
