"""Tests for skewed tables dominated by exact duplicates of one row, including its ID."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.llm.support import documents, generate_text
from tests.support import collect_sorted_rows
from tickertone.llm import rows
from tickertone.llm.mixing import mix_sources, assign_cyclic_weights
from tickertone.llm.sharding import interleave_into_shards
from tickertone.llm.simhash import near_duplicates
from tickertone.session import configured

ROWS = [(0, "said over and over", "a")] * 203 + [
    (n, generate_text(n, 9), "ab"[n % 2]) for n in range(1, 40)
]
NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def sharded(docs):
    return interleave_into_shards(docs, 4)


def mixed(docs):
    return mix_sources(
        docs, assign_cyclic_weights(docs, [1]), max_epochs=1, block_length=16
    ).documents()


def test_duplicates_are_exploded_and_joined_without_skew(spark, monkeypatch):
    monkeypatch.setattr(rows, "COPIES_AT_ONCE", 5)
    with configured(spark, NO_BROADCAST_NO_AQE_CONF):
        keys = rows.RowKeys(documents(spark, ROWS), "doc_id")
        exploded_df = keys.unfolded(keys.table)
        assert keys.table.count() == 40
        assert collect_sorted_rows(exploded_df.filter("key.id = 0"), "copy") == list(
            zip(range(1, 204))
        )
        assert collect_sorted_rows(keys.with_rows(exploded_df).select("row.*")) == ROWS
        for df in (exploded_df, keys.with_rows(exploded_df)):
            partition_sizes = Counter(
                row.task
                for row in df.withColumn("task", spark_partition_id()).collect()
            )
            assert max(partition_sizes.values()) < len(ROWS) / 3


@pytest.mark.parametrize("operator", [sharded, mixed, near_duplicates])
def test_spreading_duplicates_across_partitions_preserves_results(
    spark, monkeypatch, operator
):
    baseline = collect_sorted_rows(operator(documents(spark, ROWS)))
    assert [row[0] for row in baseline] == [row[0] for row in ROWS]
    monkeypatch.setattr(rows, "COPIES_AT_ONCE", 5)
    assert collect_sorted_rows(operator(documents(spark, ROWS))) == baseline
