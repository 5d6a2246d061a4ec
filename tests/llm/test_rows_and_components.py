import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.llm.support import components_from_edges
from tests.support import make_df, get_physical_plan, collect_sorted_rows
from tickertone.llm.components import EDGE_SCHEMA, connected_components
from tickertone.llm.rows import (
    salted_left_join,
    row_key,
    distinct_keyed_rows,
    uniform,
    with_group_aggregate,
    with_running_total,
)
from tickertone.session import configured
from tickertone.workspace import materialize

NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame in which half of the rows have the hot key 0."""
    with configured(spark, NO_BROADCAST_NO_AQE_CONF):
        yield spark.range(4000).withColumn("k", expr("IF(id % 2 = 0, 0, id)"))


def max_partition_size(df):
    return max(
        Counter(
            row.task for row in df.withColumn("task", spark_partition_id()).collect()
        ).values()
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, skewed):
    joined_df = salted_left_join(
        skewed,
        make_df(spark, "k bigint, name string", [(0, "hot"), (1, "cold")]),
        "k",
        ["id"],
    )
    assert collect_sorted_rows(joined_df.groupBy("name").count()) == [
        (None, 1999),
        ("cold", 1),
        ("hot", 2000),
    ]
    assert max_partition_size(joined_df) < 1400


def test_group_aggregate_spreads_hot_key_across_partitions(skewed):
    aggregated_df = with_group_aggregate(skewed, "k", ["id"], "most", F.max, col("id"))
    assert collect_sorted_rows(aggregated_df, "id", "most") == [
        (n, n if n % 2 else 3998) for n in range(4000)
    ]
    assert max_partition_size(aggregated_df) < 1400


def test_running_total_spreads_hot_key_across_partitions(skewed):
    totals_df = with_running_total(
        skewed.withColumn("place", uniform("id")), ["k"], "place", ["id"], col("id")
    )
    hot_key_rows = collect_sorted_rows(
        totals_df.filter("k = 0"), "place", "id", "before", "total"
    )
    running_total = 0
    for _, weight, before, total in hot_key_rows:
        assert (before, total) == (running_total, sum(range(0, 4000, 2)))
        running_total += weight
    assert max_partition_size(totals_df) < 1400


def test_row_keys_distinguish_rows_and_sort_null_ids_last(spark):
    df = make_df(
        spark,
        "id int, a string, b string",
        [(None, "x", None), (2, None, "x"), *[(2, "x", None)] * 2],
    )
    keys = df.select(row_key(df, "id").alias("key")).distinct().orderBy("key")
    assert [row.key.id for row in keys.collect()] == [2, 2, None]


def test_join_with_materialized_keys_shuffles_each_side_once(skewed):
    keys = materialize(skewed.select(row_key(skewed, "id").alias("key")), "keys")
    assert (
        get_physical_plan(distinct_keyed_rows(skewed, "id").join(keys, "key")).count(
            "Exchange"
        )
        == 2
    )


@pytest.mark.parametrize("links_per_task", [100, 10_000])
def test_connected_components_of_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(-1, -n) for n in range(2, 300)]
        + [(900, 900), (0, 1), (1, 0)]
    )
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)
    ]
    actual = collect_sorted_rows(
        connected_components(make_df(spark, EDGE_SCHEMA, edges), links_per_task)
    )
    nodes = {node for edge in edges for node in edge}
    assert [node for node, _ in actual] == sorted(nodes)
    expected = components_from_edges(nodes, edges)
    assert components_from_edges(nodes, actual) == expected and len(
        set(dict(actual).values())
    ) == len(set(expected.values()))


def test_empty_graph_has_no_components(spark):
    assert connected_components(make_df(spark, EDGE_SCHEMA, [])).collect() == []
