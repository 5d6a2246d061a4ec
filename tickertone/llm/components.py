"""Connected components of an edge list, computed by contracting each partition's subgraph until no edges remain."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import min_by, xxhash64

from tickertone.llm.rows import salted_left_join
from tickertone.workspace import materialize

EDGE_SCHEMA = "a bigint, b bigint"


class UnionFind:
    """Vectorised union-find over ``range(size)`` that takes arrays of edges. A set's root is its smallest member."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while (unmerged := self.roots[a] != self.roots[b]).any():
            a = self.roots[a[unmerged]]
            b = self.roots[b[unmerged]]
            np.minimum.at(self.roots, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def spanning_links(self, node_ids: np.ndarray | pa.Array) -> pa.RecordBatch:
        """Return an edge from each non-root node to its root, preserving the components with fewer edges than nodes."""
        non_roots = np.flatnonzero(self.roots != np.arange(len(node_ids)))
        return pa.record_batch(
            {"a": node_ids.take(non_roots), "b": node_ids.take(self.roots[non_roots])}
        )


def connected_components(
    edges_df: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the edges ``(a, b)``. A component's id is one of its nodes.

    Each iteration repartitions the edges round-robin, and every task merges its edges into local components. A node
    seen by several tasks connects their components in the next iteration. Roots are chosen in hash order, so even a
    path graph takes roughly logarithmically many iterations, and no node ever has more rows than there are tasks.
    """
    edges_df = materialize(edges_df.select("a", "b"), "links")
    parent_dfs = []
    membership_schema = edges_df.toDF("node", "root").schema
    while num_edges := edges_df.count():
        partitioned_df = edges_df.repartition(math.ceil(num_edges / edges_per_task))
        local_roots_df = partitioned_df.select(
            "a", "b", xxhash64("a"), xxhash64("b")
        ).mapInArrow(_merge_partition_edges, membership_schema)
        min_hash_root = min_by("root", xxhash64("root")).over(
            Window.partitionBy("node")
        )
        merged_df = materialize(
            local_roots_df.withColumn("parent", min_hash_root).distinct(), "groups"
        )
        parent_dfs.append(merged_df.filter("root = parent").select("node", "parent"))
        edges_df = (
            merged_df.filter("root != parent")
            .selectExpr("root AS a", "parent AS b")
            .distinct()
        )
    if not parent_dfs:
        return edges_df.selectExpr("a AS node", "b AS component")
    labels_df = parent_dfs.pop().withColumnRenamed("parent", "component")
    for parent_df in reversed(parent_dfs):
        joined_df = salted_left_join(
            parent_df, labels_df.withColumnRenamed("node", "parent"), "parent", ["node"]
        )
        labels_df = materialize(
            joined_df.selectExpr("node", "coalesce(component, parent) AS component"),
            "components",
        )
    return labels_df


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        a, b, hash_a, hash_b = pa.Table.from_batches(partition_batches).columns
        hash_order = np.argsort(np.concatenate([hash_a, hash_b]))
        encoded = (
            pa.concat_arrays(a.chunks + b.chunks).take(hash_order).dictionary_encode()
        )
        nodes = encoded.dictionary
        endpoints = np.empty_like(hash_order)
        endpoints[hash_order] = encoded.indices
        union_find = UnionFind(len(nodes))
        union_find.link(endpoints[: len(a)], endpoints[len(a) :])
        yield pa.record_batch({"node": nodes, "root": nodes.take(union_find.roots)})
