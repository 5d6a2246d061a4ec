"""Approximate nearest neighbour search by inner product, using a k-means tree with a calibrated search width.

Only the tree is fitted on a sample. Every row is assigned to a leaf, and the leaves are concatenated and split into
equal-sized blocks, so a skewed leaf spans several blocks. Each query is routed to the blocks of the leaves it visits.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    desc,
    exists,
    forall,
    lit,
    size,
    xxhash64,
)

from tickertone.llm.kmeans_tree import KMeansTree
from tickertone.llm.rows import seeded_sample
from tickertone.operators.ranking import top_n_per_group
from tickertone.workspace import materialize

log = logging.getLogger(__name__)

QUERY_BATCH_SIZE = 128
# Rounding error in a matrix product varies by position, but stays far below this fraction of the vector norms.
ROUNDING_MARGIN = 1e-12


@dataclass(frozen=True)
class SearchResult:
    """``neighbours`` as (query_id, rank, id, score), the calibrated leaf ``visits``, and their measured ``recall``."""

    neighbours: DataFrame
    visits: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree and all valid vectors, as ``rows`` of (id, vector, leaf).

    In both the index and the queries, rows are dropped if the id is null, or if the vector is null, empty or zero, or
    contains null or non-finite values. Duplicate ids keep their greatest vector. Shorter vectors are zero-padded.
    Other columns are ignored, and either table may be empty.
    """

    tree: KMeansTree
    rows: DataFrame
    id_col: str
    vector_col: str

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        fit_rows: int = 32_768,
        branching: int = 16,
        leaf_rows: int = 32,
        seed: int = 0,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> "VectorIndex":
        """Fit the tree on a seeded sample of up to ``fit_rows`` vectors, ``leaf_rows`` per leaf, and index all rows."""
        valid_vectors = materialize(
            _prepare_vectors(vectors, id_col, vector_col), "vectors"
        )
        dimensions = valid_vectors.agg(F.max(size("vector"))).first()[0] or 1
        valid_vectors = _pad_vectors(valid_vectors, dimensions)
        sample = _to_matrix(
            seeded_sample(valid_vectors, fit_rows, seed, ["id"]).toArrow()["vector"],
            dimensions,
        )
        tree = KMeansTree.fit(sample, branching, leaf_rows, seed)

        @arrow_udf("int")
        def assign_leaf(column: pa.Array) -> pa.Array:
            return pa.array(tree.assign(_to_matrix(column, dimensions)))

        return cls(
            tree,
            valid_vectors.withColumn("leaf", assign_leaf("vector")),
            id_col,
            vector_col,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.95,
        calibration_queries: int = 256,
        block_rows: int = 8_192,
    ) -> SearchResult:
        """Find each query's approximate ``k`` nearest rows, excluding its own id, ordered by descending score then id.

        Leaf visits are increased until recall on a sample of the queries, measured against brute-force search, reaches
        ``recall`` with a margin of two standard errors. A query visits further leaves until it has ``k`` candidates or
        no leaves remain. Scores are exact, in double precision.
        """
        if k < 1:
            raise ValueError("At least one neighbour must be asked for.")
        dimensions = self.tree.centres.shape[1]
        valid_queries = materialize(
            _pad_vectors(
                _prepare_vectors(queries, self.id_col, self.vector_col), dimensions
            ),
            "queries",
        )
        # Ties are broken by id and a query excludes one row, so only the first k + 1 copies of a vector can be returned.
        rows = materialize(
            top_n_per_group(self.rows, ["vector"], [col("id")], k + 1).drop("rank"),
            "candidates",
        )
        sample = seeded_sample(valid_queries, calibration_queries, 0, ["id"]).toArrow()
        visits, measured_recall = _calibrate_leaf_visits(
            self.tree,
            sample,
            _find_ground_truth_leaves(rows, sample, dimensions, k),
            recall,
        )
        log.info(
            "Visiting %d of %d leaves gives a recall of %.3f.",
            visits,
            len(self.tree.leaves()),
            measured_recall,
        )
        candidates = _search_blocks(
            self.tree, rows, valid_queries, visits, k, block_rows
        )
        top_k = top_n_per_group(candidates, ["query_id"], [desc("score"), col("id")], k)
        return SearchResult(
            top_k.select("query_id", "rank", col("id").alias(self.id_col), "score"),
            visits,
            measured_recall,
        )


def _prepare_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = vectors.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    rows = rows.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return rows.groupBy("id").agg(F.max("vector").alias("vector"))


def _pad_vectors(rows: DataFrame, dimensions: int) -> DataFrame:
    zeros = array_repeat(lit(0), dimensions - size("vector")).cast(
        rows.schema["vector"].dataType
    )
    return rows.withColumn("vector", F.slice(concat("vector", zeros), 1, dimensions))


def _to_matrix(column: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(column), np.float64).reshape(-1, dimensions)


def _select_top_k(
    scores: np.ndarray,
    queries: np.ndarray,
    vectors: np.ndarray,
    ids: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query indices, row indices and scores for the top ``k`` in each row of ``scores``, ignoring ``-inf``.

    The top candidates are rescored component by component, so that equal vectors tie wherever they are stored.
    """
    rank = min(k, len(ids))
    margin = (
        ROUNDING_MARGIN
        * np.linalg.norm(queries, axis=1)
        * np.linalg.norm(vectors, axis=1).max()
    )
    thresholds = np.partition(scores, -rank, axis=1)[:, -rank] - margin
    query_idx, row_idx = np.nonzero(
        (scores >= thresholds[:, None]) & (scores > -np.inf)
    )
    exact_scores = np.zeros(len(query_idx))
    for component in range(queries.shape[1]):
        exact_scores += queries[query_idx, component] * vectors[row_idx, component]
    order = np.lexsort((ids[row_idx], -exact_scores, query_idx))
    order = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    return query_idx[order], row_idx[order], exact_scores[order]


def _find_ground_truth_leaves(
    rows: DataFrame, sample: pa.Table, dimensions: int, k: int
) -> dict[int, list[int]]:
    """Return the leaves that contain the exact nearest neighbours of each sampled query."""
    query_ids = sample["id"].to_numpy()
    queries = _to_matrix(sample["vector"], dimensions)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            vectors = _to_matrix(batch["vector"], dimensions)
            scores = np.where(query_ids[:, None] == ids, -np.inf, queries @ vectors.T)
            query_idx, row_idx, top_scores = _select_top_k(
                scores, queries, vectors, ids, k
            )
            leaves = batch["leaf"].take(row_idx)
            yield pa.record_batch(
                {
                    "query_id": query_ids[query_idx],
                    "id": ids[row_idx],
                    "score": top_scores,
                    "leaf": leaves,
                }
            )

    candidates = rows.mapInArrow(
        search_brute_force, "query_id bigint, id bigint, score double, leaf int"
    )
    top_k = top_n_per_group(candidates, ["query_id"], [desc("score"), col("id")], k)
    return dict(top_k.groupBy("query_id").agg(collect_list("leaf")).collect())


def _calibrate_leaf_visits(
    tree: KMeansTree,
    sample: pa.Table,
    ground_truth: dict[int, list[int]],
    target_recall: float,
) -> tuple[int, float]:
    """Return the fewest leaf visits that meet the target recall by two standard errors, and the measured recall."""
    n_leaves, recall_curves = len(tree.leaves()), []
    for query_id, query in zip(
        sample["id"].to_pylist(), _to_matrix(sample["vector"], tree.centres.shape[1])
    ):
        if leaves := ground_truth.get(query_id):
            hits_per_leaf = np.bincount(leaves, minlength=len(tree.centres))
            recall_curves.append(
                np.cumsum(hits_per_leaf[list(tree.visit(query))]) / len(leaves)
            )
    if not recall_curves:
        return n_leaves, 1.0
    recall = np.mean(recall_curves, axis=0)
    std_error = np.std(recall_curves, axis=0) / math.sqrt(len(recall_curves))
    visits = 1
    while (
        visits < n_leaves
        and recall[visits - 1] - 2 * std_error[visits - 1] < target_recall
    ):
        visits += 1
    return visits, float(recall[visits - 1])


def _search_blocks(
    tree: KMeansTree,
    rows: DataFrame,
    queries: DataFrame,
    visits: int,
    k: int,
    block_size: int,
) -> DataFrame:
    """Return ``(query_id, id, score)`` for each query's top ``k`` in every block that it is routed to."""
    leaf_counts = dict(rows.groupBy("leaf").count().collect())
    leaves = [leaf for leaf in tree.leaves() if leaf in leaf_counts]
    sizes, starts = np.zeros((2, len(tree.centres)), np.int64)
    sizes[leaves] = [leaf_counts[leaf] for leaf in leaves]
    starts[leaves] = np.cumsum(sizes[leaves]) - sizes[leaves]
    n_blocks = max(1, math.ceil(sizes.sum() / block_size))
    block_size, dimensions = (
        max(1, math.ceil(sizes.sum() / n_blocks)),
        tree.centres.shape[1],
    )
    blocks_by_leaf = {
        leaf: range(
            starts[leaf] // block_size,
            (starts[leaf] + sizes[leaf] - 1) // block_size + 1,
        )
        for leaf in leaves
    }

    @arrow_udf("int")
    def assign_block(leaf: pa.Array, id_hash: pa.Array) -> pa.Array:
        leaf = leaf.to_numpy()
        return pa.array(
            (starts[leaf] + id_hash.to_numpy() % sizes[leaf]) // block_size, pa.int32()
        )

    def plan_probes(query: np.ndarray) -> list[dict]:
        leaves_by_block = defaultdict(list)
        n_candidates = 0
        for n_visited, leaf in enumerate(tree.visit(query), 1):
            for block in blocks_by_leaf.get(leaf, ()):
                leaves_by_block[block].append(leaf)
            n_candidates += leaf_counts.get(leaf, 0)
            if n_visited >= visits and n_candidates > k:
                break
        return [
            {"block": block, "leaves": block_leaves}
            for block, block_leaves in leaves_by_block.items()
        ]

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        routes_type = pa.list_(
            pa.struct({"block": pa.int32(), "leaves": pa.list_(pa.int32())})
        )
        for query_batch in (
            sub_batch for batch in batches for sub_batch in _split_query_batch(batch)
        ):
            routes = pa.array(
                [
                    plan_probes(query)
                    for query in _to_matrix(query_batch["vector"], dimensions)
                ],
                routes_type,
            )
            exploded = query_batch.take(pc.list_parent_indices(routes))
            yield pa.record_batch(
                [*exploded.columns, *routes.flatten().flatten()],
                ["id", "vector", "block", "leaves"],
            )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_batches, block = [], None
        for batch in batches:
            if block is None:
                row_batches.append(batch.filter(batch["leaf"].is_valid()))
            for probes in _split_query_batch(batch.filter(batch["leaf"].is_null())):
                block = block or _Block(pa.Table.from_batches(row_batches), dimensions)
                yield from block.answer(probes, k)

    # Set the partition count explicitly, because routing costs far more per byte than input split sizing assumes.
    partitioned_queries = queries.repartition(
        int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id"
    )
    probes = partitioned_queries.mapInArrow(
        route_queries, f"{queries.schema.toDDL()}, block int, leaves array<int>"
    )
    rows_with_block = rows.withColumn("block", assign_block("leaf", xxhash64("id")))
    # Each task handles one block: it buffers the block's rows first, then streams any number of probes.
    rows_and_probes = rows_with_block.unionByName(
        probes, allowMissingColumns=True
    ).repartitionById(n_blocks, "block")
    sorted_partitions = rows_and_probes.sortWithinPartitions(asc_nulls_last("leaf"))
    return sorted_partitions.mapInArrow(
        search_partition, "query_id bigint, id bigint, score double"
    )


def _split_query_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, QUERY_BATCH_SIZE)
        for start in range(0, len(batch), QUERY_BATCH_SIZE)
    )


class _Block:
    """The rows of one block, sorted by leaf."""

    def __init__(self, rows: pa.Table, dimensions: int):
        self.ids = rows["id"].to_numpy()
        self.leaves = rows["leaf"].to_numpy()
        self.vectors = _to_matrix(rows["vector"], dimensions)

    def answer(self, probes: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
        """Yield each probe's top ``k`` rows, scoring only the leaves that it lists."""
        if not len(self.ids):
            return
        query_ids = probes["id"].to_numpy()
        queries = _to_matrix(probes["vector"], self.vectors.shape[1])
        probed_leaves = pc.list_flatten(probes["leaves"]).to_numpy()
        order = np.argsort(probed_leaves)
        leaves, leaf_offsets = np.unique(probed_leaves[order], return_index=True)
        probes_per_leaf = np.split(
            pc.list_parent_indices(probes["leaves"]).to_numpy()[order], leaf_offsets[1:]
        )
        scores = np.full((len(queries), len(self.ids)), -np.inf)
        starts, ends = (
            np.searchsorted(self.leaves, leaves, side) for side in ("left", "right")
        )
        for probe_idx, start, end in zip(probes_per_leaf, starts, ends):
            scores[probe_idx, start:end] = (
                queries[probe_idx] @ self.vectors[start:end].T
            )
        scores[query_ids[:, None] == self.ids] = -np.inf
        query_idx, row_idx, top_scores = _select_top_k(
            scores, queries, self.vectors, self.ids, k
        )
        yield pa.record_batch(
            {
                "query_id": query_ids[query_idx],
                "id": self.ids[row_idx],
                "score": top_scores,
            }
        )
