"""SimHash near-duplicate detection, using a hierarchical index over fingerprints sorted in Gray code order.

Adjacent fingerprints in Gray code order share most of their leading bits. Each index node covers a contiguous range
and stores the bits common to that range in the bitmasks ``ones`` and ``zeros``. A bit that is in one node's ``ones``
and another's ``zeros`` differs for every pair across the two nodes. This gives a lower bound on the Hamming distance
that can only grow with depth, so a node pair is pruned once it exceeds the threshold (based on Tang et al., EDBT 2015).
The upper levels are DataFrames joined by Spark. The levels within a segment are arrays traversed by a single task.

The index is built over ``max_distance + 1`` bit rotations of the fingerprints, each with a different block of bits as
its prefix. Any matching pair has an identical prefix in at least one rotation, so a single prefix mismatch is enough to
prune a node pair. A segment is therefore compared only with neighbours that share a prefix, and the shuffle size is
linear in the number of fingerprints.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bit_and, coalesce, col, explode, expr, lit

from tickertone.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from tickertone.llm.rows import (
    RowKeys,
    salted_left_join,
    distinct_keyed_rows,
    with_group_aggregate,
)
from tickertone.operators.ranking import with_global_row_number
from tickertone.workspace import materialize

HASH_SEED = 42
UPPER_FAN_OUT = 16
PAIR_BATCH_SIZE = 1 << 14
SHINGLE_BATCH_SIZE = 1 << 15


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, 64-bit ``fingerprint`` and ``component_id``, the minimum id in its component.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``; the search is exact. Null and
    blank texts have fingerprint 0 and are matched normally, and long texts are not truncated. Each duplicate row gets
    its own output row. ``component_id`` is null only if the component has no non-null id. Other columns are ignored,
    and empty input gives empty output.
    """
    keys = _fingerprint_docs(
        docs.select(id_col, text_col), shingle_words, max_distance, id_col, text_col
    )
    labeled = keys.unfolded(_with_component_min_key(keys.table, max_distance))
    return labeled.select(
        col("key.id").alias(id_col),
        "fingerprint",
        col("first.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate to exactly one unmodified row per :func:`near_duplicates` component, keeping the minimum id."""
    keys = _fingerprint_docs(docs, shingle_words, max_distance, id_col, text_col)
    representatives = _with_component_min_key(keys.table, max_distance).filter(
        "key = first"
    )
    return (
        distinct_keyed_rows(docs, id_col)
        .join(representatives, "key", "left_semi")
        .select("row.*")
    )


def simhash(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash of a text: the bitwise majority of its shingles' XXH64 hashes, after ASCII lowercasing."""

    def compute_fingerprint(text: bytes) -> int:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])

    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text.as_py() or b"") for text in texts], pa.int64()
        )

    return fingerprint_udf(text.cast("binary"))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, segment_size: int = 1 << 16
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all ``fingerprint`` pairs within ``max_distance``."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rotation, *ranges in zip(
                batch["rotation"].to_pylist(), batch["ranks_a"], batch["ranks_b"]
            ):
                a, b = (
                    ranks ^ ranks >> 1
                    for ranks in (
                        arr.values.to_numpy().view(np.uint64) for arr in ranges
                    )
                )
                yield _link_segments(
                    a, b, max_distance, _prefix_bits(max_distance), rotation
                )

    return _candidate_ranges(fingerprints, max_distance, segment_size).mapInArrow(
        find_edges, EDGE_SCHEMA
    )


def _prefix_bits(max_distance: int) -> int:
    return 64 // (max_distance + 1)


def _candidate_ranges(
    fingerprints: DataFrame, max_distance: int, segment_size: int
) -> DataFrame:
    """Return the ranges to compare as ``(rotation, ranks_a, ranks_b)``.

    Each segment is paired with itself, and the boundary ranges of two segments are paired if they share a prefix.
    """
    prefix_bits = _prefix_bits(max_distance)
    rotations = sorted({block * prefix_bits for block in range(max_distance + 1)})
    prefix = f"shiftright(rank, {64 - prefix_bits})" if prefix_bits else "0L"
    rotated = expr(
        "shiftleft(fingerprint, rotation) | shiftrightunsigned(fingerprint, 64 - rotation)"
    )
    ranked = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("rotation", explode(lit(rotations)))
    )
    ranked = ranked.select("rotation", rotated.alias("rank"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    ordered, total = with_global_row_number(ranked, ranked.columns)
    count = max(total // len(rotations), 1)
    aggregated = ordered.groupBy(
        "rotation", expr(f"(row_no - 1) % {count} div {segment_size} AS node")
    ).agg(
        expr("bit_and(rank ^ shiftrightunsigned(rank, 1)) AS ones"),
        expr("bit_and(~(rank ^ shiftrightunsigned(rank, 1))) AS zeros"),
        expr(f"min({prefix}) AS first_lead"),
        expr(f"max({prefix}) AS last_lead"),
        expr("sort_array(collect_list(rank)) AS ranks"),
    )
    segments = materialize(aggregated, "segments")
    pairs = _candidate_node_pairs(
        segments.drop("ranks"), -(-count // segment_size), max_distance
    ).filter("a < b")
    for side, bound in (("a", "last_lead"), ("b", "first_lead")):
        ends = segments.selectExpr(
            "rotation",
            f"node AS {side}",
            f"filter(ranks, rank -> {prefix} = {bound}) AS ranks",
        )
        pairs = pairs.join(
            ends.withColumnRenamed("ranks", f"ranks_{side}").hint("merge"),
            ["rotation", side],
        )
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    cross_segment = pairs.repartition(num_partitions, "rotation", "a", "b").select(
        "rotation", "ranks_a", "ranks_b"
    )
    return cross_segment.union(segments.select("rotation", "ranks", "ranks"))


def _fingerprint_docs(
    docs: DataFrame, shingle_words: int, max_distance: int, id_col: str, text_col: str
) -> RowKeys:
    if shingle_words < 1 or max_distance < 0:
        raise ValueError(
            "A shingle has at least one word, and a distance can't be negative."
        )
    return RowKeys(docs, id_col, fingerprint=simhash(col(text_col), shingle_words))


def _with_component_min_key(keys: DataFrame, max_distance: int) -> DataFrame:
    components = connected_components(
        link_fingerprints(keys, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    labeled = salted_left_join(keys, components, "fingerprint", ["key"])
    labeled = labeled.withColumn("component", coalesce("component", "fingerprint"))
    return with_group_aggregate(
        labeled, "component", ["key"], "first", F.min, col("key")
    )


def _candidate_node_pairs(nodes: DataFrame, count: int, max_distance: int) -> DataFrame:
    """Return candidate pairs ``a <= b`` among a level's ``count`` nodes, expanding only candidate parent pairs."""
    if count <= 1:
        return nodes.selectExpr("rotation", "node AS a", "node AS b")
    parent = f"node div {UPPER_FAN_OUT}"
    agg_fns = {
        "ones": bit_and,
        "zeros": bit_and,
        "first_lead": F.min,
        "last_lead": F.max,
    }
    parents = nodes.groupBy("rotation", expr(f"{parent} AS node")).agg(
        *(agg_fns[c](c).alias(c) for c in agg_fns)
    )
    pairs = _candidate_node_pairs(parents, -(-count // UPPER_FAN_OUT), max_distance)
    for side, child in (("a", "x"), ("b", "y")):
        children = nodes.selectExpr(
            "rotation", f"{parent} AS {side}", f"struct(*) AS {child}"
        )
        pairs = pairs.join(children, ["rotation", side])
    pairs = pairs.filter("x.node <= y.node AND x.last_lead >= y.first_lead")
    candidates = pairs.filter(
        f"bit_count(x.ones & y.zeros | x.zeros & y.ones) <= {max_distance}"
    )
    return candidates.selectExpr("rotation", "x.node AS a", "y.node AS b")


def _link_segments(
    a: np.ndarray,
    b: np.ndarray,
    max_distance: int,
    lead_bits: int = 0,
    rotation: int = 0,
) -> pa.RecordBatch:
    """Traverse both segments' trees depth-first, union the matching leaf pairs and return the spanning edges."""
    is_self_join = a[0] == b[0]
    depth = (max(len(a), len(b), 2) - 1).bit_length()
    levels_a = _build_tree_levels(a, depth)
    levels_b = _build_tree_levels(b, depth)
    fingerprints, b_offset = (
        (a, 0) if is_self_join else (np.concatenate([a, b]), len(a))
    )
    union_find = UnionFind(len(fingerprints))
    stack = [(depth - 1, np.zeros(1, np.intp), np.zeros(1, np.intp))]
    while stack:
        level, left, right = stack.pop()
        left, right = _close_children(
            levels_a[level], levels_b[level], left, right, max_distance, lead_bits
        )
        is_valid = (
            (left << level < len(a))
            & (right << level < len(b))
            & ((left <= right) | ~is_self_join)
        )
        left, right = left[is_valid], right[is_valid]
        if level == 0:
            union_find.link(left, right + b_offset)
            continue
        for start in range(0, len(left), PAIR_BATCH_SIZE):
            stack.append(
                (
                    level - 1,
                    left[start : start + PAIR_BATCH_SIZE],
                    right[start : start + PAIR_BATCH_SIZE],
                )
            )
    bits = fingerprints.view(np.uint64)
    return union_find.spanning_links(
        (bits >> rotation | bits << 64 - rotation).view(np.int64)
    )


def _build_tree_levels(fingerprints: np.ndarray, depth: int) -> list[np.ndarray]:
    """Build the ones and zeros bitmasks for each binary tree level, bottom-up, padding with the last fingerprint."""
    ones = np.pad(
        fingerprints.view(np.uint64), (0, (1 << depth) - len(fingerprints)), mode="edge"
    )
    levels = [np.stack([ones, ~ones])]
    while len(levels) < depth:
        levels.append(levels[-1][:, 0::2] & levels[-1][:, 1::2])
    return levels


def _close_children(
    masks_a: np.ndarray,
    masks_b: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    max_distance: int,
    lead_bits: int,
) -> tuple[np.ndarray, np.ndarray]:
    left_children = [
        (child, *masks_a.take(child, axis=1)) for child in (2 * left, 2 * left + 1)
    ]
    right_children = [
        (child, *masks_b.take(child, axis=1)) for child in (2 * right, 2 * right + 1)
    ]
    matched_left, matched_right = [], []
    for x, ones_x, zeros_x in left_children:
        for y, ones_y, zeros_y in right_children:
            diff_bits = ones_x & zeros_y | zeros_x & ones_y
            matches = np.flatnonzero(
                (diff_bits >> 64 - lead_bits == 0)
                & (np.bitwise_count(diff_bits) <= max_distance)
            )
            matched_left.append(x[matches])
            matched_right.append(y[matches])
    return np.concatenate(matched_left), np.concatenate(matched_right)
