"""Corpus-wide removal of exact and near-duplicate lines by edit distance (Li et al., "Pass-Join", VLDB 2011).

A line is split into one more segment than the number of edits allowed, so any near-duplicate contains one segment
unchanged, at nearly the same position. Segments are indexed by line length and segment number, and each line probes the
index with only the substrings that could be such a segment. Only lines that share a bucket are fetched and compared.

A bucket can be heavily skewed, e.g. by a common heading. Two near-duplicates remain near-duplicates without their
shared segment, so that segment is stripped and the same join is repeated on the remainders.
"""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    inline,
    lit,
    md5,
    octet_length,
    posexplode_outer,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tickertone.llm.components import UnionFind, connected_components
from tickertone.llm.edit_distance import MAX_SUPPORTED_EDITS, Lines
from tickertone.llm.rows import (
    SHUFFLE_CLEANUP_CONF,
    salted_left_join,
    row_key,
    distinct_keyed_rows,
    with_group_aggregate,
)
from tickertone.operators.rows import union_all
from tickertone.session import configured
from tickertone.workspace import materialize

PAIR_BATCH_SIZE = 1 << 16
TILE_CHARACTERS = 1 << 22
# A bucket is treated as skewed (``crowded``) if its segments fill more rows of tiles than this.
MAX_TILE_ROWS = 8
SKEW_JOIN_CONF = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


def deduplicate_lines(
    docs: DataFrame,
    max_edits: int = 2,
    characters_per_edit: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the first line of each duplicate cluster, by id and position. Adds ``n_lines`` and ``removed_lines``.

    Clusters are the connected components of near-duplicate pairs. Two lines are near-duplicates if they differ by at
    most one edit per ``characters_per_edit`` characters of the longer one, and by at most ``max_edits`` in total. Lines
    are split on line feeds, identified by a 128-bit hash and never truncated. Blank lines are always kept. The line
    numbers in ``removed_lines`` are 0-based.

    A null text stays null and has no lines. A text that loses all its lines becomes empty. Null ids sort last, rows
    that share an id are separate documents, and identical rows are returned once. Input columns with the same names as
    the added ones are overwritten, and an empty input gives an empty result.
    """
    lines = docs.select(
        row_key(docs, id_col).alias("key"), split(text_col, "\n").alias("lines")
    )
    lines = lines.select("key", posexplode_outer("lines").alias("line_no", "line"))
    # Trimming scans the whole line, so skip it when the first character already shows that the line isn't blank.
    is_non_blank = (col("line") >= "!") | (btrim("line", lit(" \t\r")) != "")
    lines = lines.filter(is_non_blank).withColumn("line_id", unhex(md5("line")))
    with configured(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        edges = link_near_duplicate_lines(
            lines.select("line_id", "line"), max_edits, characters_per_edit
        )
        components = connected_components(edges).withColumnRenamed("node", "line_id")
        positions = materialize(
            lines.select("line_id", struct("key", "line_no").alias("place")),
            "line-places",
        )
        duplicates = materialize(
            _find_duplicate_lines(positions, components), "removed-lines"
        )

    def rebuild_text(doc_lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(doc_lines) - 1), "removed")
        return array_join(transform(kept_indices, lambda index: doc_lines[index]), "\n")

    text = col("row")[text_col]
    # The one-element array binds the lines to a lambda variable, so the text is split once rather than once per line.
    deduplicated_text = transform(array(split(text, "\n")), rebuild_text)[0]
    newline_count = octet_length(text) - octet_length(replace(text, lit("\n")))
    row = (
        col("row")
        .withField(
            text_col, when(col("removed").isNull(), text).otherwise(deduplicated_text)
        )
        .withField("n_lines", coalesce(newline_count + 1, lit(0)))
        .withField("removed_lines", coalesce("removed", array().cast("array<int>")))
    )
    return (
        distinct_keyed_rows(docs, id_col)
        .join(duplicates, "key", "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def link_near_duplicate_lines(
    lines: DataFrame, max_edits: int, characters_per_edit: int, tile_lines: int = 512
) -> DataFrame:
    """Return ``(a, b)`` id edges for ``(line_id, line)`` rows, giving the same components as all near-duplicate pairs.

    Lines that share an index bucket are compared in tiles of about ``tile_lines`` by ``tile_lines``, or fewer if they
    are long. No near-duplicate pair is missed, but a task only emits the edges that merge two components.
    """
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS or characters_per_edit < 2:
        raise ValueError(
            f"max_edits must be between 0 and {MAX_SUPPORTED_EDITS}, and an edit takes at least two characters."
        )
    # The index identifies lines by a 64-bit hash. Colliding lines are all fetched, so collisions only add candidates.
    # UTF-32 is fixed-width (four bytes per character), so a substring can be located without scanning the line.
    encoded = lines.selectExpr(
        "xxhash64(line) AS line_id", "encode(line, 'UTF-32') AS rest"
    )
    # A line is joined once for each edit budget that applies to it or to a possible near-duplicate.
    edit_budgets = encoded.withColumn(
        "edits", explode(lit(list(range(min(1, max_edits), max_edits + 1))))
    )
    format_budget_sql = f"least({max_edits}, (length(rest) div 4 + {{}}) div {characters_per_edit})".format
    remainders = edit_budgets.filter(
        f"edits BETWEEN {format_budget_sql(0)} AND {format_budget_sql('edits')}"
    )
    remainders = remainders.selectExpr(
        "*", "bigint(edits) AS parent", "true AS indexable"
    )
    tile_assignments = []
    with configured(lines.sparkSession, SKEW_JOIN_CONF):
        while True:
            members = materialize(
                _find_bucket_members(remainders, max_edits), "line-buckets"
            )
            members = materialize(
                _with_tile_grid(members, max_edits, tile_lines), "line-grids"
            )
            tile_assignments.append(_in_tiles(members.filter("NOT crowded")))
            if (skewed_members := members.filter("crowded")).isEmpty():
                break
            remainders = materialize(
                _strip_shared_segment(remainders, skewed_members, max_edits),
                "line-rests",
            )
    lines_by_hash = lines.groupBy(xxhash64("line").alias("line_id")).agg(
        collect_set(struct("line_id", "line"))
    )
    candidates = (
        union_all(tile_assignments)
        .join(lines_by_hash.toDF("line_id", "lines"), "line_id")
        .drop("line_id")
    )
    entry = struct("line_id", "line", "is_segment", "indexed", "probing")
    tiles = (
        candidates.select("*", inline("lines"))
        .groupBy("bucket", "tile")
        .agg(collect_list(entry))
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _link_tiles(batch[0], max_edits, characters_per_edit) for batch in batches
        )

    return tiles.drop("bucket", "tile").mapInArrow(
        verify_candidates, lines.selectExpr("line_id AS a", "line_id AS b").schema
    )


def _find_duplicate_lines(positions: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``(key, removed)``: each document's line numbers that are not the first occurrence in their cluster."""
    line_stats = positions.groupBy("line_id").agg(
        count("*").alias("copies"), F.min("place").alias("place")
    )
    repeated = line_stats.join(components, "line_id", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    repeated = materialize(
        repeated.withColumn("component", coalesce("component", "line_id")),
        "repeated-lines",
    )
    first_occurrences = with_group_aggregate(
        repeated, "component", ["line_id"], "first", F.min, col("place")
    )
    duplicates = salted_left_join(
        positions, first_occurrences.select("line_id", "first"), "line_id", ["place"]
    ).filter("place != first")
    return duplicates.groupBy("place.key").agg(
        sort_array(collect_set("place.line_no")).alias("removed")
    )


def _explode_substrings(
    remainders: DataFrame, max_edits: int, with_probes: bool = True
) -> DataFrame:
    """Explode ``rest`` into its segments and the substrings that could be segments of a near-duplicate of at most the
    same length.

    Adds the ``bucket``, the ``is_segment`` flag, and ``without``, which is ``rest`` with the substring removed. Some
    unchanged segment i has at most i edits before it and ``edits - i`` after it, which bounds its shift.
    """

    def build_substring_specs(edits: int) -> str:
        return ", ".join(
            f"struct({shorter_by} AS shorter_by, {shift} AS shift, {segment} AS segment)"
            for shorter_by, shift, segment in product(
                range(edits + 1), range(-edits, edits + 1), range(edits + 1)
            )
            if abs(shift) <= segment and abs(shorter_by - shift) <= edits - segment
            if with_probes or shorter_by == shift == 0
        )

    when_clauses = " ".join(
        f"WHEN {edits} THEN array({build_substring_specs(edits)})"
        for edits in range(max_edits + 1)
    )
    start, end = (
        f"4 * int({boundary} * length div (edits + 1) + shift)"
        for boundary in ("segment", "(segment + 1)")
    )
    return (
        remainders.selectExpr("*", f"inline(CASE edits {when_clauses} END)")
        .withColumn("length", expr("length(rest) div 4 - shorter_by"))
        .selectExpr(
            "*",
            f"xxhash64(parent, length, segment, substring(rest, {start} + 1, {end} - {start})) AS bucket",
            "indexable AND shorter_by = 0 AND shift = 0 AS is_segment",
            f"concat(substring(rest, 1, {start}), substring(rest, {end} + 1)) AS without",
        )
    )


def _find_bucket_members(remainders: DataFrame, max_edits: int) -> DataFrame:
    """Return ``(bucket, length, line_id, is_segment)`` for buckets where one line's segment matches another line."""
    index = _explode_substrings(
        remainders.filter("indexable"), max_edits, with_probes=False
    ).groupBy("bucket")
    sole_line = expr("IF(min(line_id) = max(line_id), min(line_id), NULL) AS sole_line")
    # With one materialised row per bucket, the join can't fan out and adaptive execution can split a skewed probe key.
    index = materialize(
        index.agg(sole_line, expr("max(length) AS length")), "segment-index"
    )
    hits = (
        _explode_substrings(remainders, max_edits)
        .drop("length")
        .join(index, "bucket")
        .filter("NOT line_id <=> sole_line")
    )
    unpivoted = hits.selectExpr(
        "bucket",
        "length",
        "stack(2, line_id, is_segment, sole_line, true) AS (id, own)",
    )
    members = unpivoted.filter("id IS NOT NULL").groupBy(
        "bucket", "length", col("id").alias("line_id")
    )
    return members.agg(F.max("own").alias("is_segment"))


def _with_tile_grid(members: DataFrame, max_edits: int, tile_lines: int) -> DataFrame:
    """Add each bucket's ``height`` and ``width`` in tiles, and flag it ``crowded`` if it is skewed and splittable."""
    tile_size_sql = (
        f"greatest(1, least({tile_lines}, {TILE_CHARACTERS} div max(length)))"
    )
    grids = members.groupBy("bucket").agg(
        expr(f"ceil(count_if(is_segment) / {tile_size_sql}) AS height"),
        expr(f"ceil(count(*) / {tile_size_sql}) AS width"),
    )
    with_grid = salted_left_join(
        members, grids.filter("width > 1"), "bucket", ["line_id"]
    ).fillna(1, ["height", "width"])
    return with_grid.withColumn(
        "crowded", expr(f"height > {MAX_TILE_ROWS} AND length >= {2 * (max_edits + 1)}")
    )


def _strip_shared_segment(
    remainders: DataFrame, skewed_members: DataFrame, max_edits: int
) -> DataFrame:
    """For each line in a skewed bucket, remove the substring that hashed to that bucket and return the remainder."""
    buckets = skewed_members.groupBy("line_id").agg(
        collect_list("bucket").alias("buckets")
    )
    substrings = _explode_substrings(
        remainders.distinct().join(buckets, "line_id"), max_edits
    ).filter("array_contains(buckets, bucket)")
    return substrings.selectExpr(
        "line_id",
        "without AS rest",
        "edits",
        "bucket AS parent",
        "is_segment AS indexable",
    )


def _in_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles: a segment is ``indexed`` across one grid row, and every line is ``probing`` in one grid column."""
    with_coords = members.selectExpr(
        "*", "pmod(xxhash64(line_id), height) AS y", "pmod(line_id, width) AS x"
    )
    column_tiles_sql = "sequence(x, x + (height - 1) * width, width)"
    tiles_sql = f"IF(is_segment, array_union({column_tiles_sql}, sequence(y * width, y * width + width - 1)), {column_tiles_sql})"
    role_flags = (
        "is_segment AND tile div width = y AS indexed",
        "tile % width = x AS probing",
    )
    return with_coords.selectExpr("*", f"explode({tiles_sql}) AS tile").selectExpr(
        "bucket", "tile", "line_id", "is_segment", *role_flags
    )


def _link_tiles(
    tiles: pa.ListArray, max_edits: int, characters_per_edit: int
) -> pa.RecordBatch:
    entries = tiles.flatten()
    tile_indices = pc.list_parent_indices(tiles).to_numpy()
    is_segment, indexed, probing = (
        np.asarray(entries.field(name)) for name in ("is_segment", "indexed", "probing")
    )
    encoded_ids = entries.field("line_id").dictionary_encode()
    line_ids = encoded_ids.dictionary
    line_indices = encoded_ids.indices.to_numpy()
    _, first_indices = np.unique(line_indices, return_index=True)
    # Tiles of one bucket go to different tasks, so rank by id to order any two lines consistently across tasks.
    ranks = pc.rank(line_ids).to_numpy()
    lines = Lines(entries.field("line").take(first_indices).to_pylist())
    union_find = UnionFind(len(line_ids))
    for left, right in _iter_tile_pairs(
        tile_indices, np.flatnonzero(indexed), np.flatnonzero(probing)
    ):
        a, b = line_indices[left], line_indices[right]
        # A pair of segments appears twice, with the index and probe sides swapped, so keep only one ordering.
        is_candidate = ((ranks[a] < ranks[b]) | ~is_segment[right]) & (
            union_find.roots[a] != union_find.roots[b]
        )
        is_candidate &= lines.may_be_close(a, b, max_edits)
        a, b = a[is_candidate], b[is_candidate]
        edit_budgets = (
            np.maximum(lines.lengths[a], lines.lengths[b]) // characters_per_edit
        ).clip(max=max_edits)
        is_match = lines.distances(a, b, max_edits) <= edit_budgets
        union_find.link(a[is_match], b[is_match])
    return union_find.spanning_links(line_ids)


def _iter_tile_pairs(
    tile_indices: np.ndarray, left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all pairs of left and right entries within each tile, in batches of at most ``PAIR_BATCH_SIZE``."""
    right_starts, right_stops = (
        np.searchsorted(tile_indices[right], tile_indices[left], side)
        for side in ("left", "right")
    )
    cumulative_counts = np.cumsum(right_stops - right_starts)
    num_pairs = int(cumulative_counts[-1]) if len(cumulative_counts) else 0
    for start in range(0, num_pairs, PAIR_BATCH_SIZE):
        pair_indices = np.arange(start, min(start + PAIR_BATCH_SIZE, num_pairs))
        left_indices = np.searchsorted(cumulative_counts, pair_indices, "right")
        yield left[left_indices], right[
            right_stops[left_indices] - (cumulative_counts[left_indices] - pair_indices)
        ]
