"""The test lines and their typos are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from tests.llm.support import (
    components_from_predicate,
    components_from_edges,
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows
from tickertone.llm import line_dedup
from tickertone.llm.edit_distance import Lines
from tickertone.llm.line_dedup import deduplicate_lines, link_near_duplicate_lines
from tickertone.llm.queries import deduplicated_lines

LETTERS = "abé\U0001f680"


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (x != y)))
    return row[-1]


def apply_random_edits(line, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.choice(
            [0, len(line), rng.randrange(len(line)), rng.randrange(len(line))]
        )
        line = (
            line[:pos] + rng.choice(["", *LETTERS]) + line[pos + rng.randint(0, 1) :]
            or "a"
        )
    return line


@pytest.mark.parametrize("limit", [0, 1, 2, 5, 15])
def test_banded_distances_match_full_levenshtein(limit):
    rng = random.Random(limit)
    originals = [
        "".join(rng.choices(LETTERS, k=rng.choice([1, 2, 5, 31, 32, 33, 70])))
        for _ in range(400)
    ]
    edited = [
        apply_random_edits(line, rng.randint(0, 2 * limit + 2), rng)
        for line in originals
    ]
    lines = Lines(originals + edited)
    indices = np.arange(400)
    expected = np.minimum(
        [levenshtein(*pair) for pair in zip(originals, edited)], limit + 1
    )
    for pairs in ((indices, indices + 400), (indices + 400, indices)):
        assert lines.distances(*pairs, limit).tolist() == expected.tolist()
    assert lines.may_be_close(indices, indices + 400, limit)[expected <= limit].all()


@pytest.mark.parametrize(
    ("edits", "tile_lines"), [(1, 256), (2, 256), (2, 4), (3, 9), (1, 1), (2, 1)]
)
def test_similarity_join_matches_brute_force(spark, edits, tile_lines):
    rng = random.Random(edits + tile_lines)
    lines = [
        "shared start " * (n % 2) + "".join(rng.choices(LETTERS, k=rng.randint(9, 12)))
        for n in range(110)
    ]
    lines = sorted(
        {
            *lines,
            *(
                apply_random_edits(line, rng.randint(edits, edits + 2), rng)
                for line in lines
            ),
        }
    )
    lines_df = make_df(
        spark, "line_id bigint, line string", [*enumerate(lines), (0, lines[0])]
    )

    def is_near_duplicate(a, b):
        max_edits = min(edits, max(len(lines[a]), len(lines[b])) // 5)
        return (
            abs(len(lines[a]) - len(lines[b])) <= max_edits
            and levenshtein(lines[a], lines[b]) <= max_edits
        )

    edges = collect_sorted_rows(
        link_near_duplicate_lines(lines_df, edits, 5, tile_lines)
    )
    assert edges and components_from_edges(
        range(len(lines)), edges
    ) == components_from_predicate(range(len(lines)), is_near_duplicate)


def test_shared_prefix_bucket_is_split_to_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    rng = random.Random(5)
    lines = [
        "Order number " + "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=14))
        for _ in range(3000)
    ]
    lines += [apply_random_edits(line, 2, rng) for line in lines[:200]]
    original_in_tiles = line_dedup._in_tiles
    pair_counts = []

    def in_tiles_spy(members):
        pairs_per_bucket = members.groupBy("bucket").agg(
            count_if("is_segment") * F.count("*")
        )
        pair_counts.extend(count for _, count in pairs_per_bucket.collect())
        return original_in_tiles(members)

    monkeypatch.setattr(line_dedup, "_in_tiles", in_tiles_spy)
    edges = collect_sorted_rows(
        link_near_duplicate_lines(
            make_df(spark, "line_id bigint, line string", enumerate(lines)), 2, 6, 16
        )
    )
    assert components_from_edges(range(3200), edges) == {
        line_id: line_id % 3000 for line_id in range(3200)
    }
    assert sum(pair_counts) < 3000**2 / 10


def test_keeps_first_line_of_each_duplicate_cluster(spark):
    long_line = generate_text(1, 6000)
    rows = [
        (None, "all rights reserved\nwithout an id"),
        (1, f"short\n\nall rights reserved\n \n{long_line}\nshort"),
        (2, "shirt\n\nall rites reserved\nAll rights reserved."),
        (3, f"All rights reserved.!!\nx{long_line[:-1]}"),
        (4, None),
        (5, ""),
        *[(6, "a repeated row of its own")] * 2,
        (7, "Read more >>\nRead more >>>\nRead more >\nLog in\nLogin\nLog out"),
    ]
    deduplicated_df = deduplicate_lines(
        with_conflicting_columns(documents(spark, rows))
    )
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "n_lines", "removed_lines"
    ) == [
        (None, "without an id", 2, [0]),
        (1, f"short\n\nall rights reserved\n \n{long_line}", 6, [5]),
        (2, "shirt\n\nall rites reserved", 4, [3]),
        (3, "", 2, [0, 1]),
        (4, None, 0, []),
        (5, "", 1, []),
        (6, "a repeated row of its own", 1, []),
        (7, "Read more >>\nLog in\nLog out", 6, [1, 2, 4]),
    ]


def test_invalid_utf8_byte_counts_as_one_edit(spark):
    docs = spark.range(2).selectExpr(
        "id AS doc_id", "concat('broken line ', IF(id = 0, 'x', string(X'FF'))) AS text"
    )
    assert collect_sorted_rows(deduplicate_lines(docs), "doc_id", "removed_lines") == [
        (0, []),
        (1, [0]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).count() == 0


def test_removes_only_near_duplicate_lines_from_sample_data(spark, sample_dir):
    lines_by_doc = {
        row["doc_id"]: row["text"].split("\n")
        for row in sample_rows(sample_dir, "documents")
    }
    kept_lines = []
    all_lines = {line for doc_lines in lines_by_doc.values() for line in doc_lines}
    for row in deduplicated_lines(spark, sample_dir).collect():
        remaining = [
            line
            for i, line in enumerate(lines_by_doc.pop(row.doc_id))
            if i not in row.removed_lines
        ]
        assert row.text == "\n".join(remaining)
        kept_lines += filter(str.strip, remaining)
    assert not lines_by_doc and len(kept_lines) == len(set(kept_lines))
    for removed in filter(str.strip, all_lines - set(kept_lines)):
        candidates = (
            line
            for line in all_lines - {removed}
            if line[:4] == removed[:4] or line[-4:] == removed[-4:]
        )
        assert any(
            abs(len(line) - len(removed)) <= 2 and levenshtein(line, removed) <= 2
            for line in candidates
        )
