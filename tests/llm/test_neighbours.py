import math

import numpy as np
import pytest

from tests.llm.support import sample_rows, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows
from tickertone.llm.kmeans_tree import KMeansTree
from tickertone.llm.neighbours import VectorIndex
from tickertone.llm.queries import nearest_embeddings

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    neighbours = []
    for query_id in query_ids:
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_k = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if ids[row] != query_id
        ][:k]
        neighbours += [
            (query_id, rank, ids[row], scores[row]) for rank, row in enumerate(top_k, 1)
        ]
    return neighbours


def compute_recall(actual, expected):
    """Return the fraction of true neighbours retrieved with exactly matching scores."""
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def test_recall_on_sample_data(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in sample_rows(sample_dir, "embeddings")
    }
    expected = brute_force_neighbours(
        vectors, sorted(n for n in vectors if n % 20 == 0), 20
    )
    assert (
        compute_recall(
            collect_sorted_rows(nearest_embeddings(spark, sample_dir)), expected
        )
        >= 0.9
    )


def test_search_visits_few_leaves_on_clusters_with_varying_norms_and_many_duplicates(
    spark,
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 16))[rng.integers(40, size=6000)] + 0.2 * rng.normal(
        size=(6000, 16)
    )
    points *= rng.uniform(0.7, 1.3, (6000, 1))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_df(spark, VECTOR_SCHEMA, vectors.items())
    index = VectorIndex.build(vectors_df, fit_rows=2000, branching=4, leaf_rows=16)
    result = index.search(
        vectors_df.filter("vec_id % 20 = 0"), 10, calibration_queries=60, block_rows=500
    )
    assert (
        index.rows.count() == 6000
        and result.recall >= 0.95
        and result.visits < len(index.tree.leaves()) / 4
    )
    assert (
        compute_recall(
            collect_sorted_rows(result.neighbours),
            brute_force_neighbours(vectors, range(0, 6000, 20), 10),
        )
        >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_vectors = {
        0: [1.0, 0.0],
        1: [2.0, 1.0],
        2: [2.0, 1.0],
        3: [2.0, -5.0],
        -4: [-1.0, 0.0],
    }
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0.0, -0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [math.inf, 1.0]),
    ]
    rows = [
        *list(valid_vectors.items())[:4],
        (-4, [-1.0]),
        (1, [2.0, 1.0]),
        (None, [9.0, 9.0]),
        *invalid_rows,
    ]
    vectors_df = with_conflicting_columns(make_df(spark, VECTOR_SCHEMA, rows))
    neighbours_df = (
        VectorIndex.build(vectors_df, leaf_rows=1).search(vectors_df, 20).neighbours
    )
    assert collect_sorted_rows(neighbours_df) == brute_force_neighbours(
        valid_vectors, sorted(valid_vectors), 20
    )


@pytest.mark.parametrize(
    ("indexed", "asked"),
    [([], []), ([], [(1, [1.0])]), ([(1, [1.0])], []), ([(1, [1.0])],) * 2],
)
def test_returns_no_neighbours_for_empty_input_or_self_match(spark, indexed, asked):
    index = VectorIndex.build(make_df(spark, VECTOR_SCHEMA, indexed))
    assert (
        index.search(make_df(spark, VECTOR_SCHEMA, asked), 3).neighbours.collect() == []
    )


def test_traversal_visits_each_leaf_once_and_best_leaf_early():
    points = np.random.default_rng(1).normal(size=(2000, 8))
    tree = KMeansTree.fit(points, 4, 10, seed=0)
    visit_order = list(tree.visit(points[0]))
    assert sorted(visit_order) == sorted(tree.leaves()) and set(
        tree.assign(points)
    ) <= set(visit_order)
    assert np.argmax(tree.centres[visit_order] @ points[0]) < len(visit_order) / 20
