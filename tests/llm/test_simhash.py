import random

import numpy as np
import pytest

from tests.llm.support import (
    components_from_predicate,
    components_from_edges,
    documents,
    reference_simhash,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows
from tickertone.llm import simhash
from tickertone.llm.queries import simhash_components
from tickertone.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicates,
)

LONG_TEXT = generate_text(1, 40_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, " \x0b\n"),
    (3, "One"),
    (4, "one"),
    (5, "É two\twords"),
    (6, "é two words"),
    (7, LONG_TEXT),
]
EDGE_CASE_ROWS += [
    (8, LONG_TEXT + " more"),
    (9, "a b c a b c a b c"),
    (9, "a b c a b c a b c"),
]


def expected_components(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = components_from_predicate(
        (value for _, value in fingerprints), lambda a, b: (a ^ b).bit_count() <= 3
    )
    min_doc_ids = {
        components[value]: doc_id
        for doc_id, value in sorted(fingerprints, reverse=True)
    }
    return sorted(
        (doc_id, f"{value:016x}", min_doc_ids[components[value]])
        for doc_id, value in fingerprints
    )


def test_sample_data_matches_brute_force(spark, sample_dir):
    expected = expected_components(
        [(row["doc_id"], row["text"]) for row in sample_rows(sample_dir, "documents")]
    )
    assert collect_sorted_rows(simhash_components(spark, sample_dir)) == expected


def test_edge_case_texts_match_brute_force(spark, tmp_path):
    with_conflicting_columns(documents(spark, EDGE_CASE_ROWS)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert collect_sorted_rows(
        simhash_components(spark, str(tmp_path))
    ) == expected_components(EDGE_CASE_ROWS)


def test_keeps_one_row_per_component_with_all_columns(spark):
    docs = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_ROWS, (None, "ONE"), (None, "alone without an id")]
        )
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and collect_sorted_rows(
        deduplicated_df, "doc_id"
    ) == [(n,) for n in (None, 1, 3, 5, 6, 7, 9)]


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicates(documents(spark, [])).count()
        == drop_near_duplicates(documents(spark, [])).count()
        == 0
    )


@pytest.mark.parametrize(
    ("distance", "segment_size"), [(3, 1 << 16), (3, 37), (0, 100), (6, 300)]
)
def test_fingerprint_index_matches_brute_force(spark, distance, segment_size):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    for _ in range(900):
        flipped_bits = rng.sample(
            range(rng.choice([0, 56]), 64), rng.randint(1, distance + 2)
        )
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    edges_df = link_fingerprints(
        make_df(spark, "fingerprint bigint", zip(signed_values)), distance, segment_size
    )
    expected = components_from_predicate(
        signed_values, lambda a, b: ((a ^ b) % 2**64).bit_count() <= distance
    )
    assert (
        components_from_edges(signed_values, collect_sorted_rows(edges_df)) == expected
    )


def test_shared_bit_masks_prune_most_candidate_pairs(monkeypatch):
    ranks = np.sort(
        np.random.default_rng(0).integers(2**64, size=1 << 16, dtype=np.uint64)
    )
    fingerprints = (ranks ^ ranks >> np.uint64(1)).view(np.int64)
    original_close_children = simhash._close_children
    pair_counts = []

    def close_children_spy(masks_a, masks_b, left, *args):
        pair_counts.append(4 * len(left))
        return original_close_children(masks_a, masks_b, left, *args)

    monkeypatch.setattr(simhash, "_close_children", close_children_spy)
    assert (
        len(simhash._link_segments(fingerprints, fingerprints, 3)) == 0
        and sum(pair_counts) < len(fingerprints) ** 2 / 2 / 30
    )


def test_shuffle_replication_factor_is_stable_from_8_to_512_segments(spark):
    def replication_factor(num_segments):
        fingerprints_df = spark.range(num_segments * 64).selectExpr(
            "xxhash64(id) AS fingerprint"
        )
        ranges_df = simhash._candidate_ranges(fingerprints_df, 3, 64)
        return ranges_df.selectExpr("sum(size(array_union(ranks_a, ranks_b)))").first()[
            0
        ] / (num_segments * 64)

    assert 4 <= replication_factor(8) <= replication_factor(512) < 4.1
