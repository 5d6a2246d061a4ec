"""The low-quality test texts are synthetic."""

import zlib
from functools import reduce
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from tests.llm.support import (
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows
from tickertone.llm import quality, queries
from tickertone.llm.quality import (
    PASSAGE_CHARACTERS,
    QualityModel,
    QualityTrainingConfig,
    fit_quality_model,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
FAST_TRAINING = QualityTrainingConfig(updates=1500)
ROWS = [
    (
        n,
        (
            generate_text(n, 60)
            if n % 3
            else generate_text(n, 60).upper().replace(" ", "!! ")
        ),
    )
    for n in range(120)
]
LABEL_ROWS = [(n, int(n % 3 > 0)) for n in range(90)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        documents(spark, ROWS), make_df(spark, LABEL_SCHEMA, LABEL_ROWS), FAST_TRAINING
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in sample_rows(sample_dir, "labels")
    }
    scored = queries.quality_scores(spark, sample_dir).collect()
    assert len(scored) == len(sample_rows(sample_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in scored if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_held_out_labels_do_not_affect_scores(spark):
    labels = make_df(spark, LABEL_SCHEMA, LABEL_ROWS)
    flipped = labels.withColumn(
        "quality",
        when(queries.held_out(), 1 - col("quality")).otherwise(col("quality")),
    )
    first, second = (
        collect_sorted_rows(
            queries.with_quality_scores(documents(spark, ROWS), labels_df)
        )
        for labels_df in (labels, flipped)
    )
    assert first == second


def test_classifies_unseen_texts_in_one_pass_without_shuffle(spark, model):
    high_quality_df = model.score(documents(spark, ROWS[90:])).filter("predicted = 1")
    assert collect_sorted_rows(high_quality_df, "doc_id") == [
        (n,) for n in range(90, 120) if n % 3
    ]
    assert get_physical_plan(high_quality_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(high_quality_df)


def test_scores_edge_case_texts_without_truncation(spark, model):
    good, junk = ROWS[1][1] + " ", ROWS[0][1] + " "
    good_then_junk = good * (PASSAGE_CHARACTERS // len(good) + 1) + junk * (
        4 * PASSAGE_CHARACTERS // len(junk)
    )
    docs = with_conflicting_columns(
        documents(
            spark, [(None, None), (1, ""), (2, good), (2, good), (3, good_then_junk)]
        )
    )
    null_score, empty_score, good_score, duplicate_score, long_score = (
        score for _, score in collect_sorted_rows(model.score(docs), "doc_id", "score")
    )
    assert (
        0 < null_score == empty_score < 1
        and good_score == duplicate_score > 0.5 > long_score
    )
    assert (
        model.score(docs).columns == docs.columns
        and model.score(docs.limit(0)).count() == 0
    )


def test_training_ignores_duplicates_invalid_labels_and_row_order(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*ROWS[::-1], ROWS[0], (None, "no id")])
    ).repartition(3)
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        [*LABEL_ROWS, LABEL_ROWS[0], (None, 1), (100, None), (101, 7), (999, 0)],
    )
    assert np.array_equal(
        fit_quality_model(docs, labels, FAST_TRAINING).embeddings, model.embeddings
    )


@pytest.mark.parametrize(("rows", "most_bytes"), [(10, 10**6), (1000, 3000)])
def test_training_sample_respects_row_and_byte_limits(
    spark, monkeypatch, rows, most_bytes
):
    monkeypatch.setattr(quality, "train", lambda texts, *_: texts)
    texts = fit_quality_model(
        documents(spark, ROWS),
        make_df(spark, LABEL_SCHEMA, LABEL_ROWS),
        QualityTrainingConfig(rows, most_bytes),
    )
    assert 5 < len(texts) <= rows and len("".join(texts).encode()) <= most_bytes


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_score_defaults_to_one_half_without_labels(spark, rows):
    untrained = fit_quality_model(
        documents(spark, rows), make_df(spark, LABEL_SCHEMA, [])
    )
    assert collect_sorted_rows(
        untrained.score(documents(spark, ROWS[:1])), "score"
    ) == [(0.5,)]


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model.parquet")
    loaded = QualityModel.load(spark, f"{tmp_path}/model.parquet")
    assert all(
        np.array_equal(values, getattr(loaded, name))
        for name, values in vars(model).items()
    )


@pytest.mark.parametrize("passage", [PASSAGE_CHARACTERS, 7])
def test_scores_match_reference_mean_pooling_and_softmax(
    spark, model, monkeypatch, passage
):
    def polynomial_hash(values):
        return reduce(
            lambda acc, value: (acc * int(quality.CHAIN) + value) % 2**32, values
        )

    def reference_score(text):
        word_hashes = [zlib.crc32(word) for word in text.encode().split()]
        padded = f" {text} "
        hashes = word_hashes + [
            1 if a == b else polynomial_hash([a, b]) for a, b in pairwise(word_hashes)
        ]
        hashes += [
            polynomial_hash(map(ord, padded[i : i + n]))
            for n in (3, 4)
            for i in range(len(padded) - n + 1)
        ]
        mean_embedding = np.mean(
            [
                model.embeddings[value * int(quality.SPREAD) % 2**32 >> 14]
                for value in hashes
            ],
            axis=0,
        )
        exp_logits = np.exp(mean_embedding @ model.output + model.bias)
        return exp_logits[1] / exp_logits.sum()

    monkeypatch.setattr(quality, "PASSAGE_CHARACTERS", passage)
    texts = [
        f"{ROWS[1][1][: 9 * n]} so so\n\n         {ROWS[0][1][: 300 - 9 * n]}"
        for n in range(33)
    ]
    scores = [
        score
        for _, score in collect_sorted_rows(
            model.score(documents(spark, enumerate(texts))), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(list(map(reference_score, texts)), abs=1e-4) and any(
        0.1 < s < 0.9 for s in scores
    )
