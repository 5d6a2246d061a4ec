"""Tests for the tone models, using synthetic comments and a stub language model."""

import math
import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers, processors

from tests.stand_in_model import write_stub_model
from tests.support import (
    assert_same_rows,
    make_comment_row,
    make_df,
    collect_sorted_rows,
)
from tickertone.models.pretrained import PretrainedModel, make_onnx_classifier
from tickertone.models.tone import LexiconModel
from tickertone.operators.sentiment import Scorer
from tickertone.plans.sentiment import train_tone_model
from tickertone.queries.sentiment import post_sentiment, pretrained_post_sentiment
from tickertone.schemas import FORUM_COMMENTS, TONE_LEXICON
from tickertone.sources.tables import read_input

CUE_WORDS = {
    "Neutral": ["steady", "flat"],
    "Positive": ["gain", "rally"],
    "Negative": ["loss", "slump"],
}


def test_lexicon_model_truncates_to_max_tokens_after_cleaning(spark):
    model = LexiconModel(
        make_df(spark, TONE_LEXICON, [("gain", 0, 1, 0), ("loss", 0, 0, 9)]),
        max_tokens=2,
    )
    texts_df = make_df(
        spark,
        "place int, text string",
        enumerate(["the the GAIN, gain loss", "unknown", "the", None]),
    )
    assert collect_sorted_rows(Scorer(model).score_texts(texts_df, "text")) == [
        (
            0,
            2,
            True,
            "Positive",
            pytest.approx(math.e**2 / (math.e**2 + 2)),
            "Positive",
        ),
        (1, 1, False, "Neutral", pytest.approx(1 / 3), "Negative"),
        (2, 0, False, None, None, "Negative"),
        (3, 0, False, None, None, "Negative"),
    ]


def test_trained_model_is_accurate_on_held_out_comments(spark, tmp_path):
    rng = random.Random(0)
    tones = rng.choices(list(CUE_WORDS), [1, 2, 1], k=700)
    rows = [
        make_comment_row(idx, 1, f"{rng.choice(CUE_WORDS[tone])} today w{idx % 40}")
        for idx, tone in enumerate(tones)
    ]
    rows += [
        rows[0],
        make_comment_row(700, 1, None),
        make_comment_row(701, 1, "it is"),
        make_comment_row(702, 1, rows[1]["body"].upper()),
    ]
    labels = [
        (idx, rng.choice(list(CUE_WORDS)) if idx % 10 == 0 else tones[idx])
        for idx in range(503)
    ]
    result = train_tone_model(
        make_df(spark, FORUM_COMMENTS, rows),
        make_df(
            spark,
            "comment_id bigint, label string",
            [*labels, (700, "Neutral"), (999, "Neutral")],
        ),
        str(tmp_path),
    )
    predictions = {row.comment_id: row for row in result.predictions.collect()}
    assert Counter(row.split for row in predictions.values()) == {
        "train": 402,
        "test": 101,
        "unlabelled": 199,
    }
    assert result.test_accuracy > 0.85
    assert [predictions[idx].predicted for idx in range(503, 700)] == tones[503:]
    assert all(1 / 3 <= row.score <= 1 for row in predictions.values())
    assert (
        predictions[701].predicted == "Positive"
        and predictions[702][3:] == predictions[1][3:]
    )


def test_scorer_accepts_custom_classifier(spark):
    def load_classifier():
        return lambda texts: [
            {"tokens": n, "truncated": False, "logits": [0, n, 4.5]}
            for n in map(len, texts)
        ]

    texts_df = make_df(
        spark,
        "place int, text string",
        enumerate(["A rally!", None, "the dip", "it is", "Big rally"]),
    )
    scored_df = Scorer(PretrainedModel(load_classifier, batch_size=2)).score_texts(
        texts_df.coalesce(1), "text"
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(scored_df, "place", "tokens", "top_label")
    ] == [
        (5, "Positive"),
        (0, None),
        (3, "Negative"),
        (0, None),
        (9, "Positive"),
    ]


def test_onnx_classifier_pads_and_truncates_input():
    vocabulary = {"[PAD]": 0, "[UNK]": 1, "[CLS]": 2, "gain": 3, "##s": 4}
    tokenizer = Tokenizer(models.WordPiece(vocabulary, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.post_processor = processors.TemplateProcessing(
        single="[CLS] $A", special_tokens=[("[CLS]", 2)]
    )
    captured_inputs = []
    session = SimpleNamespace(
        get_inputs=lambda: [
            SimpleNamespace(name="input_ids"),
            SimpleNamespace(name="attention_mask"),
        ],
        run=lambda _, input_feed: captured_inputs.append(input_feed)
        or [np.array([[1.0, 2, 3], [4, 5, 6]])],
    )
    assert make_onnx_classifier(session, tokenizer, order=[2, 0, 1], max_tokens=4)(
        ["gain", "gains gains"]
    ) == [
        {"tokens": 2, "truncated": False, "logits": [3, 1, 2]},
        {"tokens": 4, "truncated": True, "logits": [6, 4, 5]},
    ]
    assert captured_inputs[0]["input_ids"].tolist() == [[2, 3, 0, 0], [2, 3, 4, 3]]


def test_onnx_model_loads_and_runs_on_executors(spark, sample_dir, tmp_path):
    write_stub_model(read_input(spark, sample_dir, "tone_lexicon"), str(tmp_path))
    assert_same_rows(
        pretrained_post_sentiment(spark, sample_dir, str(tmp_path)),
        post_sentiment(spark, sample_dir),
    )


def test_rejects_model_with_unexpected_classes(spark, tmp_path):
    (tmp_path / "config.json").write_text('{"id2label": {"0": "spam", "1": "ham"}}')
    with pytest.raises(ValueError, match="classes"):
        PretrainedModel.from_folder(spark, str(tmp_path))
