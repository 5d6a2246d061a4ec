"""A stub language model for tests.

The stub encodes the tone lexicon as an ONNX graph (a Gather and a ReduceSum) with a word-level tokenizer. It uses the
same loading, tokenization, truncation and batching code as a real model, and must match the lexicon's results exactly.
"""

import json

import numpy as np
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from tickertone.sources.files import Location

# Deliberately differs from the library's class order to exercise the id2label mapping.
LABELS = ("positive", "negative", "neutral")

# Enum values from the ONNX protobuf schema.
FLOAT, INT64 = 1, 7
ATTRIBUTE_INT, ATTRIBUTE_INTS = 2, 7


def write_stub_model(lexicon_df: DataFrame, output_dir: str) -> None:
    rows = lexicon_df.collect()
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(
            ["[PAD]", "[UNK]", *(row.token for row in rows)]
        )
    }
    weights = np.array(
        [[0] * 3] * 2 + [[row[f"w_{label}"] for label in LABELS] for row in rows],
        np.float32,
    )
    tokenizer = Tokenizer(models.WordLevel(vocabulary, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    model_dir = Location(lexicon_df.sparkSession, output_dir)
    (model_dir / "tokenizer.json").write_bytes(tokenizer.to_str().encode())
    (model_dir / "config.json").write_bytes(
        json.dumps({"id2label": dict(enumerate(LABELS))}).encode()
    )
    (model_dir / "model.onnx").write_bytes(_build_sum_model(weights))


def _build_sum_model(weights: np.ndarray) -> bytes:
    """Serialize the model to protobuf, using raw field numbers because the ``onnx`` package isn't installed."""

    def encode_value_info(name: str, elem_type: int) -> bytes:
        return _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, elem_type)))))
        )

    axes = _encode_message((1, "axes"), (8, 1), (20, ATTRIBUTE_INTS))
    keep_dims = _encode_message((1, "keepdims"), (3, 0), (20, ATTRIBUTE_INT))
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, "weights"), (1, "input_ids"), (2, "rows"), (4, "Gather")
            ),
        ),
        (
            1,
            _encode_message(
                (1, "rows"), (2, "logits"), (4, "ReduceSum"), (5, axes), (5, keep_dims)
            ),
        ),
        (2, "lexicon"),
        (
            5,
            _encode_message(
                *((1, size) for size in weights.shape),
                (2, FLOAT),
                (8, "weights"),
                (9, weights.tobytes()),
            ),
        ),
        (11, encode_value_info("input_ids", INT64)),
        (11, encode_value_info("attention_mask", INT64)),
        (12, encode_value_info("logits", FLOAT)),
    )
    return _encode_message((1, 7), (7, graph), (8, _encode_message((2, 11))))


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
