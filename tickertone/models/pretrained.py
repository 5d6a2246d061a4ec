"""Batch inference with a user-supplied pretrained language model in ONNX format.

Requires ``onnxruntime`` and ``tokenizers`` on the executors. No other module depends on these packages.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, arrow_udf

from tickertone.functions.tone import TONES
from tickertone.models.tone import MAX_TOKENS
from tickertone.sources.files import Location

# Returns one {"tokens", "truncated", "logits"} dict per text, with the logits in TONES order.
Classifier = Callable[[Sequence[str]], list[dict]]

_PREDICTION_TYPE = pa.struct(
    {"tokens": pa.int32(), "truncated": pa.bool_(), "logits": pa.list_(pa.float64())}
)


@dataclass(frozen=True)
class PretrainedModel:
    """A tone model that calls ``load`` once per task and runs the classifier on batches of cleaned texts."""

    load: Callable[[], Classifier]
    batch_size: int = 32

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, max_tokens: int = MAX_TOKENS
    ) -> "PretrainedModel":
        """Use the ``model.onnx``, ``tokenizer.json`` and ``config.json`` (for ``id2label``) of a shared folder.

        Executors read a mounted folder in place. From any other file system Spark copies it to each of them once,
        under its own name, so two models need different folder names.
        """
        folder = folder.rstrip("/")
        id2label = json.loads(Location(spark, f"{folder}/config.json").read_bytes())[
            "id2label"
        ]
        label2id = {
            label.capitalize(): int(label_id) for label_id, label in id2label.items()
        }
        if sorted(label2id) != sorted(TONES):
            raise ValueError(
                f"Expected a model with the classes {TONES}, found {sorted(label2id)}."
            )
        mounted_path = Location(spark, folder).mounted_path()
        if not mounted_path:
            spark.sparkContext.addFile(folder, recursive=True)
        folder_name = folder.rsplit("/", 1)[-1]
        order = [label2id[tone] for tone in TONES]
        return cls(
            lambda: _load_onnx(
                mounted_path or SparkFiles.get(folder_name), order, max_tokens
            )
        )

    def logits(self, texts_df: DataFrame) -> DataFrame:
        load, batch_size = self.load, self.batch_size

        @arrow_udf("tokens int, truncated boolean, logits array<double>")
        def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            classify = load()
            for batch in batches:
                yield pa.array(
                    classify_in_length_batches(classify, batch.to_pylist(), batch_size),
                    _PREDICTION_TYPE,
                )

        keys = [name for name in texts_df.columns if name != "words"]
        return texts_df.withColumn(
            "verdict", predict_udf(array_join("words", " "))
        ).select(*keys, "verdict.*")


def classify_in_length_batches(
    classify: Classifier, texts: Sequence[str], batch_size: int
) -> list[dict]:
    """Classify the non-empty texts, batching them by length to minimize padding."""
    predictions = [{"tokens": 0, "truncated": False, "logits": None}] * len(texts)
    sorted_indices = sorted(
        (idx for idx, text in enumerate(texts) if text), key=lambda idx: len(texts[idx])
    )
    for start in range(0, len(sorted_indices), batch_size):
        batch_indices = sorted_indices[start : start + batch_size]
        for idx, prediction in zip(
            batch_indices, classify([texts[idx] for idx in batch_indices])
        ):
            predictions[idx] = prediction
    return predictions


def _load_onnx(folder: str, order: Sequence[int], max_tokens: int) -> Classifier:
    import onnxruntime
    from tokenizers import Tokenizer

    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(
        f"{folder}/model.onnx", options, ["CPUExecutionProvider"]
    )
    return make_onnx_classifier(
        session, Tokenizer.from_file(f"{folder}/tokenizer.json"), order, max_tokens
    )


def make_onnx_classifier(
    session, tokenizer, order: Sequence[int], max_tokens: int = MAX_TOKENS
) -> Classifier:
    """Build a classifier from an ONNX session and tokenizer. ``order`` holds the output index for each of TONES."""
    tokenizer.enable_truncation(max_tokens)
    if tokenizer.padding is None:
        tokenizer.enable_padding()
    encoding_attrs = {
        "input_ids": "ids",
        "attention_mask": "attention_mask",
        "token_type_ids": "type_ids",
    }
    input_attrs = {
        model_input.name: encoding_attrs[model_input.name]
        for model_input in session.get_inputs()
    }

    def classify(texts: Sequence[str]) -> list[dict]:
        encodings = tokenizer.encode_batch(texts)
        feed = {
            name: np.array([getattr(enc, attr) for enc in encodings], np.int64)
            for name, attr in input_attrs.items()
        }
        return [
            {
                "tokens": sum(enc.attention_mask),
                "truncated": bool(enc.overflowing),
                "logits": logits,
            }
            for enc, logits in zip(
                encodings, session.run(None, feed)[0][:, order].tolist()
            )
        ]

    return classify
