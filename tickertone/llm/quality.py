"""A text classifier over learned embeddings of hashed words, word bigrams and character n-grams (Joulin et al., 2017)."""

import math
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
)

from tickertone.llm.rows import seeded_sample
from tickertone.sources.files import Location
from tickertone.workspace import materialize

CHAR_NGRAM_SIZES = (3, 4)
PASSAGE_CHARACTERS = 1 << 18
WORD_END_PATTERN = re.compile(r"\s", re.ASCII)
# Odd multipliers for combining hashes and for distributing them across buckets.
CHAIN = np.uint32(0x01000193)
SPREAD = np.uint32(0x9E3779B1)
REPEATED_WORD_FEATURE = np.uint32(1)


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings. The sample is limited to ``sample_rows`` labelled documents and ``sample_bytes`` in total."""

    sample_rows: int = 5_000
    sample_bytes: int = 24 << 20
    hash_bits: int = 18
    dimensions: int = 8
    updates: int = 15_000
    rate: float = 0.05
    embedding_rate: float = 20.0
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, and the softmax layer over a document's mean embedding."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Add ``score``, the probability of label 1 for the whole text, and ``predicted``, 1 if ``score >= threshold``.

        Null and empty texts have no features and are scored by the bias alone. Identical texts get identical scores,
        existing columns with these names are overwritten, and an empty table stays empty. No shuffle is required.
        """
        # Averaging and the output layer are both linear, so each embedding is projected once instead of per text.
        margins = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        intercept = float(self.bias[1] - self.bias[0])
        hash_bits = len(margins).bit_length() - 1

        def predict_probability(text: str | None) -> float:
            margin_sum, n_features = 0.0, 0
            for buckets in iter_hashed_features(text, hash_bits):
                margin_sum = margin_sum + margins.take(buckets).sum(dtype=np.float64)
                n_features = n_features + len(buckets)
            return 0.5 + 0.5 * math.tanh(
                (margin_sum / max(n_features, 1) + intercept) / 2
            )

        @arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                [predict_probability(text.as_py()) for text in texts], pa.float64()
            )

        # Marked nondeterministic only so that Spark doesn't duplicate the UDF call in a downstream filter.
        scored = docs.withColumn(
            "score", score_texts.asNondeterministic()(make_valid_utf8(text_col))
        )
        return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

    def save(self, spark: SparkSession, path: str) -> None:
        Location(spark, path).write_arrow(
            pa.table({name: [values.ravel()] for name, values in vars(self).items()})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        embeddings, output, bias = (
            column[0].values.to_numpy() for column in Location(spark, path).read_arrow()
        )
        output = output.reshape(-1, len(bias))
        return cls(embeddings.reshape(-1, len(output)), output, bias)


def iter_hashed_features(text: str | None, hash_bits: int) -> Iterator[np.ndarray]:
    """Yield the hash bucket of every word, word bigram and character n-gram, one passage at a time to bound memory.

    Passages end at word boundaries and overlap by a word and a few characters, so the split points don't affect the
    features. All bigrams of two identical words share one bucket, so word repetition generalises to unseen words.
    """
    padded = f" {text} " if text else ""
    start = 0
    last_word_hash = np.zeros(0, np.uint32)
    while start < len(padded):
        end = WORD_END_PATTERN.search(
            padded, min(start + PASSAGE_CHARACTERS, len(padded) - 1)
        ).end()
        word_hashes = np.fromiter(
            map(zlib.crc32, padded[start:end].encode().split()), np.uint32
        )
        word_seq = np.concatenate([last_word_hash, word_hashes])
        hashes = [
            word_hashes,
            np.where(
                word_seq[:-1] == word_seq[1:],
                REPEATED_WORD_FEATURE,
                word_seq[:-1] * CHAIN + word_seq[1:],
            ),
        ]
        ngram_hashes = code_points = np.frombuffer(
            padded[start : end + max(CHAR_NGRAM_SIZES)].encode("utf-32-le"), np.uint32
        )
        for length in range(2, max(CHAR_NGRAM_SIZES) + 1):
            ngram_hashes = ngram_hashes[:-1] * CHAIN + code_points[length - 1 :]
            if length in CHAR_NGRAM_SIZES:
                hashes.append(ngram_hashes[: end - start])
        yield (np.concatenate(hashes) * SPREAD) >> np.uint32(32 - hash_bits)
        start, last_word_hash = end, word_seq[-1:]


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit the model on the full texts of a seeded, bounded sample of the documents labelled 0 or 1 in ``labels``.

    Other labels and null ids are ignored. Rows are deduplicated, and an id with both labels is labelled 1. Without any
    labelled document, the model scores everything 0.5. The result doesn't depend on partitioning or row order.
    """
    texts = docs.select(
        col(id_col).alias("id"), coalesce(col(text_col), lit("")).alias("text")
    )
    valid_labels = labels.filter(col(label_col).cast("double").isin(0, 1))
    valid_labels = valid_labels.groupBy(col(id_col).alias("id")).agg(
        F.max(col(label_col).cast("int")).alias("label")
    )
    sizes = texts.groupBy("id").agg(F.sum(octet_length("text") + 1).alias("bytes"))
    labelled_ids = materialize(
        sizes.filter(col("bytes") <= config.sample_bytes).join(valid_labels, "id"),
        "labelled-ids",
    )
    sampled_ids = seeded_sample(
        labelled_ids, config.sample_rows, config.seed, ["id"]
    ).toArrow()
    training_ids = sampled_ids.filter(
        np.cumsum(sampled_ids["bytes"].to_numpy()) <= config.sample_bytes
    )
    sample = texts.join(
        broadcast(docs.sparkSession.createDataFrame(training_ids)), "id"
    )
    examples = sorted(
        set(map(tuple, sample.select("id", make_valid_utf8("text"), "label").collect()))
    )
    return train(
        [text for _, text, _ in examples], [label for _, _, label in examples], config
    )


def train(
    texts: Sequence[str], labels: Sequence[int], config: QualityTrainingConfig
) -> QualityModel:
    """Minimise cross-entropy by stochastic gradient descent, one document per update, with linear learning rate decay."""
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << config.hash_bits, config.dimensions), np.float32)
    output = rng.normal(0, config.dimensions**-0.5, (config.dimensions, 2)).astype(
        np.float32
    )
    bias = np.zeros(2, np.float32)
    feature_bags = [_build_feature_bag(text, config.hash_bits) for text in texts]
    epochs = math.ceil(config.updates / len(feature_bags)) if feature_bags else 0
    order = [
        example_idx
        for _ in range(epochs)
        for example_idx in rng.permutation(len(feature_bags))
    ]
    for step, example_idx in enumerate(order):
        buckets, frequencies = feature_bags[example_idx]
        vectors = embeddings.take(buckets, axis=0)
        hidden = frequencies @ vectors
        logits = hidden @ output + bias
        gradient = np.exp(logits - logits.max())
        gradient /= gradient.sum()
        gradient[labels[example_idx]] -= 1
        gradient *= 1 - step / len(order)
        # At the full learning rate, a text with few distinct features would move its mean embedding too far.
        damped_rate = config.embedding_rate / (
            1 + config.embedding_rate * float(frequencies @ frequencies)
        )
        embeddings[buckets] = vectors - np.outer(
            frequencies, damped_rate * (output @ gradient)
        )
        output -= config.rate * np.outer(hidden, gradient)
        bias -= config.rate * gradient
    return QualityModel(embeddings, output, bias)


def _build_feature_bag(text: str, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    features = np.concatenate(
        [np.zeros(0, np.uint32), *iter_hashed_features(text, hash_bits)]
    )
    buckets, counts = np.unique(features, return_counts=True)
    return buckets, (counts / max(len(features), 1)).astype(np.float32)
