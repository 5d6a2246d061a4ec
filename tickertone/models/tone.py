"""The tone model interface and a lexicon-based implementation backed by a table of word weights."""

from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, explode_outer, expr, lit, log, rint

from tickertone.functions.tone import TONES, softmax, top_label
from tickertone.operators.lookup import broadcast_if_small
from tickertone.schemas import TONE_LEXICON
from tickertone.sources.files import Location
from tickertone.sources.tables import read_table, write_table
from tickertone.workspace import materialize

MAX_TOKENS = 512

_WEIGHT_COLUMNS = tuple(f"w_{tone.lower()}" for tone in TONES)
_BIAS_FILE = "_bias.parquet"

# Quantizing learned weights to this step makes their sums exact, so scores don't depend on partitioning.
_WEIGHT_QUANTIZATION_STEP = 2.0**-20


class ToneModel(Protocol):
    def logits(self, texts_df: DataFrame) -> DataFrame:
        """Replace the ``words`` array column with three output columns, passing the other (key) columns through.

        ``logits`` holds the Neutral, Positive and Negative logits, and is null for a text with no words. ``tokens``
        is the number of tokens the model processed, and ``truncated`` flags texts that exceeded its limit.
        """


@dataclass(frozen=True)
class LexiconModel:
    """A linear model whose logits are the bias plus the summed ``weights`` of a text's first ``max_tokens`` words."""

    weights: DataFrame
    bias: tuple[float, ...] = (0.0, 0.0, 0.0)
    max_tokens: int = MAX_TOKENS

    def logits(self, texts_df: DataFrame) -> DataFrame:
        # When the lexicon is broadcast, the exploded tokens are never shuffled.
        keys = [name for name in texts_df.columns if name != "words"]
        tokens_df = texts_df.selectExpr("*", "size(words) AS word_count").select(
            *keys,
            "word_count",
            explode_outer(F.slice("words", 1, self.max_tokens)).alias("token"),
        )
        logits_sql = ", ".join(
            f"coalesce(sum({name}), 0) + {bias!r}D"
            for name, bias in zip(_WEIGHT_COLUMNS, self.bias)
        )
        return (
            tokens_df.join(broadcast_if_small(self.weights), "token", "left")
            .groupBy(*keys, "word_count")
            .agg(
                expr(f"least(word_count, {self.max_tokens}) AS tokens"),
                expr(f"word_count > {self.max_tokens} AS truncated"),
                expr(f"IF(word_count > 0, array({logits_sql}), NULL) AS logits"),
            )
            .drop("word_count")
        )

    def verdict_without_words(self) -> tuple[Column, Column]:
        """Return the most probable class and its probability based on the bias alone."""
        bias = lit(list(self.bias))
        return top_label(bias), array_max(softmax(bias))

    def save(self, folder: str) -> None:
        write_table(self.weights, folder)
        (Location(self.weights.sparkSession, folder) / _BIAS_FILE).write_arrow(
            pa.table({"bias": self.bias})
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LexiconModel":
        """Load a saved model, or any table of word weights."""
        weights_df = read_table(spark, path, TONE_LEXICON)
        bias_file = Location(spark, f"{path}/{_BIAS_FILE}")
        return (
            cls(weights_df, tuple(bias_file.read_arrow()["bias"].to_pylist()))
            if bias_file.exists()
            else cls(weights_df)
        )

    @classmethod
    def fit(cls, examples_df: DataFrame, smoothing: float = 1.0) -> "LexiconModel":
        """Fit multinomial naive Bayes weights from the ``words`` and ``label`` columns in a single pass.

        Count-based training needs no iterations and is robust to some label noise.
        """
        # Append a null sentinel token to every example, so that its counts give the number of examples per class.
        token_col = expr(
            f"explode(array_append(slice(words, 1, {MAX_TOKENS}), string(NULL))) AS token"
        )
        counts_df = materialize(
            examples_df.select("label", token_col)
            .groupBy("token")
            .agg(
                *(
                    expr(f"count_if(label = '{tone}') AS {name}")
                    for tone, name in zip(TONES, _WEIGHT_COLUMNS)
                )
            ),
            "word-counts",
        )

        def class_totals_sql(condition: str) -> str:
            return (
                "array("
                + ", ".join(
                    f"coalesce(sum(IF({condition}, {name}, 0)), 0)"
                    for name in _WEIGHT_COLUMNS
                )
                + ")"
            )

        vocab_size, token_totals, class_counts = counts_df.selectExpr(
            "count(token)",
            class_totals_sql("token IS NOT NULL"),
            class_totals_sql("token IS NULL"),
        ).first()
        likelihoods = (
            (col(name) + smoothing) / (total + smoothing * vocab_size)
            for name, total in zip(_WEIGHT_COLUMNS, token_totals)
        )
        weights = {
            name: rint(log(likelihood) / _WEIGHT_QUANTIZATION_STEP)
            * _WEIGHT_QUANTIZATION_STEP
            for name, likelihood in zip(_WEIGHT_COLUMNS, likelihoods)
        }
        log_priors = np.log(
            (np.array(class_counts) + 1) / (sum(class_counts) + len(TONES))
        )
        return cls(
            counts_df.filter("token IS NOT NULL").withColumns(weights),
            tuple(log_priors.tolist()),
        )
