"""Conversion of a tone model's class logits to labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_max, coalesce, exp, when

NEUTRAL, POSITIVE, NEGATIVE = TONES = ("Neutral", "Positive", "Negative")
NEUTRAL_CONFIDENCE_THRESHOLD = 0.65


def softmax(logits: Column, num_classes: int = len(TONES)) -> Column:
    """Compute class probabilities with a numerically stable softmax, so large logits don't overflow."""
    max_logit = array_max(logits)
    exp_logits = [exp(logits[i] - max_logit) for i in range(num_classes)]
    total = sum(exp_logits[1:], exp_logits[0])
    return array(*(exp_logit / total for exp_logit in exp_logits))


def top_label(scores: Column, labels: Sequence[str] = TONES) -> Column:
    """Return the highest-scoring label, breaking ties by label order, or null if there are no scores."""
    max_score = array_max(scores)
    return coalesce(
        *(when(scores[i] == max_score, label) for i, label in enumerate(labels))
    )


def binary_sentiment(
    label: Column, score: Column, threshold: float = NEUTRAL_CONFIDENCE_THRESHOLD
) -> Column:
    """Binarise a label. Neutral is Positive if ``score >= threshold``, else Negative; a null label is Negative."""
    return when(
        (label == POSITIVE) | ((label == NEUTRAL) & (score >= threshold)), POSITIVE
    ).otherwise(NEGATIVE)


def deciding_rule(label: Column, sentiment: Column) -> Column:
    """Return the rule that determined the sentiment: model prediction, Neutral threshold or blank-text default."""
    return (
        when(label.isNull(), "blank")
        .when(label == POSITIVE, "model_positive")
        .when(label == NEGATIVE, "model_negative")
        .when(sentiment == POSITIVE, "neutral_to_positive")
        .otherwise("neutral_to_negative")
    )
