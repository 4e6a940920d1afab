"""Column expressions for deriving class predictions and loss from model probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, lit, ln, when

OPERATING_THRESHOLD = 0.9
LOG_LOSS_EPSILON = 1e-7


def is_labelled(target_col: str = "target") -> Column:
    return col(target_col).isin(0, 1)


def is_probability(score_col: str = "score") -> Column:
    """Check whether the score is in [0, 1].

    Failed model calls are logged as null, NaN or -1. Spark orders NaN above every number.
    """
    return col(score_col).between(0.0, 1.0)


def predicted_class(
    score_col: str = "score", threshold: float = OPERATING_THRESHOLD
) -> Column:
    """Return 1 above the threshold, 0 at or below it, and null if the score is not a valid probability."""
    return when(is_probability(score_col), (col(score_col) > threshold).cast("int"))


def cross_entropy(
    score: Column,
    n_positive: Column,
    n_negative: Column,
    epsilon: float = LOG_LOSS_EPSILON,
) -> Column:
    """Return the total log loss of examples with the same score. Clipping keeps the loss finite at 0 and 1."""
    probability = least(greatest(score, lit(epsilon)), lit(1 - epsilon))
    return -n_positive * ln(probability) - n_negative * ln(1 - probability)
