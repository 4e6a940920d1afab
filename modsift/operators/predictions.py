"""Join logged scores to their examples and evaluate the resulting predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, to_date, when

from modsift.functions.scores import (
    OPERATING_THRESHOLD,
    is_labelled,
    is_probability,
    predicted_class,
)
from modsift.operators.skew import find_hot_keys, skew_join


def _join_examples(scores: DataFrame, examples: DataFrame) -> DataFrame:
    return skew_join(scores, examples, ["row_id"], find_hot_keys(scores, "row_id"))


def attach_predictions(
    scores: DataFrame, examples: DataFrame, threshold: float = OPERATING_THRESHOLD
) -> DataFrame:
    """Inner-join scores to examples on ``row_id`` (never by position) and add the predicted class ``y_pred``."""
    return _join_examples(scores, examples).withColumn(
        "y_pred", predicted_class(threshold=threshold)
    )


def get_scored_examples(scores: DataFrame, examples: DataFrame) -> DataFrame:
    """Join valid scores to labelled examples for computing metrics, preserving duplicates."""
    return _join_examples(
        scores.filter(is_probability()), examples.filter(is_labelled())
    )


def find_misclassified(
    scored_examples: DataFrame, threshold: float = OPERATING_THRESHOLD
) -> DataFrame:
    """Return the false negatives and false positives among the scored examples, with their text."""
    error_type = when(col("target") == 1, "false_negative").otherwise("false_positive")
    return scored_examples.filter(
        predicted_class(threshold=threshold) != col("target")
    ).select(
        "build_number",
        "row_id",
        "question_text",
        "target",
        "score",
        error_type.alias("error_type"),
    )


def daily_confusion_counts(
    scored_examples: DataFrame, threshold: float = OPERATING_THRESHOLD
) -> DataFrame:
    """Compute the four confusion matrix counts per build and calendar date."""
    confusion_cells = {
        "true_positives": (1, 1),
        "false_positives": (0, 1),
        "false_negatives": (1, 0),
        "true_negatives": (0, 0),
    }
    return (
        scored_examples.filter("scored_at IS NOT NULL")
        .withColumn("y_pred", predicted_class(threshold=threshold))
        .groupBy("build_number", to_date("scored_at").alias("score_date"))
        .agg(
            *(
                expr(f"count_if(target = {target} AND y_pred = {y_pred}) AS {name}")
                for name, (target, y_pred) in confusion_cells.items()
            )
        )
    )


def compare_builds(
    scores: DataFrame, examples: DataFrame, threshold: float = OPERATING_THRESHOLD
) -> DataFrame:
    """For each pair of builds, count the shared examples that both, only one or neither classified correctly.

    Examples are grouped by pattern: the builds that scored them and whether each was correct. Builds are
    compared once per distinct pattern, weighted by its example count, which avoids a self-join.
    """
    pattern_counts = (
        scores.filter(is_probability())
        .groupBy("row_id")
        .agg(
            collect_set("build_number").alias("builds"),
            collect_set(when(col("score") > threshold, col("build_number"))).alias(
                "flagged_by"
            ),
        )
        .join(examples.filter(is_labelled()), "row_id")
        .selectExpr(
            """transform(sort_array(builds), build -> named_struct(
                 'build', build, 'is_right', array_contains(flagged_by, build) = (target = 1))) AS pattern"""
        )
        .groupBy("pattern")
        .count()
    )
    outcome_conditions = {
        "shared_examples": "true",
        "both_right": "a.is_right AND b.is_right",
        "only_a_right": "a.is_right AND NOT b.is_right",
        "only_b_right": "NOT a.is_right AND b.is_right",
        "both_wrong": "NOT a.is_right AND NOT b.is_right",
    }
    return (
        pattern_counts.selectExpr(
            "count", "pattern", "posexplode(pattern) AS (position, a)"
        )
        .selectExpr(
            "count", "a", "explode(slice(pattern, position + 2, size(pattern))) AS b"
        )
        .groupBy(col("a.build").alias("build_a"), col("b.build").alias("build_b"))
        .agg(
            *(
                expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in outcome_conditions.items()
            )
        )
    )
