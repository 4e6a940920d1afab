"""Classifier metrics computed in a single aggregation pass, without sorting the scores.

They operate on class counts: rows with a grouping column, a ``score``, and the number of ``positives``
and ``negatives`` with that score. Each row may represent one scored example or many.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_entries,
    struct,
)

from modsift.functions.scores import OPERATING_THRESHOLD, cross_entropy, predicted_class

BUILD_COLUMN = "build_number"


def to_class_counts(scored_examples: DataFrame, by: str = BUILD_COLUMN) -> DataFrame:
    """Convert each example to a row of class counts. Expects a valid ``score`` and a ``target`` of 0 or 1."""
    return scored_examples.selectExpr(
        by, "score", "bigint(target) AS positives", "bigint(1 - target) AS negatives"
    )


def sum_class_counts() -> list[Column]:
    return [
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
    ]


def total_row_count() -> Column:
    return F.sum(col("positives") + col("negatives"))


def total_cross_entropy() -> Column:
    return F.sum(cross_entropy(col("score"), col("positives"), col("negatives")))


def log_loss(class_counts: DataFrame, by: str = BUILD_COLUMN) -> DataFrame:
    """Compute the mean binary cross-entropy per group."""
    return class_counts.groupBy(by).agg(
        total_row_count().alias("scored_rows"),
        (total_cross_entropy() / total_row_count()).alias("log_loss"),
    )


def _count_by_class_and_bucket(
    class_counts: DataFrame,
    by: str,
    bucket_column: str,
    bucket_expr: Column,
    buckets: Sequence[int],
) -> DataFrame:
    """Return the ``row_count`` for each true class and bucket, filling empty buckets with 0."""
    return (
        class_counts.groupBy(by, bucket_expr.alias(bucket_column))
        .agg(array(F.sum("negatives"), F.sum("positives")).alias("by_class"))
        .groupBy(by)
        .agg(
            map_from_entries(collect_list(struct(bucket_column, "by_class"))).alias(
                "occupied"
            )
        )
        .withColumn(bucket_column, explode(lit(list(buckets))))
        .selectExpr(
            by,
            bucket_column,
            f"posexplode(nvl(occupied[{bucket_column}], array(0L, 0L))) AS (target, row_count)",
        )
        .select(by, "target", bucket_column, "row_count")
    )


def confusion_matrix(
    class_counts: DataFrame,
    threshold: float = OPERATING_THRESHOLD,
    by: str = BUILD_COLUMN,
) -> DataFrame:
    """Return four rows per group, with the ``row_count`` for each combination of ``target`` and ``y_pred``."""
    return _count_by_class_and_bucket(
        class_counts, by, "y_pred", predicted_class(threshold=threshold), (0, 1)
    )


def score_histogram(
    class_counts: DataFrame, num_bins: int = 20, by: str = BUILD_COLUMN
) -> DataFrame:
    """Count scores per true class in equal-width bins numbered from 1. A score of exactly 1 falls in the last bin."""
    bin_number = least(floor(col("score") * num_bins) + 1, lit(num_bins)).cast("int")
    return _count_by_class_and_bucket(
        class_counts, by, "bin", bin_number, range(1, num_bins + 1)
    ).select(
        by,
        "target",
        "bin",
        ((col("bin") - 1) / num_bins).alias("bin_start"),
        "row_count",
    )


def training_metrics(
    class_counts: DataFrame, num_thresholds: int = 200, by: str = BUILD_COLUMN
) -> DataFrame:
    """Compute ``log_loss``, plus ``binned_auc`` over evenly spaced thresholds with endpoints outside [0, 1]."""
    num_bins = num_thresholds - 1
    # Compare the score directly with the nearest threshold, since the product may have floating-point rounding error.
    nearest_index = floor(col("score") * num_bins + 0.5)
    lower_index = nearest_index - (col("score") <= nearest_index / num_bins).cast("int")
    bin_index = least(greatest(lower_index, lit(0)), lit(num_bins - 1))
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(by).orderBy("passed")
    )
    return (
        class_counts.groupBy(by, bin_index.alias("passed"))
        .agg(*sum_class_counts(), total_cross_entropy().alias("loss"))
        .withColumn(
            "pairs_won",
            col("positives") * (cumulative_negatives - col("negatives") / 2),
        )
        .groupBy(by)
        .agg(
            total_row_count().alias("scored_rows"),
            (F.sum("loss") / total_row_count()).alias("log_loss"),
            expr(
                "try_divide(sum(pairs_won), double(sum(positives)) * sum(negatives)) AS binned_auc"
            ),
        )
    )
