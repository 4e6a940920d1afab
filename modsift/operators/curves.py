"""Threshold-sweep metrics: the precision-recall curve, ROC AUC, and operating points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    transform,
    try_divide,
)

from modsift.functions.scores import OPERATING_THRESHOLD
from modsift.operators.metrics import (
    BUILD_COLUMN,
    sum_class_counts,
    total_cross_entropy,
    total_row_count,
    to_class_counts,
)
from modsift.sources.scratch import materialize

PRECISION_TARGETS = (0.8, 0.85, 0.9, 0.95)

# Metrics for one row of ``add_cumulative_counts``, where scores at or above the row's score are predicted positive.
PRECISION_SQL = "true_positives / (true_positives + false_positives)"
RECALL_SQL = "try_divide(true_positives, all_positives)"
F1_SQL = "2 * true_positives / (true_positives + false_positives + all_positives)"
# Skip thresholds below the lowest-scoring positive, since they only add false positives.
IS_CANDIDATE = "true_positives - positives < all_positives"


def partition_score_counts(
    class_counts: DataFrame, by: str = BUILD_COLUMN
) -> DataFrame:
    """Aggregate class counts per distinct score and range-partition them by group and descending score.

    Range partitioning keeps partitions balanced even when scores are skewed, and splits a large build
    across many. The result is materialized so the partition ids in ``slice`` stay stable between uses.
    """
    score_counts = class_counts.groupBy(by, "score").agg(*sum_class_counts())
    partitioned_counts = score_counts.repartitionByRange(
        col(by), desc("score")
    ).withColumn("slice", spark_partition_id())
    return materialize(partitioned_counts, "score-slices")


def add_cumulative_counts(
    partitioned_counts: DataFrame, by: str = BUILD_COLUMN
) -> DataFrame:
    """Add cumulative and total class counts to the output of ``partition_score_counts``.

    Cumulative sums are computed within each partition, then offset by the totals of preceding partitions.
    """
    group_window = Window.partitionBy(by)
    preceding_window = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned_counts.groupBy(by, "slice")
        .agg(*sum_class_counts())
        .select(
            by,
            "slice",
            coalesce(F.sum("positives").over(preceding_window), lit(0)).alias(
                "positives_before"
            ),
            coalesce(F.sum("negatives").over(preceding_window), lit(0)).alias(
                "negatives_before"
            ),
            F.sum("positives").over(group_window).alias("all_positives"),
        )
    )
    cumulative_window = (
        Window.partitionBy(by, "slice")
        .orderBy(desc("score"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_counts.join(offsets, [by, "slice"]).select(
        by,
        "score",
        "positives",
        "negatives",
        (col("positives_before") + F.sum("positives").over(cumulative_window)).alias(
            "true_positives"
        ),
        (col("negatives_before") + F.sum("negatives").over(cumulative_window)).alias(
            "false_positives"
        ),
        "all_positives",
    )


def sweep_thresholds(scored_examples: DataFrame, by: str = BUILD_COLUMN) -> DataFrame:
    """Compute cumulative class counts at every threshold from rows with a ``target`` and a ``score``."""
    return add_cumulative_counts(
        partition_score_counts(to_class_counts(scored_examples, by), by), by
    )


def _roc_auc_expr() -> Column:
    """Compute ROC AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    return expr(
        "try_divide(sum(negatives * (true_positives - positives / 2)), double(sum(positives)) * sum(negatives))"
    ).alias("roc_auc")


def roc_auc(counts: DataFrame, by: str = BUILD_COLUMN) -> DataFrame:
    """The exact area under the ROC curve with both class sizes; it is null if a class is empty."""
    return counts.groupBy(by).agg(*sum_class_counts(), _roc_auc_expr())


def precision_recall_curve(counts: DataFrame, by: str = BUILD_COLUMN) -> DataFrame:
    """Return one point per candidate threshold, plus an endpoint with precision 1, recall 0 and a null threshold."""
    point_sql = f"named_struct('threshold', score, 'precision', {PRECISION_SQL}, 'recall', {RECALL_SQL}, 'f1', nullif({F1_SQL}, 0))"
    endpoint_sql = "named_struct('threshold', double(NULL), 'precision', 1D, 'recall', 0D, 'f1', 0D)"
    is_highest_score = "true_positives = positives AND false_positives = negatives"
    return counts.filter(IS_CANDIDATE).selectExpr(
        by,
        f"inline(slice(array({point_sql}, {endpoint_sql}), 1, if({is_highest_score}, 2, 1)))",
    )


def best_f1(counts: DataFrame, by: str = BUILD_COLUMN) -> DataFrame:
    """Return the point with the highest F1, breaking ties by the lowest threshold."""
    best_point_sql = f"max(struct({F1_SQL} AS f1, -score AS lowness, score, {PRECISION_SQL} AS precision, {RECALL_SQL} AS recall))"
    return (
        counts.filter(IS_CANDIDATE)
        .groupBy(by)
        .agg(expr(best_point_sql).alias("best"))
        .selectExpr(
            by, "best.score AS threshold", "best.precision", "best.recall", "best.f1"
        )
    )


def operating_points(
    counts: DataFrame,
    precision_targets: Sequence[float] = PRECISION_TARGETS,
    by: str = BUILD_COLUMN,
) -> DataFrame:
    """Return the lowest threshold whose precision strictly exceeds each target, with its counts and metrics.

    These are null for targets that no threshold exceeds.
    """
    # True and false positives both grow as the threshold decreases, so their maxima occur at the lowest threshold.
    filter_clause = (
        f"FILTER (WHERE {IS_CANDIDATE} AND {PRECISION_SQL} > precision_target)"
    )
    return (
        counts.withColumn("precision_target", explode(lit(list(precision_targets))))
        .groupBy(by, "precision_target")
        .agg(
            expr(f"min(score) {filter_clause} AS threshold"),
            expr(f"max(true_positives) {filter_clause} AS true_positives"),
            expr(f"max(false_positives) {filter_clause} AS false_positives"),
            expr("max(all_positives) AS all_positives"),
        )
        .selectExpr(
            by,
            "precision_target",
            "threshold",
            "true_positives",
            "false_positives",
            "all_positives - true_positives AS false_negatives",
            f"{PRECISION_SQL} AS precision",
            f"{RECALL_SQL} AS recall",
        )
    )


def precision_thresholds(
    counts: DataFrame,
    precision_targets: Sequence[float] = PRECISION_TARGETS,
    by: str = BUILD_COLUMN,
) -> DataFrame:
    """Return only the thresholds from ``operating_points``, in the format stored in a model bundle."""
    return operating_points(counts, precision_targets, by).select(
        by, "precision_target", "threshold"
    )


def summary_metrics(
    counts: DataFrame, threshold: float = OPERATING_THRESHOLD, by: str = BUILD_COLUMN
) -> DataFrame:
    """Compute row counts, ROC AUC, log loss and best F1, plus precision and recall at the operating threshold."""
    predicted_positive = (col("score") > threshold).cast("int")
    true_positives = F.sum(predicted_positive * col("positives"))
    return counts.groupBy(by).agg(
        total_row_count().alias("scored_rows"),
        F.sum("positives").alias("positives"),
        _roc_auc_expr(),
        (total_cross_entropy() / total_row_count()).alias("log_loss"),
        expr(f"max({F1_SQL}) FILTER (WHERE {IS_CANDIDATE}) AS best_f1"),
        try_divide(
            true_positives,
            true_positives + F.sum(predicted_positive * col("negatives")),
        ).alias("precision"),
        try_divide(true_positives, F.sum("positives")).alias("recall"),
    )


def condensed_curve(
    scored_examples: DataFrame, accuracy: int = 10_000, by: str = BUILD_COLUMN
) -> DataFrame:
    """Return one precision-recall point per ``recall_percent`` from 1 to 100, without sorting the scores.

    Thresholds are approximate quantiles of the positive-class scores, with relative error 1 / ``accuracy``.
    A second pass counts the rows between thresholds, so precision and recall at each one are exact.
    """
    class_counts = materialize(to_class_counts(scored_examples, by), "tallies")
    negated_quantiles = percentile_approx(
        -col("score"), [percent / 100 for percent in range(1, 101)], accuracy
    )
    thresholds = materialize(
        class_counts.filter("positives > 0")
        .groupBy(by)
        .agg(transform(negated_quantiles, F.abs).alias("thresholds")),
        "thresholds",
    )
    # Bucket each score by the number of thresholds above it, using a binary search of the descending array.
    bucketed = class_counts.join(thresholds, by).withColumn("above", lit(0))
    for step in (64, 32, 16, 8, 4, 2, 1):
        is_above_score = f"get(thresholds, above + {step - 1}) > score"
        bucketed = bucketed.withColumn(
            "above", expr(f"if({is_above_score}, above + {step}, above)")
        )
    bucket_counts = bucketed.groupBy(by, "above").agg(*sum_class_counts())
    cumulative_window = Window.partitionBy(by).orderBy("above")
    return (
        thresholds.select(by, posexplode("thresholds").alias("above", "threshold"))
        .join(bucket_counts, [by, "above"], "left")
        .withColumn("true_positives", F.sum("positives").over(cumulative_window))
        .withColumn("false_positives", F.sum("negatives").over(cumulative_window))
        .withColumn("all_positives", F.sum("positives").over(Window.partitionBy(by)))
        .selectExpr(
            by,
            "above + 1 AS recall_percent",
            "threshold",
            f"{PRECISION_SQL} AS precision",
            f"{RECALL_SQL} AS recall",
        )
    )
