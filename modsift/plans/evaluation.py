"""Queries that evaluate every build in the prediction log against the labelled examples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modsift.jobs.reports import evaluate_builds, write_thresholds
from modsift.operators import curves, metrics, predictions
from modsift.plans.common import with_terms
from modsift.sources.scratch import new_scratch_folder
from modsift.sources.tables import EXAMPLES, SCORES, read_table


def _read_scores_and_examples(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables, SCORES), read_table(spark, tables, EXAMPLES)


def _read_scored_examples(spark: SparkSession, tables: str) -> DataFrame:
    return predictions.get_scored_examples(*_read_scores_and_examples(spark, tables))


ATTACH_PREDICTIONS_SQL = """
    SELECT build_number, row_id, question_text, target, score,
        CASE WHEN score BETWEEN 0 AND 1 AND NOT isnan(score) THEN (score > 0.9)::INT END AS y_pred
    FROM example_scores JOIN question_examples USING (row_id)"""


def attach_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Join scores to their examples and derive the predicted class."""
    joined = predictions.attach_predictions(*_read_scores_and_examples(spark, tables))
    return joined.select(
        "build_number", "row_id", "question_text", "target", "score", "y_pred"
    )


MISCLASSIFIED_EXAMPLES_SQL = with_terms("""
    SELECT build_number, row_id, question_text, target, score,
        if(target = 1, 'false_negative', 'false_positive') AS error_type
    FROM scored WHERE (score > 0.9) <> (target = 1)""")


def misclassified_examples(spark: SparkSession, tables: str) -> DataFrame:
    """List each build's false negatives and false positives with their text."""
    return predictions.find_misclassified(_read_scored_examples(spark, tables))


CONFUSION_MATRIX_SQL = with_terms(
    """
    SELECT build_number, cell // 2 AS target, cell % 2 AS y_pred,
        count(*) FILTER (cell = 2 * truth + (score > 0.9)::INT) AS row_count
    FROM (SELECT build_number, target AS truth, score, unnest([0, 1, 2, 3]) AS cell FROM scored) GROUP BY ALL"""
)


def confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Count each build's predictions by true and predicted class at the operating threshold."""
    return metrics.confusion_matrix(
        metrics.to_class_counts(_read_scored_examples(spark, tables))
    )


SCORE_HISTOGRAM_SQL = with_terms(
    """
    SELECT build_number, cell // 20 AS target, cell % 20 + 1 AS bin, cell % 20 / 20 AS bin_start,
        count(*) FILTER (cell = 20 * truth + least(floor(score * 20), 19)) AS row_count
    FROM (SELECT build_number, target AS truth, score, unnest(range(40))::INT AS cell FROM scored) GROUP BY ALL"""
)


def score_histogram(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a histogram of scores per build and true class."""
    return metrics.score_histogram(
        metrics.to_class_counts(_read_scored_examples(spark, tables))
    )


LOG_LOSS_SQL = with_terms(
    """
    SELECT build_number, count(*) AS scored_rows, avg(-ln(if(target = 1, clipped, 1 - clipped))) AS log_loss
    FROM (SELECT *, least(greatest(score, 1e-7), 1 - 1e-7) AS clipped FROM scored) GROUP BY build_number"""
)


def log_loss(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each build's mean binary cross-entropy, the loss that training minimises."""
    return metrics.log_loss(
        metrics.to_class_counts(_read_scored_examples(spark, tables))
    )


ROC_AUC_SQL = with_terms("""
    SELECT build_number, sum(target)::BIGINT AS positives, sum(1 - target)::BIGINT AS negatives,
        (sum(target * midrank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY build_number ORDER BY score)
            + (count(*) OVER (PARTITION BY build_number, score) - 1) / 2 AS midrank
        FROM scored)
    GROUP BY build_number""")


def roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each build's exact area under the ROC curve, weighting tied scores by 0.5."""
    return curves.roc_auc(curves.sweep_thresholds(_read_scored_examples(spark, tables)))


BINNED_ROC_AUC_SQL = with_terms("""
    SELECT build_number, max(size) AS scored_rows, sum(width * height) AS binned_auc FROM (
        SELECT build_number, size, fpr - lead(fpr) OVER steps AS width, (tpr + lead(tpr) OVER steps) / 2 AS height
        FROM (
            SELECT build_number, step, count(*) AS size, avg((score > step / 199)::INT) FILTER (target = 1) AS tpr,
                avg((score > step / 199)::INT) FILTER (target = 0) AS fpr
            FROM (SELECT *, unnest([-1] || range(1, 199) || [200]) AS step FROM scored) GROUP BY ALL)
        WINDOW steps AS (PARTITION BY build_number ORDER BY step))
    GROUP BY build_number""")


def binned_roc_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each build's ROC AUC from 200 fixed thresholds, matching the metric reported during training."""
    return metrics.training_metrics(
        metrics.to_class_counts(_read_scored_examples(spark, tables))
    ).drop("log_loss")


PRECISION_RECALL_CURVE_SQL = with_terms(
    """
    SELECT build_number, score AS threshold, tp / (tp + fp) AS precision, tp / all_ones AS recall,
        2 * precision * recall / nullif(precision + recall, 0) AS f1
    FROM sweep WHERE is_candidate
    UNION ALL SELECT DISTINCT build_number, NULL, 1, 0, 0 FROM scored WHERE target = 1"""
)


def precision_recall_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute precision, recall and F1 at every distinct score for threshold selection."""
    return curves.precision_recall_curve(
        curves.sweep_thresholds(_read_scored_examples(spark, tables))
    )


def approx_precision_recall_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Downsample each build's precision-recall curve to 100 points for plotting."""
    return curves.condensed_curve(_read_scored_examples(spark, tables))


BEST_F1_THRESHOLD_SQL = with_terms("""
    SELECT DISTINCT ON (build_number) build_number, score AS threshold, tp / (tp + fp) AS precision,
        tp / all_ones AS recall, 2 * tp / (2 * tp + fp + all_ones - tp) AS f1
    FROM sweep WHERE all_ones > 0 ORDER BY f1 DESC, score""")


def best_f1_threshold(spark: SparkSession, tables: str) -> DataFrame:
    """Find each build's maximum F1 and the corresponding threshold."""
    return curves.best_f1(curves.sweep_thresholds(_read_scored_examples(spark, tables)))


PRECISION_THRESHOLDS_SQL = with_terms(
    """
    SELECT build_number, precision_target,
        min(score) FILTER (is_candidate AND tp / (tp + fp) > precision_target) AS threshold
    FROM (SELECT *, unnest([0.8, 0.85, 0.9, 0.95])::DOUBLE AS precision_target FROM sweep) GROUP BY ALL"""
)


def precision_thresholds(spark: SparkSession, tables: str) -> DataFrame:
    """Find and save the lowest threshold at which each build exceeds each precision target."""
    return write_thresholds(
        _read_scored_examples(spark, tables), new_scratch_folder(spark, "thresholds")
    )


THRESHOLD_TRADE_OFFS_SQL = with_terms(f"""
    SELECT build_number, precision_target, threshold,
        sum(target * (score >= threshold)::INT)::BIGINT AS true_positives,
        sum((1 - target) * (score >= threshold)::INT)::BIGINT AS false_positives,
        sum(target * (score < threshold)::INT)::BIGINT AS false_negatives,
        true_positives / (true_positives + false_positives) AS precision, true_positives / sum(target) AS recall
    FROM ({PRECISION_THRESHOLDS_SQL}) JOIN scored USING (build_number)
    GROUP BY build_number, precision_target, threshold""")


def threshold_trade_offs(spark: SparkSession, tables: str) -> DataFrame:
    """Report false positives, false negatives, precision and recall at each precision target's threshold."""
    return curves.operating_points(
        curves.sweep_thresholds(_read_scored_examples(spark, tables))
    )


EVALUATION_REPORT_SQL = with_terms(f"""
    SELECT build_number, scored_rows, logged - scored_rows AS skipped_rows, positives, roc_auc, log_loss,
        f1 AS best_f1, decisions.precision, decisions.recall
    FROM ({LOG_LOSS_SQL}) JOIN ({ROC_AUC_SQL}) USING (build_number)
    LEFT JOIN ({BEST_F1_THRESHOLD_SQL}) USING (build_number)
    JOIN (SELECT build_number, count(*) AS logged FROM example_scores GROUP BY ALL) USING (build_number)
    JOIN (
        SELECT build_number, avg(target) FILTER (score > 0.9) AS precision,
            avg((score > 0.9)::INT) FILTER (target = 1) AS recall
        FROM scored GROUP BY ALL) decisions USING (build_number)""")


def evaluation_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return each build's summary metrics and write its curve, thresholds, histogram and misclassified examples."""
    return evaluate_builds(
        *_read_scores_and_examples(spark, tables), new_scratch_folder(spark, "report")
    )


COMPARE_MODEL_BUILDS_SQL = with_terms(
    """
    WITH decisions AS (
        SELECT build_number, row_id, (max(score) > 0.9) = (max(target) = 1) AS hit FROM scored GROUP BY ALL)
    SELECT a.build_number AS build_a, b.build_number AS build_b, count(*) AS shared_examples,
        count(*) FILTER (a.hit AND b.hit) AS both_right, count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
        count(*) FILTER (b.hit AND NOT a.hit) AS only_b_right, count(*) FILTER (NOT (a.hit OR b.hit)) AS both_wrong
    FROM decisions a JOIN decisions b ON a.row_id = b.row_id AND a.build_number < b.build_number GROUP BY ALL"""
)


def compare_model_builds(spark: SparkSession, tables: str) -> DataFrame:
    """Compare builds pairwise, counting the shared examples that both, one or neither classified correctly."""
    return predictions.compare_builds(*_read_scores_and_examples(spark, tables))
