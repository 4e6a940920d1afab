"""Evaluation reports: one ``build_number=<build>`` folder per build, with one table per section."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, expr

from modsift.functions.scores import OPERATING_THRESHOLD
from modsift.jobs.concurrency import run_concurrently
from modsift.operators import curves, metrics
from modsift.operators.metrics import BUILD_COLUMN
from modsift.operators.predictions import find_misclassified, get_scored_examples
from modsift.sources.folders import Folder, Location, replacing
from modsift.sources.scratch import materialize

THRESHOLDS_FILE = "thresholds.txt"


def _format_threshold_lines(thresholds: DataFrame) -> DataFrame:
    line_expr = "concat('Threshold with precision > ', precision_target, ': ', nvl(string(threshold), 'none'))"
    sorted_lines = expr(
        f"sort_array(collect_list(struct(precision_target, {line_expr} AS line))).line"
    )
    return thresholds.groupBy(BUILD_COLUMN).agg(
        array_join(sorted_lines, "\n").alias("lines")
    )


def _write_per_build(
    sections: Mapping[str, DataFrame], thresholds: DataFrame, output_path: Location
) -> None:
    """Write each section partitioned by build, then move each partition into its build's folder."""
    spark = thresholds.sparkSession
    with replacing(Folder(spark, output_path)) as staging_dir:
        temp_dir = (staging_dir / "_sections").create()

        def write_section(name: str) -> None:
            if name == THRESHOLDS_FILE:
                _format_threshold_lines(thresholds).write.partitionBy(
                    BUILD_COLUMN
                ).text(str(temp_dir / name))
            else:
                (temp_dir / name).write_parquet(sections[name], BUILD_COLUMN)
            for partition_dir in (temp_dir / name).children(f"{BUILD_COLUMN}="):
                source = (
                    partition_dir.children("part-")[0]
                    if name == THRESHOLDS_FILE
                    else partition_dir
                )
                source.move_to(staging_dir / partition_dir.name / name)

        run_concurrently(spark, write_section, [*sections, THRESHOLDS_FILE])
        temp_dir.discard()


def write_thresholds(scored_df: DataFrame, output_path: Location) -> DataFrame:
    """Compute each build's precision thresholds and save them as a text file for model serving."""
    thresholds = materialize(
        curves.precision_thresholds(curves.sweep_thresholds(scored_df)), "thresholds"
    )
    _write_per_build({}, thresholds, output_path)
    return thresholds


def write_reports(
    scored_df: DataFrame, output_path: Location, threshold: float = OPERATING_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Write a report for every build in ``scored_df`` and return the summary metrics and thresholds.

    All sections except ``errors`` are derived from one table of counts per distinct score.
    """
    spark = scored_df.sparkSession
    counts = materialize(curves.sweep_thresholds(scored_df), "threshold-counts")
    summary, thresholds = run_concurrently(
        spark,
        lambda df: materialize(df, "report"),
        [
            curves.summary_metrics(counts, threshold),
            curves.precision_thresholds(counts),
        ],
    )
    sections = {
        "summary": summary,
        "thresholds": thresholds,
        "curve": curves.precision_recall_curve(counts),
        "best_f1": curves.best_f1(counts),
        "histogram": metrics.score_histogram(counts),
        "confusion": metrics.confusion_matrix(counts, threshold),
        "errors": find_misclassified(scored_df, threshold),
    }
    _write_per_build(sections, thresholds, output_path)
    return summary, thresholds


def evaluate_builds(
    scores: DataFrame,
    examples: DataFrame,
    output_path: Location,
    threshold: float = OPERATING_THRESHOLD,
) -> DataFrame:
    """Report on every build in a prediction log. ``skipped_rows`` counts rows with an invalid score or no label."""
    summary, _ = write_reports(
        get_scored_examples(scores, examples), output_path, threshold
    )
    skipped_count = (col("count") - col("scored_rows")).alias("skipped_rows")
    return summary.join(scores.groupBy(BUILD_COLUMN).count(), BUILD_COLUMN).select(
        BUILD_COLUMN,
        "scored_rows",
        skipped_count,
        *summary.drop(BUILD_COLUMN, "scored_rows").columns,
    )
