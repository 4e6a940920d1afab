"""Test curves, operating points and reports against a worked example and brute-force results."""

from __future__ import annotations

import random

import pytest
from pytest import approx

from modsift.jobs.reports import write_reports
from modsift.operators import curves, metrics
from modsift.sources.scratch import create_local_df
from modsift.sources.tables import EXAMPLES
from tests.samples import pairwise_auc, collect_sorted, values

WORKED_EXAMPLE = [
    (0, 0.1),
    (1, 0.35),
    (0, 0.4),
    (1, 0.8),
    (0, 0.9),
    (1, 0.9),
    (1, 0.95),
]


def make_scored_df(spark, **builds):
    rows = [
        (build, i, f"text {i}", *pair)
        for build, pairs in builds.items()
        for i, pair in enumerate(pairs)
    ]
    return create_local_df(
        spark, rows, f"build_number string, {EXAMPLES.schema}, score double"
    )


def make_skewed_scores(num_rows: int) -> list[tuple[int, float]]:
    """Generate (target, score) rows where about a third of the scores tie and another third lie within 1e-9 of each other."""
    rng = random.Random(11)
    scores = [
        rng.choice([0.25, 0.5 + rng.random() * 1e-9, rng.random()])
        for _ in range(num_rows)
    ]
    return [(int(rng.random() < score), score) for score in scores]


def precision_recall_at(rows, threshold: float) -> tuple[float, float]:
    flagged_targets = [target for target, score in rows if score >= threshold]
    return sum(flagged_targets) / len(flagged_targets), sum(flagged_targets) / sum(
        target for target, _ in rows
    )


@pytest.fixture(scope="module")
def counts(spark):
    return curves.sweep_thresholds(make_scored_df(spark, a=WORKED_EXAMPLE))


def test_pr_curve_starts_at_lowest_positive_score_and_includes_endpoint(counts):
    assert collect_sorted(
        curves.precision_recall_curve(counts).drop("build_number")
    ) == [
        (None, 1, 0, 0),
        (0.35, 4 / 6, 1, 0.8),
        (0.4, 0.6, 0.75, 2 / 3),
        (0.8, 0.75, 0.75, 0.75),
        (0.9, 2 / 3, 0.5, 4 / 7),
        (0.95, 1, 0.25, 0.4),
    ]


def test_precision_must_be_strictly_above_its_target(counts):
    thresholds = collect_sorted(
        curves.precision_thresholds(counts, (0.7, 0.75, 1.0)),
        "precision_target",
        "threshold",
    )
    assert thresholds == [(0.7, 0.8), (0.75, 0.95), (1.0, None)]


def test_best_f1_breaks_ties_by_lowest_threshold(spark):
    tied_df = curves.sweep_thresholds(
        make_scored_df(spark, a=[(1, 0.9), (0, 0.5), (0, 0.4), (1, 0.3)])
    )
    assert collect_sorted(curves.best_f1(tied_df), "threshold", "f1") == [(0.3, 2 / 3)]


def test_cumulative_counts_are_exact_across_balanced_partitions(spark, settings):
    settings(
        {
            "spark.sql.shuffle.partitions": "9",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rows = make_skewed_scores(900)
    partitioned_df = curves.partition_score_counts(
        metrics.to_class_counts(make_scored_df(spark, large=rows, small=WORKED_EXAMPLE))
    )
    partition_sizes = values(partitioned_df.groupBy("slice").count(), "count")
    assert len(partition_sizes) == 9 and max(partition_sizes) < 2 * min(partition_sizes)
    counts_df = curves.add_cumulative_counts(partitioned_df)
    auc_by_build = dict(
        collect_sorted(curves.roc_auc(counts_df), "build_number", "roc_auc")
    )
    assert auc_by_build == approx({"large": pairwise_auc(rows), "small": 17 / 24})
    curve_df = curves.precision_recall_curve(counts_df).filter(
        "build_number = 'large' AND threshold IS NOT NULL"
    )
    assert all(
        (point.precision, point.recall) == precision_recall_at(rows, point.threshold)
        for point in curve_df.collect()
    )


def test_binned_auc_is_exact_at_and_near_bin_boundaries(spark):
    rng = random.Random(2)
    rows = [
        (rng.randint(0, 1), min(i / 199 * factor, 1))
        for i in range(200)
        for factor in (1 - 2e-16, 1, 1 + 3e-16)
    ]
    binned_rows = [
        (target, sum(score > i / 199 for i in range(1, 199))) for target, score in rows
    ]
    actual = metrics.training_metrics(
        metrics.to_class_counts(make_scored_df(spark, a=rows))
    ).first()
    assert actual.binned_auc == approx(pairwise_auc(binned_rows), rel=1e-12)


def test_condensed_curve_is_within_error_bound(spark):
    builds = {
        "large": make_skewed_scores(6000),
        "small": WORKED_EXAMPLE,
        "single": [(1, 0.0)],
    }
    points = collect_sorted(
        curves.condensed_curve(
            make_scored_df(spark, **builds, no_positives=[(0, 0.5)]), accuracy=1000
        )
    )
    assert [point[:2] for point in points] == [
        (build, p) for build in sorted(builds) for p in range(1, 101)
    ]
    for build, percent, threshold, precision, recall in points:
        positives = [score for target, score in builds[build] if target]
        expected_rank = len(positives) * percent / 100
        tolerance = len(positives) / 1000 + 1
        assert threshold in positives
        assert (
            sum(score >= threshold for score in positives) >= expected_rank - tolerance
        )
        assert (
            sum(score > threshold for score in positives) <= expected_rank + tolerance
        )
        assert (precision, recall) == precision_recall_at(builds[build], threshold)


def test_writes_one_report_directory_per_build(spark, tmp_path):
    summary_df, _ = write_reports(
        make_scored_df(spark, **{"1.900": WORKED_EXAMPLE, "a/b": [(0, 0.2)]}),
        tmp_path / "reports",
    )
    assert collect_sorted(
        summary_df, "build_number", "roc_auc", "best_f1", "precision", "recall"
    ) == [
        ("1.900", approx(17 / 24), 0.8, 1, 0.25),
        ("a/b", None, None, None, None),
    ]
    report_dir = tmp_path / "reports" / "build_number=1.900"

    def read_section(name: str):
        return spark.read.parquet(str(report_dir / name))

    assert collect_sorted(read_section("confusion")) == [
        (0, 0, 3),
        (0, 1, 0),
        (1, 0, 3),
        (1, 1, 1),
    ]
    assert values(read_section("errors"), "question_text") == [
        "text 1",
        "text 3",
        "text 5",
    ]
    assert [
        read_section(name).count()
        for name in ("curve", "histogram", "thresholds", "best_f1")
    ] == [6, 40, 4, 1]
    assert (report_dir / "thresholds.txt").read_text().splitlines() == [
        f"Threshold with precision > {target}: 0.95"
        for target in (0.8, 0.85, 0.9, 0.95)
    ]
    assert (
        tmp_path / "reports" / "build_number=a%2Fb" / "thresholds.txt"
    ).read_text().count(": none\n") == 4
