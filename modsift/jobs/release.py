"""Release jobs: export a build's datasets, train models on them, and archive the results."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, lit

from modsift.jobs.concurrency import run_concurrently
from modsift.jobs.exports import export_build
from modsift.jobs.publisher import Publisher
from modsift.jobs.training import BUNDLE_FOLDER, TrainingRun, train, train_and_report
from modsift.models.bundle import Bundle
from modsift.models.recipe import Recipe
from modsift.operators.catalogue import DEFAULT_POSITIVES, NEGATIVE, parse_allow_list
from modsift.operators.curves import precision_thresholds, roc_auc, sweep_thresholds
from modsift.operators.evidence import CurationRules
from modsift.operators.labelling import build_examples_for_reasons, merge_datasets
from modsift.operators.sampling import (
    TEST,
    EmptyClassError,
    in_split,
    require_both_classes,
)
from modsift.sources.folders import Folder, Location, replacing
from modsift.sources.scratch import materialize
from modsift.sources.tables import Warehouse

log = logging.getLogger(__name__)

TEST_METRICS_FILE = "test.json"


def train_on_published(
    publisher: Publisher,
    archive_path: Location,
    allow_list: str = DEFAULT_POSITIVES,
    recipe: Recipe = Recipe(),
) -> DataFrame:
    """Run the training stage of a release. It reads only published datasets, so it can be rerun independently.

    The model and report are archived under ``<archive_path>/<build>``. Returns each question's split and
    its score from the model as reloaded from the archive.
    """
    allowed_names = parse_allow_list(allow_list)
    datasets = [
        d
        for d in publisher.published_datasets()
        if d.kind == NEGATIVE or d.name.lower() in allowed_names
    ]
    examples = materialize(merge_datasets(publisher.read(*datasets)), "examples")
    require_both_classes(examples)
    build_dir = Folder(publisher.spark, archive_path) / publisher.build
    run = train_and_report(examples, build_dir, recipe, publisher.build)
    scores = Bundle.load(publisher.spark, build_dir / BUNDLE_FOLDER).score(run.examples)
    return scores.selectExpr("row_id AS question_id", "target", "split", "score")


def release_build(
    warehouse: Warehouse,
    publisher: Publisher,
    archive_path: Location,
    allow_list: str = DEFAULT_POSITIVES,
    rules: CurationRules = CurationRules(),
    recipe: Recipe = Recipe(),
) -> DataFrame:
    """Export both datasets, train on the published data, and archive the result, all under one build."""
    export_build(warehouse, publisher, allow_list, rules)
    return train_on_published(publisher, archive_path, allow_list, recipe)


def get_reason_folder(output_dir: Folder, reason: str) -> Folder:
    return output_dir / f"reason={quote(reason, safe='')}"


def train_per_reason(
    warehouse: Warehouse,
    reasons: Sequence[str],
    output_path: Location,
    rules: CurationRules = CurationRules(),
    recipe: Recipe = Recipe(),
) -> dict[str, TrainingRun]:
    """Train one classifier per exact reason against the shared negatives, which are selected only once.

    Writes one folder per reason with its ``bundle`` and test AUC. Reasons with an empty class are skipped.
    """
    spark = warehouse.spark
    candidates = materialize(
        build_examples_for_reasons(warehouse, reasons, rules), "candidates"
    )

    def train_for_reason(reason: str) -> TrainingRun | None:
        target = array_contains("reasons", lit(reason)).eqNullSafe(True).cast("int")
        examples = candidates.withColumn("target", target).filter(
            "target = 1 OR legitimate"
        )
        try:
            require_both_classes(examples)
            run = train(examples, recipe)
        except EmptyClassError as error:
            log.warning("no model for %r, because %s", reason, error)
            return None
        counts = sweep_thresholds(run.scores.filter(in_split(TEST)), "split")
        test_metrics = roc_auc(counts, "split").first().asDict()
        with replacing(
            get_reason_folder(Folder(spark, output_path), reason)
        ) as staging_dir:
            run.bundle.with_thresholds(precision_thresholds(counts, by="split")).save(
                staging_dir / BUNDLE_FOLDER
            )
            (staging_dir / TEST_METRICS_FILE).write_json(test_metrics)
        log.info("model for %r: %s", reason, test_metrics)
        return run

    unique_reasons = list(dict.fromkeys(reasons))
    runs = zip(
        unique_reasons, run_concurrently(spark, train_for_reason, unique_reasons)
    )
    return {reason: run for reason, run in runs if run is not None}
