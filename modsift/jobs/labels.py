"""Incrementally update the training label table from new moderation decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modsift.operators.catalogue import DEFAULT_POSITIVES
from modsift.operators.labelling import derive_moderation_labels
from modsift.sources.folders import Location
from modsift.sources.keyed_table import KeyedTable
from modsift.sources.tables import Warehouse


def get_label_table(spark: SparkSession, path: Location) -> KeyedTable:
    """Return the label table that ``merge_decisions`` maintains at ``path``."""
    return KeyedTable(
        spark, path, "question_id bigint, target int", ["question_id"], F.max
    )


def merge_decisions(
    updates: Warehouse, path: Location, allow_list: str = DEFAULT_POSITIVES
) -> DataFrame:
    """Upsert the labels derived from the deletions and approvals in ``updates``.

    The merge keeps the maximum target per question, so it tolerates duplicate and out-of-order decisions.
    Only new or changed labels are written.
    Returns the updated table with a ``change`` column: 'inserted', 'relabelled' or 'kept'.
    """
    table = get_label_table(updates.spark, path)
    existing_df = table.read().withColumnRenamed("target", "stored")
    labels_df = derive_moderation_labels(
        updates.questions, updates.reasons, updates.premoderation, allow_list
    )
    table.upsert(
        labels_df.join(existing_df, "question_id", "left")
        .filter("target > coalesce(stored, -1)")
        .drop("stored")
    )
    comparison_df = table.read().join(existing_df, "question_id", "left")
    return comparison_df.selectExpr(
        "question_id",
        "target",
        "CASE WHEN stored IS NULL THEN 'inserted' WHEN stored < target THEN 'relabelled' ELSE 'kept' END"
        " AS change",
    )
