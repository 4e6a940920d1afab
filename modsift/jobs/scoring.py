"""Batch scoring of the question archive with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from modsift.functions.scores import OPERATING_THRESHOLD
from modsift.models.bundle import Bundle
from modsift.operators.catalogue import CONTACT_REQUEST
from modsift.operators.questions import deduplicate_questions, question_text
from modsift.sources.folders import Location, replace_table
from modsift.sources.tables import Warehouse


def score_questions(questions: DataFrame, bundle: Bundle) -> DataFrame:
    """Deduplicate the questions and compute a ``score`` for each from its cleaned title and body."""
    texts = deduplicate_questions(questions).select(
        "question_id", "is_deleted", question_text()
    )
    return bundle.score(texts, "question_id").select(
        "question_id", "is_deleted", "score"
    )


def flag_contact_requests(df: DataFrame, reasons: DataFrame) -> DataFrame:
    """Add ``is_contact_request``, which is true if moderators deleted the question as a contact request."""
    contact_request_ids = (
        reasons.filter(col("reason") == CONTACT_REQUEST)
        .select("question_id")
        .distinct()
    )
    flagged_df = df.join(
        contact_request_ids.withColumn("is_contact_request", lit(True)),
        "question_id",
        "left",
    )
    return flagged_df.fillna({"is_contact_request": False})


def score_archive(
    warehouse: Warehouse,
    bundle_path: Location,
    output_path: Location,
    threshold: float = OPERATING_THRESHOLD,
) -> DataFrame:
    """Score every question and overwrite the previous run's output.

    ``needs_review`` marks non-deleted questions flagged by the model but not by moderators.
    """
    scores = score_questions(
        warehouse.questions, Bundle.load(warehouse.spark, bundle_path)
    )
    needs_review = (
        (col("score") > threshold)
        & col("is_deleted").eqNullSafe(0)
        & ~col("is_contact_request")
    )
    result_df = flag_contact_requests(scores, warehouse.reasons).select(
        "question_id", "score", "is_contact_request", needs_review.alias("needs_review")
    )
    return replace_table(result_df, output_path)
