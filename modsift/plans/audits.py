"""Queries for warehouse data quality checks and export audits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from modsift.jobs.concurrency import run_concurrently
from modsift.jobs.publisher import VISIBLE
from modsift.operators import audits
from modsift.operators.catalogue import NEGATIVE_DATASET
from modsift.operators.evidence import CurationRules
from modsift.operators.labelling import build_negative_dataset
from modsift.plans.common import assessed_sql, with_terms
from modsift.sources.folders import replace_table
from modsift.sources.scratch import new_scratch_folder
from modsift.sources.tables import Warehouse


def _build_data_quality_sql(table: str, *keys: str) -> str:
    parent_tables = {
        "question_id": "ask_question",
        "answer_id": "ask_answer",
        "tag_id": "ask_tag",
    }
    null_key_predicate = " OR ".join(f"{key} IS NULL" for key in keys)
    orphan_predicates = (
        f"({key} IS NOT NULL AND {key} NOT IN (SELECT id FROM {parent_tables[key]}))"
        for key in keys
        if key != "id"
    )
    return f"""
        SELECT '{table}' AS table_name, count(*) AS row_count,
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS repeated_rows,
            count(*) FILTER ({null_key_predicate}) AS null_key_rows,
            count(*) FILTER ({" OR ".join(orphan_predicates) or "false"}) AS orphan_rows
        FROM {table}"""


VALIDATE_WAREHOUSE_TABLES_SQL = " UNION ALL ".join(
    [
        _build_data_quality_sql("ask_question", "id"),
        _build_data_quality_sql("svcquestion_deletion_reason", "question_id"),
        _build_data_quality_sql("svcpremoderation_question", "question_id"),
        _build_data_quality_sql("ask_answer", "id", "question_id"),
        _build_data_quality_sql("ask_answer_rating", "question_id", "answer_id"),
        _build_data_quality_sql("ask_tag", "id"),
        _build_data_quality_sql("ask_question_tag", "tag_id", "question_id"),
    ]
)


def validate_warehouse_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Validate the schemas of the seven warehouse tables and count duplicate, null-key and orphan rows."""
    return audits.audit_warehouse_integrity(Warehouse(spark, tables))


NEGATIVE_SELECTION_FUNNEL_SQL = with_terms("""
    SELECT unnest(['all', 'live', 'recent', 'well_answered', 'curated', 'approved', 'both', 'negatives']) AS stage,
        unnest([count(*), count(*) FILTER (live), count(*) FILTER (recent), count(*) FILTER (well_answered),
            count(*) FILTER (curated), count(*) FILTER (approved), count(*) FILTER (curated AND approved),
            count(*) FILTER (legitimate)]) AS questions
    FROM assessed""")


def negative_selection_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """Count the questions that pass each negative export filter, and those both curated and approved."""
    return audits.compute_selection_funnel(Warehouse(spark, tables))


STOP_TAG_EXPOSURE_SQL = with_terms("""
    SELECT stop_tag, count(DISTINCT question_id) AS tagged_questions,
        count(DISTINCT question_id) FILTER (curated) AS curated_questions,
        count(DISTINCT question_id) FILTER (legitimate) AS negative_questions
    FROM stop_tags LEFT JOIN (FROM links JOIN assessed USING (question_id)) ON tag = stop_tag
    GROUP BY stop_tag""")


def stop_tag_exposure(spark: SparkSession, tables: str) -> DataFrame:
    """Count negative examples per sensitive topic, since the stop list filters out tags but not questions."""
    return audits.compute_stop_tag_exposure(Warehouse(spark, tables))


LABEL_CONFLICTS_SQL = with_terms("""
    SELECT question_id, reason, count(*) AS reason_rows, approved, curated
    FROM deletions JOIN assessed USING (question_id) WHERE legitimate GROUP BY ALL""")


def label_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Find questions that would be exported as both positive and negative, with the reason for each label."""
    return audits.find_label_conflicts(Warehouse(spark, tables))


MONTHLY_CLASS_MIX_SQL = with_terms("""
    SELECT date_trunc('month', created_at)::DATE AS month, count(*) FILTER (deleted) AS positives,
        count(*) FILTER (approved AND NOT deleted) AS approved_negatives,
        count(*) - positives - approved_negatives AS only_curated_negatives, positives / count(*) AS positive_share
    FROM assessed JOIN (
        SELECT DISTINCT id, created_at,
            EXISTS (FROM deletions d WHERE d.question_id = id AND lower(reason) = 'contact-request') AS deleted
        FROM ask_question) ON id = question_id
    WHERE deleted OR legitimate GROUP BY month""")


def monthly_class_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the monthly class distribution. Only negatives have a date cutoff, so text age may leak the label."""
    return audits.compute_monthly_class_distribution(Warehouse(spark, tables))


DATASET_SIZE_STATS_SQL = with_terms("""
    SELECT if(reason IS NULL, 'negative', 'positive') AS kind, coalesce(reason, 'notdeleted') AS dataset,
        count(*) AS row_count, count(DISTINCT question_id) AS questions,
        count(*) FILTER (decoded_title = '') AS empty_titles, count(*) FILTER (decoded_body = '') AS empty_bodies,
        sum(strlen(decoded_title) + strlen(decoded_body))::BIGINT AS text_bytes
    FROM (FROM positive_rows UNION ALL BY NAME FROM negative_rows) GROUP BY ALL""")


def dataset_size_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Report row count, text size and empty text counts per labelled dataset, as a check before training."""
    return audits.compute_dataset_sizes(Warehouse(spark, tables))


COMPARED_VERSIONS = {
    "1.900": CurationRules(),
    "1.901": CurationRules(datetime(2018, 10, 1), min_rating=0.9),
}
DATASET_VERSION_DIFF_SQL = with_terms(f"""
    SELECT question_id,
        CASE WHEN NOT later.legitimate THEN 'removed' WHEN earlier.legitimate THEN 'kept' ELSE 'added' END AS change
    FROM assessed earlier JOIN ({assessed_sql("2018-10-01", 0.9)}) later USING (question_id)
    WHERE earlier.legitimate OR later.legitimate""")


def dataset_version_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Write the negative dataset under two sets of curation rules and diff the two versions by question."""
    warehouse = Warehouse(spark, tables)
    output_root = new_scratch_folder(spark, "versions")
    versions = {
        build: build_negative_dataset(warehouse, rules)
        for build, rules in COMPARED_VERSIONS.items()
    }

    def write_version(build: str) -> DataFrame:
        return replace_table(
            versions[build], output_root / NEGATIVE_DATASET.folder(build) / VISIBLE
        )

    return audits.diff_versions(*run_concurrently(spark, write_version, versions))
