"""Queries that run the export jobs and read back the published output."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from modsift.functions.times import existed_before
from modsift.jobs.exports import (
    export_build,
    export_negatives,
    export_positives,
    refresh_daily,
)
from modsift.jobs.labels import merge_decisions
from modsift.operators.catalogue import CONTACT_REQUEST
from modsift.plans.common import dry_run_publisher, with_terms
from modsift.sources.scratch import new_scratch_folder
from modsift.sources.tables import Warehouse

EXPORT_POSITIVE_DATASET_SQL = with_terms("""
    SELECT question_id, label, decoded_title, decoded_body FROM positive_rows JOIN verdicts ON dataset = reason
    WHERE lower(reason) = 'contact-request' AND verdict = 'ok'""")


def export_positive_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the cleaned questions deleted as contact requests, subject to row-count validation."""
    publisher = dry_run_publisher(spark, tables)
    results = export_positives(Warehouse(spark, tables), publisher)
    return publisher.read(*(result.dataset for result in results))


EXPORT_NEGATIVE_DATASET_SQL = with_terms("FROM published_negatives")


def export_negative_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Publish cleaned, non-deleted questions that are approved or well answered, subject to row-count validation."""
    publisher = dry_run_publisher(spark, tables)
    results = export_negatives(Warehouse(spark, tables), publisher)
    return publisher.read(*(result.dataset for result in results))


SEVERAL_REASONS = (
    "question.contact-request, Question.SPAM,question.low quality (auto),question.double-post,"
    "question.insult,question.author's wish,question.unknown"
)
EXPORT_LISTED_REASONS_SQL = with_terms(
    r"""
    SELECT dataset,
        'qc-deletionreason-' || regexp_replace(dataset, '[-() \t-\r]', '', 'g') || '-ds/1.900/parquet' AS path,
        row_count AS staged_rows, verdict, if(verdict = 'ok', row_count, 0) AS published_rows
    FROM verdicts WHERE lower(dataset) IN (
        'contact-request', 'spam', 'low quality (auto)', 'double-post', 'insult', 'author''s wish', 'unknown')"""
)


def export_listed_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Export several deletion reasons in one run, validating each separately so a rejection doesn't block the rest."""
    publisher = dry_run_publisher(spark, tables)
    results = export_positives(Warehouse(spark, tables), publisher, SEVERAL_REASONS)
    return publisher.report(results).select(
        "dataset", "path", "staged_rows", "verdict", "published_rows"
    )


CREATE_BUILD_DATASETS_SQL = with_terms("""
    SELECT kind, dataset, published, if(published, size, 0) AS published_rows,
        if(published, ids, 0) AS questions, if(published, size, NULL) AS recorded_count
    FROM (
        SELECT 'positive' AS kind, dataset, verdict = 'ok' AS published, row_count AS size,
            (SELECT count(DISTINCT question_id) FROM positive_rows WHERE reason = dataset) AS ids
        FROM verdicts WHERE lower(dataset) = 'contact-request'
        UNION ALL
        SELECT 'negative', 'notdeleted',
            count(*) >= coalesce((SELECT count FROM last_exports WHERE dataset = 'notdeleted'), 0),
            count(*), count(*)
        FROM negative_rows)""")


def create_build_datasets(spark: SparkSession, tables: str) -> DataFrame:
    """Idempotently rerun a build's dataset stage after a partial run that only exported the positives."""
    warehouse = Warehouse(spark, tables)
    publisher = dry_run_publisher(spark, tables)
    export_positives(warehouse, publisher)
    return publisher.report(export_build(warehouse, publisher)).selectExpr(
        "kind",
        "dataset",
        "verdict = 'ok' AS published",
        "published_rows",
        "questions",
        "recorded_count",
    )


DAILY_BUILDS = {
    date(2019, 4, 28): "1.901",
    date(2019, 4, 29): "1.902",
    date(2019, 4, 30): "1.903",
}
DAILY_DATASET_REFRESH_SQL = with_terms("""
    WITH runs(run_date, build_number) AS (
        VALUES (DATE '2019-04-28', '1.901'), (DATE '2019-04-29', '1.902'), (DATE '2019-04-30', '1.903')),
    sizes AS (
        SELECT run_date, build_number, count(reason) AS upper_bound,
            sum((SELECT count(*) FROM ask_question WHERE id = question_id))::BIGINT AS staged_rows
        FROM runs LEFT JOIN deletions
            ON reason = 'contact-request' AND coalesce(created_at::DATE <= run_date, true)
        GROUP BY ALL),
    compared AS (
        SELECT *, greatest(
            coalesce((SELECT count FROM last_exports WHERE dataset = 'contact-request'), 0),
            max(staged_rows) FILTER (staged_rows <= upper_bound) OVER (
                ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS last_count
        FROM sizes)
    SELECT *, CASE WHEN staged_rows > upper_bound THEN 'too_large'
                   WHEN staged_rows < last_count THEN 'shrunk' ELSE 'ok' END AS verdict,
        if(verdict = 'ok', staged_rows, 0) AS published_rows
    FROM compared""")


def daily_dataset_refresh(spark: SparkSession, tables: str) -> DataFrame:
    """Rebuild the contact-request dataset for three consecutive days, validating each version against the last."""
    publisher = dry_run_publisher(spark, tables)
    runs = refresh_daily(
        Warehouse(spark, tables), publisher, CONTACT_REQUEST, DAILY_BUILDS
    )
    return runs.select(
        "run_date",
        "build_number",
        "upper_bound",
        "staged_rows",
        "last_count",
        "verdict",
        "published_rows",
    )


FIRST_UPDATE_DAY = date(2019, 3, 1)
MERGE_MODERATION_UPDATES_SQL = with_terms("""
    SELECT question_id, max(verdict) AS target,
        CASE max(verdict) - max(verdict) FILTER (coalesce(created_at < DATE '2019-03-01', true))
            WHEN 0 THEN 'kept' WHEN 1 THEN 'relabelled' ELSE 'inserted' END AS change
    FROM (
        SELECT question_id, created_at, 1 AS verdict FROM deletions
        WHERE lower(reason) = 'contact-request' AND question_id IN (SELECT id FROM ask_question)
        UNION ALL
        SELECT question_id, created_at, 0 FROM svcpremoderation_question
        WHERE resolve_status = 'Approved' AND question_id IN (SELECT id FROM ask_question WHERE is_deleted = 0))
    GROUP BY question_id""")


def merge_moderation_updates(spark: SparkSession, tables: str) -> DataFrame:
    """Write the labels known before March 2019, then upsert the later deletions and approvals."""
    warehouse = Warehouse(spark, tables)
    labels_path = new_scratch_folder(spark, "labels")

    def filter_decisions(condition: Column) -> Warehouse:
        return warehouse.replace(
            reasons=warehouse.reasons.filter(condition),
            premoderation=warehouse.premoderation.filter(condition),
        )

    merge_decisions(filter_decisions(existed_before(FIRST_UPDATE_DAY)), labels_path)
    return merge_decisions(
        filter_decisions(~existed_before(FIRST_UPDATE_DAY)), labels_path
    )
