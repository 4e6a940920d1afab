"""Queries for dataset discovery, size checks and export history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modsift.operators import catalogue, size_gate
from modsift.plans.common import DRY_RUN_BUILD, with_terms
from modsift.sources.tables import LEDGER, Warehouse, read_table

DISCOVER_DATASETS_SQL = with_terms("""
    SELECT 'question' AS content, reason AS dataset, 'question.' || reason AS full_name,
        count(*) AS reason_rows, count(DISTINCT question_id) AS question_ids
    FROM deletions GROUP BY reason""")


def discover_datasets(spark: SparkSession, tables: str) -> DataFrame:
    """List the available positive datasets, one per deletion reason, with the upper bound on each one's size."""
    return catalogue.discover_datasets(Warehouse(spark, tables).reasons)


HANDWRITTEN_ALLOW_LIST = (
    " Question.Contact-Request ,question.spam,QUESTION.SPAM,question.rule 4.2,question.homework,"
    "question.übergriff,question.null,question.unknown"
)
SELECT_DATASETS_SQL = with_terms(f"""
    SELECT DISTINCT lower(trim(piece)) AS entry, reason AS dataset
    FROM (SELECT unnest(string_split('{HANDWRITTEN_ALLOW_LIST}', ',')) AS piece)
    LEFT JOIN deletions ON lower(trim(piece)) = 'question.' || lower(reason)""")


def select_datasets(spark: SparkSession, tables: str) -> DataFrame:
    """List the datasets matched by each allow-list entry, including entries with no match."""
    return catalogue.select_datasets(
        Warehouse(spark, tables).reasons, HANDWRITTEN_ALLOW_LIST
    )


DATASET_PATHS_SQL = with_terms(r"""
    SELECT *, count(*) OVER (PARTITION BY path) > 1 AS collides FROM (
        SELECT DISTINCT 'positive' AS kind, reason AS dataset,
            'qc-deletionreason-' || regexp_replace(reason, '[-() \t-\r]', '', 'g') || '-ds/1.900' AS path
        FROM deletions
        UNION ALL SELECT 'negative', 'notdeleted', 'qc-notdeleted-ds/1.900')""")


def dataset_paths(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each dataset's build output path and flag path collisions."""
    return catalogue.get_dataset_paths(Warehouse(spark, tables).reasons, DRY_RUN_BUILD)


EXPORT_HISTORY_SQL = """
    SELECT dataset, build_number, created_at, count, count - lag(count) OVER (
        PARTITION BY dataset ORDER BY created_at, count, build_number NULLS FIRST) AS growth
    FROM export_ledger WHERE content = 'question' AND service = 'deletion-reason'"""


def export_history(spark: SparkSession, tables: str) -> DataFrame:
    """List each dataset's exports across all builds, with the row count change since the previous export."""
    return size_gate.export_history(read_table(spark, tables, LEDGER))


LATEST_EXPORT_STATS_SQL = """
    SELECT DISTINCT ON (dataset, content, service) dataset, content, service, count, created_at
    FROM export_ledger ORDER BY created_at DESC, count DESC"""


def latest_export_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Return each dataset's latest recorded row count, the baseline for its next size check."""
    return size_gate.latest_exports(read_table(spark, tables, LEDGER))


SIZE_GATE_VERDICTS_SQL = with_terms("FROM verdicts")


def size_gate_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the size check for each deletion reason's dataset without reading any text columns."""
    warehouse = Warehouse(spark, tables)
    sizes = size_gate.positive_sizes(warehouse.questions, warehouse.reasons)
    return size_gate.size_verdicts(sizes, read_table(spark, tables, LEDGER)).drop(
        "last_export_at"
    )


EXPLAIN_DATASET_SIZES_SQL = with_terms("""
    SELECT reason AS dataset, count(*) AS upper_bound, count(*) - count(question_id) AS lost_without_id,
        count(question_id) FILTER (matches = 0) AS lost_without_question,
        sum(greatest(matches - 1, 0))::BIGINT AS added_by_copies, sum(matches)::BIGINT AS row_count
    FROM (SELECT *, (SELECT count(*) FROM ask_question WHERE id = question_id) AS matches FROM deletions)
    GROUP BY reason""")


def explain_dataset_sizes(spark: SparkSession, tables: str) -> DataFrame:
    """Break down dropped and duplicated rows per positive dataset; the size check uses only the net count."""
    warehouse = Warehouse(spark, tables)
    return size_gate.size_accounts(warehouse.questions, warehouse.reasons)
