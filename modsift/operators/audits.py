"""Data quality checks for the warehouse and the datasets that would be exported from it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    every,
    expr,
    lit,
    octet_length,
    sha2,
    some,
    trunc,
    unhex,
    when,
)

from modsift.functions.text import clean_text
from modsift.operators.catalogue import (
    DEFAULT_POSITIVES,
    NEGATIVE,
    NEGATIVE_NAME,
    POSITIVE,
)
from modsift.operators.evidence import (
    CurationRules,
    assess_questions,
    get_legitimate_questions,
    resolve_tags,
)
from modsift.operators.labelling import select_training_questions
from modsift.operators.skew import count_copies, find_hot_keys, skew_join
from modsift.sources.scratch import materialize, create_local_df
from modsift.sources.tables import (
    ANSWERS,
    QUESTIONS,
    TAGS,
    WAREHOUSE_TABLES,
    Table,
    Warehouse,
)

FOREIGN_KEYS = {"question_id": QUESTIONS, "answer_id": ANSWERS, "tag_id": TAGS}

# Maps each stage of negative example selection to a predicate on the flags from ``assess_questions``.
FUNNEL_STAGES = {
    "all": "true",
    "live": "live",
    "recent": "recent",
    "well_answered": "well_answered",
    "curated": "curated",
    "approved": "approved",
    "both": "curated AND approved",
    "negatives": "legitimate",
}


def _flag_matched_foreign_keys(
    key_counts: DataFrame, keys: list[str], warehouse: Warehouse
) -> DataFrame:
    """Add ``known_<key>``: true if the parent row exists, otherwise null. Input rows must be unique on ``keys``."""

    def read_parent_keys(key: str) -> DataFrame:
        return (
            warehouse.read(FOREIGN_KEYS[key])
            .selectExpr(f"id AS {key}", f"true AS known_{key}")
            .distinct()
        )

    if len(keys) < 2:
        return (
            key_counts.join(read_parent_keys(keys[0]), keys, "left")
            if keys
            else key_counts
        )
    # Key pairs are distinct, but one id can occur in any number of pairs and still skew the join.
    flagged = key_pairs = materialize(key_counts, "key-pairs")
    for key in keys:
        flagged = skew_join(
            flagged, read_parent_keys(key), [key], find_hot_keys(key_pairs, key), "left"
        )
    return flagged


def _audit_table_integrity(
    table: Table, df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    foreign_keys = [key for key in FOREIGN_KEYS if key in table.columns]
    has_null_key = " OR ".join(
        f"{key} IS NULL" for key in ("id", *FOREIGN_KEYS) if key in table.columns
    )
    if "body" in table.columns:
        # Bodies make up most of the warehouse, so compare their digests to avoid shuffling the full text.
        df = df.withColumn("body", unhex(sha2("body", 256)))
    key_counts = (
        count_copies(df, *table.columns)
        .groupBy(*foreign_keys)
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(copies - 1) AS repeated_rows"),
            expr(f"sum(copies) FILTER (WHERE {has_null_key}) AS null_key_rows"),
        )
    )
    is_orphan = (
        " OR ".join(
            f"({key} IS NOT NULL AND known_{key} IS NULL)" for key in foreign_keys
        )
        or "false"
    )
    return _flag_matched_foreign_keys(key_counts, foreign_keys, warehouse).selectExpr(
        f"'{table.name}' AS table_name",
        "nvl(sum(row_count), 0) AS row_count",
        "nvl(sum(repeated_rows), 0) AS repeated_rows",
        "nvl(sum(null_key_rows), 0) AS null_key_rows",
        f"nvl(sum(row_count) FILTER (WHERE {is_orphan}), 0) AS orphan_rows",
    )


def audit_warehouse_integrity(warehouse: Warehouse) -> DataFrame:
    """Count the rows in each table that joins would fan out (duplicates) or drop (null keys and orphans)."""
    table_dfs = {table: warehouse.read(table) for table in WAREHOUSE_TABLES}
    return reduce(
        DataFrame.unionByName,
        (
            _audit_table_integrity(table, df, warehouse)
            for table, df in table_dfs.items()
        ),
    )


def compute_selection_funnel(
    warehouse: Warehouse, rules: CurationRules = CurationRules()
) -> DataFrame:
    """Count the ``questions`` that reach each ``stage`` of negative example selection."""
    counts = (
        count_if(expr(condition)).alias(stage)
        for stage, condition in FUNNEL_STAGES.items()
    )
    return (
        assess_questions(warehouse, rules)
        .agg(*counts)
        .unpivot([], list(FUNNEL_STAGES), "stage", "questions")
    )


def compute_stop_tag_exposure(
    warehouse: Warehouse, rules: CurationRules = CurationRules()
) -> DataFrame:
    """Count the questions with each stop tag and how many of them are still included in the negative dataset."""
    stop_tags = sorted(set(rules.stop_tags))
    matched_tags = warehouse.tags.filter(col("normalized_tag").isin(stop_tags))
    exposure = (
        resolve_tags(warehouse.question_tags, matched_tags)
        .distinct()
        .join(assess_questions(warehouse, rules), "question_id")
        .groupBy(col("tag").alias("stop_tag"))
        .agg(
            count("*").alias("tagged_questions"),
            count_if("curated").alias("curated_questions"),
            count_if("legitimate").alias("negative_questions"),
        )
    )
    stop_tags_df = create_local_df(warehouse.spark, zip(stop_tags), "stop_tag string")
    return stop_tags_df.join(exposure, "stop_tag", "left").fillna(0)


def _count_reasons(warehouse: Warehouse) -> DataFrame:
    return count_copies(
        warehouse.reasons.filter("reason IS NOT NULL"), "question_id", "reason"
    )


def find_label_conflicts(
    warehouse: Warehouse, rules: CurationRules = CurationRules()
) -> DataFrame:
    """Return the deletion reasons of questions that are also selected for the negative export."""
    return (
        _count_reasons(warehouse)
        .join(get_legitimate_questions(warehouse, rules), "question_id")
        .select(
            "question_id",
            "reason",
            col("copies").alias("reason_rows"),
            "approved",
            "curated",
        )
    )


def compute_monthly_class_distribution(
    warehouse: Warehouse,
    allow_list: str = DEFAULT_POSITIVES,
    rules: CurationRules = CurationRules(),
) -> DataFrame:
    """Count training questions by creation month and class, splitting negatives by the rule that selected them."""
    return (
        select_training_questions(warehouse, allow_list, rules)
        .groupBy(trunc(col("created_at").cast("date"), "month").alias("month"))
        .agg(
            expr("count_if(target = 1) AS positives"),
            expr("count_if(target = 0 AND approved) AS approved_negatives"),
            expr("count_if(target = 0 AND NOT approved) AS only_curated_negatives"),
            expr("avg(target) AS positive_share"),
        )
    )


def compute_dataset_sizes(
    warehouse: Warehouse, rules: CurationRules = CurationRules()
) -> DataFrame:
    """Count rows, questions, empty texts and text bytes per dataset, without expanding duplicate rows."""
    reason_counts = _count_reasons(warehouse)
    deleted_questions = (
        warehouse.questions.groupBy(col("id").alias("question_id"))
        .agg(count("*").alias("question_copies"))
        .join(reason_counts, "question_id", "left_semi")
    )
    text_lengths = materialize(
        assess_questions(warehouse, rules)
        .join(deleted_questions, "question_id", "left")
        .filter("legitimate OR question_copies IS NOT NULL")
        .select(
            "question_id",
            "question_copies",
            "legitimate",
            *(
                octet_length(clean_text(col(column))).alias(f"{column}_bytes")
                for column in ("title", "body")
            ),
        ),
        "text-lengths",
    )
    positives = text_lengths.join(reason_counts, "question_id").selectExpr(
        f"'{POSITIVE}' AS kind",
        "reason AS dataset",
        "copies * question_copies AS copies",
        *text_lengths.columns,
    )
    negatives = text_lengths.filter("legitimate").selectExpr(
        f"'{NEGATIVE}' AS kind",
        f"'{NEGATIVE_NAME}' AS dataset",
        "1L AS copies",
        *text_lengths.columns,
    )
    return (
        positives.unionByName(negatives)
        .groupBy("kind", "dataset")
        .agg(
            expr("sum(copies) AS row_count"),
            expr("count(*) AS questions"),
            expr("sum(if(title_bytes = 0, copies, 0)) AS empty_titles"),
            expr("sum(if(body_bytes = 0, copies, 0)) AS empty_bodies"),
            expr("sum(copies * title_bytes + copies * body_bytes) AS text_bytes"),
        )
    )


def diff_versions(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two dataset versions and return each question's ``change``: 'removed', 'added' or 'kept'."""
    return (
        old_df.select("question_id", lit(False).alias("is_new"))
        .unionByName(new_df.select("question_id", lit(True).alias("is_new")))
        .groupBy("question_id")
        .agg(
            when(every("is_new"), "added")
            .when(some("is_new"), "kept")
            .otherwise("removed")
            .alias("change")
        )
    )
