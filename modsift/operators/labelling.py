"""Build labelled datasets and the training examples derived from them.

Questions are filtered by id first, so text cleaning runs only on the selected questions, once each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, concat, count, expr, first, lit

from modsift.functions.text import concat_title_and_body
from modsift.operators.bloom import prefilter
from modsift.operators.catalogue import (
    DEFAULT_POSITIVES,
    LABEL_PREFIX,
    NEGATIVE_LABEL,
    is_allow_listed,
)
from modsift.operators.evidence import (
    IS_APPROVAL,
    IS_LIVE,
    CurationRules,
    assess_questions,
    get_legitimate_questions,
)
from modsift.operators.questions import (
    cleaned_columns,
    deduplicate_questions,
    question_text,
)
from modsift.operators.skew import COPIES_PER_CHUNK, count_copies, repeat_rows
from modsift.sources.scratch import materialize, create_local_df
from modsift.sources.tables import PREMODERATION, Warehouse

LABELLED_QUESTIONS_SCHEMA = (
    "question_id bigint, label string, decoded_title string, decoded_body string"
)


def label_questions(questions: DataFrame, labels: DataFrame) -> DataFrame:
    """Join questions to rows of ``question_id`` and ``label``, returning one cleaned row per matching pair.

    Duplicates on both sides multiply, so they are joined as counts and exploded afterwards. Rows are exploded
    within their partition, so text is shuffled once; only very large duplicate groups are repartitioned first.
    """
    questions = prefilter(questions, "id", labels, among="question_id")
    question_texts = questions.groupBy(col("id").alias("question_id")).agg(
        first("title").alias("title"),
        first("body").alias("body"),
        count("*").alias("question_copies"),
    )
    pair_counts = question_texts.join(
        count_copies(labels, "question_id", "label"), "question_id"
    ).select(
        "question_id",
        "label",
        *cleaned_columns(),
        expr("copies * question_copies AS copies"),
    )
    is_large_group = col("copies") > COPIES_PER_CHUNK
    small_group_rows = (
        pair_counts.filter(~is_large_group)
        .selectExpr("*", "explode(sequence(1L, copies)) AS copy")
        .drop("copies", "copy")
    )
    return small_group_rows.unionByName(
        repeat_rows(pair_counts.filter(is_large_group), ["question_id", "label"])
    )


def build_positive_dataset(
    questions: DataFrame, reasons: DataFrame, allow_list: str | None = None
) -> DataFrame:
    """Label deleted questions with their verbatim deletion reason. Without an allow-list, include every reason."""
    reason_filter = (
        col("reason").isNotNull() if allow_list is None else is_allow_listed(allow_list)
    )
    label = concat(lit(LABEL_PREFIX), "reason").alias("label")
    return label_questions(
        questions, reasons.filter(reason_filter).select("question_id", label)
    )


def build_approved_negatives(
    questions: DataFrame, premoderation: DataFrame
) -> DataFrame:
    """Label approved, live questions of any age as negatives, with one row per approval."""
    approvals = premoderation.filter(IS_APPROVAL).select(
        "question_id", lit(NEGATIVE_LABEL).alias("label")
    )
    return label_questions(questions.filter(IS_LIVE), approvals)


def build_curated_negatives(
    warehouse: Warehouse, rules: CurationRules = CurationRules()
) -> DataFrame:
    """Build deduplicated negatives from curated questions. Approvals are ignored, so their table isn't read."""
    filtered_warehouse = warehouse.replace(
        questions=warehouse.questions.filter(rules.is_recent()),
        premoderation=create_local_df(warehouse.spark, [], PREMODERATION.schema),
    )
    return build_negative_dataset(filtered_warehouse, rules)


def build_negative_dataset(
    warehouse: Warehouse, rules: CurationRules = CurationRules()
) -> DataFrame:
    """Build deduplicated negatives from questions that are approved, curated or both.

    The rules are evaluated on ids and flags only, to avoid shuffling the text of unselected questions.
    """
    legitimate_ids = materialize(
        get_legitimate_questions(warehouse, rules).select("question_id"),
        "legitimate-ids",
    )
    candidates = prefilter(
        warehouse.questions.filter(IS_LIVE), "id", legitimate_ids, among="question_id"
    )
    return label_as_negatives(
        deduplicate_questions(candidates).join(legitimate_ids, "question_id")
    )


def label_as_negatives(questions: DataFrame) -> DataFrame:
    """Clean each question's text and label it as legitimate."""
    return questions.select(
        "question_id", lit(NEGATIVE_LABEL).alias("label"), *cleaned_columns()
    )


def merge_datasets(labelled_questions: DataFrame) -> DataFrame:
    """Merge positive and negative rows into one example per question; positive labels take precedence."""
    return labelled_questions.groupBy(col("question_id").alias("row_id")).agg(
        F.max(concat_title_and_body("decoded_title", "decoded_body")).alias(
            "question_text"
        ),
        F.max((col("label") != NEGATIVE_LABEL).cast("int")).alias("target"),
    )


def select_training_questions(
    warehouse: Warehouse,
    allow_list: str = DEFAULT_POSITIVES,
    rules: CurationRules = CurationRules(),
) -> DataFrame:
    """Return the ``assess_questions`` rows in either export, with their ``target``; positives take precedence."""
    positive_ids = (
        warehouse.reasons.filter(is_allow_listed(allow_list))
        .select("question_id")
        .distinct()
    )
    return (
        assess_questions(warehouse, rules)
        .join(positive_ids.withColumn("target", lit(1)), "question_id", "left")
        .filter("target = 1 OR legitimate")
        .fillna({"target": 0})
    )


def build_training_examples(
    warehouse: Warehouse,
    allow_list: str = DEFAULT_POSITIVES,
    rules: CurationRules = CurationRules(),
) -> DataFrame:
    """Build the ``merge_datasets`` result for both exports directly from the warehouse, shuffling the text once."""
    training_questions = select_training_questions(warehouse, allow_list, rules)
    return training_questions.select(
        col("question_id").alias("row_id"), question_text(), "target"
    )


def build_examples_for_reasons(
    warehouse: Warehouse, reasons: Sequence[str], rules: CurationRules = CurationRules()
) -> DataFrame:
    """Return questions that exactly match one of ``reasons`` or are ``legitimate``, cleaning each only once."""
    reasons_by_question = (
        warehouse.reasons.filter(col("reason").isin(list(reasons)))
        .groupBy("question_id")
        .agg(collect_set("reason").alias("reasons"))
    )
    return (
        assess_questions(warehouse, rules)
        .join(reasons_by_question, "question_id", "left")
        .filter("reasons IS NOT NULL OR legitimate")
        .select(
            col("question_id").alias("row_id"), question_text(), "reasons", "legitimate"
        )
    )


def derive_moderation_labels(
    questions: DataFrame,
    reasons: DataFrame,
    premoderation: DataFrame,
    allow_list: str = DEFAULT_POSITIVES,
) -> DataFrame:
    """Derive ``target`` from moderator decisions: 1 for an allow-listed reason, otherwise 0 if live and approved."""
    deletions = reasons.filter(is_allow_listed(allow_list)).select(
        "question_id", lit(1).alias("target")
    )
    approvals = premoderation.filter(IS_APPROVAL).select(
        "question_id", lit(0).alias("target")
    )
    return (
        deletions.unionByName(approvals)
        .groupBy("question_id")
        .agg(F.max("target").alias("target"))
        .join(deduplicate_questions(questions), "question_id")
        .filter(f"target = 1 OR {IS_LIVE}")
        .select("question_id", "target")
    )
