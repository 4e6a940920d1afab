"""Queries that select, clean and label questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modsift.functions.times import timestamp_ntz_literal
from modsift.operators import evidence, labelling, questions
from modsift.operators.catalogue import DEFAULT_POSITIVES
from modsift.plans.common import with_terms
from modsift.sources.folders import replace_table
from modsift.sources.scratch import new_scratch_folder
from modsift.sources.tables import Warehouse

DECODE_STORED_TEXT_SQL = """
    SELECT DISTINCT id AS answer_id, coalesce(try(decode(body)), '') AS decoded_body,
        CASE WHEN body IS NULL THEN 'missing' WHEN try(decode(body)) IS NULL THEN 'invalid' ELSE 'ok' END AS status
    FROM ask_answer"""


def decode_stored_text(spark: SparkSession, tables: str) -> DataFrame:
    """Decode binary answer bodies to text, flagging invalid values without failing the query."""
    return questions.decode_answers(Warehouse(spark, tables).answers)


CLEAN_QUESTION_TEXT_SQL = with_terms("FROM cleaned")


def clean_question_text(spark: SparkSession, tables: str) -> DataFrame:
    """Lowercase question titles and bodies and strip markup, entities, links and punctuation."""
    return questions.clean_questions(Warehouse(spark, tables).questions)


RECENT_LIVE_QUESTIONS_SQL = """
    SELECT id AS question_id, stripped_title, title, body, created_at FROM ask_question
    WHERE is_deleted = 0 AND created_at > TIMESTAMP '2019-01-01'"""


def recent_live_questions(spark: SparkSession, tables: str) -> DataFrame:
    """Select non-deleted questions created after the cut-off, using parameterised SQL on the warehouse views."""
    statement = """
        SELECT id AS question_id, stripped_title, title, body, created_at FROM ask_question
        WHERE is_deleted = 0 AND created_at > :cut_off"""
    return Warehouse(spark, tables).sql(
        statement,
        {"cut_off": timestamp_ntz_literal(evidence.CurationRules().created_after)},
    )


WELL_RATED_ANSWERS_SQL = """
    SELECT r.question_id, answer_id, value FROM ask_answer_rating r JOIN ask_answer a ON a.id = answer_id
    WHERE is_deleted = 0 AND value >= 0.7 AND NOT isnan(value)"""


def well_rated_answers(spark: SparkSession, tables: str) -> DataFrame:
    """Join non-deleted answers to ratings that meet the threshold, to identify well-answered questions."""
    warehouse = Warehouse(spark, tables)
    return evidence.get_well_rated_answers(warehouse.answers, warehouse.ratings)


QUESTION_TAG_LISTS_SQL = with_terms(
    "SELECT question_id, list(tag ORDER BY tag) AS tags FROM ordinary_links GROUP BY question_id"
)


def question_tag_lists(spark: SparkSession, tables: str) -> DataFrame:
    """List each question's tags, excluding those on the stop list of sensitive topics."""
    warehouse = Warehouse(spark, tables)
    return evidence.build_tag_lists(warehouse.question_tags, warehouse.tags)


TOP_RATED_ANSWERS_SQL = f"""
    SELECT question_id, answer_id, value,
        (rank() OVER (PARTITION BY question_id ORDER BY value DESC))::INT AS rating_rank, tags
    FROM ({RECENT_LIVE_QUESTIONS_SQL}) JOIN ({WELL_RATED_ANSWERS_SQL}) USING (question_id)
    JOIN ({QUESTION_TAG_LISTS_SQL}) USING (question_id)
    QUALIFY rating_rank <= 3"""


def top_rated_answers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top three ratings, including ties, per recent, non-deleted question with a non-sensitive tag."""
    return evidence.get_top_rated_answers(Warehouse(spark, tables))


APPROVED_NEGATIVES_SQL = with_terms("""
    SELECT question_id, '__label__legit' AS label, decoded_title, decoded_body
    FROM cleaned_rows JOIN svcpremoderation_question USING (question_id)
    WHERE is_deleted = 0 AND resolve_status = 'Approved'""")


def approved_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Build negative examples from non-deleted questions that a moderator approved."""
    warehouse = Warehouse(spark, tables)
    return labelling.build_approved_negatives(
        warehouse.questions, warehouse.premoderation
    )


CURATED_NEGATIVES_SQL = with_terms(
    "FROM negative_rows WHERE question_id IN (SELECT question_id FROM assessed WHERE curated)"
)


def curated_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Build negative examples from recent, non-deleted questions with a well-rated answer and a non-sensitive tag."""
    return labelling.build_curated_negatives(Warehouse(spark, tables))


NEGATIVE_DATASET_SQL = with_terms("FROM negative_rows")


def negative_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rows selected for the negative export, without row-count validation."""
    return labelling.build_negative_dataset(Warehouse(spark, tables))


POSITIVE_DATASET_SQL = with_terms(
    "SELECT * EXCLUDE (reason) FROM positive_rows WHERE lower(reason) = 'contact-request'"
)


def positive_dataset(spark: SparkSession, tables: str) -> DataFrame:
    """Return the rows selected for the positive export, without row-count validation."""
    warehouse = Warehouse(spark, tables)
    return labelling.build_positive_dataset(
        warehouse.questions, warehouse.reasons, DEFAULT_POSITIVES
    )


LABEL_ALL_DELETION_REASONS_SQL = with_terms(
    "SELECT * EXCLUDE (reason) FROM positive_rows"
)


def label_all_deletion_reasons(spark: SparkSession, tables: str) -> DataFrame:
    """Build positive examples for all deletion reasons."""
    warehouse = Warehouse(spark, tables)
    return labelling.build_positive_dataset(warehouse.questions, warehouse.reasons)


TRAINING_EXAMPLES_SQL = with_terms("""
    SELECT question_id AS row_id, trim(decoded_title || ' ' || decoded_body) AS question_text,
        max((label <> '__label__legit')::INT) AS target
    FROM (FROM positive_rows WHERE lower(reason) = 'contact-request' UNION ALL BY NAME FROM negative_rows)
    GROUP BY ALL""")


def training_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Write contact requests and legitimate questions to a single table with one label per question."""
    return replace_table(
        labelling.build_training_examples(Warehouse(spark, tables)),
        new_scratch_folder(spark, "examples"),
    )
