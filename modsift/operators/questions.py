"""Deduplication, decoding and text cleaning for questions and answers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from modsift.functions.text import clean_text, concat_title_and_body, try_decode


def deduplicate_questions(questions: DataFrame) -> DataFrame:
    """Return one row per ``question_id``.

    Rows with the same id are exact duplicates. They are deduplicated map-side before the shuffle,
    and a downstream join on the id does not need to shuffle the text again.
    """
    return questions.withColumnRenamed("id", "question_id").dropDuplicates(
        ["question_id"]
    )


def cleaned_columns() -> list[Column]:
    """Return the ``decoded_title`` and ``decoded_body`` expressions for a question row."""
    return [
        clean_text(col(column)).alias(f"decoded_{column}")
        for column in ("title", "body")
    ]


def question_text() -> Column:
    """Build the classifier input ``question_text`` from the cleaned title and body."""
    return concat_title_and_body(
        clean_text(col("title")), clean_text(col("body"))
    ).alias("question_text")


def clean_questions(questions: DataFrame) -> DataFrame:
    """Deduplicate questions by id and clean their titles and bodies."""
    return deduplicate_questions(questions).select("question_id", *cleaned_columns())


def decode_answers(
    answers: DataFrame, decoder: Callable[[bytes], str] | None = None
) -> DataFrame:
    """Deduplicate and decode answers. ``status`` is 'ok', 'missing' or 'invalid'; the last two get empty text."""
    decoded = answers.dropDuplicates(["id"]).withColumn(
        "text", try_decode(col("body"), decoder)
    )
    return decoded.selectExpr(
        "id AS answer_id",
        "coalesce(text, '') AS decoded_body",
        "CASE WHEN body IS NULL THEN 'missing' WHEN text IS NULL THEN 'invalid' ELSE 'ok' END AS status",
    )
