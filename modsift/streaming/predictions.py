"""Streaming jobs that encode and score incoming questions and monitor the deployed models.

A duplicate question may arrive months late, so deduplication uses the stored ids instead of a watermark.
Each micro-batch reuses the batch operators, so any bundle that can score a table can also score a stream.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from modsift.functions.scores import OPERATING_THRESHOLD, predicted_class
from modsift.functions.sequences import PaddingConfig
from modsift.jobs.deployment import DeploymentRegistry
from modsift.models.bundle import Bundle
from modsift.operators.bloom import prefilter
from modsift.operators.predictions import daily_confusion_counts, get_scored_examples
from modsift.operators.questions import question_text
from modsift.operators.vocabulary import Vocabulary
from modsift.sources.folders import Location
from modsift.sources.keyed_table import KeyedTable
from modsift.sources.tables import QUESTIONS, SCORES
from modsift.streaming.runner import StreamRunner, read_batches

CONFUSION_SCHEMA = (
    "build_number string, score_date date, "
    "true_positives bigint, false_positives bigint, false_negatives bigint, true_negatives bigint"
)


def _get_new_question_texts(questions: DataFrame, output_path: Location) -> DataFrame:
    """Return the cleaned text of questions not yet stored. Markup is stripped before any shuffle or Python step."""
    stored_ids = read_batches(questions.sparkSession, output_path, "question_id bigint")
    texts = questions.select(
        col("id").alias("question_id"), question_text()
    ).dropDuplicates(["question_id"])
    return texts.join(
        prefilter(stored_ids, "question_id", questions, among="id"),
        "question_id",
        "left_anti",
    )


def _classify_texts(texts: DataFrame, bundle: Bundle, threshold: float) -> DataFrame:
    scores = bundle.score(texts, "question_id")
    return scores.select(
        "question_id", "score", predicted_class(threshold=threshold).alias("y_pred")
    )


def stream_sequences(
    vocabulary: Vocabulary,
    input_path: Location,
    output_path: Location,
    runner: StreamRunner,
    padding: PaddingConfig = PaddingConfig(),
) -> StreamingQuery:
    """Encode each incoming question as a ``padded`` model input and write it exactly once."""

    def encode_batch(questions: DataFrame) -> DataFrame:
        return vocabulary.encode_padded(
            _get_new_question_texts(questions, output_path), padding, "question_id"
        ).drop("question_text")

    return runner.append(
        runner.read(vocabulary.table.sparkSession, input_path, QUESTIONS),
        output_path,
        encode_batch,
    )


def stream_scores(
    spark: SparkSession,
    bundle_path: Location,
    input_path: Location,
    output_path: Location,
    runner: StreamRunner,
    threshold: float = OPERATING_THRESHOLD,
) -> StreamingQuery:
    """Write each incoming question's ``score`` and predicted class ``y_pred`` exactly once."""
    bundle = Bundle.load(spark, bundle_path)

    def score_batch(questions: DataFrame) -> DataFrame:
        return _classify_texts(
            _get_new_question_texts(questions, output_path), bundle, threshold
        )

    return runner.append(
        runner.read(spark, input_path, QUESTIONS), output_path, score_batch
    )


def stream_production_scores(
    registry: DeploymentRegistry,
    input_path: Location,
    output_path: Location,
    runner: StreamRunner,
    threshold: float = OPERATING_THRESHOLD,
) -> StreamingQuery:
    """Score each question once, on first arrival, with the current production build and record the build number.

    A new deployment takes effect from the next micro-batch, without a restart.
    """
    load_bundle = lru_cache(maxsize=1)(registry.bundle)

    def score_batch(questions: DataFrame) -> DataFrame:
        build_number = registry.build()
        predictions = _classify_texts(
            _get_new_question_texts(questions, output_path),
            load_bundle(build_number),
            threshold,
        )
        return predictions.withColumn("build_number", lit(build_number))

    return runner.append(
        runner.read(registry.archive.spark, input_path, QUESTIONS),
        output_path,
        score_batch,
    )


def open_confusion_table(spark: SparkSession, path: Location) -> KeyedTable:
    """Open the table of confusion counts that ``stream_confusion`` maintains at ``path``."""
    return KeyedTable(
        spark, path, CONFUSION_SCHEMA, ["build_number", "score_date"], F.sum
    )


def stream_confusion(
    examples: DataFrame,
    input_path: Location,
    output_path: Location,
    runner: StreamRunner,
    threshold: float = OPERATING_THRESHOLD,
) -> StreamingQuery:
    """Incrementally update each build's daily confusion counts from incoming prediction logs.

    Each micro-batch adds its counts to the affected dates, however late the data is. The table tracks how
    many batches have been applied, so a batch replayed after a restart is not double-counted.
    """

    def upsert_batch(scores: DataFrame, batch_id: int) -> None:
        table = open_confusion_table(scores.sparkSession, output_path)
        if batch_id >= table.upserts_done():
            candidate_examples = prefilter(examples, "row_id", scores)
            table.upsert(
                daily_confusion_counts(
                    get_scored_examples(scores, candidate_examples), threshold
                )
            )

    return runner.start(
        runner.read(examples.sparkSession, input_path, SCORES),
        output_path,
        upsert_batch,
    )
