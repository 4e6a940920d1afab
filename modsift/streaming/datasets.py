"""Incrementally update the labelled datasets as moderation decisions and ratings arrive.

Each micro-batch uses the same operators as the batch export, so both produce the same rows. It reloads
the warehouse to pick up newly loaded data and reads only the relevant id range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from modsift.operators.bloom import prefilter
from modsift.operators.catalogue import DEFAULT_POSITIVES, is_allow_listed
from modsift.operators.evidence import (
    IS_APPROVAL,
    CurationRules,
    filter_good_ratings,
    get_legitimate_questions,
)
from modsift.operators.labelling import (
    LABELLED_QUESTIONS_SCHEMA,
    label_as_negatives,
    build_positive_dataset,
)
from modsift.operators.skew import find_hot_keys, skew_join
from modsift.sources.folders import Location, replace_table
from modsift.sources.scratch import new_scratch_folder
from modsift.sources.tables import PREMODERATION, RATINGS, REASONS, Warehouse
from modsift.streaming.runner import StreamRunner, read_batches


def read_streamed_dataset(spark: SparkSession, path: Location) -> DataFrame:
    """Read the labelled rows that a stream has committed to ``path``."""
    return read_batches(spark, path, LABELLED_QUESTIONS_SCHEMA)


def stream_positives(
    spark: SparkSession,
    warehouse_root: Location,
    reasons_path: Location,
    output_path: Location,
    runner: StreamRunner,
    allow_list: str = DEFAULT_POSITIVES,
) -> StreamingQuery:
    """Append positive examples as deletion reason files arrive in ``reasons_path``."""

    def build_positives(reasons: DataFrame) -> DataFrame:
        return build_positive_dataset(
            Warehouse(reasons.sparkSession, warehouse_root).questions, reasons
        )

    return runner.append(
        runner.read(spark, reasons_path, REASONS).filter(is_allow_listed(allow_list)),
        output_path,
        build_positives,
    )


def stream_negatives(
    spark: SparkSession,
    warehouse_root: Location,
    approvals_path: Location,
    ratings_path: Location,
    output_path: Location,
    runner: StreamRunner,
    rules: CurationRules = CurationRules(),
) -> StreamingQuery:
    """Append each question to the negative dataset when an approval or a rating first qualifies it.

    Both streams are unioned into one query, so there is a single writer. Deduplication uses the ids
    already in the output, so late data is never dropped and no separate state store is needed.

    A micro-batch's ids are reused by several steps, so they are materialized as two intermediate tables:
    all incoming ids, and those not yet in the output. Each micro-batch overwrites both tables.
    """
    scratch_folder = new_scratch_folder(spark, "negative-batch")

    def build_new_negatives(batch_df: DataFrame) -> DataFrame:
        warehouse = Warehouse(batch_df.sparkSession, warehouse_root)
        # Deduplicate: one approval, or an answer's highest rating, is enough to decide if a question qualifies.
        deduped_df = batch_df.groupBy("question_id", "answer_id", "resolve_status").agg(
            F.max("value").alias("value")
        )
        incoming_df = replace_table(deduped_df, scratch_folder / "arrived")
        existing_ids = prefilter(
            read_streamed_dataset(warehouse.spark, output_path).select("question_id"),
            "question_id",
            incoming_df,
        )
        new_df = skew_join(
            incoming_df,
            existing_ids,
            ["question_id"],
            find_hot_keys(incoming_df, "question_id"),
            "left_anti",
        )
        candidates_df = replace_table(new_df, scratch_folder / "unstored")
        batch_warehouse = warehouse.replace(
            premoderation=candidates_df,
            ratings=candidates_df,
            questions=prefilter(
                warehouse.questions, "id", candidates_df, among="question_id"
            ),
            question_tags=prefilter(
                warehouse.question_tags, "question_id", candidates_df
            ),
            answers=prefilter(
                warehouse.answers, "id", candidates_df, among="answer_id"
            ),
        )
        return label_as_negatives(get_legitimate_questions(batch_warehouse, rules))

    approvals = runner.read(spark, approvals_path, PREMODERATION).filter(IS_APPROVAL)
    ratings = filter_good_ratings(
        runner.read(spark, ratings_path, RATINGS), rules.min_rating
    )
    events = approvals.unionByName(ratings, allowMissingColumns=True).drop("created_at")
    return runner.append(events, output_path, build_new_negatives)
