"""Queries that profile, split and balance the labelled examples."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from modsift.functions.text import word_count
from modsift.jobs.features import write_training_sets
from modsift.operators import profiling, sampling
from modsift.operators.vocabulary import Vocabulary
from modsift.plans.common import word_count_sql
from modsift.sources.scratch import new_scratch_folder, create_local_df
from modsift.sources.tables import EXAMPLES, QUESTIONS, TOKENIZER, read_table

log = logging.getLogger(__name__)

PREVIEW_EXAMPLES_SQL = "SELECT row_id, question_text, target FROM question_examples ORDER BY row_id LIMIT 5"


def preview_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first five examples ordered by row id."""
    return read_table(spark, tables, EXAMPLES).orderBy("row_id").limit(5)


CLASS_BALANCE_SQL = """
    SELECT count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
        count(*) - positives - negatives AS unlabelled, negatives / nullif(positives, 0) AS negatives_per_positive
    FROM question_examples"""


def class_balance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the example count per class and the imbalance ratio that upsampling must correct."""
    return sampling.class_counts(read_table(spark, tables, EXAMPLES))


EXAMPLE_WORD_COUNTS_SQL = f"SELECT row_id, {word_count_sql('question_text')} AS word_count FROM question_examples"


def example_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count the words in each example."""
    return read_table(spark, tables, EXAMPLES).select(
        "row_id", word_count("question_text").alias("word_count")
    )


DESCRIBE_TEXT_LENGTHS_SQL = f"""
    SELECT count(word_count) AS texts, avg(word_count) AS mean_words, stddev_samp(word_count) AS stddev_words,
        min(word_count) AS min_words, quantile_cont(word_count, 0.25) AS p25,
        quantile_cont(word_count, 0.5) AS p50, quantile_cont(word_count, 0.75) AS p75, max(word_count) AS max_words
    FROM ({EXAMPLE_WORD_COUNTS_SQL})"""


def describe_text_lengths(spark: SparkSession, tables: str) -> DataFrame:
    """Compute word-count summary statistics for the examples, used to choose the sequence length."""
    return profiling.describe_lengths(read_table(spark, tables, EXAMPLES))


def approx_length_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate word-count quantiles of examples, titles and bodies to check if one sequence length fits all."""
    examples = read_table(spark, tables, EXAMPLES).selectExpr(
        "'examples' AS source", "question_text AS text"
    )
    questions = read_table(spark, tables, QUESTIONS).selectExpr(
        "stack(2, 'titles', title, 'bodies', body) AS (source, text)"
    )
    return profiling.length_quantiles(examples.unionByName(questions))


def split_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Assign the labelled examples to reproducible random training, validation and test splits."""
    return sampling.split_examples(read_table(spark, tables, EXAMPLES)).select(
        "row_id", "target", "split"
    )


def upsample_positives(spark: SparkSession, tables: str) -> DataFrame:
    """Sample positives with replacement to match the negative count; return no rows if a class is empty."""
    try:
        return sampling.upsample(read_table(spark, tables, EXAMPLES))
    except sampling.EmptyClassError as error:
        log.warning("nothing is sampled, because %s", error)
        return create_local_df(spark, [], f"sample_id bigint, {EXAMPLES.schema}")


def prepare_training_sets(spark: SparkSession, tables: str) -> DataFrame:
    """Write model-ready training, validation and test sets, and return each example's occurrence count."""
    vocabulary = Vocabulary(read_table(spark, tables, TOKENIZER))
    return write_training_sets(
        read_table(spark, tables, EXAMPLES),
        vocabulary,
        new_scratch_folder(spark, "sets"),
    )
