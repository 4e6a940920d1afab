"""Queries on tokens, vocabularies, padded sequences and word vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modsift.functions.sequences import PaddingConfig, pad_sequence
from modsift.jobs.features import refit_embeddings
from modsift.operators import embeddings, profiling, vocabulary
from modsift.operators.partitioning import repartition_to_cores
from modsift.operators.questions import deduplicate_questions, question_text
from modsift.plans.common import with_terms
from modsift.sources.folders import replace_table
from modsift.sources.scratch import new_scratch_folder
from modsift.sources.tables import (
    EXAMPLES,
    QUESTIONS,
    TOKENIZER,
    WORD_VECTORS,
    read_table,
)


def _load_vocabulary(spark: SparkSession, tables: str) -> vocabulary.Vocabulary:
    return vocabulary.Vocabulary(read_table(spark, tables, TOKENIZER))


def _read_question_texts(spark: SparkSession, tables: str) -> DataFrame:
    return deduplicate_questions(read_table(spark, tables, QUESTIONS)).select(
        question_text()
    )


FIT_VOCABULARY_SQL = with_terms("FROM fitted_vocabulary")


def fit_vocabulary(spark: SparkSession, tables: str) -> DataFrame:
    """Fit a vocabulary of the examples' most frequent tokens, with ids from 1, and save it as a tokenizer table."""
    fitted_vocab = vocabulary.fit_vocabulary(read_table(spark, tables, EXAMPLES))
    return replace_table(fitted_vocab, new_scratch_folder(spark, "vocabulary"))


TEXTS_TO_SEQUENCES_SQL = with_terms("SELECT row_id, ids AS token_ids FROM example_ids")


def texts_to_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Encode each example as a sequence of in-vocabulary token ids, preserving token order."""
    encoded = _load_vocabulary(spark, tables).encode(
        read_table(spark, tables, EXAMPLES)
    )
    return encoded.select("row_id", "token_ids")


PAD_EXAMPLE_SEQUENCES_SQL = with_terms("""
    SELECT row_id, (repeat([0], 50) || ids[1:50])[-50:] AS padded,
        list_resize(ids[greatest(len(ids) - 49, 1):], 50, 0) AS padded_opposite
    FROM example_ids""")


def pad_example_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pad or truncate each example to 50 token ids, on both the default and the opposite sides."""
    encoded = _load_vocabulary(spark, tables).encode(
        read_table(spark, tables, EXAMPLES)
    )
    return encoded.select(
        "row_id",
        pad_sequence("token_ids").alias("padded"),
        pad_sequence(
            "token_ids", PaddingConfig(padding="post", truncating="pre")
        ).alias("padded_opposite"),
    )


SEQUENCE_LENGTH_COVERAGE_SQL = with_terms(
    """
    SELECT maxlen, count(*) FILTER (len(ids) > maxlen) AS truncated_examples,
        coalesce(sum(len(ids[1:maxlen])), 0)::BIGINT AS kept_ids,
        coalesce(sum(len(ids)), 0)::BIGINT - kept_ids AS cut_ids, maxlen * count(ids) - kept_ids AS padding_slots
    FROM (SELECT unnest([10, 25, 50, 100, 200]) AS maxlen) LEFT JOIN example_ids ON true GROUP BY maxlen"""
)


def sequence_length_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Compare truncation and padding across candidate sequence lengths."""
    return profiling.length_coverage(
        read_table(spark, tables, EXAMPLES), _load_vocabulary(spark, tables)
    )


VOCABULARY_COVERAGE_SQL = with_terms("""
    SELECT status, count(DISTINCT token) AS distinct_tokens, count(token) AS occurrences,
        count(DISTINCT row_id) AS examples, count(token) / nullif(sum(count(token)) OVER (), 0) AS share
    FROM (SELECT unnest(['kept', 'beyond_limit', 'unknown']) AS status)
    LEFT JOIN (FROM example_tokens LEFT JOIN tokenizer_words USING (token)) ON status = CASE
        WHEN token_id BETWEEN 1 AND 9999 THEN 'kept' WHEN token_id IS NULL THEN 'unknown' ELSE 'beyond_limit' END
    GROUP BY status""")


def vocabulary_coverage(spark: SparkSession, tables: str) -> DataFrame:
    """Measure the saved tokenizer's coverage of the current examples, to decide whether it needs refitting."""
    return profiling.vocabulary_coverage(
        read_table(spark, tables, EXAMPLES), read_table(spark, tables, TOKENIZER)
    )


def approx_vocabulary_size(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct token counts for the examples and warehouse questions, to choose a vocabulary size."""
    sources = {
        "examples": read_table(spark, tables, EXAMPLES),
        "questions": _read_question_texts(spark, tables),
    }
    return profiling.vocabulary_sizes(sources)


def approx_frequent_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Find frequent tokens in the warehouse questions and flag those in the saved vocabulary."""
    return (
        profiling.find_frequent_tokens(_read_question_texts(spark, tables))
        .join(_load_vocabulary(spark, tables).table, "token", "left")
        .select("token", "estimated_count", col("token_id").isNotNull().alias("known"))
    )


LOAD_WORD_VECTORS_SQL = with_terms(
    """
    SELECT token_id,
        CASE WHEN stored.vector IS NULL THEN 'missing' WHEN len(stored.vector) <> 300 THEN 'wrong_length'
             WHEN sound.vector IS NULL THEN 'not_finite' ELSE 'ok' END AS status,
        coalesce(sound.vector, repeat([0::FLOAT], 300)) AS vector
    FROM range(10000) matrix(token_id)
    LEFT JOIN word_vectors stored USING (token_id) LEFT JOIN sound_vectors sound USING (token_id)"""
)


def load_word_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Load the pretrained vectors as a complete matrix, flagging and zero-filling missing or invalid rows."""
    return embeddings.validate_vectors(read_table(spark, tables, WORD_VECTORS))


EMBED_EXAMPLES_SQL = with_terms("""
    SELECT row_id, len(ids[1:50])::INT AS used_tokens, coalesce(features, repeat([0::DOUBLE], 300)) AS features
    FROM example_ids LEFT JOIN (
        SELECT row_id, list(mean ORDER BY axis) AS features FROM (
            SELECT row_id, axis, sum(element::DOUBLE / used) AS mean FROM (
                SELECT row_id, used, unnest(vector) AS element, generate_subscripts(vector, 1) AS axis
                FROM (SELECT row_id, len(ids[1:50]) AS used, unnest(ids[1:50]) AS token_id FROM example_ids)
                JOIN sound_vectors USING (token_id))
            GROUP BY ALL)
        GROUP BY row_id) USING (row_id)""")


def embed_examples(spark: SparkSession, tables: str) -> DataFrame:
    """Embed each example by mean-pooling the pretrained vectors of its first 50 in-vocabulary tokens."""
    embedding_matrix = embeddings.build_embedding_matrix(
        read_table(spark, tables, WORD_VECTORS)
    )
    examples = repartition_to_cores(read_table(spark, tables, EXAMPLES), "row_id")
    embedded = embeddings.embed_sequences(
        _load_vocabulary(spark, tables).encode_padded(examples), embedding_matrix
    )
    return embedded.select("row_id", "used_tokens", "features")


ALIGN_EMBEDDING_MATRIX_SQL = with_terms(
    """
    SELECT fitted.token_id, token, vector IS NOT NULL AS pretrained,
        coalesce(vector, repeat([0::FLOAT], 300)) AS vector
    FROM (SELECT token, token_id FROM fitted_vocabulary UNION ALL SELECT NULL, 0) fitted
    LEFT JOIN (FROM tokenizer_words JOIN sound_vectors USING (token_id)) USING (token)"""
)


def align_embedding_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Refit the vocabulary and remap the pretrained vectors to the new token ids."""
    return refit_embeddings(
        read_table(spark, tables, EXAMPLES),
        read_table(spark, tables, TOKENIZER),
        read_table(spark, tables, WORD_VECTORS),
        new_scratch_folder(spark, "embeddings"),
    )
