"""Pretrained word vectors: validation, mean pooling, and alignment to a new vocabulary."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    arrow_udf,
    col,
    expr,
    lit,
    size,
    when,
)

from modsift.functions.sequences import PADDING_ID
from modsift.operators.vocabulary import MAX_FEATURES
from modsift.sources.scratch import create_local_df

log = logging.getLogger(__name__)

DIMENSION = 300
MAX_MATRIX_BYTES = 1 << 30
ROWS_PER_SUM = 64


def _vector_status(dimension: int) -> Column:
    # array_contains returns null instead of false when there is no match and the array has a null element.
    has_non_finite = " OR ".join(
        f"array_contains(vector, float('{x}'))" for x in ("NaN", "inf", "-inf")
    )
    return (
        when(col("vector").isNull(), "missing")
        .when(size("vector") != dimension, "wrong_length")
        .when(expr(f"nvl({has_non_finite}, true)"), "not_finite")
        .otherwise("ok")
    )


def _vector_or_zeros(is_valid: Column, dimension: int) -> Column:
    return when(is_valid, col("vector")).otherwise(
        array_repeat(lit(0).cast("float"), dimension)
    )


def _with_vector_status(
    vectors: DataFrame, max_features: int, dimension: int
) -> DataFrame:
    return (
        vectors.filter(col("token_id").between(0, max_features - 1))
        .withColumn("status", _vector_status(dimension))
        .select(
            "token_id",
            "status",
            _vector_or_zeros(col("status") == "ok", dimension).alias("vector"),
        )
    )


def validate_vectors(
    vectors: DataFrame, max_features: int = MAX_FEATURES, dimension: int = DIMENSION
) -> DataFrame:
    """Return each token id below ``max_features`` with its ``status``, zero-filling missing or invalid vectors."""
    missing_ids = (
        vectors.sparkSession.range(max_features)
        .toDF("token_id")
        .join(vectors, "token_id", "left_anti")
    )
    return _with_vector_status(
        vectors.unionByName(missing_ids, allowMissingColumns=True),
        max_features,
        dimension,
    )


def build_embedding_matrix(
    vectors: DataFrame, max_features: int = MAX_FEATURES, dimension: int = DIMENSION
) -> np.ndarray:
    """Collect the validated vectors into an embedding matrix of fixed shape ``(max_features, dimension)``."""
    if 4 * max_features * dimension > MAX_MATRIX_BYTES:
        raise ValueError(
            f"a {max_features} by {dimension} matrix is too large to send to every executor"
        )
    vector_table = (
        _with_vector_status(vectors, max_features, dimension)
        .limit(max_features + 1)
        .toArrow()
    )
    if len(vector_table["token_id"].unique()) < vector_table.num_rows:
        raise ValueError("the word vectors repeat a token id")
    status_counts = Counter(vector_table["status"].to_pylist()) + Counter(
        missing=max_features - vector_table.num_rows
    )
    if status_counts["wrong_length"] and not status_counts["ok"]:
        raise ValueError(f"no word vector has {dimension} values")
    log.info("word vectors by status: %s", dict(status_counts))
    matrix = np.zeros((max_features, dimension), np.float32)
    values = vector_table["vector"].combine_chunks().flatten().to_numpy()
    matrix[vector_table["token_id"].to_numpy()] = values.reshape(-1, dimension)
    return matrix


def make_mean_pooler(
    spark: SparkSession, matrix: np.ndarray
) -> Callable[[pa.Array], pa.Array]:
    """Return an executor-side function that maps a batch of padded sequences to their mean word vectors."""
    masked_matrix = matrix.copy()
    masked_matrix[PADDING_ID] = 0
    broadcast_matrix = spark.sparkContext.broadcast(masked_matrix)

    def mean_pool(sequences: pa.Array) -> pa.Array:
        token_ids = sequences.flatten().to_numpy().reshape(len(sequences), -1)
        lengths = np.count_nonzero(token_ids, axis=1)
        means = np.empty((len(token_ids), broadcast_matrix.value.shape[1]))
        # Batch sequences of similar length to skip their padding and keep the working set in the CPU cache.
        for row_indices in np.array_split(
            np.argsort(lengths), len(token_ids) // ROWS_PER_SUM + 1
        ):
            trimmed_ids = token_ids[row_indices].T[token_ids[row_indices].any(axis=0)]
            means[row_indices] = broadcast_matrix.value[trimmed_ids].sum(
                axis=0, dtype=np.float64
            ) / np.maximum(lengths[row_indices, None], 1)
        return pa.ListArray.from_arrays(
            np.arange(0, means.size + 1, means.shape[1], np.int32), means.ravel()
        )

    return mean_pool


def embed_sequences(sequences: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Add ``used_tokens`` and ``features``, the mean word vector of ``padded`` (zeros for an empty sequence)."""
    mean_pool_udf = arrow_udf(
        make_mean_pooler(sequences.sparkSession, matrix), "array<double>"
    )
    token_count = size(array_remove("padded", PADDING_ID))
    return sequences.withColumns(
        {"used_tokens": token_count, "features": mean_pool_udf("padded")}
    )


def align_vectors(
    vocabulary: DataFrame,
    old_tokenizer: DataFrame,
    old_vectors: DataFrame,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Remap pretrained vectors to a new vocabulary's token ids, using zeros for tokens with no valid vector."""
    padding_row = create_local_df(
        vocabulary.sparkSession, [(None, PADDING_ID)], "token string, token_id bigint"
    )
    return (
        vocabulary.select("token", "token_id")
        .unionByName(padding_row)
        .join(old_tokenizer.selectExpr("token", "token_id AS old_id"), "token", "left")
        .join(old_vectors.selectExpr("token_id AS old_id", "vector"), "old_id", "left")
        .withColumn("pretrained", _vector_status(dimension) == "ok")
        .select(
            "token_id",
            "token",
            "pretrained",
            _vector_or_zeros(col("pretrained"), dimension).alias("vector"),
        )
    )
