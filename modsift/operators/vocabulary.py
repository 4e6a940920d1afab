"""Vocabulary fitting and encoding of text as token ids."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc,
    coalesce,
    col,
    desc,
    explode,
    expr,
    posexplode,
    row_number,
    xxhash64,
)

from modsift.functions.sequences import PaddingConfig, pad_sequence
from modsift.functions.text import TOKEN_SEPARATORS, prepare_tokenizer_input, tokens
from modsift.operators.skew import find_hot_keys, skew_join

MAX_FEATURES = 10_000
MAX_BROADCAST_TOKENS = 1_000_000


def count_tokens(examples: DataFrame) -> DataFrame:
    return (
        examples.select(explode(tokens("question_text")).alias("token"))
        .groupBy("token")
        .count()
    )


def fit_vocabulary(examples: DataFrame, max_features: int = MAX_FEATURES) -> DataFrame:
    """Assign ids from 1 to at most ``max_features - 1`` to the most frequent tokens; 0 is reserved for padding."""
    sort_order = [desc("count"), asc("token")]
    top_tokens = count_tokens(examples).orderBy(*sort_order).limit(max_features - 1)
    # The window runs in a single partition, but its input is bounded by the limit above.
    token_id = (
        row_number().over(Window.orderBy(*sort_order)).cast("bigint").alias("token_id")
    )
    return top_tokens.select("token", token_id, "count")


def is_model_token_id(max_features: int = MAX_FEATURES) -> Column:
    return col("token_id").between(1, max_features - 1)


class Vocabulary:
    """The subset of a tokenizer table used by a model: tokens with ids 1 to ``max_features - 1``.

    Vocabularies of up to ``max_broadcast_tokens`` tokens are broadcast, so encoding avoids a shuffle.
    Larger vocabularies fall back to a join with the exploded tokens.
    """

    def __init__(
        self,
        tokenizer: DataFrame,
        max_features: int = MAX_FEATURES,
        max_broadcast_tokens: int = MAX_BROADCAST_TOKENS,
    ):
        self.max_features = max_features
        self.table = tokenizer.filter(is_model_token_id(max_features))
        self._max_broadcast_tokens = max_broadcast_tokens

    def encode(self, df: DataFrame, key: str = "row_id") -> DataFrame:
        """Encode the in-vocabulary tokens of ``question_text``, in order, as ``token_ids``. ``key`` must be unique."""
        if self._encoder is not None:
            return df.withColumn(
                "token_ids", self._encoder(prepare_tokenizer_input("question_text"))
            )
        if df.isStreaming:
            raise ValueError(
                f"streams take vocabularies of at most {self._max_broadcast_tokens} tokens"
            )
        occurrences = df.select(
            key, posexplode(tokens("question_text")).alias("position", "token")
        )
        occurrences, token_lookup = (
            side.withColumn("token_key", xxhash64("token"))
            for side in (occurrences, self.table)
        )
        # Token frequencies are heavily skewed toward a few common words, so salt those join keys.
        sequences = (
            skew_join(
                occurrences,
                token_lookup,
                ["token_key", "token"],
                find_hot_keys(occurrences, "token_key"),
            )
            .groupBy(key)
            .agg(
                expr(
                    "sort_array(collect_list(struct(position, token_id))).token_id AS token_ids"
                )
            )
        )
        token_ids = coalesce("token_ids", array()).cast("array<int>")
        return df.join(sequences, key, "left").select(
            *df.columns, token_ids.alias("token_ids")
        )

    def encode_padded(
        self,
        df: DataFrame,
        padding: PaddingConfig = PaddingConfig(),
        key: str = "row_id",
    ) -> DataFrame:
        """Add ``padded``, the fixed-length model input. Out-of-vocabulary tokens are dropped before truncation."""
        return (
            self.encode(df, key)
            .withColumn("padded", pad_sequence("token_ids", padding))
            .drop("token_ids")
        )

    @cached_property
    def _encoder(self):
        """A UDF that encodes lowercase text as token ids, or ``None`` if the vocabulary is too large to broadcast."""
        entries = self.table.filter("token != ''").selectExpr(
            "token", "int(token_id) AS token_id"
        )
        entries = entries.limit(self._max_broadcast_tokens + 1).toArrow()
        if entries.num_rows > self._max_broadcast_tokens:
            return None
        broadcast_vocab = self.table.sparkSession.sparkContext.broadcast(
            (entries["token"].combine_chunks(), entries["token_id"].combine_chunks())
        )
        separators_to_spaces = bytes.maketrans(
            TOKEN_SEPARATORS.encode(), b" " * len(TOKEN_SEPARATORS)
        )

        @arrow_udf("array<int>")
        def encode_batch(texts: pa.Array) -> pa.Array:
            vocab_tokens, vocab_ids = broadcast_vocab.value
            # The separators are ASCII, so they can be replaced in the batch's UTF-8 buffer in one pass.
            validity, offsets, data = texts.buffers()
            normalized_data = pa.py_buffer(
                data.to_pybytes().translate(separators_to_spaces)
            )
            texts = pa.Array.from_buffers(
                texts.type,
                len(texts),
                [validity, offsets, normalized_data],
                offset=texts.offset,
            )
            token_lists = pc.split_pattern(texts, " ")
            vocab_indices = pc.index_in(
                token_lists.flatten(), value_set=vocab_tokens.cast(texts.type)
            )
            cumulative_matches = np.concatenate(
                [
                    [0],
                    np.cumsum(vocab_indices.is_valid().to_numpy(zero_copy_only=False)),
                ]
            )
            output_offsets = pa.array(
                cumulative_matches[token_lists.offsets.to_numpy()], pa.int32()
            )
            return pa.ListArray.from_arrays(
                output_offsets, vocab_ids.take(vocab_indices.drop_null())
            )

        return encode_batch
