"""Byte-level BPE encoding and decoding using a published table of merge ranks.

A regex splits text into pre-tokens, which are resolved in two stages. A minimal perfect hash looks up
those already in the vocabulary. The rest are merged from their bytes, lowest rank first, using a heap
over a linked list, so merging stays O(n log n) even for a pre-token of a million bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from itertools import pairwise
from os import PathLike
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from modsift.llm.merges import NO_TOKEN, MergeTable
from modsift.llm.perfect_hash import PerfectHash
from modsift.llm.texts import to_valid_utf8
from modsift.operators.partitioning import unique_column_name

# Pre-tokenisation regex used to train the 50,000-token byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Number of bytes or token ids that a task processes at once, which bounds its memory usage.
SLICE_SIZE = 1 << 21


def _iter_slices(values: pa.Array, sizes: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices with a total size of about ``SLICE_SIZE``. Larger values are never split."""
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // SLICE_SIZE
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(values)]
    ):
        yield values[start:end]


class BytePairCodec:
    """BPE encoder and decoder that uses ranks as token ids. The vocabulary must contain all 256 single bytes."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError(
                "a byte-level vocabulary needs every single byte, and a rank of its own for each token"
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self._pattern = regex.compile(pattern)
        self._hash = PerfectHash(list(ranks))
        self._id_in_slot = np.empty(len(ranks), np.int32)
        self._id_in_slot[self._hash.slots(list(ranks))] = list(ranks.values())
        self._merges = MergeTable(ranks)

    @classmethod
    def from_file(
        cls, path: str | PathLike, pattern: str = SPLIT_PATTERN
    ) -> BytePairCodec:
        """Load a vocabulary with one Base64 token and its rank per line. The file is needed only on the driver."""
        entries = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def whole_tokens(self, pre_tokens: np.ndarray) -> np.ndarray:
        """Return the id of each pre-token, or ``NO_TOKEN`` if it is not in the vocabulary."""
        ids = self._id_in_slot[self._hash.slots(pre_tokens)]
        return np.where(
            self.tokens.take(ids).to_numpy(zero_copy_only=False) == pre_tokens,
            ids,
            NO_TOKEN,
        )

    def resolve(self, pre_tokens: np.ndarray) -> pa.Array:
        """Return the token ids of each pre-token by vocabulary lookup, falling back to BPE merges."""
        vocab_ids = self.whole_tokens(pre_tokens)
        hits = np.flatnonzero(vocab_ids != NO_TOKEN)
        misses = np.flatnonzero(vocab_ids == NO_TOKEN)
        positions = [hits]
        ids = [pa.ListArray.from_arrays(np.arange(len(hits) + 1), vocab_ids[hits])]
        for block_indices, merged_ids in self._merges.merge_all(pre_tokens[misses]):
            positions.append(misses[block_indices])
            ids.append(merged_ids)
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate(positions), kind="stable")
        )

    def _encode_slice(self, texts: pa.Array) -> pa.Array:
        """Encode a slice of texts, using Arrow dictionary encoding to resolve each distinct pre-token only once."""
        # By default the GIL is released and reacquired for every match, which accounts for a third of the runtime.
        matches = (
            self._pattern.findall(text.as_py(), concurrent=False) for text in texts
        )
        pre_tokens = pa.array(matches, pa.list_(pa.binary()))
        dict_array = pre_tokens.flatten().dictionary_encode()
        ids = self.resolve(dict_array.dictionary.to_numpy(zero_copy_only=False)).take(
            dict_array.indices
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(pre_tokens.offsets), ids.values
        )

    def encode(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Encode batches of texts as token ids, preserving order. Texts must not be null."""
        for texts in batches:
            yield from map(
                self._encode_slice, _iter_slices(texts, pc.binary_length(texts))
            )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes. Returns null for a null list or one with a null or unknown id."""
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.tokens))), ids, None
        )
        offsets = pc.subtract(id_lists.offsets, id_lists.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, self.tokens.take(valid_ids), mask=id_lists.is_null()
            ),
            b"",
        )


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add ``token_ids`` without a shuffle. Null text yields an empty array; special tokens are encoded as text."""

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return codec.encode(batches)

    # Mark the UDF nondeterministic so that the optimiser doesn't re-evaluate it for every downstream use of the ids.
    return docs.withColumn(
        "token_ids", encode_udf.asNondeterministic()(to_valid_utf8())
    )


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column; null if the array is null or has a null or unknown id."""

    @arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            yield from map(
                codec.decode, _iter_slices(id_lists, pc.list_value_length(id_lists))
            )

    return encoded_df.withColumn("decoded", decode_udf("token_ids"))


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Combine ``encode_documents`` and ``decode_documents``, using one Python worker per task instead of two."""

    @arrow_udf("struct<token_ids: array<int>, decoded: binary>")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in codec.encode(batches):
            yield pa.StructArray.from_arrays(
                [ids, codec.decode(ids)], ["token_ids", "decoded"]
            )

    temp_col = unique_column_name("both_ways", docs)
    round_trip_df = docs.withColumn(
        temp_col, round_trip_udf.asNondeterministic()(to_valid_utf8())
    )
    return round_trip_df.withColumns(
        {name: col(temp_col)[name] for name in ("token_ids", "decoded")}
    ).drop(temp_col)
