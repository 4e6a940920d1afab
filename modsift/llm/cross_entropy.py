"""Score documents by the cross-entropy difference of two n-gram models (Moore and Lewis, 2010).

The target model is trained on the in-domain documents and the background model on the full corpus.
Both use the same vocabulary, order and smoothing, and background counts are scaled to the size of the
target corpus. Scoring is leave-one-out: a document's own n-grams are excluded from both models.

The vocabulary contains every token that occurs at least twice, regardless of corpus size; singletons map
to one unknown token. N-grams are not pruned. The vocabulary and counts therefore grow with the corpus and
are never collected or broadcast. Words and n-grams are identified by their 64-bit hashes.

Documents are hash-partitioned into blocks of bounded size, and each singleton word is routed to the block
that contains it. Each block pre-aggregates its n-gram counts, which are shuffled to shards by n-gram hash.
Each shard sums the partial counts and returns the totals to the contributing blocks. This limits skew: a
frequent n-gram adds only one entry per block to its shard. The entries for each (block, shard) pair are
packed into a single row.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, xxhash64

from modsift.llm.texts import combine, make_row_udf, hash_words, to_valid_utf8
from modsift.sources.scratch import materialize

TOKEN_PATTERN = re.compile(r"\w+|[^\w\s]+")
END_OF_TEXT = ""
UNKNOWN_WORD_HASH = np.uint64(1)
MAX_WORDS_PER_TASK = 500_000

COUNTS_SCHEMA = (
    "block bigint, shard bigint, keys array<bigint>, target binary, background binary"
)
TOTALS_SCHEMA = "block bigint, shard bigint, target binary, background binary"
SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, target_bits double, background_bits double"
)


@dataclass(frozen=True)
class LanguageModelConfig:
    """Configuration shared by the target and background models.

    Each n-gram order is smoothed with ``prior`` pseudo-counts from the next lower order.
    """

    order: int = 2
    prior: float = 500.0
    tokens_per_block: int = 1_000_000

    def __post_init__(self) -> None:
        if not (1 <= self.order <= 3 and self.prior > 0):
            raise ValueError(f"the order must be 1 to 3 and the prior positive: {self}")


def tokenize(text: str) -> list[str]:
    """Split text into case-sensitive words and punctuation runs, plus an end-of-text token unless it is blank."""
    tokens = TOKEN_PATTERN.findall(text)
    if tokens:
        tokens.append(END_OF_TEXT)
    return tokens


def _compress_tokens(text: str) -> bytes:
    return zlib.compress(" ".join(tokenize(text)).encode(), 1)


def _hash_tokens(compressed: bytes) -> np.ndarray:
    decompressed = zlib.decompress(compressed)
    return hash_words(decompressed.split(b" ") if decompressed else [])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by word hash. Singletons include their document's partition key, ``place``."""
    counts: Counter[str] = Counter()
    partition_keys: list[int] = []

    def flush_counts() -> pa.RecordBatch:
        word_hashes = hash_words(list(counts)).view(np.int64)
        frequencies = np.fromiter(counts.values(), np.int64)
        columns = {
            "word": word_hashes,
            "uses": frequencies,
            "place": pa.array(np.array(partition_keys, np.int64), mask=frequencies > 1),
        }
        counts.clear()
        partition_keys.clear()
        return pa.record_batch(columns)

    for batch in batches:
        for text, partition_key in zip(batch["text"], batch["place"].to_pylist()):
            counts.update(tokenize(text.as_py()))
            # Counter preserves insertion order, so the partition keys stay aligned with its words.
            partition_keys.extend([partition_key] * (len(counts) - len(partition_keys)))
            if len(counts) > MAX_WORDS_PER_TASK:
                yield flush_counts()
    yield flush_counts()


def _count_vocabulary(texts: DataFrame) -> tuple[int, int, DataFrame]:
    """Return the token count, the vocabulary size, and the ``unknown`` words with their partition key, ``place``."""
    counts = texts.select("text", "place").mapInArrow(
        _count_words, "word bigint, uses bigint, place bigint"
    )
    counts = counts.groupBy("word").agg(
        F.sum("uses").alias("uses"), F.min("place").alias("place")
    )
    counts = materialize(counts, "word-counts")
    is_word = col("word") != int(hash_words([END_OF_TEXT]).view(np.int64)[0])
    num_tokens, num_known_words = counts.agg(
        F.sum("uses"), count_if(is_word & (col("uses") > 1))
    ).first()
    unknown_words = counts.filter(is_word & (col("uses") == 1)).selectExpr(
        "place", "word AS unknown"
    )
    # The vocabulary always includes the end-of-text and unknown tokens.
    return num_tokens or 0, num_known_words + 2, unknown_words


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def _encode_varints(counts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode each group of counts as varints (7 data bits and a continuation bit per byte). Most take one byte."""
    widths = 1 + np.searchsorted(1 << np.arange(7, 63, 7), counts, side="right")
    starts = np.append(0, np.cumsum(widths))
    packed = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(counts):
        has_more = counts > 127
        packed[positions] = counts & 127 | has_more * 128
        counts = counts[has_more] >> 7
        positions = positions[has_more] + 1
    offsets = starts[np.append(0, np.cumsum(lengths))].astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
    )


def _decode_varints(encoded: pa.ChunkedArray) -> np.ndarray:
    packed = np.frombuffer(b"".join(encoded.to_pylist()), np.uint8)
    bounds = np.append(0, np.flatnonzero(packed < 128) + 1)
    shifts = 7 * (np.arange(len(packed)) - np.repeat(bounds[:-1], np.diff(bounds)))
    return np.add.reduceat((packed & 127).astype(np.int64) << shifts, bounds[:-1])


class TokenBlock:
    """A block's tokens as one flat array. Input rows with null tokens hold an unknown word or a target ID."""

    def __init__(self, rows: pa.Table, order: int):
        is_text = rows["tokens"].is_valid()
        texts = rows.filter(is_text)
        target_ids = rows["doc_id"].filter(pc.invert(is_text)).drop_null()
        hashes = [
            _hash_tokens(compressed) for compressed in texts["tokens"].to_pylist()
        ]
        self.doc_ids = texts["doc_id"]
        self.lengths = np.fromiter(map(len, hashes), np.int64)
        self.document = np.repeat(np.arange(len(texts)), self.lengths)
        self.in_target = pc.is_in(self.doc_ids, target_ids).to_numpy()[self.document]
        # A document's end-of-text token also serves as the context for its first token.
        ends = np.cumsum(self.lengths)[self.lengths > 0]
        self.previous = np.arange(len(self.document)) - 1
        self.previous[ends - self.lengths[self.lengths > 0]] = ends - 1
        word_hashes = np.concatenate([np.empty(0, np.uint64), *hashes])
        is_unknown = pc.is_in(word_hashes.view(np.int64), rows["unknown"].drop_null())
        word_hashes[is_unknown.to_numpy(zero_copy_only=False)] = UNKNOWN_WORD_HASH
        # ngrams[n] holds the hash of the n-gram ending at each token. Counting 0-grams gives the token total.
        self.ngrams = [np.zeros_like(word_hashes)]
        for _ in range(order):
            self.ngrams.append(combine(self.ngrams[-1][self.previous], word_hashes))


def _order_by_shard(keys: np.ndarray, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort keys by shard, and the sorted shard IDs. Counts and totals share this order."""
    shard_ids = (keys % np.uint64(num_shards)).astype(np.min_scalar_type(num_shards))
    sort_indices = np.argsort(shard_ids, kind="stable")
    return sort_indices, shard_ids[sort_indices].astype(np.int64)


def _count_block_ngrams(
    rows: pa.Table, config: LanguageModelConfig, num_shards: int
) -> pa.Table:
    block = TokenBlock(rows, config.order)
    counts_by_order = []
    for ngrams in block.ngrams:
        keys, background_counts = np.unique(ngrams, return_counts=True)
        target_keys, frequencies = np.unique(
            ngrams[block.in_target], return_counts=True
        )
        target_counts = np.zeros_like(background_counts)
        target_counts[np.searchsorted(keys, target_keys)] = frequencies
        counts_by_order.append((keys, target_counts, background_counts))
    keys, target_counts, background_counts = map(np.concatenate, zip(*counts_by_order))
    sort_indices, key_shards = _order_by_shard(keys, num_shards)
    shard_ids, lengths = np.unique(key_shards, return_counts=True)
    columns = {
        "keys": _to_list_array(keys[sort_indices].view(np.int64), lengths),
        "target": _encode_varints(target_counts[sort_indices], lengths),
        "background": _encode_varints(background_counts[sort_indices], lengths),
    }
    return pa.table(
        {"block": np.full(len(shard_ids), rows["block"][0].as_py()), "shard": shard_ids}
        | columns
    )


def _sum_shard_counts(rows: pa.Table) -> pa.Table:
    key_indices = np.unique(_flatten_to_numpy(rows["keys"]), return_inverse=True)[1]
    lengths = pc.list_value_length(rows["keys"]).to_numpy()
    columns = {"block": rows["block"], "shard": rows["shard"]}
    for name in ("target", "background"):
        totals = np.bincount(key_indices, _decode_varints(rows[name])).astype(np.int64)
        columns[name] = _encode_varints(totals[key_indices], lengths)
    return pa.table(columns)


def _iter_leave_one_out_counts(
    block: TokenBlock, totals: pa.Table, num_shards: int
) -> Iterator[np.ndarray]:
    """For each order, yield every token's target and background n-gram counts, excluding its own document."""
    unique_ngrams = [np.unique(ngrams, return_inverse=True) for ngrams in block.ngrams]
    sort_indices = _order_by_shard(
        np.concatenate([keys for keys, _ in unique_ngrams]), num_shards
    )[0]
    sorted_totals = totals.sort_by("shard")
    counts = np.empty((2, len(sort_indices)))
    counts[:, sort_indices] = _decode_varints(sorted_totals["target"]), _decode_varints(
        sorted_totals["background"]
    )
    for keys, key_indices in unique_ngrams:
        _, doc_key_indices, in_doc_counts = np.unique(
            block.document * len(keys) + key_indices,
            return_inverse=True,
            return_counts=True,
        )
        yield counts[:, key_indices] - [
            in_doc_counts[doc_key_indices] * block.in_target,
            in_doc_counts[doc_key_indices],
        ]
        counts = counts[:, len(keys) :]


def _score_block(
    rows: pa.Table,
    totals: pa.Table,
    config: LanguageModelConfig,
    num_shards: int,
    vocab_size: int,
) -> pa.Table:
    block = TokenBlock(rows, config.order)
    counts_by_order = _iter_leave_one_out_counts(block, totals, num_shards)
    context_counts = next(counts_by_order)
    scale = context_counts[0] / np.maximum(context_counts, 1)
    # Unigrams use add-one (Laplace) smoothing.
    probability, prior = 1 / vocab_size, vocab_size
    for counts in counts_by_order:
        probability = (scale * counts + prior * probability) / (
            scale * context_counts + prior
        )
        context_counts = counts[:, block.previous]
        prior = config.prior
    scores = {"doc_id": block.doc_ids, "n_tokens": block.lengths}
    for name, bits in zip(("target_bits", "background_bits"), -np.log2(probability)):
        mean_bits = np.bincount(block.document, bits, len(block.lengths)) / np.maximum(
            block.lengths, 1
        )
        scores[name] = pa.array(mean_bits, mask=block.lengths == 0)
    return pa.table(scores)


def compute_cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    config: LanguageModelConfig = LanguageModelConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, mean bits per token under each model, and their ``difference``.

    A lower difference means the text is more similar to the documents in ``target_ids``. Null or blank texts
    have zero tokens and null scores. Duplicate rows are each counted and scored. Null, unmatched and duplicate
    target IDs are ignored. If there is no target text, every difference is 0.
    """
    texts = docs.select(col("doc_id").cast("bigint"), to_valid_utf8().alias("text"))
    texts = texts.withColumn(
        "place", expr("if(doc_id IS NULL, xxhash64(text), xxhash64(doc_id))")
    )
    num_tokens, vocab_size, unknown_words = _count_vocabulary(texts)
    num_shards = max(ceil(num_tokens / config.tokens_per_block), 1)

    distinct_target_ids = (
        target_ids.select(col("doc_id").cast("bigint")).dropna().distinct()
    )
    blocks = (
        texts.select(
            "doc_id",
            "place",
            make_row_udf(_compress_tokens, "binary")("text").alias("tokens"),
        )
        .unionByName(
            distinct_target_ids.withColumn("place", xxhash64("doc_id")),
            allowMissingColumns=True,
        )
        .unionByName(unknown_words, allowMissingColumns=True)
        .selectExpr(
            f"pmod(place, {num_shards}) AS block", "doc_id", "tokens", "unknown"
        )
        .groupBy("block")
    )
    partial_counts = blocks.applyInArrow(
        lambda rows: _count_block_ngrams(rows, config, num_shards), COUNTS_SCHEMA
    )
    totals = partial_counts.groupBy("shard").applyInArrow(
        _sum_shard_counts, TOTALS_SCHEMA
    )
    scores = blocks.cogroup(totals.groupBy("block")).applyInArrow(
        lambda rows, block_totals: _score_block(
            rows, block_totals, config, num_shards, vocab_size
        ),
        SCORES_SCHEMA,
    )
    return scores.withColumn("difference", col("target_bits") - col("background_bits"))
