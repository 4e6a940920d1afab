"""Document quality scoring with weighted k-nearest neighbours (k-NN) over latent semantic analysis vectors.

Each text is a TF-IDF vector with three term groups: words, character shapes, and distances between repeats.
A truncated SVD of the labelled examples defines the latent space (Deerwester et al., 1990). The examples'
latent vectors are broadcast, and documents are compared with all of them in blocks by exact cosine similarity.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, lit, xxhash64

from modsift.llm.texts import make_row_udf, hash_ngrams, hash_words, to_valid_utf8
from modsift.operators.partitioning import unique_column_name
from modsift.sources.scratch import materialize

MIN_SCORE = 0.3
WORD_TERMS = 2048
SHAPE_TERMS = 1024
DISTANCE_TERMS = 16
TERM_GROUP_BOUNDARIES = np.cumsum([WORD_TERMS, SHAPE_TERMS, 2 * DISTANCE_TERMS])
NUM_TERMS = int(TERM_GROUP_BOUNDARIES[-1])
BLOCK_ROWS = 128
EXAMPLES_PER_TASK = 2500
SVD_PASSES = 3
SVD_OVERSAMPLES = 16
# Cosine similarities cluster near 1. This exponent lets a few close neighbours outweigh many distant ones.
VOTE_SHARPNESS = 16

LOWER, UPPER, DIGIT, SPACE, NEWLINE, SYMBOL, PUNCTUATION = range(7)


def _get_char_shape(char: str) -> int:
    if char in punctuation:
        return PUNCTUATION + punctuation.index(char)
    if char.isspace():
        return NEWLINE if char == "\n" else SPACE
    category = unicodedata.category(char)
    return (
        UPPER
        if category == "Lu"
        else {"L": LOWER, "M": LOWER, "N": DIGIT}.get(category[0], SYMBOL)
    )


CHAR_SHAPES = np.array(
    [_get_char_shape(chr(code_point)) for code_point in range(0x10000)], np.uint8
)


@dataclass(frozen=True)
class QualityModelConfig:
    """Quality model hyperparameters. ``max_examples`` caps the training set and therefore the model size."""

    max_examples: int = 20_000
    dimensions: int = 64
    neighbours: int = 15
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.max_examples, self.dimensions, self.neighbours) < 1:
            raise ValueError(
                f"examples, dimensions and neighbours must be positive: {self}"
            )


class QualityModel(NamedTuple):
    """IDF weights, the latent space projection, and the training examples' unit vectors and labels."""

    idf: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int


def _count_by_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    return np.bincount(
        (hashes % np.uint64(num_buckets)).astype(np.int64), minlength=num_buckets
    )


def _count_repeat_distances(hashes: np.ndarray) -> np.ndarray:
    """Return a histogram of distances to each value's previous occurrence: none, 1, 2 to 3, 4 to 7, etc."""
    order = np.argsort(hashes, kind="stable")
    distances = np.diff(order)[np.diff(hashes[order]) == 0]
    counts = np.bincount(
        np.minimum(np.frexp(distances)[1], DISTANCE_TERMS - 1), minlength=DISTANCE_TERMS
    )
    counts[0] = len(hashes) - len(distances)
    return counts


def term_frequencies(text: str) -> np.ndarray:
    """Return the square roots of the full text's term counts, or all zeros if it has no words."""
    word_hashes = hash_words(text.lower().encode().split())
    if not len(word_hashes):
        return np.zeros(NUM_TERMS, np.float32)
    shapes = CHAR_SHAPES.take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), np.uint32), mode="clip"
    )
    # Collapse runs of the same letter or digit shape, so "Hello, world" becomes "Aa, a".
    shapes = shapes[np.append(True, shapes[1:] != shapes[:-1]) | (shapes > DIGIT)]
    counts = (
        _count_by_bucket(word_hashes, WORD_TERMS),
        _count_by_bucket(hash_ngrams(shapes.astype(np.uint64), 3), SHAPE_TERMS),
        _count_repeat_distances(word_hashes),
        _count_repeat_distances(hash_ngrams(word_hashes, 3)),
    )
    return np.sqrt(np.concatenate(counts), dtype=np.float32)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.float32(1e-12)
    )


def _apply_tfidf(frequencies: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return TF-IDF rows, L2-normalising each term group so that the groups have equal weight."""
    return np.hstack(
        [
            _normalise_rows(group)
            for group in np.hsplit(frequencies * idf, TERM_GROUP_BOUNDARIES[:-1])
        ]
    )


def _compress_term_frequencies(text: str) -> bytes:
    """Compress a text's term frequencies, which are mostly zero. They are decompressed one block at a time."""
    return zlib.compress(term_frequencies(text), 1)


def _iter_frequency_blocks(compressed: pa.Array) -> Iterator[np.ndarray]:
    for start in range(0, len(compressed), BLOCK_ROWS):
        rows = map(zlib.decompress, compressed[start : start + BLOCK_ROWS].to_pylist())
        yield np.frombuffer(b"".join(rows), np.float32).reshape(-1, NUM_TERMS)


def _sum_over_blocks(
    examples: DataFrame, block_func: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the flattened sum of ``block_func`` over all frequency blocks. Each task emits one partial sum."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            block
            for batch in batches
            for block in _iter_frequency_blocks(batch["frequencies"])
        )
        total = sum(block_func(block).astype(np.float64).ravel() for block in blocks)
        if np.ndim(total):
            yield pa.record_batch({"total": [total]})

    partial_sums = (
        examples.select("frequencies")
        .mapInArrow(sum_partition, "total array<double>")
        .toArrow()
    )
    return sum(total.values.to_numpy() for total in partial_sums["total"])


def _fit_latent_basis(
    examples: DataFrame, idf: np.ndarray, settings: QualityModelConfig
) -> np.ndarray:
    """Compute the leading right singular vectors by randomised subspace iteration (Halko et al., 2011)."""
    sketch = np.random.default_rng(settings.seed).normal(
        size=(NUM_TERMS, settings.dimensions + SVD_OVERSAMPLES)
    )
    for _ in range(SVD_PASSES):
        basis = np.linalg.qr(sketch)[0].astype(np.float32)

        def compute_gram_product(
            frequencies: np.ndarray, basis: np.ndarray = basis
        ) -> np.ndarray:
            tfidf = _apply_tfidf(frequencies, idf)
            return tfidf.T @ (tfidf @ basis)

        sketch = _sum_over_blocks(examples, compute_gram_product).reshape(basis.shape)
    rotation = np.linalg.eigh(basis.T @ sketch)[1][:, ::-1]
    return (basis @ rotation[:, : settings.dimensions]).astype(np.float32)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, settings: QualityModelConfig
) -> DataFrame:
    """Sample the labelled documents with the smallest id hashes. Sampling by id avoids shuffling the text."""
    sampled_labels = (
        labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id", lit(settings.seed)), "doc_id")
        .limit(settings.max_examples)
    )
    frequencies_udf = make_row_udf(_compress_term_frequencies, "binary")
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id", "label", frequencies_udf(to_valid_utf8()).alias("frequencies")
        )
        .groupBy("doc_id", "label")
        .agg(F.max("frequencies").alias("frequencies"))
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualityModelConfig = QualityModelConfig(),
) -> QualityModel:
    """Fit the model on the texts of at most ``max_examples`` documents that have a ``label`` of 0 or 1.

    Other labels, and labels of unknown or null ids, are ignored. Duplicate ids count once, with their mean label.
    """
    examples = materialize(_sample_examples(docs, labels, settings), "quality-examples")
    num_examples = examples.count()
    if not num_examples:
        basis = np.zeros((NUM_TERMS, settings.dimensions), np.float32)
        return QualityModel(
            np.ones(NUM_TERMS, np.float32),
            basis,
            basis[:0],
            np.zeros(0),
            settings.neighbours,
        )
    examples = examples.coalesce(ceil(num_examples / EXAMPLES_PER_TASK))
    doc_frequencies = _sum_over_blocks(
        examples, lambda frequencies: np.count_nonzero(frequencies, axis=0)
    )
    idf = (1 + np.log((1 + num_examples) / (1 + doc_frequencies))).astype(np.float32)
    basis = _fit_latent_basis(examples, idf, settings)

    @arrow_udf("array<float>")
    def embed(compressed: pa.Array) -> pa.Array:
        blocks = (
            _normalise_rows(_apply_tfidf(block, idf) @ basis)
            for block in _iter_frequency_blocks(compressed)
        )
        return pa.array(
            [vector for block in blocks for vector in block], pa.list_(pa.float32())
        )

    embeddings = (
        examples.select("doc_id", "label", embed("frequencies").alias("vector"))
        .toArrow()
        .sort_by("doc_id")
    )
    vectors = (
        embeddings["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(num_examples, -1)
    )
    return QualityModel(
        idf, basis, vectors, embeddings["label"].to_numpy(), settings.neighbours
    )


def compute_latent_vectors(model: QualityModel, texts: list[str]) -> np.ndarray:
    frequencies = np.stack([term_frequencies(text) for text in texts])
    return _normalise_rows(_apply_tfidf(frequencies, model.idf) @ model.basis)


def predict_knn_scores(model: QualityModel, vectors: np.ndarray) -> np.ndarray:
    """Return the mean label of each latent vector's nearest neighbours, weighted by cosine similarity."""
    scores = np.full(len(vectors), model.labels.mean() if len(model.labels) else 0.5)
    if k := min(model.neighbours, len(model.labels)):
        similarities = vectors @ model.vectors.T
        kth_similarity = np.partition(similarities, -k, axis=1)[:, -k, None]
        rows, nearest = np.divmod(
            np.flatnonzero(similarities >= np.maximum(kth_similarity, 1e-6)),
            len(model.labels),
        )
        weights = similarities[rows, nearest].astype(np.float64) ** VOTE_SHARPNESS
        weight_sums = np.bincount(rows, weights, len(vectors))
        np.divide(
            np.bincount(rows, weights * model.labels[nearest], len(vectors)),
            weight_sums,
            out=scores,
            where=weight_sums > 0,
        )
    return scores


def score_quality(
    docs: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add a quality score from 0 to 1 to every row, using only its text and without a shuffle.

    All examples tied with the k-th neighbour are included. A null or blank text scores 0. A text with no
    similar example gets the mean training label, or 0.5 if the model has no examples.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def predict_quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = QualityModel(*broadcast_model.value)
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                texts = batch[start : start + BLOCK_ROWS].to_pylist()
                has_words = [bool(text.strip()) for text in texts]
                yield pa.array(
                    predict_knn_scores(
                        local_model, compute_latent_vectors(local_model, texts)
                    )
                    * has_words
                )

    return docs.withColumn(output_col, predict_quality(to_valid_utf8()))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows scoring at least ``min_score``. Null and blank texts score 0; duplicates get the same result."""
    score_col = unique_column_name("score", docs)
    return (
        score_quality(docs, model, score_col)
        .filter(col(score_col) >= min_score)
        .drop(score_col)
    )
