"""Shingle sets and their banded MinHash signatures.

One-permutation hashing (Li et al., 2012) partitions a set's hashes into bins and keeps the minimum of each. With
optimal densification (Shrivastava, 2017), an empty bin copies the first non-empty bin in its own random
probe order. The probability that two sets match in a bin then equals their Jaccard similarity.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_128_digest

from modsift.llm.texts import combine, hash_ngrams, hash_words

SKETCH_TYPE = "struct<n_shingles: bigint, set_key: bigint, set_check: bigint, buckets: array<bigint>>"


@dataclass(frozen=True)
class MinHashConfig:
    """Documents match if their ``words``-word shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    With the default bands, two documents at 75% similarity share no LSH bucket with a probability of about 2e-6.
    """

    words: int = 5
    percent: int = 75
    bands: int = 48
    bins_per_band: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.words, self.bands, self.bins_per_band) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                f"words, bands and bins must be positive, and percent from 1 to 100: {self}"
            )


def hash_shingles(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit shingle hashes of a UTF-8 text. Text below the shingle size is one shingle.

    Only A to Z are lowercased, and only ASCII whitespace separates words.
    """
    word_hashes = hash_words(text.lower().split())
    if not len(word_hashes):
        return word_hashes
    shingles = np.sort(hash_ngrams(word_hashes, min(shingle_size, len(word_hashes))))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


class MinHashSketcher:
    def __init__(self, settings: MinHashConfig):
        self._settings = settings
        self._bins = settings.bands * settings.bins_per_band
        self._bin_starts = np.array(
            [(index << 64) // self._bins for index in range(self._bins)], np.uint64
        )
        # Entry (i, j) is the position of bin i in bin j's probe order. Each bin probes itself first.
        attempts = np.tile(
            np.arange(1, self._bins + 1, dtype=np.min_scalar_type(self._bins))[:, None],
            self._bins,
        )
        self._attempts = np.random.default_rng(settings.seed).permuted(attempts, axis=0)
        np.fill_diagonal(self._attempts, 0)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature, one value per bin, of a sorted, non-empty shingle set."""
        bin_offsets = np.searchsorted(shingles, self._bin_starts)
        filled_bins = np.flatnonzero(
            bin_offsets < np.append(bin_offsets[1:], len(shingles))
        )
        return shingles[
            bin_offsets[filled_bins[self._attempts[filled_bins].argmin(axis=0)]]
        ]

    def sketch(self, text: bytes) -> tuple[int, int, int, np.ndarray]:
        """Return the size of a text's shingle set, both halves of the set's 128-bit digest, and its bucket per band."""
        shingles = hash_shingles(text, self._settings.words)
        digest = np.frombuffer(xxh3_128_digest(shingles), np.int64).tolist()
        if not len(shingles):
            return 0, *digest, shingles.view(np.int64)
        buckets = np.arange(self._settings.bands, dtype=np.uint64)
        for values in self.signature(shingles).reshape(-1, self._settings.bands):
            buckets = combine(buckets, values)
        return len(shingles), *digest, buckets.view(np.int64)
