"""Minimal perfect hashing of byte strings using the hash-and-displace algorithm (Belazzougui et al., 2009)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np

from modsift.llm.texts import combine, hash_words

KEYS_PER_BUCKET = 2
SEEDS_PER_ATTEMPT = 64


def _compute_slots(hashes: np.ndarray, seeds: np.ndarray, num_slots: int) -> np.ndarray:
    mixed = combine(combine(seeds.astype(np.uint64), hashes), hashes)
    return (mixed % np.uint64(num_slots)).astype(np.int64)


class PerfectHash:
    """Maps n distinct keys to slots 0 to n - 1 without collisions. Unknown keys map to an arbitrary slot.

    Keys are hashed into small buckets. In descending size order, each bucket gets a seed that maps its keys
    to free slots. A single-key bucket instead stores a remaining slot directly, encoded as a negative number.
    """

    def __init__(self, keys: Sequence[bytes]):
        hashes = hash_words(keys)
        if not 0 < len(keys) == len(np.unique(hashes)):
            raise ValueError(
                "a perfect hash needs at least one key, and keys with distinct 64-bit hashes"
            )
        self.size = len(keys)
        self._seeds = np.zeros(self.size // KEYS_PER_BUCKET + 1, np.int32)
        buckets = self._buckets(hashes)
        bucket_sizes = np.bincount(buckets, minlength=len(self._seeds))
        hashes_by_bucket = np.split(
            hashes[np.argsort(buckets)], np.cumsum(bucket_sizes)
        )
        is_free = np.ones(self.size, bool)
        for bucket in np.argsort(-bucket_sizes, kind="stable")[
            : np.count_nonzero(bucket_sizes > 1)
        ]:
            self._seeds[bucket] = self._place(hashes_by_bucket[bucket], is_free)
        self._seeds[bucket_sizes == 1] = ~np.flatnonzero(is_free)

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(len(self._seeds))).astype(np.int64)

    def _place(self, hashes: np.ndarray, is_free: np.ndarray) -> int:
        """Return a seed that maps one bucket's keys to distinct free slots, and mark those slots as occupied."""
        for base_seed in count(0, SEEDS_PER_ATTEMPT):
            slots = _compute_slots(
                hashes,
                np.arange(base_seed, base_seed + SEEDS_PER_ATTEMPT)[:, None],
                self.size,
            )
            for offset in np.flatnonzero(is_free[slots].all(axis=1)):
                if len(set(slots[offset])) == len(hashes):
                    is_free[slots[offset]] = False
                    return base_seed + offset

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        hashes = hash_words(keys)
        seeds = self._seeds[self._buckets(hashes)]
        return np.where(seeds < 0, ~seeds, _compute_slots(hashes, seeds, self.size))
