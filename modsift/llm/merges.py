"""Byte pair encoding (BPE) merges for pre-tokens, using a min-heap of adjacent pairs over a linked list of bytes.

The lowest-ranked pair merges first, with ties going to the leftmost. Each heap entry is packed into one
integer, with the rank in the high 32 bits and the position of the pair's left token in the low 32 bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa

TOKEN_IDS_TYPE = pa.list_(pa.int32())
NO_TOKEN = -1
POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1
NO_PAIR = np.iinfo(np.int64).max
# Pre-tokens shorter than this many bytes use the vectorized merge, in blocks small enough for the CPU cache.
MAX_WIDTH = 256
POSITIONS_PER_BLOCK = 1 << 15


class MergeTable:
    """Lookup table of the token pairs that merge into another token in the vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = sorted(
            (ranks[token[:split]] << POSITION_BITS | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._ranks = np.array([*pairs, (NO_PAIR, 0)]).T.copy()
        self._byte_entries = self._entries(self._byte_ids[:, None], self._byte_ids)

    def _entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return heap entries with the position bits unset, or ``NO_PAIR`` where two ids don't merge."""
        pairs = left << POSITION_BITS | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs,
            self._ranks[indices] << POSITION_BITS,
            NO_PAIR,
        )

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._ranks.tolist()))

    def merge(self, pretoken: bytes) -> list[int]:
        """Return the token ids for one pre-token of any length in O(n log n) time. Stale heap entries are skipped."""
        get_rank = self._rank_of_pair.get
        # The trailing sentinel never merges. It marks both the end and, as index -1, the position before the start.
        ids = [*self._byte_ids[np.frombuffer(pretoken, np.uint8)].tolist(), NO_TOKEN]
        prev_pos = [*range(-1, len(pretoken))]
        next_pos = [*range(1, len(pretoken) + 1)]
        ranks = [
            get_rank(left << POSITION_BITS | right) for left, right in pairwise(ids)
        ]
        heap = [
            rank << POSITION_BITS | left
            for left, rank in enumerate(ranks)
            if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, left = divmod(heappop(heap), 1 << POSITION_BITS)
            if ranks[left] != rank:
                continue
            right = next_pos[left]
            ids[left], ids[right], ranks[right] = rank, NO_TOKEN, None
            successor = next_pos[left] = next_pos[right]
            prev_pos[successor] = left
            for first, second in (prev_pos[left], left), (left, successor):
                ranks[first] = get_rank(ids[first] << POSITION_BITS | ids[second])
                if ranks[first] is not None:
                    heappush(heap, ranks[first] << POSITION_BITS | first)
        return [token for token in ids if token != NO_TOKEN]

    def merge_side_by_side(
        self, pretokens: np.ndarray, lengths: np.ndarray, width: int
    ) -> pa.Array:
        """Vectorized ``merge`` for pre-tokens shorter than ``width``, a power of two. Each step merges one pair in each.

        Each pre-token has a tournament tree whose leaves are its pairs and whose internal nodes hold the minimum
        of their children. The trees are stored level by level, so one array operation updates all of them.
        """
        data = np.frombuffer(b"".join(pretokens), np.uint8)
        positions = np.flatnonzero(np.arange(width) < lengths[:, None])
        ids = np.full(len(pretokens) * width, NO_TOKEN)
        leaves = np.full(len(pretokens) * width, NO_PAIR)
        ids[positions] = self._byte_ids[data]
        leaves[positions[:-1]] = (
            self._byte_entries[data[:-1], data[1:]] | positions[:-1]
        )
        leaves[np.roll(ids, -1) == NO_TOKEN] = NO_PAIR
        prev_pos = np.arange(len(ids)) - 1
        next_pos = np.arange(len(ids)) + 1
        levels = [leaves]
        while len(roots := levels[-1]) > len(pretokens):
            levels.append(np.minimum(roots[::2], roots[1::2]))
        while len(min_entries := roots[roots != NO_PAIR]):
            left = min_entries & POSITION_MASK
            predecessor = prev_pos[left]
            right = next_pos[left]
            ids[left], ids[right], leaves[right] = (
                min_entries >> POSITION_BITS,
                NO_TOKEN,
                NO_PAIR,
            )
            successor = next_pos[left] = next_pos[right]
            prev_pos[successor] = left
            for first, second in (predecessor, left), (left, successor):
                leaves[first] = self._entries(ids[first], ids[second]) | (
                    first & POSITION_MASK
                )
            changed = np.concatenate([predecessor, left, right])
            for children, parents in pairwise(levels):
                min_children = np.minimum(children[changed], children[changed ^ 1])
                changed >>= 1
                parents[changed] = min_children
        token_positions = np.flatnonzero(ids != NO_TOKEN)
        offsets = np.searchsorted(
            token_positions, np.arange(len(pretokens) + 1) * width
        )
        return pa.ListArray.from_arrays(offsets, ids[token_positions].astype(np.int32))

    def merge_all(self, pretokens: np.ndarray) -> Iterator[tuple[np.ndarray, pa.Array]]:
        """Merge pre-tokens in blocks grouped by length, yielding each block's input indices and token ids."""
        lengths = np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        widths = np.int64(1) << np.frexp(lengths)[1]
        for width in np.unique(widths).tolist():
            indices = np.flatnonzero(widths == width)
            block_size = max(POSITIONS_PER_BLOCK // width, 1)
            for block in np.split(indices, range(block_size, len(indices), block_size)):
                if width <= MAX_WIDTH:
                    yield block, self.merge_side_by_side(
                        pretokens[block], lengths[block], width
                    )
                else:
                    yield block, pa.array(
                        map(self.merge, pretokens[block]), TOKEN_IDS_TYPE
                    )
