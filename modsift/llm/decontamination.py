"""Detect benchmark contamination in training documents, including edited and partial copies.

Texts are compared as lowercase words without punctuation. Each benchmark item's n-grams serve as seeds.
Joining on them pairs the item with candidate passages, which are scored by Smith-Waterman alignment.

Frequent n-grams are kept as seeds because a widely leaked item makes its own n-grams frequent. A
document's results are therefore independent of the rest of the corpus. Alignment is skipped only when
an upper bound on a passage's score rules out a match.

Most seed hits are coincidental, so the bound is first applied at scan time to prune documents before
any shuffle. This requires an index of the benchmark, which is broadcast only if the benchmark has at most
``MAX_INDEXED_WORDS`` words. Larger benchmarks shuffle more data, but the results are unaffected.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    size,
    struct,
)

from modsift.llm.joins import salted_join, exclude_ids
from modsift.llm.texts import make_row_udf, hash_ngrams, hash_words, to_valid_utf8
from modsift.operators.bloom import BloomFilter
from modsift.operators.skew import count_copies
from modsift.sources.scratch import materialize

WORD_PATTERN = re.compile(r"\w+")
MATCH, MISMATCH, GAP = 2, -1, -1
FILTER_BITS_PER_NGRAM = 1024
MAX_FILTER_WORDS = 1 << 22
# The index uses up to 20 bytes per benchmark word, regardless of corpus size.
MAX_INDEXED_WORDS = 2_000_000

HITS_TYPE = "struct<position: array<bigint>, ngram: array<bigint>, may_copy: boolean>"
ALIGNMENTS_TYPE = "array<struct<item: bigint, score: int, similarity: double, first_word: int, passage: string>>"


@dataclass(frozen=True)
class MatchConfig:
    """Seed length and match thresholds.

    Every n-gram of length ``seed_words`` in an item is a seed. A passage matches if its score reaches either
    ``min_similarity`` times the item's maximum score or the score of ``long_run`` consecutive matching words.
    """

    seed_words: int = 3
    min_similarity: float = 0.5
    long_run: int = 13

    def min_score(self, item_length: int) -> float:
        return MATCH * min(self.min_similarity * item_length, self.long_run)


def split_words(text: str) -> list[str]:
    return WORD_PATTERN.findall(text.lower())


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its exclusive end offsets in the item and the passage."""
    gap_penalties = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1, np.int64)
    best = (0, 0, 0)
    for item_end, word in enumerate(item, 1):
        diagonal = row[:-1] + np.where(passage == word, MATCH, MISMATCH)
        row[1:] = np.maximum(np.maximum(diagonal, row[1:] + GAP), 0)
        # Vectorise the left-to-right gap recurrence with a cumulative maximum.
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        if row[passage_end := row.argmax()] > best[0]:
            best = int(row[passage_end]), item_end, int(passage_end)
    return best


def score_upper_bound(item: np.ndarray, passage: np.ndarray) -> int:
    """Bound the alignment score by the best-scoring span, counting every word found in the item as a match."""
    in_item = np.fromiter(
        map(set(item.tolist()).__contains__, passage.tolist()), bool, len(passage)
    )
    prefix_sums = np.append(0, np.cumsum(np.where(in_item, MATCH, max(MISMATCH, GAP))))
    return int((prefix_sums - np.minimum.accumulate(prefix_sums)).max())


def _iter_candidate_windows(
    seed_positions: list[int], item_length: int
) -> Iterator[slice]:
    """Yield the windows around seeds that an alignment could span, merging adjacent or overlapping ones."""
    # An alignment with a positive score is less than three times as long as the item.
    positions = np.sort(seed_positions)
    radius = 3 * item_length
    for group in np.split(
        positions, np.flatnonzero(np.diff(positions) > 2 * radius) + 1
    ):
        yield slice(max(int(group[0]) - radius, 0), int(group[-1]) + radius)


def _align_candidates(
    text: str, candidates: list[dict], settings: MatchConfig
) -> list[tuple]:
    """Return the best alignment in the text for each candidate item that meets the match threshold."""
    words = split_words(text)
    word_hashes = hash_words(words).view(np.int64)
    matches = []
    for candidate in candidates:
        item = np.array(candidate["words"])
        min_score = settings.min_score(len(item))
        best_match = None
        for window in _iter_candidate_windows(candidate["positions"], len(item)):
            passage = word_hashes[window]
            if score_upper_bound(item, passage) < min_score:
                continue
            score, item_end, passage_end = smith_waterman(item, passage)
            if score >= min_score:
                length = smith_waterman(
                    item[:item_end][::-1], passage[:passage_end][::-1]
                )[2]
                start = window.start + passage_end - length
                best_match = (
                    score,
                    score / (MATCH * len(item)),
                    start,
                    " ".join(words[start : start + length]),
                )
                min_score = score + 1
        if best_match:
            matches.append((candidate["item"], *best_match))
    return matches


def _prepare_benchmark_items(benchmark: DataFrame, n: int) -> DataFrame:
    """Deduplicate items and hash their ``words`` and ``ngrams``. Items with identical words share an ``item`` key."""

    def hash_item(text: str) -> tuple[np.ndarray, np.ndarray]:
        word_hashes = hash_words(split_words(text))
        return word_hashes.view(np.int64), np.unique(hash_ngrams(word_hashes, n)).view(
            np.int64
        )

    hash_item_udf = make_row_udf(
        hash_item, "struct<words: array<bigint>, ngrams: array<bigint>>"
    )
    distinct_items = benchmark.select(
        "item_id", to_valid_utf8().alias("text")
    ).distinct()
    return distinct_items.select(
        "item_id", hash_item_udf("text").alias("hashed")
    ).selectExpr("item_id", "xxhash64(hashed.words) AS item", "hashed.*")


class _SeedIndex(NamedTuple):
    """Inverted index from sorted ``seeds`` to ``owners``, which are indices into ``items`` (word hashes per item)."""

    seeds: np.ndarray
    owners: np.ndarray
    items: pa.ListArray

    def may_copy(
        self,
        word_hashes: np.ndarray,
        positions: np.ndarray,
        ngrams: np.ndarray,
        settings: MatchConfig,
    ) -> bool:
        """Return whether the score upper bound allows any item to match around the ``ngrams`` at ``positions``."""
        starts = self.seeds.searchsorted(ngrams, "left")
        ends = self.seeds.searchsorted(ngrams, "right")
        positions_by_item = defaultdict(list)
        for position, start, end in zip(positions, starts, ends):
            for item_index in self.owners[start:end].tolist():
                positions_by_item[item_index].append(position)
        for item_index, seed_positions in positions_by_item.items():
            item = self.items[item_index].values.to_numpy()
            min_score = settings.min_score(len(item))
            if any(
                score_upper_bound(item, word_hashes[window]) >= min_score
                for window in _iter_candidate_windows(seed_positions, len(item))
            ):
                return True
        return False


def _build_seed_index(items: DataFrame) -> _SeedIndex | None:
    """Index the items by seed, or return None if the benchmark is too large to broadcast."""
    if (items.agg(F.sum(size("words"))).first()[0] or 0) > MAX_INDEXED_WORDS:
        return None
    table = items.select("words", "ngrams").distinct().toArrow()
    word_hashes = table["words"].combine_chunks()
    ngrams = table["ngrams"].combine_chunks()
    seeds = ngrams.flatten().to_numpy()
    item_indices = ngrams.value_parent_indices().to_numpy()
    sort_indices = seeds.argsort()
    return _SeedIndex(
        seeds[sort_indices], item_indices[sort_indices].astype(np.int32), word_hashes
    )


def _find_seed_hits(
    texts: DataFrame,
    item_ngrams: DataFrame,
    index: _SeedIndex | None,
    settings: MatchConfig,
) -> DataFrame:
    """Find every occurrence of a benchmark n-gram using a size-capped bitmap filter, which allows false positives.

    ``may_copy`` is false for all hits in a text that ``index`` rules out.
    """
    bitmap_size = min(
        1 << (item_ngrams.count() * FILTER_BITS_PER_NGRAM // 64).bit_length(),
        MAX_FILTER_WORDS,
    )
    bitmap_entries = (
        item_ngrams.groupBy(expr(f"shiftright(ngram, 6) & {bitmap_size - 1} AS word"))
        .agg(expr("bit_or(shiftleft(1L, int(ngram & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(bitmap_size, np.int64)
    bitmap[bitmap_entries["word"].to_numpy()] = bitmap_entries["bits"].to_numpy()
    sc = texts.sparkSession.sparkContext
    broadcast_bitmap = sc.broadcast(bitmap)
    broadcast_index = None if index is None else sc.broadcast(tuple(index))

    def find_hits(text: str) -> tuple[np.ndarray, np.ndarray, bool]:
        word_hashes = hash_words(split_words(text))
        ngrams = hash_ngrams(word_hashes, settings.seed_words).view(np.int64)
        positions = np.flatnonzero(
            broadcast_bitmap.value[(ngrams >> 6) & (bitmap_size - 1)] >> (ngrams & 63)
            & 1
        )
        hit_ngrams = ngrams[positions]
        is_candidate = len(positions) > 0
        if is_candidate and broadcast_index is not None:
            is_candidate = _SeedIndex(*broadcast_index.value).may_copy(
                word_hashes.view(np.int64), positions, hit_ngrams, settings
            )
        return positions, hit_ngrams, is_candidate

    doc_hits = texts.select(
        "doc_id", make_row_udf(find_hits, HITS_TYPE)("text").alias("hits")
    )
    return doc_hits.selectExpr(
        "doc_id", "hits.may_copy", "inline(arrays_zip(hits.position, hits.ngram))"
    )


def _filter_candidate_hits(
    hits: DataFrame, duplicate_id_filter: BloomFilter
) -> DataFrame:
    """Keep hits that could yield a match. Seeds are grouped by ``doc_id``, so duplicate IDs are never pruned."""
    duplicate_id_hits = duplicate_id_filter.possible_hits(
        hits.filter("NOT may_copy"), "doc_id"
    )
    return hits.filter("may_copy").unionByName(duplicate_id_hits).drop("may_copy")


def _deduplicate_matches(
    matches: DataFrame, duplicate_id_filter: BloomFilter
) -> DataFrame:
    """Deduplicate matches. Only duplicate IDs can produce duplicate matches, so other rows skip the shuffle."""
    possible_duplicates, unique_matches = duplicate_id_filter.split(matches, "doc_id")
    return unique_matches.unionByName(possible_duplicates.distinct())


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id``, ``text``).

    The output columns are ``doc_id``, ``item_id``, the alignment ``score``, ``similarity`` (the fraction of
    the item's maximum score), and the matched ``passage`` with its word offset, ``first_word``. Ties go to
    the earliest passage. Null texts, texts shorter than a seed and documents with a null ID never match.
    Duplicate rows in either input are ignored, and null item IDs are passed through.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", to_valid_utf8().alias("text")
    )
    items = materialize(
        _prepare_benchmark_items(benchmark, settings.seed_words), "benchmark-items"
    )
    item_ngrams = items.select("item", explode("ngrams").alias("ngram")).distinct()
    hits = materialize(
        _find_seed_hits(texts, item_ngrams, _build_seed_index(items), settings),
        "benchmark-hits",
    )
    duplicate_id_filter = BloomFilter(
        materialize(count_copies(texts, "doc_id").filter("copies > 1"), "repeated-ids"),
        "doc_id",
    )
    item_hits = salted_join(
        materialize(
            _filter_candidate_hits(hits, duplicate_id_filter), "promising-hits"
        ),
        item_ngrams,
        "ngram",
    )
    pairs = materialize(
        item_hits.groupBy("doc_id", "item").agg(
            collect_set("position").alias("positions")
        ),
        "seeded",
    )

    candidates = (
        salted_join(pairs, items.select("item", "words").distinct(), "item")
        .groupBy("doc_id")
        .agg(collect_list(struct("item", "words", "positions")).alias("candidates"))
    )
    candidate_docs = (
        BloomFilter(pairs, "doc_id")
        .possible_hits(texts, "doc_id")
        .join(candidates, "doc_id")
    )
    align_udf = make_row_udf(
        partial(_align_candidates, settings=settings), ALIGNMENTS_TYPE
    )
    alignments = candidate_docs.select(
        "doc_id", align_udf("text", "candidates").alias("copies")
    )
    matches = _deduplicate_matches(
        materialize(alignments.select("doc_id", inline("copies")), "alignments"),
        duplicate_id_filter,
    )
    return salted_join(
        matches, items.select("item", "item_id").distinct(), "item"
    ).select("doc_id", "item_id", "score", "similarity", "first_word", "passage")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows whose ``doc_id`` is flagged by ``find_leaks``. Null texts and null IDs never produce a match."""
    return exclude_ids(docs, find_leaks(docs, benchmark, settings))
