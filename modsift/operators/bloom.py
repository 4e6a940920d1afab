"""A blocked Bloom filter of bounded size, built and probed with DataFrame functions only.

It filters a large table at scan time, so an exact join only has to shuffle the rows that may match.
Each key maps to one block of eight 64-bit words and sets one bit in each word (Putze et al., 2007).
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, xxhash64

from modsift.operators.partitioning import unique_column_name

WORD_INDICES = range(8)
# 16 bits per key gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
# 64 MiB. Above about 50 million keys false positives increase, which costs time but doesn't affect results.
MAX_BLOCKS = 1 << 20


def _bit_mask_sql(hash_col: str, word_index: int) -> str:
    return (
        f"shiftleft(1L, int(shiftright(xxhash64({hash_col}), {6 * word_index}) & 63))"
    )


class BloomFilter:
    """A Bloom filter over the values of ``key`` in ``rows``.

    Probe keys must have the same type, and null is treated like any other value. ``keys`` is the expected
    number of keys used to size the filter, and defaults to the row count.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Column | str,
        max_blocks: int = MAX_BLOCKS,
        keys: int | None = None,
    ):
        self._size = min(
            max(ceil((keys or rows.count()) / KEYS_PER_BLOCK), 1), max_blocks
        )
        self._blocks = (
            rows.select(xxhash64(key).alias("hashed"))
            .groupBy(expr(f"pmod(hashed, {self._size}) AS number"))
            .agg(
                *(
                    expr(f"bit_or({_bit_mask_sql('hashed', i)}) AS word{i}")
                    for i in WORD_INDICES
                )
            )
        )

    def split(self, rows: DataFrame, key: Column | str) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into possible matches and definite non-matches, without shuffling either."""
        hash_col = unique_column_name("hashed", rows)
        block_col = unique_column_name("block", rows)
        blocks = broadcast(self._blocks.selectExpr(f"struct(*) AS {block_col}"))
        probed = rows.withColumn(hash_col, xxhash64(key)).join(
            blocks, expr(f"pmod({hash_col}, {self._size}) = {block_col}.number"), "left"
        )
        all_bits_set = " AND ".join(
            f"{block_col}.word{i} & {_bit_mask_sql(hash_col, i)} != 0"
            for i in WORD_INDICES
        )
        candidates = probed.filter(all_bits_set)
        unmatched = probed.filter(f"({all_bits_set}) IS NOT TRUE")
        return candidates.drop(hash_col, block_col), unmatched.drop(hash_col, block_col)

    def possible_hits(self, rows: DataFrame, key: Column | str) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return self.split(rows, key)[0]


def prefilter(
    df: DataFrame, column: str, ids_df: DataFrame, among: str | None = None
) -> DataFrame:
    """Filter ``df`` at scan time to rows whose ``column`` may match an id in ``ids_df``.

    ``among`` names the id column of ``ids_df`` and defaults to ``column``. A min/max range predicate enables
    file skipping, and a Bloom filter drops nearly all other non-matching rows; callers still need an exact join.
    If ``ids_df`` has no non-null ids, ``df`` isn't scanned at all.
    """
    id_col = among or column
    min_id, max_id, num_ids = ids_df.agg(
        F.min(id_col), F.max(id_col), count(id_col)
    ).first()
    if not num_ids:
        return df.limit(0)
    in_range_df = df.filter(col(column).between(min_id, max_id))
    return BloomFilter(ids_df, id_col, keys=num_ids).possible_hits(in_range_df, column)
