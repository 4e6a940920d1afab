"""Exact deduplication with a two-pass Bloom filter, using only DataFrame functions.

Texts are duplicates if they are identical after ASCII lowercasing; null is treated as empty. The first pass
adds each text's digest to a counting Bloom filter and keeps the cells hit at least twice. The second pass
probes those cells: a row that misses any of its cells is unique and skips the shuffle. Only the remaining
candidates are shuffled and compared by SHA-256 digest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    sha2,
    struct,
    xxhash64,
)

from modsift.llm.joins import hot_keys
from modsift.llm.texts import lower_ascii
from modsift.operators.partitioning import unique_column_name
from modsift.operators.skew import skew_join
from modsift.sources.scratch import materialize

# A block has four lanes, each packing fifteen 4-bit counters into 64 bits. A digest increments one counter per lane.
LANES = range(4)
COUNTERS = 15
COUNTER_LIMIT = 15
LOWEST_BITS = int("1" * COUNTERS, 16)
ROWS_PER_BLOCK = 4
# A 32 MiB filter fits about 30 million duplicated texts. Beyond that, more unique rows are shuffled as false positives.
MAX_BROADCAST_BLOCKS = 1 << 22


def text_digest(column: str = "text") -> Column:
    """Return the hex SHA-256 digest of the ASCII-lowercased text, treating null as empty."""
    return sha2(lower_ascii(coalesce(column, lit(""))), 256)


def _counter_increment_sql(hash_col: str, lane: int) -> str:
    return f"shiftleft(1L, 4 * int(pmod(xxhash64({hash_col}, {lane}), {COUNTERS})))"


def _interleave_lanes_sql(lane_exprs: list[str]) -> str:
    """Build SQL that interleaves lanes into one 64-bit word. Lanes must use only the lowest bit of each counter."""
    return (
        "("
        + " | ".join(
            f"shiftleft({expr}, {lane})" for lane, expr in enumerate(lane_exprs)
        )
        + ")"
    )


def _build_duplicate_filter(
    hashes: DataFrame, num_blocks: int, num_folded_blocks: int
) -> DataFrame:
    """Run the first pass: build a distributed filter that grows with the input, then fold it to a bounded size."""
    increments = [_counter_increment_sql("hashed", lane) for lane in LANES]
    counters = hashes.groupBy(F.expr(f"pmod(hashed, {num_blocks}) AS number")).agg(
        count("*").alias("hits"),
        F.expr(f"bit_or({_interleave_lanes_sql(increments)}) AS once"),
        *(F.expr(f"try_sum({increments[lane]}) AS lane{lane}") for lane in LANES),
    )
    # A counter >= 2 has an upper bit set. If any counter may have overflowed, keep all cells hit at least once.
    duplicate_mask = _interleave_lanes_sql(
        [
            f"(lane{lane} >> 1 | lane{lane} >> 2 | lane{lane} >> 3) & {LOWEST_BITS}"
            for lane in LANES
        ]
    )
    return (
        counters.selectExpr(
            "number", f"if(hits > {COUNTER_LIMIT}, once, {duplicate_mask}) AS cells"
        )
        .filter(" AND ".join(f"cells & {LOWEST_BITS << lane} != 0" for lane in LANES))
        .groupBy(F.expr(f"number % {num_folded_blocks} AS number"))
        .agg(bit_or("cells").alias("cells"))
    )


def split_duplicate_candidates(
    df: DataFrame, digest: Column, max_blocks: int = MAX_BROADCAST_BLOCKS
) -> tuple[DataFrame, DataFrame]:
    """Split rows by ``digest`` into possible duplicates and guaranteed unique rows, without shuffling either."""
    # Both sizes are powers of two so that folding keeps a block's digests together.
    num_blocks = 1 << (df.count() // ROWS_PER_BLOCK).bit_length()
    num_folded_blocks = min(num_blocks, 1 << (max_blocks.bit_length() - 1))
    duplicate_filter = _build_duplicate_filter(
        df.select(xxhash64(digest).alias("hashed")), num_blocks, num_folded_blocks
    )

    hash_col = unique_column_name("hashed", df)
    block_col = unique_column_name("block", df)
    probed = df.withColumn(hash_col, xxhash64(digest)).join(
        broadcast(
            materialize(duplicate_filter, "repeated-cells").selectExpr(
                f"struct(*) AS {block_col}"
            )
        ),
        F.expr(f"pmod({hash_col}, {num_folded_blocks}) = {block_col}.number"),
        "left",
    )
    probe_mask = _interleave_lanes_sql(
        [_counter_increment_sql(hash_col, lane) for lane in LANES]
    )
    is_candidate = F.expr(f"({probe_mask} & ~coalesce({block_col}.cells, 0)) = 0")
    return probed.filter(is_candidate).drop(hash_col, block_col), probed.filter(
        ~is_candidate
    ).drop(hash_col, block_col)


def find_exact_duplicate_groups(
    docs: DataFrame, max_blocks: int = MAX_BROADCAST_BLOCKS
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    ``keep_id`` is the largest ID in the duplicate group, or null if all its IDs are null. ``kept`` is true when
    it equals the row's ``doc_id``. Identical rows each count towards ``group_size`` and get the same result.
    """
    digests = docs.select("doc_id", text_digest().alias("text_sha256"))
    digests = materialize(
        digests.withColumn("text_key", xxhash64("text_sha256")), "text-digests"
    )
    candidates, unique_rows = split_duplicate_candidates(
        digests, col("text_key"), max_blocks
    )
    join_keys = ["text_key", "text_sha256"]
    groups = candidates.groupBy(*join_keys).agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return (
        skew_join(candidates, groups, join_keys, hot_keys(digests, "text_key"))
        .unionByName(
            unique_rows.selectExpr("*", "doc_id AS keep_id", "1L AS group_size")
        )
        .selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "text_sha256",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, max_blocks: int = MAX_BROADCAST_BLOCKS
) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest ``doc_id`` (nulls rank lowest).

    Partial aggregation emits one row per text from each task, so no task receives a whole large group.
    """
    candidates, unique_rows = split_duplicate_candidates(
        docs, text_digest(), max_blocks
    )
    keyed_docs = candidates.select(
        text_digest().alias("digest"),
        struct("doc_id").alias("id"),
        struct("*").alias("doc"),
    )
    return unique_rows.union(
        keyed_docs.groupBy("digest")
        .agg(max_by("doc", "id").alias("doc"))
        .select("doc.*")
    )
