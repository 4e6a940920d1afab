"""Utilities for handling data skew caused by hot keys or heavily duplicated rows.

Operators first aggregate duplicates into counts, so joins and text cleaning process each distinct row once.
``skew_join`` salts any remaining hot keys, and ``repeat_rows`` restores the duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from modsift.operators.partitioning import unique_column_name

HOT_KEY_ROWS = 50_000
SAMPLED_ROWS_PER_HOT_KEY = 50
MAX_HOT_KEYS = 10_000
SALT_BUCKETS_PER_TASK = 4
COPIES_PER_CHUNK = 5_000


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def count_copies(rows: DataFrame, *columns: str) -> DataFrame:
    """Group by ``columns`` and return each group's row count as ``copies``."""
    return rows.groupBy(*columns).agg(F.count("*").alias("copies"))


def repeat_rows(
    row_counts: DataFrame, keys: Sequence[str], chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Replicate each row ``copies`` times; ``copies`` must be at least 1.

    Large counts are split into chunks and repartitioned before being exploded. The partition count is
    explicit because the unexploded chunks are tiny, and Spark would coalesce them into one partition.
    """
    return (
        row_counts.selectExpr(
            "*", f"explode(sequence(0L, copies - 1, {chunk}L)) AS chunk_start"
        )
        .repartition(_get_shuffle_partitions(row_counts), *keys, "chunk_start")
        .selectExpr(
            "*", f"explode(sequence(1L, least(copies - chunk_start, {chunk}L))) AS copy"
        )
        .drop("copies", "chunk_start", "copy")
    )


class HotKeys(NamedTuple):
    """Values of an id ``column`` with too many rows for one task, and the number of salt buckets for each."""

    column: str
    parts: Mapping[int | None, int]

    @property
    def values(self) -> list[int | None]:
        return list(self.parts)


def find_hot_keys(
    rows: DataFrame, column: str, min_rows: int = HOT_KEY_ROWS
) -> HotKeys:
    """Find keys with roughly ``min_rows`` rows or more, estimated from a small sample of the key column.

    The estimate only affects how ``skew_join`` partitions rows, not the join result. Only the top
    ``MAX_HOT_KEYS`` are returned, so a key beyond that limit has under ``1 / MAX_HOT_KEYS`` of the rows.
    """
    sample_threshold = min(SAMPLED_ROWS_PER_HOT_KEY, min_rows)
    sample_counts = (
        rows.select(column)
        .sample(sample_threshold / min_rows, seed=0)
        .groupBy(column)
        .agg(F.count("*").alias("sampled"))
    )
    top_keys = (
        sample_counts.filter(f"sampled >= {sample_threshold}")
        .orderBy(desc("sampled"))
        .take(MAX_HOT_KEYS)
    )
    max_buckets = SALT_BUCKETS_PER_TASK * _get_shuffle_partitions(rows)
    return HotKeys(
        column,
        {
            key: min(SALT_BUCKETS_PER_TASK * count // sample_threshold, max_buckets)
            for key, count in top_keys
        },
    )


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeys,
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti join to a ``lookup`` with few rows per key, salting ``hot_keys``.

    Fact rows with a hot key are hashed into salt buckets, and its lookup rows are replicated to each bucket.
    The salt is derived from a row's values and input partition, so it is deterministic across task retries.
    """
    if not hot_keys.parts:
        return facts.join(lookup, list(on), how)
    buckets_by_key = {
        key: count for key, count in hot_keys.parts.items() if key is not None
    }
    num_buckets_sql = f"if({hot_keys.column} IS NULL, {hot_keys.parts.get(None, 1)}, 1)"
    if buckets_by_key:
        map_entries = ", ".join(
            f"{key}L, {count}" for key, count in buckets_by_key.items()
        )
        num_buckets_sql = f"if({hot_keys.column} IN ({', '.join(map(str, buckets_by_key))}), map({map_entries})[{hot_keys.column}], {num_buckets_sql})"
    salt_column = unique_column_name("salt", facts, lookup)
    salted_facts = facts.selectExpr(
        "*",
        f"if({num_buckets_sql} = 1, 0, pmod(hash(*, spark_partition_id()), {num_buckets_sql})) AS {salt_column}",
    )
    replicated_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {num_buckets_sql} - 1)) AS {salt_column}"
    )
    return salted_facts.join(replicated_lookup, [*on, salt_column], how).drop(
        salt_column
    )
