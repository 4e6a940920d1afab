"""Join helpers that avoid shuffling document text and mitigate key skew."""

from __future__ import annotations

from pyspark.sql import DataFrame

from modsift.operators.bloom import BloomFilter
from modsift.operators.partitioning import unique_column_name
from modsift.operators.skew import HOT_KEY_ROWS, HotKeys, find_hot_keys, skew_join
from modsift.sources.scratch import materialize

MIN_HOT_KEY_ROWS = 200


def hot_keys(facts: DataFrame, column: str) -> HotKeys:
    """Find keys of an integer column with a high row count or more rows than an average shuffle partition."""
    rows_per_partition = facts.count() // int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return find_hot_keys(
        facts, column, min(max(rows_per_partition, MIN_HOT_KEY_ROWS), HOT_KEY_ROWS)
    )


def salted_join(
    facts: DataFrame, lookup: DataFrame, *join_keys: str, how: str = "inner"
) -> DataFrame:
    """Join with salting on hot values of the first join key. Scans that column of ``facts`` first to find them."""
    return skew_join(facts, lookup, join_keys, hot_keys(facts, join_keys[0]), how)


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return rows whose ``doc_id`` is in ``ids``. A Bloom filter drops most other rows at scan time.

    This and ``exclude_ids`` avoid semi and anti joins, which the optimiser would run before the Bloom filter.
    """
    included_ids = ids.select("doc_id").distinct()
    return (
        BloomFilter(included_ids, "doc_id")
        .possible_hits(docs, "doc_id")
        .join(included_ids, "doc_id")
    )


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return rows whose ``doc_id`` is null or not in ``ids``. A Bloom filter lets most of them skip the shuffle."""
    excluded_ids = materialize(ids.select("doc_id").distinct(), "unwanted-ids")
    flag_col = unique_column_name("listed", docs)
    candidates, unmatched = BloomFilter(excluded_ids, "doc_id").split(docs, "doc_id")
    joined = candidates.join(
        excluded_ids.selectExpr("doc_id", f"true AS {flag_col}"), "doc_id", "left"
    )
    return unmatched.unionByName(joined.filter(f"{flag_col} IS NULL").drop(flag_col))
