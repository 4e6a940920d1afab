from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from modsift.llm import joins, queries
from modsift.llm.exact_duplicates import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    split_duplicate_candidates,
)
from tests.compare import assert_matches_sql
from tests.llm.samples import collect_sorted, make_documents_df, get_verified_ids

LONG_TEXT = "word " * 300_000
ROWS = [
    (1, "Élan Vital"),
    (2, "Élan vital"),
    (3, "élan vital"),
    (4, None),
    (5, ""),
    (6, " "),
    (7, "twice"),
    (7, "twice"),
    (8, LONG_TEXT + "a"),
    (9, LONG_TEXT + "b"),
    (10, LONG_TEXT.upper() + "A"),
    (None, "TWICE"),
    (None, "no id"),
]


def test_query_matches_reference_sql(spark, tables):
    assert_matches_sql(
        queries.exact_duplicates(spark, tables), queries.EXACT_DUPLICATES_SQL, tables
    )


def test_duplicate_groups_handle_edge_case_rows(spark):
    groups = find_exact_duplicate_groups(make_documents_df(spark, ROWS))
    assert collect_sorted(groups, "doc_id", "keep_id", "group_size", "kept") == [
        (None, None, 1, True),
        (None, 7, 3, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
        (6, 6, 1, True),
        (7, 7, 3, True),
        (7, 7, 3, True),
        (8, 10, 2, False),
        (9, 9, 1, True),
        (10, 10, 2, True),
    ]
    assert (
        groups.filter("doc_id = 1").first().text_sha256
        == sha256("Élan vital".encode()).hexdigest()
    )


def test_deduplication_keeps_one_row_per_text(spark):
    docs = make_documents_df(spark, ROWS)
    assert get_verified_ids(drop_exact_duplicates(docs), docs) == [
        None,
        2,
        3,
        5,
        6,
        7,
        9,
        10,
    ]


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert find_exact_duplicate_groups(docs).count() == 0
    assert get_verified_ids(drop_exact_duplicates(docs), docs) == []


@pytest.mark.parametrize(
    ("max_blocks", "most_false_hits"), [(1 << 22, 400), (100, 4000), (1, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_despite_counter_overflow(
    spark, max_blocks, most_false_hits
):
    duplicates_df = (
        spark.range(2, 300)
        .selectExpr("-id AS key", "explode(sequence(1, id))")
        .select("key")
    )
    df = duplicates_df.union(spark.range(20_000))
    candidates_df, unique_df = split_duplicate_candidates(df, col("key"), max_blocks)
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(key < 0)", "count_if(key >= 0)"
    ).first()
    assert true_positives == sum(range(2, 300))
    assert (
        false_positives <= most_false_hits
        and unique_df.count() == 20_000 - false_positives
    )


def test_skewed_duplicates_use_salted_join_without_python_udfs(
    spark, settings, monkeypatch, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    groups = find_exact_duplicate_groups(
        spark.range(3000).selectExpr(
            "id AS doc_id", "string(id * sign(id % 3)) AS text"
        )
    )
    sizes = collect_sorted(groups.groupBy("group_size", "kept").count())
    assert sizes == [(1, True, 2000), (1000, False, 999), (1000, True, 1)]
    groups.explain()
    plan = capsys.readouterr().out
    assert "salt" in plan and "Python" not in plan and "Arrow" not in plan
