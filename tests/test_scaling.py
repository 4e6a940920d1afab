"""Test scalability on large, skewed tables: predicate pushdown, minimal shuffles and hot key handling."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import spark_partition_id
from modsift.operators import evidence, labelling
from modsift.operators.bloom import BloomFilter
from modsift.operators.skew import find_hot_keys, repeat_rows, skew_join
from modsift.plans import audits, catalogue, encoding, evaluation, examples, selection
from modsift.sources.scratch import create_local_df
from modsift.sources.tables import Warehouse
from tests.compare import assert_matches_sql
from tests.samples import collect_sorted, values

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def largest_partition_share(df) -> float:
    partition_sizes = values(df.groupBy(spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


def make_skewed_df(spark, key_column: str):
    """Build 30,000 rows, a third of them with key 0 and a few with a null key."""
    return spark.range(0, 30_000, 1, 8).selectExpr(
        f"if(id % 3 = 0, 0, nullif(id % 1000, 7)) AS {key_column}", "id AS serial"
    )


def test_negative_export_pushes_down_filters(spark, small_tables, plan_of):
    plan = plan_of(evidence.get_legitimate_questions(Warehouse(spark, small_tables)))
    pushed_filters = " ".join(re.findall(r"PushedFilters: .*", plan))
    for predicate in (
        "EqualTo(is_deleted,0)",
        "EqualTo(resolve_status,Approved)",
        "GreaterThanOrEqual(value,0.7)",
    ):
        assert predicate in pushed_filters


def test_negative_export_scans_text_once_and_cleans_it_in_jvm_after_joins(
    spark, small_tables, settings, plan_of
):
    settings(LARGE_TABLE_CONF)
    plan = plan_of(labelling.build_negative_dataset(Warehouse(spark, small_tables)))
    assert len(re.findall(r"ReadSchema: .*body", plan)) == 1
    assert ["regexp_replace" in line for line in plan.splitlines()].count(True) == 1
    assert plan.index("regexp_replace") < plan.index("Join")
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [
        audits.negative_selection_funnel,
        audits.label_conflicts,
        catalogue.size_gate_verdicts,
        evaluation.log_loss,
    ],
)
def test_aggregate_queries_prune_text_columns(spark, small_tables, plan_of, query):
    assert not re.search(
        r"ReadSchema: .*(title|body|question_text)", plan_of(query(spark, small_tables))
    )


@pytest.mark.parametrize(
    ("query", "python_steps"),
    [(examples.split_examples, 0), (encoding.pad_example_sequences, 1)],
)
def test_splitting_and_encoding_do_not_shuffle(
    spark, small_tables, plan_of, query, python_steps
):
    plan = plan_of(query(spark, small_tables))
    assert "Exchange" not in plan
    assert (
        plan.count("ArrowEvalPython")
        == python_steps
        == len(set(re.findall(r"pythonUDF\d+#\d+", plan)))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_matches_plain_join_and_keeps_hot_key_distributed(
    spark, settings, how
):
    settings(LARGE_TABLE_CONF)
    facts_df = make_skewed_df(spark, "key")
    lookup_df = spark.range(900).selectExpr("id AS key", "-id AS found")
    hot_keys = find_hot_keys(facts_df, "key", min_rows=1000)
    assert hot_keys.values == [0]
    skew_join_df = skew_join(facts_df, lookup_df, ["key"], hot_keys, how)
    plain_join_df = facts_df.join(lookup_df, "key", how)
    assert collect_sorted(skew_join_df) == collect_sorted(plain_join_df)
    assert (
        largest_partition_share(skew_join_df)
        < 0.12
        < 0.33
        < largest_partition_share(plain_join_df)
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (audits.validate_warehouse_tables, audits.VALIDATE_WAREHOUSE_TABLES_SQL),
        (audits.negative_selection_funnel, audits.NEGATIVE_SELECTION_FUNNEL_SQL),
        (selection.top_rated_answers, selection.TOP_RATED_ANSWERS_SQL),
        (evaluation.attach_predictions, evaluation.ATTACH_PREDICTIONS_SQL),
    ],
    ids=["validation", "funnel", "ranking", "predictions"],
)
def test_hot_key_handling_preserves_query_results(
    spark, settings, monkeypatch, awkward_tables, query, statement
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(find_hot_keys, "__defaults__", (5,))
    assert_matches_sql(query(spark, awkward_tables), statement, awkward_tables)


def test_repeat_rows_distributes_large_group_across_partitions(spark, settings):
    settings({"spark.sql.shuffle.partitions": "16"})
    copy_counts = [(1, 1), (2, 100), (3, 101), (4, 50_050)]
    repeated_df = repeat_rows(
        create_local_df(spark, copy_counts, "key int, copies bigint"),
        ["key"],
        chunk=100,
    )
    assert collect_sorted(repeated_df.groupBy("key").count()) == copy_counts
    assert largest_partition_share(repeated_df) < 0.12


def test_aqe_splits_skewed_tag_partition_when_broadcast_is_disabled(
    spark, settings, plan_of
):
    settings(LARGE_TABLE_CONF)
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    question_tags_df = make_skewed_df(spark, "tag_id").withColumnRenamed(
        "serial", "question_id"
    )
    joined_df = evidence.resolve_tags(
        question_tags_df,
        spark.range(1000).selectExpr("id", "string(id) AS normalized_tag"),
    )
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    ("max_blocks", "most_false_hits"), [(1 << 20, 100), (1, 27_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, max_blocks, most_false_hits
):
    df = spark.range(30_000)
    candidates_df, unmatched_df = BloomFilter(
        df.filter("id % 10 = 0"), "id", max_blocks
    ).split(df, "id")
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert (
        true_positives == 3000
        and false_positives <= most_false_hits
        and unmatched_df.count() == 27_000 - false_positives
    )


def test_label_join_pushes_down_id_range_and_shuffles_non_hot_key_text_once(
    spark, small_tables, settings, plan_of
):
    settings(LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": "false"})
    plan = plan_of(selection.positive_dataset(spark, small_tables))
    non_hot_key_plan = plan.partition("\n+- ")[0]
    assert (
        len(re.findall(r"ReadSchema: .*body", plan)) == 1
        and "GreaterThanOrEqual(id," in non_hot_key_plan
    )
    plan_above_scan = non_hot_key_plan[
        : re.search(r"FileScan .*body", non_hot_key_plan).start()
    ]
    assert re.findall(r"Exchange|BroadcastHashJoin", plan_above_scan) == [
        "Exchange",
        "BroadcastHashJoin",
    ]


def test_negative_export_filters_by_id_before_shuffling_text(
    spark, small_tables, settings, plan_of
):
    settings(LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": "false"})
    plan = plan_of(selection.negative_dataset(spark, small_tables))
    plan_above_scan = plan[: re.search(r"FileScan .*body", plan).start()]
    assert re.findall(r"Exchange|BroadcastHashJoin", plan_above_scan) == [
        "Exchange",
        "BroadcastHashJoin",
    ]


def test_label_join_distributes_large_duplicate_group_across_partitions(
    spark, settings
):
    settings({"spark.sql.shuffle.partitions": "16"})
    questions_df = spark.range(400).selectExpr(
        "if(id < 300, 0, id) AS id", "'a' AS title", "'b' AS body"
    )
    labels_df = spark.range(900).selectExpr(
        "if(id < 300 OR id >= 400, 0, id) AS question_id", "'x' AS label"
    )
    labelled_df = labelling.label_questions(questions_df, labels_df)
    assert (
        labelled_df.count() == 300 * 800 + 100
        and largest_partition_share(labelled_df) < 0.2
    )
