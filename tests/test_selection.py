"""Test positive and negative example selection on a warehouse with one question per rule."""

from __future__ import annotations

from datetime import datetime
from math import nan

import pytest

from modsift.jobs.labels import get_label_table, merge_decisions
from modsift.operators import audits, catalogue, evidence, labelling
from modsift.sources import tables as T
from tests.samples import (
    make_table_df,
    make_question_row,
    collect_sorted,
    values,
    write_tables,
)

AUTO, POLITICS, NAMELESS = 1, 2, 3
LIVE_ANSWER, DELETED_ANSWER = 100, 101


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    ratings = {
        5: [0.9],
        6: [0.7],
        7: [0.69, nan],
        8: [0.9],
        9: [0.9],
        11: [0.95, 0.9, 0.8, 0.8, 0.7],
    }
    ratings |= {12: [0.9], 13: [0.9]}
    rows_by_table = {
        T.QUESTIONS: [make_question_row(i, is_deleted=1) for i in (1, 2, 5)]
        + [make_question_row(i) for i in (3, 6, 7, 8, 9, 10, 11, 13)]
        + [
            make_question_row(4, created_at=datetime(2018, 1, 1)),
            make_question_row(12, created_at=datetime(2019, 1, 1)),
        ],
        T.REASONS: [(i, "contact-request") for i in (1, 2, 2, 3, 99)],
        T.PREMODERATION: [(i, "Approved") for i in (3, 4, 4, 5, 11)]
        + [(7, "approved")],
        T.ANSWERS: [(LIVE_ANSWER, None, b"", 0), (DELETED_ANSWER, 10, b"", 1)],
        T.RATINGS: [(i, LIVE_ANSWER, value) for i in ratings for value in ratings[i]]
        + [(10, DELETED_ANSWER, 0.9)],
        T.TAGS: [(AUTO, "auto"), (POLITICS, "politik"), (NAMELESS, None)],
        T.QUESTION_TAGS: [(AUTO, i) for i in (5, 6, 7, 9, 10, 11, 12)]
        + [(POLITICS, 8), (POLITICS, 9), (NAMELESS, 13)],
    }
    return T.Warehouse(
        spark, write_tables(tmp_path_factory.mktemp("warehouse"), rows_by_table)
    )


def test_negative_sources_share_schema_and_are_deduplicated(warehouse):
    expected = [
        (i, "__label__legit", f"title {i}", f"body {i}") for i in (3, 4, 6, 9, 11)
    ]
    assert collect_sorted(labelling.build_negative_dataset(warehouse)) == expected


def test_curation_rules_are_configurable(warehouse):
    rules = evidence.CurationRules(datetime(2018, 12, 31), min_rating=0.8, stop_tags=())
    assert values(
        labelling.build_curated_negatives(warehouse, rules), "question_id"
    ) == [8, 9, 11, 12]


def test_tied_ratings_share_rank_and_ranking_retains_all_curated_questions(warehouse):
    top_answers = collect_sorted(
        evidence.get_top_rated_answers(warehouse), "question_id", "rating_rank"
    )
    assert top_answers == [(6, 1), (9, 1), (11, 1), (11, 2), (11, 3), (11, 3)]
    assert values(labelling.build_curated_negatives(warehouse), "question_id") == [
        6,
        9,
        11,
    ]


def test_label_conflict_is_reported_and_resolved_as_positive(warehouse):
    assert collect_sorted(audits.find_label_conflicts(warehouse)) == [
        (3, "contact-request", 1, True, False)
    ]
    positives_df = labelling.build_positive_dataset(
        warehouse.questions, warehouse.reasons
    )
    merged_rows = collect_sorted(
        labelling.merge_datasets(
            positives_df.unionByName(labelling.build_negative_dataset(warehouse))
        )
    )
    assert merged_rows == [
        (i, f"title {i} body {i}", int(i <= 3)) for i in (1, 2, 3, 4, 6, 9, 11)
    ]
    assert collect_sorted(labelling.build_training_examples(warehouse)) == merged_rows


def test_merge_decisions_is_idempotent(spark, warehouse, tmp_path):
    approvals_only = warehouse.replace(reasons=make_table_df(spark, T.REASONS, []))
    merge_decisions(approvals_only, tmp_path)
    expected_changes = [
        (1, 1, "inserted"),
        (2, 1, "inserted"),
        (3, 1, "relabelled"),
        (4, 0, "kept"),
        (11, 0, "kept"),
    ]
    assert collect_sorted(merge_decisions(warehouse, tmp_path)) == expected_changes
    for updates in (warehouse, approvals_only):
        assert set(values(merge_decisions(updates, tmp_path), "change")) == {"kept"}
    assert collect_sorted(get_label_table(spark, tmp_path).read()) == [
        change[:2] for change in expected_changes
    ]


def test_allow_lists_are_normalised():
    assert catalogue.parse_allow_list(
        " Question.SPAM ,question.spam,question.Rule 4.2,"
    ) == ["rule 4.2", "spam"]


@pytest.mark.parametrize(
    "allow_list", ["answer.spam", "question.spam,spam", "question"]
)
def test_allow_list_entries_without_question_prefix_are_rejected(allow_list):
    with pytest.raises(ValueError, match="is not of the form"):
        catalogue.parse_allow_list(allow_list)


def test_catalogue_paths_match_published_paths(spark):
    names = ["Low Quality (auto)", "a\tb\vc\u00a0d", "Über-griff.", ""]
    paths_df = catalogue.get_dataset_paths(
        make_table_df(spark, T.REASONS, [(1, name) for name in names]), "1.7"
    )
    for kind, name, path, _ in paths_df.collect():
        assert catalogue.Dataset(kind, name).folder("1.7") == path
