"""Tests for exactly-once streaming output across batches, restarts and replays, including arbitrarily late data."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from math import nan
from pathlib import Path

import numpy as np
import pytest

from modsift.functions.sequences import PaddingConfig
from modsift.operators.vocabulary import Vocabulary
from modsift.sources import tables as T
from modsift.sources.scratch import new_scratch_folder
from modsift.streaming import datasets, predictions
from modsift.streaming.runner import CheckpointMismatchError, StreamRunner
from tests.samples import (
    RECENT_TIMESTAMP,
    make_table_df,
    make_question_row,
    collect_sorted,
    values,
    write_table,
    write_tables,
)

OLD_TIMESTAMP = datetime(2001, 1, 1)


def run_stream_with_replays(base_dir: Path, start_query, *batches: dict) -> None:
    """Run the stream after writing each input batch, deleting the latest commit so the next run replays it.

    Finally, assert that starting from a new checkpoint with the same output is rejected.
    """
    runner = StreamRunner(base_dir / "checkpoint")
    for batch_id, batch in enumerate(batches):
        for table, rows in batch.items():
            write_table(base_dir / table.name / f"{batch_id}.parquet", table, rows)
        start_query(runner).awaitTermination()
        for commit_file in (base_dir / "checkpoint" / "commits").glob(f"*{batch_id}*"):
            commit_file.unlink()
    start_query(runner).awaitTermination()
    with pytest.raises(
        CheckpointMismatchError, match="not written under the checkpoint"
    ):
        start_query(StreamRunner(base_dir / "new-checkpoint"))


def test_stream_positives_emits_one_row_per_matching_reason(spark, tmp_path):
    root = write_tables(
        tmp_path / "rest", {T.QUESTIONS: [make_question_row(i) for i in (1, 2, 2, 3)]}
    )
    run_stream_with_replays(
        tmp_path,
        lambda runner: datasets.stream_positives(
            spark, root, tmp_path / T.REASONS.name, tmp_path / "out", runner
        ),
        {
            T.REASONS: [
                (1, "contact-request", RECENT_TIMESTAMP),
                (3, "spam", RECENT_TIMESTAMP),
                (None, "contact-request"),
            ]
        },
        {
            T.REASONS: [
                (1, "contact-request", OLD_TIMESTAMP),
                (2, "Contact-Request", None),
            ]
        },
    )
    output_df = datasets.read_streamed_dataset(spark, tmp_path / "out")
    expected = [
        (1, "__label__contact-request", "body 1"),
        (2, "__label__Contact-Request", "body 2"),
    ]
    assert collect_sorted(output_df, "question_id", "label", "decoded_body") == sorted(
        expected * 2
    )


def test_stream_negatives_deduplicates_across_sources(spark, tmp_path):
    static_tables = {
        T.QUESTIONS: [make_question_row(i) for i in (1, 2, 3, 4)]
        + [make_question_row(5, is_deleted=1)],
        T.ANSWERS: [(9, 1, b"", 0)],
        T.TAGS: [(1, "auto")],
        T.QUESTION_TAGS: [(1, i) for i in (1, 2, 3, 4)],
    }
    root = write_tables(tmp_path / "rest", static_tables)
    source_dirs = tmp_path / T.PREMODERATION.name, tmp_path / T.RATINGS.name
    run_stream_with_replays(
        tmp_path,
        lambda runner: datasets.stream_negatives(
            spark, root, *source_dirs, tmp_path / "out", runner
        ),
        {
            T.PREMODERATION: [(1, "Approved", RECENT_TIMESTAMP), (5, "Approved")],
            T.RATINGS: [(2, 9, 0.9, RECENT_TIMESTAMP), (4, 9, nan)],
        },
        {
            T.PREMODERATION: [(2, "Approved", None)],
            T.RATINGS: [(1, 9, 0.7, RECENT_TIMESTAMP), (3, 9, 0.7, OLD_TIMESTAMP)],
        },
    )
    assert values(
        datasets.read_streamed_dataset(spark, tmp_path / "out"), "question_id"
    ) == [1, 2, 3]


@pytest.fixture(scope="module")
def odd_negatives(spark, tmp_path_factory):
    """Run the negatives stream once over 20 rows in three batches and return the query and its output.

    The input includes nulls, duplicates, orphaned records and empty files.
    """
    base_dir = tmp_path_factory.mktemp("odd-negatives")
    static_tables = {
        T.QUESTIONS: [make_question_row(i) for i in (1, 2, 2, 4, 5, 6)]
        + [(3, None, None, None, None, 0)],
        T.ANSWERS: [(8, 1, b"", 1), (9, 1, b"", 0), (9, 1, b"", 0)],
        T.TAGS: [(1, "auto")],
        T.QUESTION_TAGS: [(1, i) for i in (1, 2, 2, 4, 5, None)] + [(None, 6)],
    }
    approval_batches = (
        [(1, "Approved"), (1, "Approved"), (None, "Approved"), (3, None)],
        [(2, "Approved"), (3, "Approved"), (7, "Approved"), (5, "approved")],
        [],
    )
    rating_batches = (
        [
            (2, 9, 0.7),
            (2, 9, 0.7),
            (2, 9, nan),
            (2, 8, 1.0),
            (4, 8, 1.0),
            (None, 9, 1.0),
        ],
        [
            (1, 9, 0.8),
            (4, 9, 0.8),
            (4, 9, 0.9),
            (5, None, 1.0),
            (5, 9, None),
            (6, 9, 1.0),
        ],
        [],
    )
    for table, batches in (
        (T.PREMODERATION, approval_batches),
        (T.RATINGS, rating_batches),
    ):
        for batch_id, rows in enumerate(batches):
            write_table(base_dir / table.name / f"{batch_id}.parquet", table, rows)
    root = write_tables(base_dir / "rest", static_tables)
    runner = StreamRunner(base_dir / "checkpoint", files_per_batch=1)
    source_dirs = base_dir / T.PREMODERATION.name, base_dir / T.RATINGS.name
    query = datasets.stream_negatives(
        spark, root, *source_dirs, base_dir / "out", runner
    )
    query.awaitTermination()
    return query, datasets.read_streamed_dataset(spark, base_dir / "out")


def test_stream_negatives_reads_approvals_and_ratings_once(odd_negatives):
    query, _ = odd_negatives
    assert sum(progress.numInputRows for progress in query.recentProgress) == 20


def test_stream_negatives_handles_nulls_duplicates_and_orphaned_records(odd_negatives):
    _, output_df = odd_negatives
    assert collect_sorted(output_df, "question_id", "decoded_body") == [
        (1, "body 1"),
        (2, "body 2"),
        (3, ""),
        (4, "body 4"),
    ]


def test_stream_negatives_retains_intermediate_tables_for_only_one_batch(
    spark, odd_negatives
):
    scratch_dirs = new_scratch_folder(spark, "unused").parent.children("negative-batch")
    assert {
        tuple(table.name for table in scratch_dir.children())
        for scratch_dir in scratch_dirs
    } == {("arrived", "unstored")}


def test_batch_without_new_ids_skips_questions_scan(spark, tmp_path):
    root = write_tables(tmp_path / "rest", {T.QUESTIONS: [make_question_row(1)]})
    approvals_dir = tmp_path / "approvals"
    ratings_dir = tmp_path / "ratings"
    runner = StreamRunner(tmp_path / "checkpoint")
    ratings_dir.mkdir()
    for batch_id in range(2):
        write_table(
            approvals_dir / f"{batch_id}.parquet", T.PREMODERATION, [(1, "Approved")]
        )
        datasets.stream_negatives(
            spark, root, approvals_dir, ratings_dir, tmp_path / "out", runner
        ).awaitTermination()
        # Corrupt the data pages so reading any row fails while the schema in the Parquet footer stays readable.
        questions_path = Path(root, "ask_question.parquet")
        questions_path.write_bytes(
            b"PAR1" + b"\xff" * 200 + questions_path.read_bytes()[204:]
        )
    assert values(
        datasets.read_streamed_dataset(spark, tmp_path / "out"), "question_id"
    ) == [1]


QUESTION_BATCHES = (
    {
        T.QUESTIONS: [
            make_question_row(1),
            make_question_row(1),
            make_question_row(2, created_at=OLD_TIMESTAMP),
        ]
    },
    {
        T.QUESTIONS: [
            make_question_row(2, created_at=OLD_TIMESTAMP),
            make_question_row(3, None, None),
            (4,),
        ]
    },
)


@pytest.fixture
def vocabulary(spark):
    return Vocabulary(
        make_table_df(spark, T.TOKENIZER, [("title", 1, 9), ("2", 2, 5)]),
        max_features=3,
    )


@pytest.mark.parametrize("max_broadcast_tokens", [1, 100])
def test_each_question_is_encoded_once(
    spark, vocabulary, tmp_path, max_broadcast_tokens
):
    vocabulary = Vocabulary(vocabulary.table, 3, max_broadcast_tokens)
    source_dir = tmp_path / T.QUESTIONS.name
    run_stream_with_replays(
        tmp_path,
        lambda runner: predictions.stream_sequences(
            vocabulary, source_dir, tmp_path / "out", runner, PaddingConfig(2)
        ),
        *QUESTION_BATCHES,
    )
    output_df = spark.read.parquet(str(tmp_path / "out")).drop("batch")
    assert collect_sorted(output_df) == [
        (1, [0, 1]),
        (2, [1, 2]),
        (3, [0, 1]),
        (4, [0, 0]),
    ]


def test_late_predictions_are_aggregated_by_event_date(spark, tmp_path):
    examples_df = make_table_df(
        spark, T.EXAMPLES, [(1, "a", 1), (2, "b", 0), (3, "c", None)]
    )
    run_stream_with_replays(
        tmp_path,
        lambda runner: predictions.stream_confusion(
            examples_df, tmp_path / T.SCORES.name, tmp_path / "out", runner
        ),
        {
            T.SCORES: [
                (1, "1.1", 0.95, OLD_TIMESTAMP),
                (2, "1.1", 0.9, RECENT_TIMESTAMP),
                (3, "1.1", 0.5, RECENT_TIMESTAMP),
            ]
        },
        {
            T.SCORES: [
                (1, "1.1", 0.95, OLD_TIMESTAMP),
                (2, "1.1", 1.0, OLD_TIMESTAMP),
                (1, "1.1", nan, RECENT_TIMESTAMP),
                (1, "1.1", 0.1),
            ]
        },
    )
    assert collect_sorted(
        predictions.open_confusion_table(spark, tmp_path / "out").read()
    ) == [
        ("1.1", date(2001, 1, 1), 2, 1, 0, 0),
        ("1.1", date(2019, 6, 1), 0, 0, 0, 1),
    ]
