"""Test that splits and upsampling are exact, deterministic and independent of input partitioning."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from modsift.jobs.features import write_training_sets
from modsift.operators.vocabulary import Vocabulary
from modsift.plans.examples import upsample_positives
from modsift.sources.tables import EXAMPLES, TOKENIZER
from tests.samples import make_table_df, values, write_tables


def examples(spark, num_rows: int):
    """Build examples with sparse ids and 20% positives, plus two rows without a valid label."""
    rows = [
        (7 * i - 50, None if i % 9 == 0 else f"text {i}", int(i % 5 == 0))
        for i in range(num_rows)
    ]
    return make_table_df(
        spark, EXAMPLES, [*rows, (2**62, "unlabelled", None), (-(2**62), "invalid", -1)]
    )


@pytest.mark.parametrize("target", [0, 1])
def test_upsampling_logs_empty_class(spark, tmp_path, caplog, target):
    assert upsample_positives(
        spark, write_tables(tmp_path, {EXAMPLES: [(1, "a", target)]})
    ).isEmpty()
    assert "a class is empty" in caplog.text


def test_only_written_training_split_is_balanced(spark, tmp_path):
    vocabulary = Vocabulary(
        make_table_df(spark, TOKENIZER, [("text", 1, 9), ("na", 2, 1)])
    )
    usage_rows = write_training_sets(
        examples(spark, 399), vocabulary, tmp_path / "sets"
    ).collect()
    rows_by_split = {
        split: spark.read.parquet(str(tmp_path / "sets" / split)).collect()
        for split in ("train", "val", "test")
    }
    num_negatives = sum(row.split == "train" and row.target == 0 for row in usage_rows)
    assert Counter(row.target for row in rows_by_split["train"]) == {
        0: num_negatives,
        1: num_negatives,
    }
    assert sorted(row.sample_id for row in rows_by_split["train"]) == list(
        range(2 * num_negatives)
    )
    assert (len(usage_rows), len(rows_by_split["val"]), len(rows_by_split["test"])) == (
        399,
        36,
        40,
    )
    copy_counts = Counter(
        (split, row.row_id) for split, rows in rows_by_split.items() for row in rows
    )
    assert all(row.copies == copy_counts[row.split, row.row_id] for row in usage_rows)
    assert {tuple(row.padded) for row in usage_rows} == {
        (0,) * 49 + (1,),
        (0,) * 49 + (2,),
    }
    class_counts = json.loads((tmp_path / "sets" / "counts.json").read_text())
    assert {
        "split": "train",
        "target": 1,
        "before": 323 - num_negatives,
        "after": num_negatives,
    } in class_counts
