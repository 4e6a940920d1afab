"""Tests for schema validation, CSV I/O, ledgers, keyed tables and output folders."""

from __future__ import annotations

import csv
import json
import random
import string
import uuid
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error

from modsift.functions.times import timestamp_ntz_literal
from modsift.sources import folders, keyed_table
from modsift.sources.examples_csv import (
    MalformedRecordsError,
    parse_examples_csv,
    read_examples_csv,
    write_examples_csv,
)
from modsift.sources.folders import Folder, replace_table
from modsift.sources.keyed_table import KeyedTable
from modsift.sources.scratch import materialize, create_local_df
from modsift.sources.tables import (
    ANSWERS,
    EXAMPLES,
    LEDGER,
    QUESTIONS,
    RATINGS,
    SchemaError,
    Warehouse,
    conform_to_schema,
)
from modsift.sources.tokenizers import read_tokenizer
from tests.samples import (
    make_table_df,
    make_question_row,
    collect_sorted,
    values,
    write_tables,
)


def inject_failure(df):
    return df.filter(raise_error("the job fails").isNull())


def test_schema_error_reports_missing_table(spark, tmp_path):
    with pytest.raises(SchemaError, match="ask_question is missing"):
        Warehouse(spark, tmp_path).read(QUESTIONS)


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        (
            "id bigint, question_id bigint, is_deleted int",
            "ask_answer lacks the column body",
        ),
        (
            "id string, question_id bigint, body binary, is_deleted int",
            "id of table ask_answer is string",
        ),
    ],
)
def test_schema_error_reports_missing_or_mistyped_column(
    spark, tmp_path, schema, complaint
):
    create_local_df(spark, [], schema).write.parquet(str(tmp_path / "ask_answer"))
    with pytest.raises(SchemaError, match=complaint):
        Warehouse(spark, tmp_path).read(ANSWERS)


def test_conform_to_schema_accepts_boolean_flags_floats_and_extra_columns(spark):
    source_schema = (
        "id int, extra string, question_id bigint, body string, is_deleted boolean"
    )
    assert collect_sorted(
        conform_to_schema(
            create_local_df(spark, [(1, "x", 2, "a", False)], source_schema), ANSWERS
        )
    ) == [(1, 2, b"a", 0)]
    source_schema = (
        "question_id bigint, answer_id bigint, value float, created_at timestamp"
    )
    assert values(
        conform_to_schema(
            create_local_df(spark, [(1, 2, 0.7, None)], source_schema), RATINGS
        ),
        "value",
    ) == [0.7]


def test_sql_binds_parameters_regardless_of_session_time_zone(
    spark, settings, tmp_path
):
    settings({"spark.sql.session.timeZone": "Asia/Tokyo"})
    rows = [
        make_question_row(1, 0, datetime(2019, 1, 1)),
        make_question_row(2, 0, datetime(2019, 1, 1, 0, 0, 1)),
    ]
    warehouse = Warehouse(spark, write_tables(tmp_path, {QUESTIONS: rows}))
    statement = (
        "SELECT id FROM ask_question WHERE created_at > :after AND title <> :title"
    )
    assert values(
        warehouse.sql(
            statement,
            {"after": timestamp_ntz_literal(date(2019, 1, 1)), "title": "it's"},
        ),
        "id",
    ) == [2]


def make_edge_case_examples() -> list[tuple]:
    rng = random.Random(5)
    fragments = [*"\",\\ \t\n\r\0#'a\ufeff\u2028🙂", "\r\n", '""', '\\"', "NA", "null"]
    texts = [None, "", *fragments, "row_id", "x" * 100_000]
    texts += [
        "".join(rng.choices(fragments, k=rng.randrange(2, 9))) for _ in range(1500)
    ]
    return [
        (row_id, text, rng.choice([0, 1, -1, None]))
        for row_id, text in enumerate(texts)
    ]


def test_csv_round_trip_preserves_text(spark, tmp_path):
    examples = make_edge_case_examples()
    write_examples_csv(
        make_table_df(spark, EXAMPLES, examples), tmp_path / "csv", files=3
    )
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 3
    assert collect_sorted(read_examples_csv(spark, tmp_path / "csv")) == [
        (i, text or None, y) for i, text, y in examples
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_reads_external_csv_with_crlf_and_unnamed_index(spark, tmp_path, quoting):
    examples = make_edge_case_examples()
    with open(tmp_path / "examples.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, quoting=quoting).writerows(
            [("", "question_text", "target"), *examples, ()]
        )
    assert collect_sorted(read_examples_csv(spark, tmp_path)) == [
        (i, text or None, y) for i, text, y in examples
    ]


def test_malformed_csv_records_are_reported(spark, tmp_path):
    # Intentionally malformed records: invalid ID, invalid target, missing field and extra field.
    (tmp_path / "bad.csv").write_text(
        "id,question_text,target\n1,a,1.0\nx,b,0\n3,c,yes\n4,d\n5,e,0,0\n"
    )
    assert values(
        parse_examples_csv(spark, tmp_path).filter("malformed IS NULL"), "row_id"
    ) == [1]
    with pytest.raises(MalformedRecordsError, match="4 malformed records.*bad.csv"):
        read_examples_csv(spark, tmp_path)


def test_single_line_csv_is_split_into_multiple_partitions(spark, settings, tmp_path):
    settings({"spark.sql.files.maxPartitionBytes": "20k"})
    examples = [row for row in make_edge_case_examples() if "\n" not in (row[1] or "")]
    write_examples_csv(
        make_table_df(spark, EXAMPLES, examples), tmp_path / "csv", files=1
    )
    assert (
        parse_examples_csv(
            spark, tmp_path / "csv", multi_line=False
        ).rdd.getNumPartitions()
        > 3
    )
    result_df = read_examples_csv(spark, tmp_path / "csv", multi_line=False)
    assert collect_sorted(result_df) == [
        (i, text or None, y) for i, text, y in examples
    ]
    (tmp_path / "break.csv").write_text('id,question_text,target\n1,"a\n2,b,0\nc",1\n')
    with pytest.raises(MalformedRecordsError, match="break.csv"):
        read_examples_csv(spark, tmp_path / "break.csv", multi_line=False)


def write_keras_tokenizer(path, **overrides) -> None:
    config = {
        "num_words": 10_000,
        "filters": string.punctuation.replace("'", "") + "\t\n",
        "lower": True,
        "split": " ",
        "char_level": False,
        "oov_token": None,
        "word_counts": json.dumps({"it's": 2, "grün": 7}),
        "word_index": json.dumps({"grün": 1, "it's": 2}),
    }
    path.write_text(
        json.dumps({"class_name": "Tokenizer", "config": config | overrides})
    )


def test_reads_keras_tokenizer_as_dataframe(spark, tmp_path):
    write_keras_tokenizer(tmp_path / "tokenizer.json")
    assert collect_sorted(read_tokenizer(spark, tmp_path / "tokenizer.json")) == [
        ("grün", 1, 7),
        ("it's", 2, 2),
    ]


@pytest.mark.parametrize(
    "change", [{"filters": "!"}, {"lower": False}, {"oov_token": "?"}]
)
def test_rejects_keras_tokenizer_with_unsupported_config(spark, tmp_path, change):
    write_keras_tokenizer(tmp_path / "tokenizer.json", **change)
    with pytest.raises(SchemaError, match="the tokenizer in"):
        read_tokenizer(spark, tmp_path / "tokenizer.json")


def test_upserts_aggregate_by_key_and_are_atomic(spark, tmp_path):
    table = KeyedTable(
        spark, tmp_path / "table", "key string, total bigint", ["key"], F.sum
    )
    for rows in ([("a", 1), ("b", 2)], [("b", 10), ("c", 3)], [("c", 20)]):
        table.upsert(create_local_df(spark, rows, table.schema))
    with pytest.raises(PySparkException):
        table.upsert(inject_failure(create_local_df(spark, [("a", 100)], table.schema)))
    assert collect_sorted(table.read()) == [("a", 1), ("b", 12), ("c", 23)]
    assert [
        subfolder.read_parquet().count() for subfolder in table.folder.children()
    ] == [2, 1, 2]


def test_upsert_preserves_existing_files_until_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "MAX_DELTAS", 1)
    table = KeyedTable(spark, tmp_path, "id bigint, total bigint", ["id"], F.sum)
    table.upsert(spark.range(100).withColumn("total", lit(0)))
    initial_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")
    }
    for upsert_count in range(2, 6):
        assert all(
            file.stat().st_mtime_ns == mtime for file, mtime in initial_mtimes.items()
        )
        table.upsert(create_local_df(spark, [(7, 1)], table.schema))
        assert table.upserts_done() == upsert_count
    assert collect_sorted(table.read()) == [(key, 4 * (key == 7)) for key in range(100)]
    assert {subfolder.name for subfolder in tmp_path.iterdir()} == {
        "state-0000000003",
        "delta-0000000004",
        "state-0000000005",
    }


def test_replace_table_within_same_run_leaves_no_stale_files(spark, tmp_path):
    replace_table(spark.range(5), tmp_path / "table[1]")
    assert values(
        replace_table(spark.range(2), tmp_path / "table[1]", files=1), "id"
    ) == [0, 1]
    with pytest.raises(PySparkException):
        replace_table(inject_failure(spark.range(9)), tmp_path / "table[1]")
    assert Folder(spark, tmp_path / "table[1]").read_parquet().count() == 2
    assert [path.name for path in tmp_path.iterdir()] == ["table[1]"]


def test_replace_table_archives_output_from_another_run(spark, tmp_path, monkeypatch):
    replace_table(spark.range(5), tmp_path / "table")
    monkeypatch.setattr(folders, "RUN_ID", "another-run")
    assert replace_table(spark.range(2), tmp_path / "table").count() == 2
    assert [
        spark.read.parquet(str(path)).count() for path in tmp_path.glob("_retired/*")
    ] == [5]


def test_replace_table_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("precious")
    with pytest.raises(FileExistsError, match="not the output of an earlier job"):
        replace_table(spark.range(2), tmp_path)
    assert (tmp_path / "notes.txt").read_text() == "precious"


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)
