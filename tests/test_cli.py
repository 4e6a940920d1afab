"""End-to-end CLI tests, from argument parsing to output directories."""

from __future__ import annotations

import pytest

from modsift import cli
from modsift.sources.examples_csv import write_examples_csv
from modsift.sources.tables import EXAMPLES, read_table
from tests.samples import collect_sorted


def run_cli(command: str, **options) -> None:
    cli.main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(capsys, command):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"modsift {command}" in capsys.readouterr().out


def test_export_reads_build_number_from_environment(
    spark, small_tables, tmp_path, monkeypatch
):
    monkeypatch.delenv("BUILD_NUMBER", raising=False)
    assert cli.get_default_build() == "1-SNAPSHOT"
    monkeypatch.setenv("BUILD_NUMBER", "12")
    run_cli(
        "export-positives",
        warehouse=small_tables,
        target=tmp_path,
        ledger=tmp_path / "ledger",
    )
    published_df = spark.read.parquet(
        str(tmp_path / "qc-deletionreason-contactrequest-ds" / "1.12" / "parquet")
    )
    ledger_rows = collect_sorted(
        spark.read.parquet(str(tmp_path / "ledger")),
        "dataset",
        "count",
        "build_number",
        "is_validated",
    )
    assert ("contact-request", published_df.count(), "1.12", True) in ledger_rows


def test_query_and_sql_commands_print_results(spark, small_tables, capsys):
    run_cli("query", name="class_balance", tables=small_tables)
    run_cli(
        "sql",
        warehouse=small_tables,
        statement="SELECT max(:word) FROM ask_tag",
        parameters='{"word": "hello"}',
    )
    output = capsys.readouterr().out
    assert "negatives_per_positive" in output and "hello" in output
