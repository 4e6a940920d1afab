"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(tables_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet file or directory in ``tables_dir``."""
    connection = duckdb.connect()
    for path in Path(tables_dir).iterdir():
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list<{_type_name(data_type.value_type)}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, float(f"{value:.9g}"))
    return (2, value)


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        return math.isclose(found, expected, rel_tol=1e-9) or (
            math.isnan(found) and math.isnan(expected)
        )
    if found and expected and isinstance(found, list) and isinstance(found[0], float):
        return len(found) == len(expected) and np.allclose(
            found, expected, rtol=1e-9, atol=1e-12
        )
    return found == expected


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_matches_sql(df: DataFrame, query: str, tables_dir: str | Path) -> None:
    """Assert that ``df`` has the same schema and rows as ``query``, ignoring row order and float rounding errors."""
    actual = df.toArrow()
    with connect(tables_dir) as connection:
        expected = pa.table(connection.sql(query))
    assert [(field.name, _type_name(field.type)) for field in actual.schema] == [
        (field.name, _type_name(field.type)) for field in expected.schema
    ], f"{actual.schema} != {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row!r:.500} != {expected_row!r:.500}"
