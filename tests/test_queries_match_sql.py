"""Test that every named query with a reference SQL statement matches DuckDB's result for that statement."""

from __future__ import annotations

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from modsift.plans.registry import discover_queries
from tests.compare import assert_matches_sql

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.fixture(scope="module")
def comparisons(spark, request, small_tables, awkward_tables):
    """Run this module's selected cases concurrently, since each spends most of its time waiting."""
    table_dirs = {"sample": small_tables, "awkward": awkward_tables}
    sessions = {dataset: spark.newSession() for dataset in table_dirs}
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    case_keys = [(case["name"], case["folder"]) for case in cases]

    def compare(name: str, dataset: str) -> None:
        assert_matches_sql(
            QUERIES[name](sessions[dataset], table_dirs[dataset]),
            SQL_STATEMENTS[name],
            table_dirs[dataset],
        )

    with ThreadPoolExecutor(4) as pool:
        yield {key: pool.submit(compare, *key) for key in case_keys}


@pytest.mark.parametrize("folder", ["sample", "awkward"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(comparisons, name, folder):
    comparisons[name, folder].result()


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
