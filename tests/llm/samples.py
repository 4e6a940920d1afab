"""Helpers for building and checking small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from modsift.sources.scratch import create_local_df

# Names of the operators' output and intermediate columns, plus one name that needs quoting.
COLLIDING_COLUMNS = """
    block bucket component_id count digest doc found hashed id item kept listed n_shingles salt scan score site spans
    template terms token_ids url_key verdict odd.name
""".split()


def random_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(100_000)}" for _ in range(num_words)]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in COLLIDING_COLUMNS})


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | list[str] | None]]
) -> DataFrame:
    """Build a documents DataFrame from (id, text or word list) pairs and add all ``COLLIDING_COLUMNS``."""
    text_rows = [
        (doc_id, " ".join(text) if isinstance(text, list) else text)
        for doc_id, text in rows
    ]
    return with_colliding_columns(
        create_local_df(spark, text_rows, "doc_id bigint, text string")
    )


def sort_rows(rows: Iterable) -> list[tuple]:
    """Return the rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(df.select(*columns or "*").collect())


def get_verified_ids(filtered_df: DataFrame, input_df: DataFrame) -> list[int | None]:
    """Assert that a filter left the schema and retained rows unchanged, and return the retained ids."""
    rows = collect_sorted(filtered_df)
    assert filtered_df.dtypes == input_df.dtypes and set(rows) <= set(
        collect_sorted(input_df)
    )
    return [row[0] for row in rows]
