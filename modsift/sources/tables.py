"""Input table schemas and the readers that enforce them."""

from __future__ import annotations

import re
from collections.abc import Mapping
from copy import copy
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from modsift.sources.folders import Folder, Location


class SchemaError(ValueError):
    """Raised when a table or column is missing, or a column has an incompatible type."""


@dataclass(frozen=True)
class Table:
    name: str
    schema: str

    @property
    def columns(self) -> dict[str, str]:
        return dict(column.split() for column in self.schema.split(","))


QUESTIONS = Table(
    "ask_question",
    "id bigint, title string, stripped_title string, body string, created_at timestamp_ntz, is_deleted int",
)
REASONS = Table(
    "svcquestion_deletion_reason",
    "question_id bigint, reason string, created_at timestamp_ntz",
)
PREMODERATION = Table(
    "svcpremoderation_question",
    "question_id bigint, resolve_status string, created_at timestamp_ntz",
)
ANSWERS = Table(
    "ask_answer", "id bigint, question_id bigint, body binary, is_deleted int"
)
RATINGS = Table(
    "ask_answer_rating",
    "question_id bigint, answer_id bigint, value double, created_at timestamp_ntz",
)
TAGS = Table("ask_tag", "id bigint, normalized_tag string")
QUESTION_TAGS = Table("ask_question_tag", "tag_id bigint, question_id bigint")
WAREHOUSE_TABLES = (
    QUESTIONS,
    REASONS,
    PREMODERATION,
    ANSWERS,
    RATINGS,
    TAGS,
    QUESTION_TAGS,
)

LEDGER = Table(
    "export_ledger",
    "dataset string, content string, count bigint, service string, is_validated boolean, "
    "build_number string, created_at timestamp_ntz",
)
EXAMPLES = Table("question_examples", "row_id bigint, question_text string, target int")
WORD_ORDER_EXAMPLES = Table("word_order_examples", EXAMPLES.schema)
SCORES = Table(
    "example_scores",
    "row_id bigint, build_number string, score double, scored_at timestamp_ntz",
)
TOKENIZER = Table("tokenizer_words", "token string, token_id bigint, count bigint")
WORD_VECTORS = Table("word_vectors", "token_id bigint, vector array<float>")

# Maps each declared type to the source types that may be cast to it.
COMPATIBLE_TYPES = {
    "bigint": ("tinyint", "smallint", "int"),
    "int": ("tinyint", "smallint", "bigint", "boolean"),
    "double": ("float",),
    "string": ("binary",),
    "binary": ("string",),
    "timestamp_ntz": ("timestamp",),
    "array<float>": ("array<double>",),
}


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns and cast them to their declared types, dropping any extra columns."""
    actual_types = {name.lower(): data_type for name, data_type in df.dtypes}
    select_exprs = []
    for name, expected_type in table.columns.items():
        actual_type = actual_types.get(name)
        if actual_type is None:
            raise SchemaError(f"table {table.name} lacks the column {name}")
        if actual_type != expected_type and actual_type not in COMPATIBLE_TYPES.get(
            expected_type, ()
        ):
            raise SchemaError(
                f"column {name} of table {table.name} is {actual_type}, not {expected_type}"
            )
        # Cast floats via string: widening 0.7 directly gives 0.699999988, which fails a 0.7 threshold.
        expr = f"CAST(`{name}` AS string)" if actual_type == "float" else f"`{name}`"
        select_exprs.append(
            expr
            if actual_type == expected_type
            else f"CAST({expr} AS {expected_type}) AS `{name}`"
        )
    return df.selectExpr(*select_exprs)


def read_parquet(spark: SparkSession, path: Location, table: Table) -> DataFrame:
    """Read the Parquet file or folder at ``path`` and enforce the table's schema."""
    folder = Folder(spark, path)
    if not folder.exists():
        raise SchemaError(f"table {table.name} is missing: {path} does not exist")
    try:
        df = folder.read_parquet()
    except AnalysisException as error:
        raise SchemaError(f"table {table.name} cannot be read from {path}") from error
    return conform_to_schema(df, table)


def read_table(spark: SparkSession, root: Location, table: Table) -> DataFrame:
    """Read ``<root>/<name>.parquet`` if it exists, otherwise ``<root>/<name>``."""
    suffixed_path = Folder(spark, root) / f"{table.name}.parquet"
    path = suffixed_path if suffixed_path.exists() else Folder(spark, root) / table.name
    return read_parquet(spark, path, table)


class Warehouse:
    """The site's seven tables under one root path, each loaded and validated once on first access."""

    def __init__(self, spark: SparkSession, root: Location):
        self.spark = spark
        self.root = root
        self._opened: dict[Table, DataFrame] = {}

    def read(self, table: Table) -> DataFrame:
        """Return the stored table, ignoring any overrides from ``replace``."""
        if table not in self._opened:
            self._opened[table] = read_table(self.spark, self.root, table)
        return self._opened[table]

    def replace(self, **overrides: DataFrame) -> Warehouse:
        """Return a copy with the given tables overridden, e.g. ``ratings=batch_df`` for a micro-batch."""
        warehouse = copy(self)
        for name, df in overrides.items():
            if not isinstance(getattr(Warehouse, name, None), cached_property):
                raise TypeError(f"the warehouse has no table called {name}")
            setattr(warehouse, name, df)
        return warehouse

    @cached_property
    def questions(self) -> DataFrame:
        return self.read(QUESTIONS)

    @cached_property
    def reasons(self) -> DataFrame:
        return self.read(REASONS)

    @cached_property
    def premoderation(self) -> DataFrame:
        return self.read(PREMODERATION)

    @cached_property
    def answers(self) -> DataFrame:
        return self.read(ANSWERS)

    @cached_property
    def ratings(self) -> DataFrame:
        return self.read(RATINGS)

    @cached_property
    def tags(self) -> DataFrame:
        return self.read(TAGS)

    @cached_property
    def question_tags(self) -> DataFrame:
        return self.read(QUESTION_TAGS)

    def sql(
        self, statement: str, parameters: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run a SQL statement with ``:name`` parameters, registering referenced tables as temporary views."""
        for table in WAREHOUSE_TABLES:
            if re.search(rf"\b{table.name}\b", statement, re.IGNORECASE):
                self.read(table).createOrReplaceTempView(table.name)
        return self.spark.sql(statement, args=dict(parameters or {}))
