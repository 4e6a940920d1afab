"""Read and write labelled examples as CSV, supporting quotes, commas and line breaks in the text.

Multiline CSV files are not splittable, so read parallelism is limited to the number of files. With
``multi_line=False`` a file can be split across tasks, but records with line breaks are reported as malformed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    nullif,
    regexp_replace,
    when,
)

from modsift.sources.folders import Folder, Location, replacing
from modsift.sources.scratch import materialize
from modsift.sources.tables import EXAMPLES, conform_to_schema

# Escape embedded quotes by doubling them, and preserve whitespace. Set the line separator explicitly
# because the parser normalises an auto-detected one inside quoted fields.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "broken",
    # Defaults to NUL, which would cause NUL characters to be dropped from quoted fields.
    "charToEscapeQuoteEscaping": '"',
}
RAW_CSV_SCHEMA = "row_id string, question_text string, target string, broken string"


class MalformedRecordsError(ValueError):
    """Raised when CSV records cannot be parsed as a row id, text and optional integer target."""


def write_examples_csv(
    examples: DataFrame, path: Location, files: int | None = None
) -> None:
    """Write the examples as CSV files with headers, replacing any previous output at ``path``."""
    df = conform_to_schema(examples, EXAMPLES)
    df = df if files is None else df.repartition(files, "row_id")
    with replacing(Folder(examples.sparkSession, path)) as staging_folder:
        df.write.options(**CSV_OPTIONS).csv(str(staging_folder), mode="append")


def _parse_integer(field: Column, data_type: str) -> Column:
    """Parse an integer, accepting values like ``1.0`` from tools that store nullable integers as floats."""
    return regexp_replace(field, r"\.0+$", "").try_cast(data_type)


def parse_examples_csv(
    spark: SparkSession, path: Location, multi_line: bool = True
) -> DataFrame:
    """Parse all records as examples, setting ``malformed`` to the file name and content of invalid ones.

    Columns are matched by position, so the id column may have any header.
    """
    raw_df = spark.read.options(
        **CSV_OPTIONS, **CSV_READ_OPTIONS, multiLine=multi_line
    ).csv(str(path), RAW_CSV_SCHEMA)
    target_field = nullif(btrim("target", lit(' \r"')), lit(""))
    row_id = _parse_integer(col("row_id"), "bigint")
    target = _parse_integer(target_field, "int")
    is_malformed = (
        col("broken").isNotNull()
        | row_id.isNull()
        | (target_field.isNotNull() & target.isNull())
    )
    raw_record = coalesce("broken", concat_ws(",", "row_id", "question_text", "target"))
    is_blank_line = col("row_id").eqNullSafe("\r") & col("question_text").isNull()
    return raw_df.filter(~is_blank_line).select(
        row_id.alias("row_id"),
        nullif(col("question_text"), lit("")).alias("question_text"),
        target.alias("target"),
        when(is_malformed, concat_ws(": ", "_metadata.file_name", raw_record)).alias(
            "malformed"
        ),
    )


def read_examples_csv(
    spark: SparkSession, path: Location, multi_line: bool = True
) -> DataFrame:
    """Parse the examples once into a splittable table, raising if any record is malformed."""
    parsed_df = materialize(parse_examples_csv(spark, path, multi_line), "examples")
    malformed_count, sample_record = parsed_df.agg(
        count("malformed"), F.min("malformed")
    ).first()
    if malformed_count:
        raise MalformedRecordsError(
            f"{malformed_count} malformed records in {path}, such as {sample_record!r:.300}"
        )
    return parsed_df.drop("malformed")
