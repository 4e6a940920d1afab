"""Readers for tokenizers saved as Parquet tables or as JSON from Keras' ``Tokenizer.to_json``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modsift.functions.text import TOKEN_SEPARATORS
from modsift.sources.folders import Location
from modsift.sources.scratch import materialize
from modsift.sources.tables import TOKENIZER, SchemaError, read_parquet

KERAS_SCHEMA = """config struct<
    filters: string, split: string, lower: boolean, char_level: boolean, oov_token: string,
    word_index: string, word_counts: string>"""


def read_tokenizer(spark: SparkSession, path: Location) -> DataFrame:
    """Read a tokenizer table from Keras JSON or Parquet, based on the file extension."""
    if str(path).endswith(".json"):
        return read_keras_tokenizer(spark, path)
    return read_parquet(spark, path, TOKENIZER)


def read_keras_tokenizer(spark: SparkSession, path: Location) -> DataFrame:
    """Read a Keras word index as a tokenizer table, raising if the tokenizer's settings are incompatible."""
    config_df = spark.read.json(
        str(path), KERAS_SCHEMA, multiLine=True, mode="FAILFAST"
    ).select("config.*")
    settings = config_df.selectExpr(
        "concat(filters, split) AS separators", "lower", "char_level", "oov_token"
    ).first()
    if settings is None or set(settings.separators or "") != set(TOKEN_SEPARATORS):
        raise SchemaError(
            f"the tokenizer in {path} doesn't split text at the default separators"
        )
    if not settings.lower or settings.char_level or settings.oov_token is not None:
        raise SchemaError(
            f"the tokenizer in {path} must lower-case words and drop unknown ones"
        )

    def explode_map(json_col: str, value_col: str) -> DataFrame:
        return config_df.selectExpr(
            f"explode(from_json({json_col}, 'map<string, bigint>')) AS (token, {value_col})"
        )

    return materialize(
        explode_map("word_index", "token_id").join(
            explode_map("word_counts", "count"), "token"
        ),
        "tokenizer",
    )
