"""Convert raw documents to token ids: quality filtering, exact and near deduplication, decontamination and BPE.

Run it as ``spark-submit corpus_pipeline.py <tables> <output>``. The input folder contains ``documents``,
``labels`` and ``benchmark``. Every stage except the last preserves its input columns, regardless of
their names, and all stages accept an empty table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from modsift.llm.decontamination import drop_contaminated
from modsift.llm.exact_duplicates import drop_exact_duplicates
from modsift.llm.near_duplicates import drop_near_duplicates
from modsift.llm.quality import drop_low_quality
from modsift.llm.queries import BENCHMARK, quality_model, round_trip
from modsift.session import build_session
from modsift.sources.folders import Folder, replace_table
from modsift.sources.scratch import materialize
from modsift.sources.tables import read_table

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "2m"


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the session unless one is already configured. Results are unaffected.

    Each task holds several copies of a batch outside the JVM heap, and Spark's default limit is 64 MB.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and documents rejected by the quality model.

    The model is trained on the labelled documents. Duplicate rows are kept or dropped together.
    """
    _set_default_arrow_batch_size(spark)
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Rows with no words or a null id are retained."""
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows of documents that copy a benchmark item. Rows with no words or a null id are retained."""
    _set_default_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids (none for null text), with digests to verify the decoding round trip."""
    _set_default_arrow_batch_size(spark)
    return round_trip(docs)


STAGES = [
    ("quality_filter", filter_quality),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared checkpoint folder."""
    docs = (Folder(spark, sf_dir) / "documents.parquet").read_parquet()
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder for the table of token ids")
    args = parser.parse_args()
    replace_table(run(build_session("corpus pipeline"), args.tables), args.output)


if __name__ == "__main__":
    main()
