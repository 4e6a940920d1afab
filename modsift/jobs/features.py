"""Write feature tables for training models outside this package."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from modsift.functions.sequences import PaddingConfig
from modsift.jobs.concurrency import run_concurrently
from modsift.operators.embeddings import DIMENSION, align_vectors
from modsift.operators.sampling import (
    SEED,
    TEST,
    TRAIN,
    VALIDATION,
    EmptyClassError,
    in_split,
    split_examples,
    upsample,
)
from modsift.operators.skew import count_copies
from modsift.operators.vocabulary import MAX_FEATURES, Vocabulary, fit_vocabulary
from modsift.sources.folders import Folder, Location, replace_table, replacing
from modsift.sources.scratch import materialize

log = logging.getLogger(__name__)

COUNTS_FILE = "counts.json"


def write_training_sets(
    examples_df: DataFrame,
    vocabulary: Vocabulary,
    output: Location,
    padding: PaddingConfig = PaddingConfig(),
    seed: int = SEED,
) -> DataFrame:
    """Write ``train``, ``val`` and ``test`` as padded sequences; only ``train`` is upsampled.

    Returns every labelled example with a ``copies`` column counting how many times it was written. Class
    counts before and after balancing are saved to ``counts.json``.
    """
    spark = examples_df.sparkSession
    encoded_df = vocabulary.encode_padded(
        split_examples(examples_df, seed=seed), padding
    )
    encoded_df = materialize(
        encoded_df.select("row_id", "target", "split", "padded"), "encoded"
    )
    split_dfs = {
        split: encoded_df.filter(in_split(split)).drop("split")
        for split in (TRAIN, VALIDATION, TEST)
    }
    try:
        split_dfs[TRAIN] = upsample(split_dfs[TRAIN], seed)
    except EmptyClassError as error:
        log.warning("no positives are drawn, because in the training split %s", error)
        split_dfs[TRAIN] = (
            split_dfs[TRAIN]
            .filter("target = 0")
            .select(col("row_id").alias("sample_id"), "*")
        )

    output_dir = Folder(spark, output)
    with replacing(output_dir) as staging_dir:
        run_concurrently(
            spark,
            lambda split: (staging_dir / split).write_parquet(split_dfs[split]),
            split_dfs,
        )
        before_df = encoded_df.groupBy("split", "target").agg(
            count("*").alias("before")
        )
        after_df = (
            _union_split_ids(staging_dir)
            .groupBy("split", "target")
            .agg(count("*").alias("after"))
        )
        counts = [
            row.asDict()
            for row in sorted(
                before_df.join(after_df, ["split", "target"], "left")
                .fillna(0)
                .collect()
            )
        ]
        (staging_dir / COUNTS_FILE).write_json(counts)
    log.info("rows before and after balancing: %s", counts)
    copies_df = encoded_df.join(
        count_copies(_union_split_ids(output_dir), "row_id"), "row_id", "left"
    ).fillna({"copies": 0})
    return copies_df.select("row_id", "target", "split", "copies", "padded")


def _union_split_ids(splits_dir: Folder) -> DataFrame:
    split_dfs = (
        (splits_dir / split)
        .read_parquet("row_id bigint, target int")
        .withColumn("split", lit(split))
        for split in (TRAIN, VALIDATION, TEST)
    )
    return reduce(DataFrame.unionByName, split_dfs)


def refit_embeddings(
    examples_df: DataFrame,
    old_tokenizer_df: DataFrame,
    old_vectors_df: DataFrame,
    output: Location,
    max_features: int = MAX_FEATURES,
    dimension: int = DIMENSION,
) -> DataFrame:
    """Fit a new ``vocabulary`` and save it with its aligned ``vectors``, replacing both tables together."""
    output_dir = Folder(examples_df.sparkSession, output)
    with replacing(output_dir) as staging_dir:
        vocabulary_df = replace_table(
            fit_vocabulary(examples_df, max_features), staging_dir / "vocabulary"
        )
        vectors_df = align_vectors(
            vocabulary_df, old_tokenizer_df, old_vectors_df, dimension
        )
        (staging_dir / "vectors").write_parquet(vectors_df)
    return (output_dir / "vectors").read_parquet(vectors_df.schema)
