"""Text profiling statistics used to choose the sequence length and vocabulary size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    arrays_zip,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    size,
    spark_partition_id,
    when,
)

from modsift.functions.text import tokens, word_count
from modsift.operators.vocabulary import (
    MAX_FEATURES,
    Vocabulary,
    is_model_token_id,
    count_tokens,
)
from modsift.sources.scratch import create_local_df

CANDIDATE_LENGTHS = (10, 25, 50, 100, 200)
LENGTH_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.95, 0.99)
KEPT, BEYOND_LIMIT, UNKNOWN = 1, 2, 3
TOKEN_STATUSES = {KEPT: "kept", BEYOND_LIMIT: "beyond_limit", UNKNOWN: "unknown"}
# The error of a frequent-items sketch is bounded by SKETCH_ERROR * total occurrences / items tracked.
SKETCH_ERROR = 3.5
SKETCH_PARTS = 512


def describe_lengths(examples: DataFrame) -> DataFrame:
    """Compute exact word count statistics. The quartiles require one counter per distinct length."""
    word_counts = examples.filter("question_text IS NOT NULL").select(
        word_count("question_text").alias("words")
    )
    return word_counts.selectExpr(
        "count(*) AS texts",
        "avg(words) AS mean_words",
        "stddev_samp(words) AS stddev_words",
        "min(words) AS min_words",
        *(
            f"percentile(words, array(0.25D, 0.5D, 0.75D))[{i}] AS p{25 * (i + 1)}"
            for i in range(3)
        ),
        "max(words) AS max_words",
    )


def length_quantiles(
    texts: DataFrame,
    quantiles: Sequence[float] = LENGTH_QUANTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate word count quantiles of ``text`` per ``source``, with relative rank error up to ``1 / accuracy``."""
    return (
        texts.filter("text IS NOT NULL")
        .groupBy("source")
        .agg(
            percentile_approx(word_count("text"), list(quantiles), accuracy).alias(
                "word_count"
            )
        )
        .withColumn("quantile", lit(list(quantiles)))
        .select("source", inline(arrays_zip("quantile", "word_count")))
    )


def length_coverage(
    examples: DataFrame,
    vocabulary: Vocabulary,
    candidate_lengths: Sequence[int] = CANDIDATE_LENGTHS,
) -> DataFrame:
    """Count truncated examples, retained and truncated token ids, and padding for each candidate ``maxlen``."""
    length_counts = (
        vocabulary.encode(examples).groupBy(size("token_ids").alias("ids")).count()
    )
    # A zero-count placeholder ensures every candidate gets a row, even when the input is empty.
    placeholder = create_local_df(
        examples.sparkSession, [(0, 0)], "ids int, count bigint"
    )
    return (
        length_counts.unionByName(placeholder)
        .withColumn("maxlen", explode(lit(sorted(set(candidate_lengths)))))
        .groupBy("maxlen")
        .agg(
            expr("sum(if(ids > maxlen, count, 0)) AS truncated_examples"),
            expr("sum(count * least(ids, maxlen)) AS kept_ids"),
            expr("sum(count * greatest(ids - maxlen, 0)) AS cut_ids"),
            expr("sum(count * greatest(maxlen - ids, 0)) AS padding_slots"),
        )
    )


def vocabulary_coverage(
    examples: DataFrame, tokenizer: DataFrame, max_features: int = MAX_FEATURES
) -> DataFrame:
    """Count tokens that are in the model vocabulary, beyond the ``max_features`` limit, or unknown to the tokenizer.

    Token counts are aggregated before the join to the tokenizer. Examples are counted without a shuffle
    by encoding them with token status codes instead of token ids.
    """
    status_codes = tokenizer.select(
        "token",
        when(is_model_token_id(max_features), KEPT)
        .otherwise(BEYOND_LIMIT)
        .alias("token_id"),
    )
    token_counts = (
        count_tokens(examples)
        .join(status_codes, "token", "left")
        .groupBy(expr(f"nvl(token_id, {UNKNOWN}) AS code"))
        .agg(count("*").alias("distinct_tokens"), F.sum("count").alias("occurrences"))
    )
    unknown_code = when(size("token_ids") < size(tokens("question_text")), UNKNOWN)
    example_counts = (
        Vocabulary(status_codes)
        .encode(examples)
        .select(
            explode(array_append(array_distinct("token_ids"), unknown_code)).alias(
                "code"
            )
        )
        .groupBy("code")
        .agg(count("*").alias("examples"))
    )
    return (
        create_local_df(
            examples.sparkSession, TOKEN_STATUSES.items(), "code int, status string"
        )
        .join(token_counts, "code", "left")
        .join(example_counts, "code", "left")
        .fillna(0)
        .withColumn("share", expr("try_divide(occurrences, sum(occurrences) OVER ())"))
        .drop("code")
    )


def vocabulary_sizes(
    sources: Mapping[str, DataFrame], sketch_bits: int = 14
) -> DataFrame:
    """Count total (exact) and distinct (approximate) tokens in ``question_text``, per source and overall ('all').

    Only one HyperLogLog sketch per task is shuffled; 14 bits give a standard error of 0.8%.
    """
    sketches = (
        df.select(explode(tokens("question_text")).alias("token"))
        .agg(
            count("*").alias("occurrences"),
            hll_sketch_agg("token", sketch_bits).alias("sketch"),
        )
        .withColumn("source", explode(lit([name, "all"])))
        for name, df in sources.items()
    )
    return (
        reduce(DataFrame.unionByName, sketches)
        .groupBy("source")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_tokens"),
        )
    )


def find_frequent_tokens(
    texts: DataFrame, min_share: float = 0.0002, error_share: float = 0.00005
) -> DataFrame:
    """Find all tokens in ``question_text`` with a relative frequency of at least ``min_share``, in a single pass.

    Each task builds a Spark frequent-items sketch, so the long tail is never shuffled. Sketches are
    merged in two stages so that no single task reads them all. ``estimated_count`` overestimates by at most
    ``error_share`` of all occurrences, so tokens within that margin below ``min_share`` may also be returned.
    """
    if not 0 < error_share < min_share:
        raise ValueError("error_share must be positive and below min_share")
    # A sketch reports a token only if its count is guaranteed to exceed the error bound.
    error_bound = min(error_share, min_share / 2)
    max_items_tracked = ceil(SKETCH_ERROR / error_bound)
    top_k = ceil(1 / (min_share - error_bound))
    return (
        texts.select(explode(tokens("question_text")).alias("token"))
        .withColumn("part", spark_partition_id() % SKETCH_PARTS)
        .groupBy("part")
        .agg(
            count("*").alias("total"),
            expr(f"approx_top_k_accumulate(token, {max_items_tracked}) AS sketch"),
        )
        .groupBy(lit(True).alias("has_tokens"))
        .agg(
            F.sum("total").alias("total"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "total",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (token, estimated_count)",
        )
        .filter(col("estimated_count") / col("total") >= min_share)
        .drop("total")
    )
