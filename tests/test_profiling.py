"""Test approximate statistics against exact counts, and word vector validation."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter
from math import nan

import numpy as np
import pytest

from modsift.operators import embeddings, profiling
from modsift.plans import encoding, examples
from modsift.sources.tables import EXAMPLES, QUESTIONS, TOKENIZER, WORD_VECTORS
from tests.samples import make_table_df, collect_sorted, write_tables

RNG = random.Random(13)
TEXTS = [
    " ".join(
        f"w{int(RNG.paretovariate(0.25))}"
        for _ in range(int(RNG.lognormvariate(2.5, 0.9)))
    )
    for _ in range(3000)
]
TOKEN_COUNTS = Counter(word for text in TEXTS for word in text.split())


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    """Write the texts as examples and as HTML question bodies, with one question heavily duplicated."""
    questions = [(i, None, None, f"<p>{text}</p>") for i, text in enumerate(TEXTS)]
    rows_by_table = {
        EXAMPLES: [*enumerate(TEXTS[:1000]), (-1, None)],
        QUESTIONS: questions + questions[:1] * 1500,
        TOKENIZER: [("w1", 1, 9), ("w2", 10_000, 1)],
    }
    return write_tables(tmp_path_factory.mktemp("corpus"), rows_by_table)


def test_length_quantiles_are_within_rank_error_bound(spark, corpus):
    lengths_by_source = {
        "examples": sorted(len(text.split()) for text in TEXTS[:1000]),
        "bodies": sorted(
            len(f"<p>{text}</p>".split()) for text in TEXTS + TEXTS[:1] * 1500
        ),
    }
    estimates = collect_sorted(examples.approx_length_quantiles(spark, corpus))
    assert [row[:2] for row in estimates] == [
        (s, q) for s in sorted(lengths_by_source) for q in profiling.LENGTH_QUANTILES
    ]
    for source, quantile, word_count in estimates:
        lengths = lengths_by_source[source]
        tolerance = len(lengths_by_source[source]) / 10_000 + 1
        assert (
            bisect_left(lengths, word_count) + 1 - tolerance
            <= quantile * len(lengths)
            <= bisect_right(lengths, word_count) + tolerance
        )


def test_vocabulary_size_deduplicates_questions(spark, corpus):
    example_counts = Counter(
        word for text in [*TEXTS[:1000], "na"] for word in text.split()
    )
    exact_counts = {
        "all": TOKEN_COUNTS + example_counts,
        "examples": example_counts,
        "questions": TOKEN_COUNTS,
    }
    assert collect_sorted(encoding.approx_vocabulary_size(spark, corpus)) == [
        (source, counts.total(), pytest.approx(len(counts), rel=0.03))
        for source, counts in exact_counts.items()
    ]


def test_estimates_handle_empty_tables(spark, tmp_path):
    empty_tables = write_tables(tmp_path, {})
    sizes = collect_sorted(encoding.approx_vocabulary_size(spark, empty_tables))
    assert sizes == [("all", 0, 0), ("examples", 0, 0), ("questions", 0, 0)]
    assert encoding.approx_frequent_tokens(spark, empty_tables).isEmpty()


@pytest.mark.parametrize("tasks", [1, 7])
def test_finds_frequent_tokens_with_sketch_much_smaller_than_vocabulary(
    spark, monkeypatch, tasks
):
    monkeypatch.setattr(profiling, "SKETCH_PARTS", 3)
    # A token first seen after the sketch has exceeded its capacity gets an approximate count.
    texts = [*TEXTS, *["late"] * 700]
    counts = TOKEN_COUNTS + Counter(late=700)
    examples_df = (
        make_table_df(spark, EXAMPLES, list(enumerate(texts)))
        .repartition(tasks)
        .sortWithinPartitions("row_id")
    )
    estimates = dict(
        profiling.find_frequent_tokens(
            examples_df, min_share=0.01, error_share=0.005
        ).collect()
    )
    total = counts.total()
    assert {token for token, count in counts.items() if count >= 0.01 * total} <= set(
        estimates
    )
    assert all(
        0 <= estimate - counts[token] <= 0.005 * total <= counts[token]
        for token, estimate in estimates.items()
    )
    assert estimates["late"] > counts["late"]


def test_frequent_warehouse_tokens_are_flagged_when_in_vocabulary(spark, corpus):
    estimates = encoding.approx_frequent_tokens(spark, corpus).collect()
    total = TOKEN_COUNTS.total()
    assert {
        token for token, count in TOKEN_COUNTS.items() if count >= 0.0002 * total
    } <= {row.token for row in estimates}
    assert all(
        abs(TOKEN_COUNTS[row.token] - row.estimated_count)
        <= 0.0001 * total
        <= TOKEN_COUNTS[row.token]
        for row in estimates
    )
    assert [row.token for row in estimates if row.known] == ["w1"]


def test_embedding_matrix_zero_fills_missing_and_invalid_vectors(spark):
    vectors_df = make_table_df(
        spark,
        WORD_VECTORS,
        [(1, [1, 2]), (2, [nan, 1]), (3, [1]), (4, None), (6, [3, 4]), (7, [5, 6])],
    )
    expected = np.zeros((7, 2))
    expected[[1, 6]] = [[1, 2], [3, 4]]
    assert np.array_equal(
        embeddings.build_embedding_matrix(vectors_df, max_features=7, dimension=2),
        expected,
    )


@pytest.mark.parametrize(
    ("rows", "max_features", "complaint"),
    [
        ([(1, [1, 2, 3])], 5, "no word vector has 2 values"),
        ([(1, [1, 2]), (1, [3, 4])], 5, "repeat a token id"),
        ([], 10**9, "too large"),
    ],
)
def test_embedding_matrix_rejects_invalid_input(spark, rows, max_features, complaint):
    with pytest.raises(ValueError, match=complaint):
        embeddings.build_embedding_matrix(
            make_table_df(spark, WORD_VECTORS, rows), max_features, dimension=2
        )
