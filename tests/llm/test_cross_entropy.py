from __future__ import annotations

import random
from collections import Counter
from math import log2

import numpy as np
import pyarrow.parquet as pq
import pytest

from modsift.llm.cross_entropy import (
    LanguageModelConfig,
    compute_cross_entropy_difference,
    tokenize,
)
from modsift.llm.queries import language_model_scores
from modsift.sources.scratch import create_local_df
from tests.llm.samples import collect_sorted, make_documents_df, sort_rows


def make_ids_df(spark, doc_ids):
    return create_local_df(spark, [(doc_id,) for doc_id in doc_ids], "doc_id bigint")


def brute_force_scores(rows, target_ids, config: LanguageModelConfig) -> list[tuple]:
    """Compute leave-one-out cross-entropies, refitting the target and background models for each row."""
    token_counts = Counter(token for _, text in rows for token in tokenize(text or ""))
    vocabulary = {token for token, count in token_counts.items() if count >= 2} | {""}
    sequences = [
        [token if token in vocabulary else None for token in tokenize(text or "")]
        for _, text in rows
    ]

    def get_ngram(tokens, end, length):
        return tuple(
            tokens[pos % len(tokens)] for pos in range(end - length + 1, end + 1)
        )

    ngram_counts = [
        Counter(
            get_ngram(t, end, n)
            for end in range(len(t))
            for n in range(config.order + 1)
        )
        for t in sequences
    ]
    results = []
    for row_index, ((doc_id, _), tokens) in enumerate(zip(rows, sequences)):
        train_indices = [i for i in range(len(rows)) if i != row_index]
        target_counts = sum(
            (ngram_counts[i] for i in train_indices if rows[i][0] in target_ids),
            Counter(),
        )
        background_counts = sum((ngram_counts[i] for i in train_indices), Counter())
        cross_entropies = []
        for counts in (target_counts, background_counts):
            scale = target_counts[()] / max(counts[()], 1)
            total_bits = 0
            for end in range(len(tokens)):
                prob = 1 / (len(vocabulary) + 1)
                prior = len(vocabulary) + 1
                for length in range(1, config.order + 1):
                    ngram = get_ngram(tokens, end, length)
                    prob = (scale * counts[ngram] + prior * prob) / (
                        scale * counts[ngram[:-1]] + prior
                    )
                    prior = config.prior
                total_bits -= log2(prob)
            cross_entropies.append(total_bits / len(tokens) if tokens else None)
        results.append((doc_id, len(tokens), *cross_entropies))
    return sort_rows(results)


@pytest.mark.parametrize(
    "models",
    [
        LanguageModelConfig(order=1),
        LanguageModelConfig(order=2, prior=2, tokens_per_block=300),
        LanguageModelConfig(3, tokens_per_block=5000),
    ],
)
def test_scores_match_brute_force_across_block_sizes(spark, models):
    rng = random.Random(0)
    texts = (
        " ".join(f"w{int(rng.paretovariate(0.7))}," for _ in range(rng.randrange(40)))
        for _ in range(20)
    )
    rows = list(enumerate(texts))
    rows += [
        (20, None),
        (21, " \n"),
        (22, "w1"),
        (22, "w1"),
        (None, "w1 w2!"),
        (23, "w2 w1. " * 5000 + "w3 end"),
    ]
    scores = compute_cross_entropy_difference(
        make_documents_df(spark, rows),
        make_ids_df(spark, [1, 2, 3, 3, 5, 20, 22, 99, None]),
        models,
    )
    expected = brute_force_scores(rows, {1, 2, 3, 5, 20, 22}, models)
    assert [row[:4] for row in collect_sorted(scores)] == [
        pytest.approx(row) for row in expected
    ]


def test_token_seen_twice_stays_in_vocabulary_in_large_corpus(spark):
    rows = [
        (1, "term"),
        (2, "term"),
        (3, "junk"),
        (4, "rubbish"),
        *((n, "filler " * 100_000) for n in range(5, 26)),
    ]
    scores = compute_cross_entropy_difference(
        make_documents_df(spark, rows), make_ids_df(spark, [1])
    )
    difference_by_id = dict(collect_sorted(scores, "doc_id", "difference"))
    assert difference_by_id[2] < difference_by_id[3] == difference_by_id[4]


def test_handles_blocks_with_only_blank_texts_or_only_target_ids(spark):
    rows = [
        (1, "é b é once"),
        (2, "b é"),
        (None, "b lone"),
        *((n, None) for n in range(3, 8)),
    ]
    config = LanguageModelConfig(tokens_per_block=1)
    target_ids = {1, *range(50, 90)}
    scores = compute_cross_entropy_difference(
        make_documents_df(spark, rows), make_ids_df(spark, target_ids), config
    )
    assert [row[:4] for row in collect_sorted(scores)] == [
        pytest.approx(row) for row in brute_force_scores(rows, target_ids, config)
    ]


def test_empty_target_gives_zero_difference_and_empty_input_returns_no_rows(spark):
    scores = compute_cross_entropy_difference(
        make_documents_df(spark, [(1, "a b a"), (2, "b"), (3, None)]),
        make_ids_df(spark, []),
    )
    assert collect_sorted(scores, "doc_id", "difference") == [(1, 0), (2, 0), (3, None)]
    assert (
        compute_cross_entropy_difference(
            make_documents_df(spark, []), make_ids_df(spark, [1])
        ).collect()
        == []
    )


def test_query_ranks_high_quality_documents_first_and_shuffles_tokens_once(
    spark, tables, capsys
):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{tables}/labels.parquet").to_pylist()
    }
    scores = language_model_scores(spark, tables)
    rows = scores.collect()
    bad_scores, good_scores = (
        np.array([row.difference for row in rows if labels.get(row.doc_id) == label])
        for label in (0, 1)
    )
    assert (good_scores[:, None] < bad_scores).mean() > 0.95
    scores.explain()
    assert (
        capsys.readouterr().out.partition("Initial Plan")[0].count("ArrowEvalPython")
        == 1
    )
