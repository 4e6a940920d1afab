from __future__ import annotations

import random
import re
from itertools import combinations, pairwise

import numpy as np
import pytest

from modsift.llm import joins, near_duplicates, queries, set_blocks
from modsift.llm.components import connected_components
from modsift.llm.minhash import MinHashConfig, MinHashSketcher, hash_shingles
from modsift.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_clusters,
)
from modsift.sources.scratch import create_local_df
from tests.compare import assert_matches_sql
from tests.llm.samples import (
    collect_sorted,
    make_documents_df,
    sort_rows,
    get_verified_ids,
    random_words,
)


def reference_connected_components(edges) -> dict[int, int]:
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def brute_force_near_duplicates(rows) -> list[tuple]:
    def get_shingles(text):
        text = " ".join(text) if isinstance(text, list) else text or ""
        words = re.findall(
            r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
        )
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        } - {()}

    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    pairs = combinations(candidates, 2)
    roots = reference_connected_components(
        (a, b) for (a, x), (b, y) in pairs if 100 * len(x & y) >= 75 * len(x | y)
    )
    return sort_rows(
        (doc_id, len(shingles), (root := roots.get(doc_id, doc_id)), root == doc_id)
        for doc_id, shingles in shingle_sets
    )


@pytest.fixture
def rows_given_to(monkeypatch):
    """Spy on a ``near_duplicates`` function, recording the row count of its first argument on each call."""

    def spy_on(name: str) -> list[int]:
        counts = []
        original = getattr(near_duplicates, name)
        monkeypatch.setattr(
            near_duplicates,
            name,
            lambda df, *args: counts.append(df.count()) or original(df, *args),
        )
        return counts

    return spy_on


@pytest.mark.parametrize("union", [4, 40, 2000])
def test_minhash_estimates_jaccard_similarity_even_with_mostly_empty_bins(union):
    sketcher = MinHashSketcher(MinHashConfig())
    rng = np.random.default_rng(0)
    estimates = []
    for _ in range(300):
        hashes = rng.integers(0, 2**64, union, dtype=np.uint64)
        bin_matches = sketcher.signature(np.sort(hashes)) == sketcher.signature(
            np.sort(hashes[: union * 3 // 4])
        )
        assert bin_matches.reshape(5, -1).all(axis=0).any()
        estimates.append(bin_matches.mean())
    assert (
        np.mean(estimates) == pytest.approx(0.75, abs=0.01) and np.std(estimates) < 0.04
    )


def test_shingles_depend_on_word_order_but_not_on_ascii_case_or_whitespace():
    assert (
        hash_shingles(b"A b\tc\x0b\x0cd\r\n e", 5).tolist()
        == hash_shingles(b"a b c d e", 5).tolist()
    )
    assert (
        len(
            {
                hash_shingles(text, 5)[0]
                for text in (b"a b", b"b a", b"ab", b"a", b"a a", "a\xa0b".encode())
            }
        )
        == 6
    )


def test_connected_components_on_path_star_and_random_graphs(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 50)
    rng = random.Random(0)
    edges = [
        *pairwise(range(40)),
        *((999, leaf) for leaf in range(700, 800)),
        (5, 5),
        (1, 2),
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    actual = connected_components(
        create_local_df(spark, [*edges, (None, 3)], "a bigint, b bigint")
    )
    assert collect_sorted(actual) == sorted(
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    )


def test_clusters_match_brute_force_for_edge_cases_chains_and_threshold_pairs(spark):
    chain_words = random_words(1, 200)
    long_doc = random_words(2, 50_000)
    rows = [
        *((20 - step, chain_words[10 * step : 10 * step + 100]) for step in range(5)),
        *(
            (30, random_words(3, 44)),
            (31, random_words(3, 34)),
            (32, random_words(4, 44)),
            (33, random_words(4, 33)),
        ),
        *(
            (40, long_doc),
            (41, long_doc[:40_000]),
            (42, long_doc[:30_000] + random_words(5, 20_000)),
        ),
        *(
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "Two words"),
            (5, "two\tWORDS"),
            (6, "É"),
            (7, "é"),
        ),
        *((8, "twice"), (8, "twice"), (None, "two words")),
    ]
    actual = collect_sorted(
        find_near_duplicate_clusters(make_documents_df(spark, rows))
    )
    assert actual == brute_force_near_duplicates(rows)
    assert [doc_id for doc_id, _, _, is_kept in actual if not is_kept] == [
        5,
        17,
        18,
        19,
        20,
        31,
        41,
    ]


def test_clusters_match_brute_force_for_many_variants_near_threshold(
    spark, monkeypatch, rows_given_to
):
    monkeypatch.setattr(set_blocks, "DOCUMENTS_PER_SLICE", 10)
    monkeypatch.setattr(set_blocks, "COLUMNS_PER_PRODUCT", 16)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 100)
    rows_per_pass = rows_given_to("link_slices")
    base_words = random_words(1, 90)
    rng = random.Random(0)
    # Two variants are near-duplicates only if their edit positions happen to be close together.
    edit_positions = [rng.sample(range(90), 2) for _ in range(200)]
    rows = [
        (
            n,
            [
                f"e{n}" if pos in edit_positions[n] else word
                for pos, word in enumerate(base_words)
            ],
        )
        for n in range(200)
    ]
    assert collect_sorted(
        find_near_duplicate_clusters(make_documents_df(spark, rows))
    ) == brute_force_near_duplicates(rows)
    assert len(rows_per_pass) == 2


def test_large_clusters_need_few_edges_and_shared_passages_skip_block_comparison(
    spark, rows_given_to
):
    edge_counts = rows_given_to("_confirm")
    block_row_counts = rows_given_to("link_slices")
    base_words = random_words(1, 300)
    shared_passage = random_words(2, 60)
    variants = [
        (n, base_words[: n - 1000] + ["edit"] + base_words[n - 999 :])
        for n in range(1000, 1300)
    ]
    docs = make_documents_df(
        spark,
        variants
        + [(n, shared_passage + random_words(n, 14)) for n in range(10, 610)]
        + [(1, None), (None, "x")],
    )
    assert get_verified_ids(drop_near_duplicates(docs), docs) == [
        None,
        1,
        *range(10, 610),
        1000,
    ]
    assert edge_counts[0] < 15 * 900 and sum(block_row_counts) == 0


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, tables):
    assert_matches_sql(
        queries.near_duplicates(spark, tables), queries.NEAR_DUPLICATES_SQL, tables
    )
