from __future__ import annotations

import base64
import os
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from modsift.llm import byte_pairs
from modsift.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_documents,
    encode_and_decode,
    encode_documents,
)
from modsift.llm.merges import MAX_WIDTH, MergeTable
from modsift.llm.perfect_hash import PerfectHash
from modsift.llm.queries import RANKS_FILE, token_digests
from modsift.sources.scratch import create_local_df
from tests.llm.samples import collect_sorted, make_documents_df, sort_rows


def load_encoders(filename: str) -> tuple[BytePairCodec, tiktoken.Encoding]:
    path = Path(os.environ["TOKENIZER_DIR"]) / filename
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return BytePairCodec.from_file(path), reference


@pytest.fixture(scope="module")
def encoders():
    return load_encoders(RANKS_FILE)


@pytest.fixture(scope="module")
def multilingual_encoders():
    return load_encoders("byte_bpe_multi_50k.tiktoken")


def encode(codec: BytePairCodec, texts: list[str]) -> list[list[int]]:
    return [
        ids
        for batch in codec.encode([pa.array(texts, pa.string())])
        for ids in batch.to_pylist()
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 64, 5000])
def test_hash_is_perfect_and_minimal(size):
    keys = [str(i).encode() for i in range(size)]
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(size))
    assert 0 <= table.slots([b"absent"])[0] < size


FRAGMENTS = st.sampled_from(
    [
        *" \n\t\x00\x1c\x85\xa0a1",
        "'s",
        "'LL",
        "aaa",
        " the",
        "ing",
        "<|endoftext|>",
        "日本",
        "😀",
    ]
)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(FRAGMENTS | st.text(max_size=4)).map("".join), max_size=4))
def test_token_ids_match_tiktoken(encoders, multilingual_encoders, texts):
    for codec, reference in (encoders, multilingual_encoders):
        assert encode(codec, texts) == [
            reference.encode_ordinary(text) for text in texts
        ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", max_size=40)),
)
def test_batched_and_single_merges_match_brute_force(tokens, words):
    vocabulary = [*(bytes([byte]) for byte in range(256)), *map(str.encode, tokens)]
    ranks = {token: rank for rank, token in enumerate(vocabulary)}

    def brute_force_merge(pre_token: bytes) -> list[int]:
        parts = [bytes([byte]) for byte in pre_token]
        while pairs := [
            (ranks[a + b], pos)
            for pos, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]:
            pos = min(pairs)[1]
            parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
        return [ranks[part] for part in parts]

    merges = MergeTable(ranks)
    pre_tokens = np.array([word.encode() for word in words], object)
    indexed_ids = sorted(
        row
        for indices, ids in merges.merge_all(pre_tokens)
        for row in zip(indices, ids.to_pylist())
    )
    assert (
        [ids for _, ids in indexed_ids]
        == [*map(merges.merge, pre_tokens)]
        == [*map(brute_force_merge, pre_tokens)]
    )


def test_pre_tokens_of_every_length_match_tiktoken(encoders):
    codec, reference = encoders
    rng = np.random.default_rng(0)
    texts = [
        "".join(rng.choice([*alphabet], size))
        for size in range(2 * MAX_WIDTH)
        for alphabet in ("etaoin", "=")
    ]
    assert encode(codec, texts) == [reference.encode_ordinary(text) for text in texts]


def test_encoding_is_independent_of_batch_slicing(encoders, monkeypatch):
    codec, reference = encoders
    monkeypatch.setattr(byte_pairs, "SLICE_SIZE", 8)
    texts = ["", "one", "a much longer text", "", "two", "three"]
    assert encode(codec, texts) == [reference.encode_ordinary(text) for text in texts]


def test_round_trip_handles_edge_case_rows(spark, encoders):
    codec, reference = encoders
    rows = [
        (1, None),
        (2, ""),
        (3, "ab" * 20_000),
        (4, "Grüße 😀\r\n " * 30_000),
        *[(5, "twice")] * 2,
        (None, "x"),
    ]
    result = decode_documents(
        encode_documents(make_documents_df(spark, rows), codec), codec
    )
    assert collect_sorted(result, "doc_id", "token_ids", "decoded") == sort_rows(
        (doc_id, reference.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    )
    assert collect_sorted(
        encode_and_decode(make_documents_df(spark, rows), codec)
    ) == collect_sorted(result)
    assert (
        decode_documents(
            encode_documents(make_documents_df(spark, []), codec), codec
        ).collect()
        == []
    )


def test_out_of_vocabulary_ids_decode_to_null(spark, encoders):
    id_lists = [None, [], [64], [64, None], [-1], [50_256]]
    decoded = decode_documents(
        create_local_df(spark, enumerate(id_lists), "id int, token_ids array<int>"),
        encoders[0],
    )
    assert [row[1] for row in collect_sorted(decoded, "id", "decoded")] == [
        None,
        b"",
        b"a",
        None,
        None,
        None,
    ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        BytePairCodec({b"a": 0})


def test_query_matches_tiktoken(spark, tables, encoders):
    expected = []
    for doc in pq.read_table(f"{tables}/documents.parquet").to_pylist():
        ids = encoders[1].encode_ordinary(doc["text"] or "")
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc["text"] or "")
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert collect_sorted(token_digests(spark, tables)) == sorted(expected)
