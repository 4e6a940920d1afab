"""Tests for join-based encoding, used when the vocabulary is too large to broadcast."""

from __future__ import annotations

from modsift.operators.skew import HOT_KEY_ROWS
from modsift.operators.vocabulary import Vocabulary
from modsift.sources.tables import EXAMPLES, TOKENIZER
from tests.samples import make_table_df


def test_encode_salts_hot_keys_and_preserves_token_order(spark, capsys):
    tokenizer_df = make_table_df(spark, TOKENIZER, [("the", 1, 9), ("cat", 2, 1)])
    repeats = HOT_KEY_ROWS // 50
    rows = [
        (row_id, "the " * repeats + "odd cat " + "the " * row_id)
        for row_id in range(150)
    ]
    examples_df = make_table_df(spark, EXAMPLES, [*rows, (-1, None), (-2, "odd")])
    encoded_df = (
        Vocabulary(tokenizer_df, max_broadcast_tokens=1)
        .encode(examples_df)
        .select("row_id", "token_ids")
    )
    encoded_df.explain()
    assert "salt" in capsys.readouterr().out
    expected = {row_id: [1] * repeats + [2] + [1] * row_id for row_id in range(150)}
    assert dict(encoded_df.collect()) == {**expected, -1: [], -2: []}
