from __future__ import annotations

import shutil
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from modsift.llm.quality import (
    QualityModel,
    QualityModelConfig,
    drop_low_quality,
    fit_quality_model,
    score_quality,
    predict_knn_scores,
)
from modsift.llm.queries import quality_scores
from modsift.sources.scratch import create_local_df
from tests.llm.samples import (
    collect_sorted,
    make_documents_df,
    get_verified_ids,
    random_words,
)


def good(seed: int, words: int = 60) -> str:
    return "The " + ", and ".join(random_words(seed, words)) + "."


def junk(seed: int, words: int = 60) -> str:
    """Generate synthetic, deliberately corrupted text."""
    return "$$$ ".join(random_words(seed, words))


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, label int")


def is_held_out(doc_id: int) -> bool:
    return crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, (junk, good)[doc_id % 2](doc_id)) for doc_id in range(40)]
    label_rows = [(doc_id, doc_id % 2) for doc_id in range(40)] + [
        (0, 0),
        (1, None),
        (2, -1),
        (None, 1),
        (99, 1),
    ]
    return fit_quality_model(
        make_documents_df(spark, rows * 2),
        labels(spark, label_rows),
        QualityModelConfig(max_examples=30, neighbours=5),
    )


def test_model_is_capped_at_max_examples(model):
    assert model.vectors.shape == (30, 64) and set(model.labels) == {0, 1}
    assert np.allclose(model.basis.T @ model.basis, np.eye(64), atol=1e-4)


def test_knn_scores_match_brute_force():
    rng = np.random.default_rng(0)
    examples, queries = (
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        for vectors in rng.normal(size=(2, 200, 8))
    )
    example_labels = rng.integers(0, 2, 200).astype(float)
    expected = []
    for query in queries:
        similarities, neighbour_labels = np.transpose(
            sorted(zip(examples @ query, example_labels))[-7:]
        )
        expected.append(np.average(neighbour_labels, weights=similarities**16))
    assert np.allclose(
        predict_knn_scores(
            QualityModel(None, None, examples, example_labels, 7), queries
        ),
        expected,
    )


def test_knn_includes_tied_neighbours_and_falls_back_to_mean_label():
    tied_model = QualityModel(
        None,
        None,
        np.array([[1.0, 0], [1, 0], [0, 1], [0, 1]]),
        np.array([0.0, 1, 1, 1]),
        1,
    )
    assert predict_knn_scores(tied_model, np.array([[1.0, 0], [-1, 0]])).tolist() == [
        0.5,
        0.75,
    ]


def test_edge_case_documents_are_scored_on_full_text(spark, model):
    rows = [
        (1, None),
        (2, " \n"),
        (3, good(103)),
        (3, good(103)),
        (4, junk(104)),
        (None, good(105)),
    ]
    rows += [
        (6, good(106, 2000) + junk(106, 100_000)),
        (7, junk(107, 2000) + good(107, 100_000)),
    ]
    docs_df = make_documents_df(spark, rows)
    assert [
        row[1]
        for row in collect_sorted(score_quality(docs_df, model), "doc_id", "score")
    ] == [1, 0, 0, 1, 1, 0, 0, 1]
    assert get_verified_ids(drop_low_quality(docs_df, model), docs_df) == [
        None,
        3,
        3,
        7,
    ]
    assert drop_low_quality(make_documents_df(spark, []), model).collect() == []


def test_non_empty_text_scores_one_half_without_labels(spark):
    docs_df = make_documents_df(spark, [(1, good(1)), (2, "")])
    scored_df = score_quality(docs_df, fit_quality_model(docs_df, labels(spark, [])))
    assert collect_sorted(scored_df, "doc_id", "score") == [(1, 0.5), (2, 0.0)]


def test_held_out_labels_are_predicted_without_leakage(spark, tables, tmp_path):
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{tables}/labels.parquet").to_pylist()
    }
    flipped_labels = [
        {"doc_id": doc_id, "quality": label ^ is_held_out(doc_id)}
        for doc_id, label in true_labels.items()
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    shutil.copy(f"{tables}/documents.parquet", tmp_path)
    rows = collect_sorted(quality_scores(spark, str(tmp_path)))
    assert np.allclose(rows, collect_sorted(quality_scores(spark, tables)), atol=1e-4)
    assert all(
        held_out == is_held_out(doc_id) and predicted == (score >= 0.3)
        for doc_id, held_out, score, predicted in rows
    )
    for label in (0, 1):
        predictions = [
            predicted
            for doc_id, held_out, _, predicted in rows
            if held_out and true_labels.get(doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
