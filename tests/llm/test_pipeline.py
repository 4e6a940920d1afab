from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.samples import collect_sorted, make_documents_df, get_verified_ids
from tests.llm.test_quality import good, junk


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> tuple[str, list]:
    """Write a corpus of 40 labelled documents (odd ids are high quality) plus a test case for each stage."""
    tables_dir = tmp_path_factory.mktemp("corpus")
    rows = [(doc_id, (junk, good)[doc_id % 2](doc_id)) for doc_id in range(40)]
    rows += [
        (50, None),
        (51, ""),
        (52, good(1).replace("The", "the")),
        (53, good(3) + " More."),
        (54, good(54)),
    ]
    rows += [
        (54, good(54)),
        (55, good(55) + " " + good(99, 20)),
        (56, good(56, 20_000)),
        (None, good(57)),
    ]
    make_documents_df(spark, rows).write.parquet(str(tables_dir / "documents.parquet"))
    pq.write_table(
        pa.table({"doc_id": range(40), "quality": [0, 1] * 20}),
        tables_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [good(99, 20)]}),
        tables_dir / "benchmark.parquet",
    )
    return str(tables_dir), rows


def test_each_stage_drops_expected_rows_from_previous_stage_output(
    spark, corpus, monkeypatch
):
    tables_dir, rows = corpus
    stage_inputs = []

    def spy_on(stage):
        return lambda spark, docs, tables: stage_inputs.append(docs) or stage(
            spark, docs, tables
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    result = corpus_pipeline.run(spark, tables_dir)
    assert [get_verified_ids(docs, stage_inputs[0]) for docs in stage_inputs[1:]] == [
        [None, *range(1, 40, 2), 52, 53, 54, 54, 55, 56],
        [None, *range(3, 40, 2), 52, 53, 54, 55, 56],
        [None, *range(3, 40, 2), 52, 54, 55, 56],
        final_ids := [None, *range(3, 40, 2), 52, 54, 56],
    ]
    digests = [
        (doc_id, sha256(dict(rows)[doc_id].encode()).hexdigest())
        for doc_id in final_ids
    ]
    assert collect_sorted(result, "doc_id", "decoded_sha256") == digests


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_empty_input(spark, corpus, name, stage):
    assert stage(spark, make_documents_df(spark, []), corpus[0]).collect() == []


@pytest.mark.parametrize(("chosen", "batches"), [(None, 3), ("64m", 1)])
def test_uses_small_arrow_batches_unless_session_overrides_size(
    spark, corpus, chosen, batches
):
    session = spark.newSession()
    if chosen:
        session.conf.set(corpus_pipeline.BATCH_SETTING, chosen)
    docs = session.range(0, 60, 1, 1).selectExpr(
        "id AS doc_id", "repeat('a', 100000) AS text"
    )
    corpus_pipeline.tokenize(session, docs, corpus[0])
    batch_sizes = docs.mapInArrow(
        lambda batch_iter: (
            pa.record_batch({"rows": [len(batch)]}) for batch in batch_iter
        ),
        "rows long",
    )
    assert tuple(batch_sizes.selectExpr("count(*)", "sum(rows)").first()) == (
        batches,
        60,
    )
