"""Small test tables. All rows are synthetic, including the malformed markup and corrupted bytes."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from datetime import datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from modsift.sources import tables as T
from modsift.sources.scratch import create_local_df

ALL_TABLES = (
    *T.WAREHOUSE_TABLES,
    T.LEDGER,
    T.EXAMPLES,
    T.SCORES,
    T.TOKENIZER,
    T.WORD_VECTORS,
)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<float>": pa.list_(pa.float32()),
}
RECENT_TIMESTAMP = datetime(2019, 6, 1)


def write_table(path: Path, table: T.Table, rows: Sequence[tuple]) -> None:
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in table.columns.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(
    output_dir: Path, rows_by_table: Mapping[T.Table, Sequence[tuple]]
) -> str:
    """Write every input table as Parquet. Omitted tables are empty, and short rows are padded with nulls."""
    for table in ALL_TABLES:
        write_table(
            output_dir / f"{table.name}.parquet", table, rows_by_table.get(table, [])
        )
    return str(output_dir)


def make_table_df(
    spark: SparkSession, table: T.Table, rows: Sequence[tuple]
) -> DataFrame:
    num_columns = len(table.columns)
    return create_local_df(
        spark,
        [(*row, *[None] * (num_columns - len(row))) for row in rows],
        table.schema,
    )


def make_question_row(
    question_id: int,
    is_deleted: int | None = 0,
    created_at: datetime | None = RECENT_TIMESTAMP,
) -> tuple:
    return (
        question_id,
        f"Title {question_id}?",
        "title",
        f"<p>Body {question_id}</p>",
        created_at,
        is_deleted,
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted(df, column)]


def pairwise_auc(rows: Sequence[tuple[int, float]]) -> float:
    """Compute the ROC AUC of (target, score) rows by comparing every positive with every negative."""
    positives, negatives = (
        [score for target, score in rows if target == label] for label in (1, 0)
    )
    concordant_pairs = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return concordant_pairs / (len(positives) * len(negatives))


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write tables with one hot key and frequent nulls, duplicates, ties, orphan rows and boundary values."""
    rng = random.Random(seed)
    choice = rng.choice
    words = [
        "a",
        "B",
        "c's",
        "Grün",
        "ЖУК",
        "🙂",
        "na",
        "rare",
        "x\u00a0y",
        "z\r",
        "<b>",
        "&amp;",
        "www.example.org/a",
    ]
    words += [
        "<!-- c -->",
        "<script>x</script>",
        "<p",
        "a-b",
        "\t",
        "\x1f",
        "\u200b",
        '"',
        "\\",
        "7²",
    ]
    timestamps = [
        None,
        datetime(2018, 9, 30),
        datetime(2018, 12, 1),
        datetime(2019, 1, 1),
        datetime(2019, 1, 1, 0, 0, 1),
    ]
    timestamps += [
        datetime(2019, 3, 1),
        datetime(2019, 4, 28, 23, 59),
        datetime(2019, 4, 29),
        datetime(2019, 4, 30, 12),
    ]
    reasons = ["contact-request"] * 5 + [
        "Contact-Request",
        "spam",
        "SPAM ",
        "insult",
        "author's wish",
        "Übergriff",
    ]
    reasons += [
        "",
        None,
        "null",
        "off-topic",
        "off topic",
        "rule 4.2",
        "notdeleted",
        "Low Quality (auto)",
    ]

    def random_text() -> str | None:
        return choice(
            [None, "", " "]
            + [" ".join(rng.choices(words, k=k)) for k in (1, 3, 8, 8, 20, 150)]
        )

    def random_key(num_keys: int) -> int | None:
        return choice([1, 1, 1, None, num_keys + 5, *rng.choices(range(num_keys), k=4)])

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rng.choices(rows[2:], k=len(rows) // 8)

    def random_vector() -> list | None:
        valid_vector = [rng.randint(-9, 9) / 10 for _ in range(300)]
        return choice(
            [valid_vector] * 9
            + [
                None,
                [],
                valid_vector[:100],
                [nan, *valid_vector[1:]],
                [*valid_vector[1:], None],
                [-inf] * 300,
            ]
        )

    questions = [
        (
            i,
            random_text(),
            random_text(),
            random_text(),
            choice(timestamps),
            choice([0, 0, 0, 1, None]),
        )
        for i in range(2, 80)
    ]
    bodies = [
        None,
        b"",
        b"<p>ok</p>",
        "grün \ufffd".encode(),
        b"\xc3\x28",
        b"\xc0\xaf",
        b"\xed\xa0\x80",
    ]
    ratings = [None, nan, -1, 0.69, 0.7, 0.7, 0.8, 0.85, 0.9, 1, 5]
    scores = [None, nan, -1, 1.5, 0, 0.05, 0.15, 1 / 199, 100 / 199, 0.9, 0.95, 1]
    ledger_rows = [
        (
            choice(reasons) or "",
            choice(["question", "question", "answer"]),
            choice([0, 1, 2, 5]),
        )
        + (
            choice(["deletion-reason"] * 3 + ["ranking"]),
            choice([True, False, None]),
            choice(["1.9", "1.10", None]),
        )
        + (choice(timestamps[1:]),)
        for _ in range(80)
    ]
    score_rows = [
        (
            random_key(90) or 0,
            choice(["1.98", "1.187", "1.204"]),
            choice([*scores, *(rng.random() for _ in range(8))]),
        )
        + (choice(timestamps),)
        for _ in range(400)
    ]
    tags = [
        "politik",
        "auto",
        "Politik",
        "sex",
        "sex ",
        "",
        None,
        "auto",
        "politik",
        "ärger",
    ]
    vocabulary = [
        "a",
        "b",
        "c's",
        "grün",
        "жук",
        "🙂",
        "na",
        "x\u00a0y",
        "z\r",
        "p",
        "7²",
        "amp",
    ]
    return write_tables(
        output_dir,
        {
            T.QUESTIONS: with_duplicates(
                [make_question_row(0), make_question_row(1), *questions]
            ),
            T.REASONS: with_duplicates(
                [
                    (random_key(80), choice(reasons), choice(timestamps))
                    for _ in range(200)
                ]
            ),
            T.PREMODERATION: with_duplicates(
                [
                    (
                        random_key(80),
                        choice(["Approved"] * 3 + ["approved", "Approved ", None]),
                        choice(timestamps),
                    )
                    for _ in range(90)
                ]
            ),
            T.ANSWERS: with_duplicates(
                [
                    (i, random_key(80), choice(bodies), choice([0, 0, 0, 1, None]))
                    for i in range(60)
                ]
            ),
            T.RATINGS: with_duplicates(
                [
                    (
                        random_key(80),
                        random_key(60),
                        choice(ratings),
                        choice(timestamps),
                    )
                    for _ in range(600)
                ]
            ),
            T.TAGS: list(enumerate(tags)),
            T.QUESTION_TAGS: with_duplicates(
                [(random_key(10), random_key(80)) for _ in range(400)]
            ),
            T.LEDGER: with_duplicates(
                [
                    *ledger_rows,
                    (
                        "insult",
                        "question",
                        2**32 + 1,
                        "deletion-reason",
                        True,
                        None,
                        RECENT_TIMESTAMP,
                    ),
                ]
            ),
            T.EXAMPLES: [(0, "a", 0)]
            + [
                (i, random_text(), choice([0, 0, 0, 1, 1, -1, None]))
                for i in range(1, 90)
            ],
            T.SCORES: with_duplicates(
                [
                    *score_rows,
                    (0, "only-negatives", 0.3, RECENT_TIMESTAMP),
                    (0, "only-failures", nan, RECENT_TIMESTAMP),
                ]
            ),
            T.TOKENIZER: [
                *((token, i, 99) for i, token in enumerate(vocabulary, start=1)),
                ("rare", 10_000, 1),
            ],
            T.WORD_VECTORS: [
                (0, [1.0] * 300),
                (-1, random_vector()),
                (10_000, [0.5] * 300),
            ]
            + [(i, random_vector()) for i in (*range(1, 12), *range(20, 60))],
        },
    )
