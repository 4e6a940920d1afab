"""Queries that run the corpus operators with default settings, as functions of ``(spark, tables_dir)``.

``tables_dir`` is the directory of input tables. Each query reports on every row of its table.
Where a query can be expressed in DuckDB SQL, the equivalent statement is defined above it.
"""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    expr,
    sha2,
    size,
    transform,
)

from modsift.llm.byte_pairs import BytePairCodec, encode_and_decode
from modsift.llm.cross_entropy import compute_cross_entropy_difference
from modsift.llm.decontamination import find_leaks
from modsift.llm.exact_duplicates import find_exact_duplicate_groups
from modsift.llm.licenses import scan_licenses
from modsift.llm.near_duplicates import find_near_duplicate_clusters
from modsift.llm.personal_data import find_personal_data
from modsift.llm.quality import (
    MIN_SCORE,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from modsift.llm.site_templates import extract_main_text
from modsift.llm.urls import ALLOW, BLOCK, UrlRule, apply_url_rules
from modsift.sources.tables import Table, read_table

DOCUMENTS = Table("documents", "doc_id bigint, text string")
PAGES = Table("pages", "page_id bigint, url string, html string")
LABELS = Table("labels", "doc_id bigint, quality int")
BENCHMARK = Table("benchmark", "item_id bigint, text string")

RANKS_FILE = "byte_bpe_50k.tiktoken"
IS_HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"
BASE_PII_TYPES = ("email", "ip", "card", "phone")
SITE_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each page, removing its site's template."""
    extracted = extract_main_text(read_table(spark, tables_dir, PAGES))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "template_subtrees"
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest for the four base types."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*pii_types))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, tables_dir, DOCUMENTS)).select(
        "doc_id",
        *(
            size(filter_spans(pii_type)).cast("bigint").alias(f"n_{pii_type}")
            for pii_type in BASE_PII_TYPES
        ),
        sha2(format_spans(filter_spans(*BASE_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE
words AS (
  SELECT doc_id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+') AS list
  FROM documents),
numbered AS (SELECT doc_id, len(list) AS n, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM words),
shingles AS (
  SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM numbered
  WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
  QUALIFY place <= greatest(n - 4, 1)),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
pairs AS (
  SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
  SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
  WHERE 100 * common >= 75 * (x.n_shingles + y.n_shingles - common)),
reach(doc_id, other) AS (SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps the document."""
    return find_near_duplicate_clusters(read_table(spark, tables_dir, DOCUMENTS))


def quality_model(spark: SparkSession, tables_dir: str) -> QualityModel:
    """Fit the quality model on the labelled documents, holding out a fixed 20% of ids for evaluation."""
    labels = (
        read_table(spark, tables_dir, LABELS)
        .filter(f"NOT ({IS_HELD_OUT})")
        .withColumnRenamed("quality", "label")
    )
    return fit_quality_model(read_table(spark, tables_dir, DOCUMENTS), labels)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = score_quality(
        read_table(spark, tables_dir, DOCUMENTS), quality_model(spark, tables_dir)
    )
    prediction_sql = f"int(score >= {MIN_SCORE}D) AS predicted"
    return scored.selectExpr(
        "doc_id", f"{IS_HELD_OUT} AS held_out", "score", prediction_sql
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's licences, their most restrictive terms, and the matching sentences and spans."""
    return scan_licenses(read_table(spark, tables_dir, DOCUMENTS)).selectExpr(
        "doc_id",
        "array_join(sort_array(array_distinct(licenses.license)), ',') AS licenses",
        "terms",
        "array_join(license_sentences, ',') AS sentences",
        "array_join(transform(licenses, found -> concat_ws(':', found.license, found.start, found.end)), ',') AS spans",
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference; lower means closer to those labelled good than to the corpus."""
    positive_labels = read_table(spark, tables_dir, LABELS).filter("quality = 1")
    return compute_cross_entropy_difference(
        read_table(spark, tables_dir, DOCUMENTS), positive_labels
    )


def url_verdicts(
    spark: SparkSession, tables_dir: str, blocklist: DataFrame
) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the ``url`` values in ``blocklist``."""
    verdicts = apply_url_rules(
        read_table(spark, tables_dir, PAGES).drop("html"), SITE_RULES, blocklist
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "canonical_url", "listed"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and closest match."""
    docs = read_table(spark, tables_dir, DOCUMENTS)
    leaks_by_doc = find_leaks(docs, read_table(spark, tables_dir, BENCHMARK)).groupBy(
        "doc_id"
    )
    summary = leaks_by_doc.agg(
        count("*").alias("n_items"),
        expr("min_by(item_id, struct(-similarity, item_id)) AS item_id"),
        F.max("similarity").alias("similarity"),
    )
    return (
        docs.select("doc_id")
        .join(summary, "doc_id", "left")
        .fillna(0, ["n_items", "similarity"])
        .selectExpr(
            "doc_id", "n_items > 0 AS contaminated", "n_items", "item_id", "similarity"
        )
    )


@lru_cache(maxsize=1)
def _load_codec(folder: str) -> BytePairCodec:
    return BytePairCodec.from_file(Path(folder) / RANKS_FILE)


def round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode each row, returning ``token_ids``, their count, and digests of the ids and decoded bytes.

    The BPE ranks are read from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable.
    """
    codec = _load_codec(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return encode_and_decode(docs.select("doc_id", "text"), codec).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "token_ids",
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of its token ids and decoded bytes."""
    return round_trip(read_table(spark, tables_dir, DOCUMENTS)).drop("token_ids")


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
  doc_id = keep_id AS kept, text_sha256
FROM (
  SELECT doc_id,
    sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents)
WINDOW equal AS (PARTITION BY text_sha256)
"""


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether deduplication keeps the document."""
    return find_exact_duplicate_groups(read_table(spark, tables_dir, DOCUMENTS))
