"""Main text extraction for web pages by removing each site's template.

The first pass hashes the element subtrees of every page, and Spark counts them per host. The second pass
removes the subtrees that recur across many pages of their host. Markup heuristics then detect boilerplate that
varies between pages, such as adverts and reader comments, and the boilerplate of hosts with few pages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, inline, when, xxhash64
from xxhash import xxh3_64_digest

from modsift.llm.joins import hot_keys, salted_join
from modsift.llm.page_layout import ParsedPage, subtree_key
from modsift.llm.texts import make_row_udf, to_valid_utf8
from modsift.llm.urls import url_host
from modsift.operators.partitioning import unique_column_name
from modsift.operators.skew import skew_join
from modsift.sources.scratch import materialize

OUTLINE_TYPE = "struct<text_key: binary, subtrees: array<struct<subtree: bigint, in_article: boolean>>>"


@dataclass(frozen=True)
class TemplateConfig:
    """Minimum number and share of a host's pages that must contain a subtree for it to be part of the template.

    Outside articles, ``many_pages`` pages are enough regardless of share, since a host may have many layouts.
    Thresholds are higher inside articles, since authors repeat themselves. Pages are deduplicated by text,
    so an article served under many URLs isn't mistaken for a template.
    """

    min_pages: int = 3
    min_share: float = 0.4
    min_pages_in_article: int = 5
    min_share_in_article: float = 0.8
    many_pages: int = 50


def _site_key() -> Column:
    return xxhash64(url_host())


def _extract_outline(html: str) -> tuple[bytes, list[tuple[int, bool]]]:
    page = ParsedPage(html)
    text, article = page.content()
    text_elements = (
        element for element in page.elements if element.digest != element.place
    )
    return xxh3_64_digest(text), sorted(
        {(subtree_key(element), element in article) for element in text_elements}
    )


def find_templates(
    pages: DataFrame, settings: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return the recurring subtree hashes (``template``) for each ``site`` (host hash) that has any.

    Only hashes are shuffled. A host's template contains the recurring subtrees of all its layouts.
    """
    outline = make_row_udf(_extract_outline, OUTLINE_TYPE)(to_valid_utf8("html"))
    outlines = pages.filter(url_host() != "").select(
        _site_key().alias("site"), outline.alias("outline")
    )
    unique_outlines = outlines.groupBy("site", "outline.text_key").agg(
        F.min("outline.subtrees").alias("subtrees")
    )
    unique_outlines = materialize(unique_outlines.drop("text_key"), "page-outlines")

    in_article = col("in_article")
    min_pages = when(in_article, settings.min_pages_in_article).otherwise(
        settings.min_pages
    )
    min_share = when(in_article, settings.min_share_in_article).otherwise(
        settings.min_share
    )
    is_frequent = ~in_article & (col("count") >= settings.many_pages)
    subtree_counts = (
        unique_outlines.select("site", inline("subtrees"))
        .groupBy("site", "subtree", "in_article")
        .count()
    )
    page_counts = unique_outlines.groupBy("site").agg(count("*").alias("pages"))
    return (
        skew_join(
            subtree_counts.filter(col("count") >= min_pages),
            page_counts,
            ["site"],
            hot_keys(unique_outlines, "site"),
        )
        .filter(is_frequent | (col("count") / col("pages") >= min_share))
        .groupBy("site")
        .agg(collect_set("subtree").alias("template"))
    )


def extract_main_text(
    pages: DataFrame, settings: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Add each page's article ``text`` and the number of ``template_subtrees`` found in the page.

    Text blocks are in page order, separated by a blank line. Within a block, character references are decoded
    and whitespace is collapsed to one space. Null HTML yields empty text. A page without a host has no site
    template and is cleaned by markup heuristics alone. Duplicate rows each get the same text.
    """

    def extract_page_text(html: str, template: list[int] | None) -> tuple[str, int]:
        page = ParsedPage(html)
        template_keys = frozenset(template or ())
        return page.content(template_keys)[0], sum(
            subtree_key(element) in template_keys for element in page.elements
        )

    site_col, template_col, result_col = (
        unique_column_name(name, pages) for name in ("site", "template", "found")
    )
    templates = materialize(find_templates(pages, settings), "site-templates").toDF(
        site_col, template_col
    )
    extract_udf = make_row_udf(extract_page_text, "struct<text: string, subtrees: int>")
    return (
        salted_join(
            pages.withColumn(site_col, _site_key()), templates, site_col, how="left"
        )
        .withColumn(result_col, extract_udf(to_valid_utf8("html"), template_col))
        .withColumns(
            {
                "text": col(f"{result_col}.text"),
                "template_subtrees": col(f"{result_col}.subtrees"),
            }
        )
        .drop(site_col, template_col, result_col)
    )
