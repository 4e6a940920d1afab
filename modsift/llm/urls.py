"""URL filtering with a few site rules and a large blocklist of individual URLs, using only DataFrame functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    when,
    xxhash64,
)

from modsift.llm.joins import salted_join
from modsift.llm.texts import lower_ascii
from modsift.operators.bloom import MAX_BLOCKS, BloomFilter
from modsift.operators.partitioning import unique_column_name
from modsift.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
# Query parameters that identify the traffic source rather than the page.
TRACKING_PARAMETER_PATTERN = (
    r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|mc_cid|mc_eid|ref)(=|$)"
)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def _extract_url_part(url_col: str, pattern: str) -> Column:
    return regexp_extract(coalesce(url_col, lit("")), pattern, 1)


def url_host(url_col: str = "url") -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return lower_ascii(_extract_url_part(url_col, "://([^/?#]*)"))


def url_path(url_col: str = "url") -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url_col, "://[^/?#]*([^?#]*)")


def with_url_parts(df: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and ``canonical_url``, the normalised form shared by all URLs of a page.

    Normalisation removes the scheme, user info, ``www.``, default port, repeated or trailing slashes, fragment
    and tracking parameters, and sorts the remaining parameters. The canonical URL is empty if there is no host.
    """
    canonical_host = regexp_replace("host", r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    canonical_path = regexp_replace("path", "/(?=/|$)", "")
    parameters = F.filter(
        split(_extract_url_part("url", r"://[^?#]*\??([^#]*)"), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    canonical_url = when(col("host") == "", "").otherwise(
        concat_ws("?", concat(canonical_host, canonical_path), query)
    )
    return df.withColumns({"host": url_host(), "path": url_path()}).withColumn(
        "canonical_url", canonical_url
    )


def flag_listed_urls(
    pages: DataFrame, url_list: DataFrame, max_blocks: int = MAX_BLOCKS
) -> DataFrame:
    """Add the ``with_url_parts`` columns and ``listed``: whether a ``url`` in ``url_list`` has the same canonical form.

    A Bloom filter rules out most pages without a shuffle. Only its hits are shuffled to an exact hash join,
    which eliminates false positives. List entries without a host match nothing; duplicates have no effect.
    """
    entries = with_url_parts(url_list.select("url")).select("canonical_url").distinct()
    entries = materialize(entries, "listed-urls").filter("canonical_url != ''")
    pages = with_url_parts(pages.drop("listed"))
    candidates, unmatched = BloomFilter(entries, "canonical_url", max_blocks).split(
        pages, "canonical_url"
    )

    join_key = unique_column_name("url_key", pages)
    lookup = entries.selectExpr(
        "*", f"xxhash64(canonical_url) AS {join_key}", "true AS listed"
    ).hint("shuffle_hash")
    candidates = candidates.withColumn(join_key, xxhash64("canonical_url"))
    joined = salted_join(candidates, lookup, join_key, "canonical_url", how="left")
    return unmatched.withColumn("listed", lit(False)).unionByName(
        joined.withColumn("listed", col("listed").isNotNull()).drop(join_key)
    )


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocklist: DataFrame,
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add the ``flag_listed_urls`` columns, the applied ``rule`` and a ``verdict`` to every row.

    The longest matching rule applies, and block rules take precedence in a tie. If no rule matches, ``rule``
    is null and the page is blocked if it is in ``blocklist``. Null URLs and URLs without a host are allowed.
    """
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    rule_conditions = [
        (rule, rule.fits(col("host"), col("path"))) for rule in sorted_rules
    ]
    fallback_verdict = when(col("listed"), BLOCK).otherwise(ALLOW)
    return flag_listed_urls(pages, blocklist, max_blocks).withColumns(
        {
            "rule": coalesce(
                *(when(matches, rule.name) for rule, matches in rule_conditions),
                lit(None).cast("string"),
            ),
            "verdict": coalesce(
                *(when(matches, rule.verdict) for rule, matches in rule_conditions),
                fallback_verdict,
            ),
        }
    )
