"""Dataset catalogue: discovery, allow-list selection, and output paths."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, lower, regexp_replace, when

from modsift.operators.skew import count_copies
from modsift.sources.scratch import create_local_df

# Downstream consumers depend on these dataset, label and folder names.
CONTENT_TYPE = "question"
POSITIVE, NEGATIVE = "positive", "negative"
NEGATIVE_NAME = "notdeleted"
CONTACT_REQUEST = "contact-request"
LABEL_PREFIX = "__label__"
NEGATIVE_LABEL = "__label__legit"
FOLDER_PREFIXES = {POSITIVE: "qc-deletionreason-", NEGATIVE: "qc-"}
FOLDER_SUFFIX = "-ds"
FOLDER_NAME_STRIP_PATTERN = r"[ \t-\r()-]"
SNAPSHOT_BUILD = "1-SNAPSHOT"

DEFAULT_POSITIVES = f"{CONTENT_TYPE}.{CONTACT_REQUEST}"
DEFAULT_NEGATIVES = f"{CONTENT_TYPE}.{NEGATIVE_NAME}"


@dataclass(frozen=True)
class Dataset:
    """A labelled dataset of questions deleted for one reason (positive) or legitimate questions (negative)."""

    kind: str
    name: str

    @property
    def label(self) -> str:
        return NEGATIVE_LABEL if self.kind == NEGATIVE else LABEL_PREFIX + self.name

    def folder(self, build_number: str) -> str:
        """Return the build's output folder, relative to the target root."""
        slug = re.sub(FOLDER_NAME_STRIP_PATTERN, "", self.name)
        return f"{FOLDER_PREFIXES[self.kind]}{slug}{FOLDER_SUFFIX}/{build_number}"


NEGATIVE_DATASET = Dataset(NEGATIVE, NEGATIVE_NAME)


def version_path() -> Column:
    """Return the column equivalent of ``Dataset.folder`` for a ledger row's ``dataset`` and ``build_number``."""
    prefix = when(col("dataset") == NEGATIVE_NAME, FOLDER_PREFIXES[NEGATIVE]).otherwise(
        FOLDER_PREFIXES[POSITIVE]
    )
    slug = regexp_replace("dataset", FOLDER_NAME_STRIP_PATTERN, "")
    return concat(prefix, slug, lit(f"{FOLDER_SUFFIX}/"), "build_number")


def parse_allow_list(allow_list: str) -> list[str]:
    """Parse a list such as ``"question.spam, Question.Insult"`` into sorted, distinct, lower-case dataset names."""
    names = set()
    for entry in filter(None, map(str.strip, allow_list.lower().split(","))):
        content_type, separator, name = entry.partition(".")
        if content_type != CONTENT_TYPE or not separator:
            raise ValueError(
                f"allow-list entry {entry!r} is not of the form {CONTENT_TYPE}.<name>"
            )
        names.add(name)
    return sorted(names)


def is_allow_listed(allow_list: str) -> Column:
    """Check whether ``reason`` is on the allow-list. Matching is case-insensitive but whitespace-sensitive."""
    return lower("reason").isin(parse_allow_list(allow_list))


def discover_datasets(reasons: DataFrame) -> DataFrame:
    """List one positive dataset per deletion reason, with its row count and distinct question count."""
    return (
        count_copies(reasons.filter("reason IS NOT NULL"), "reason", "question_id")
        .groupBy(col("reason").alias("dataset"))
        .agg(
            F.sum("copies").alias("reason_rows"),
            count("question_id").alias("question_ids"),
        )
        .select(
            lit(CONTENT_TYPE).alias("content"),
            "dataset",
            concat(lit(f"{CONTENT_TYPE}."), "dataset").alias("full_name"),
            "reason_rows",
            "question_ids",
        )
    )


def select_datasets(reasons: DataFrame, allow_list: str) -> DataFrame:
    """Left-join each allow-list ``entry`` to every matching ``dataset``; unmatched entries get null."""
    entries = create_local_df(
        reasons.sparkSession, zip(parse_allow_list(allow_list)), "name string"
    )
    datasets = (
        reasons.filter(is_allow_listed(allow_list))
        .select(col("reason").alias("dataset"))
        .distinct()
    )
    return entries.join(datasets, col("name") == lower("dataset"), "left").select(
        concat(lit(f"{CONTENT_TYPE}."), "name").alias("entry"), "dataset"
    )


def get_dataset_paths(
    reasons: DataFrame, build_number: str = SNAPSHOT_BUILD
) -> DataFrame:
    """Return each dataset's output path, with a ``collides`` flag for paths shared by multiple datasets."""
    slug = regexp_replace("reason", FOLDER_NAME_STRIP_PATTERN, "")
    path = concat(
        lit(FOLDER_PREFIXES[POSITIVE]), slug, lit(f"{FOLDER_SUFFIX}/{build_number}")
    )
    positive_paths = (
        reasons.filter("reason IS NOT NULL")
        .select("reason")
        .distinct()
        .select(
            lit(POSITIVE).alias("kind"),
            col("reason").alias("dataset"),
            path.alias("path"),
        )
    )
    negative_path = create_local_df(
        reasons.sparkSession,
        [(NEGATIVE, NEGATIVE_NAME, NEGATIVE_DATASET.folder(build_number))],
        "kind string, dataset string, path string",
    )
    paths = positive_paths.unionByName(negative_path)
    return paths.join(count_copies(paths, "path"), "path").select(
        "kind", "dataset", "path", (col("copies") > 1).alias("collides")
    )
