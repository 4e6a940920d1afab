"""Reconcile published datasets with the ledger to find corrupt versions and leftover copies."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from modsift.jobs.publisher import STAGING_PREFIX, VISIBLE
from modsift.operators.catalogue import (
    FOLDER_PREFIXES,
    FOLDER_SUFFIX,
    NEGATIVE,
    version_path,
)
from modsift.operators.labelling import LABELLED_QUESTIONS_SCHEMA
from modsift.operators.size_gate import OWN_ROWS, own_exports
from modsift.sources.folders import RETIRED, Folder, Location
from modsift.sources.ledger import Ledger
from modsift.sources.scratch import create_local_df

log = logging.getLogger(__name__)

COPIES_SCHEMA = (
    "folder string, path string, published boolean, rows bigint, bytes bigint"
)
READ_ERRORS = (Py4JJavaError, PySparkException)


class StoreAudit(NamedTuple):
    """Row counts and ``status`` per version, plus staged or retired copies (``rows`` is null if unreadable)."""

    versions: DataFrame
    leftovers: DataFrame


def _measure_folders(
    root: Folder, folders: Sequence[str]
) -> dict[str, tuple[int | None, int | None]]:
    """Count rows and bytes of same-depth folders in one job. On failure, bisect to isolate unreadable folders."""
    if not folders:
        return {}
    file_path_expr = "url_decode(replace(regexp_replace(_metadata.file_path, '^[^/]*(//[^/]*)?', ''), '+', '%2B'))"
    start = len(root.absolute_path.rstrip("/")) + 2
    depth = folders[0].count("/") + 1
    folder_expr = (
        f"substring_index(substr({file_path_expr}, {start}), '/', {depth}) AS folder"
    )
    reader = root.spark.read.schema(LABELLED_QUESTIONS_SCHEMA).options(
        recursiveFileLookup=True, __globPaths__=False
    )
    try:
        df = reader.parquet(*(str(root / name) for name in folders)).selectExpr(
            folder_expr
        )
        row_counts = dict(df.groupBy("folder").count().collect())
        return {
            name: (row_counts.get(name, 0), (root / name).size()) for name in folders
        }
    except READ_ERRORS as error:
        if len(folders) == 1:
            log.warning("%s cannot be read: %.300s", root / folders[0], error)
            return {folders[0]: (None, None)}
    return _measure_folders(root, folders[::2]) | _measure_folders(root, folders[1::2])


def _list_stored_copies(root: Folder) -> DataFrame:
    """Return one row per copy under a version folder, and per top-level staging or retired folder."""
    failed_listings = []

    def list_dirs(folder: str) -> list[str]:
        try:
            return [
                f"{folder}/{child.name}"
                for child in (root / folder).children()
                if child.is_folder()
            ]
        except READ_ERRORS as error:
            log.warning("%s cannot be listed: %.300s", root / folder, error)
            failed_listings.append((folder, folder, True, None, None))
            return []

    datasets = [
        child.name
        for child in root.children(FOLDER_PREFIXES[NEGATIVE])
        if child.name.endswith(FOLDER_SUFFIX)
    ]
    subfolders, retired_dirs = [], []
    for folder in (
        folder
        for dataset in datasets
        for version in list_dirs(dataset)
        for folder in list_dirs(version)
    ):
        if folder.endswith(f"/{RETIRED}") and all(
            child.is_folder() for child in (root / folder).children()
        ):
            retired_dirs += list_dirs(folder)
        else:
            subfolders.append(folder)
    copies = [
        (
            folder,
            "/".join(folder.split("/")[:2]),
            folder.split("/")[2] == VISIBLE,
            *size,
        )
        for folder, size in (
            _measure_folders(root, subfolders) | _measure_folders(root, retired_dirs)
        ).items()
    ]
    leftover_sizes = _measure_folders(
        root, [child.name for child in root.children(STAGING_PREFIX)]
    ) | _measure_folders(root, list_dirs(RETIRED))
    copies += [(folder, None, False, *size) for folder, size in leftover_sizes.items()]
    return create_local_df(root.spark, copies + failed_listings, COPIES_SCHEMA)


def audit_store(spark: SparkSession, root: Location, ledger: Ledger) -> StoreAudit:
    """Reconcile every stored or recorded version with its latest ledger row. The audit is read-only.

    The driver handles only the folder listing; executors count rows from the Parquet footers.
    """
    copies_df = _list_stored_copies(Folder(spark, root))
    stored_counts = (
        copies_df.filter("path IS NOT NULL")
        .groupBy("path")
        .agg(
            expr("sum(if(published, rows, 0)) AS published_rows"),
            expr("sum(if(published, 0, rows)) AS leftover_rows"),
            expr("bool_or(published AND rows IS NULL) AS unreadable"),
        )
    )
    ledger_counts = (
        own_exports(ledger.read(**OWN_ROWS))
        .filter("build_number IS NOT NULL")
        .groupBy(version_path().alias("path"))
        .agg(F.max(struct("created_at", "count"))["count"].alias("recorded_rows"))
    )
    status_expr = """CASE WHEN unreadable THEN 'unreadable' WHEN recorded_rows IS NULL THEN 'unrecorded'
        WHEN published_rows = recorded_rows THEN 'ok' WHEN published_rows = 0 THEN 'missing'
        WHEN published_rows < recorded_rows THEN 'too_few' ELSE 'too_many' END AS status"""
    versions_df = ledger_counts.join(stored_counts, "path", "full").fillna(
        0, ["published_rows", "leftover_rows"]
    )
    return StoreAudit(
        versions_df.selectExpr(
            "path", "recorded_rows", "published_rows", "leftover_rows", status_expr
        ),
        copies_df.filter("NOT published").select("folder", "rows", "bytes"),
    )
