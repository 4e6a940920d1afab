"""Publish labelled datasets as versioned Parquet folders, subject to a size check.

Publishing stages the rows, counts what was written, and validates each dataset's size. An accepted
dataset then goes through three steps:

1. the published copy, if there is one, is backed up as ``_previous``;
2. the staged copy is renamed to ``parquet``, with a marker file showing that its ledger row is pending;
3. the ledger row is appended.

Appending the ledger row is the commit point. After any interruption, ``recover`` uses the folders and
the ledger to determine whether the publish committed, and either finalises it or rolls back to the
previous copy. This requires atomic folder renames and a single writer per dataset and build.
"""

from __future__ import annotations

import hashlib
import logging
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count_distinct, lit, when

from modsift.functions.times import timestamp_ntz_literal, utc_now
from modsift.operators.catalogue import SNAPSHOT_BUILD, Dataset
from modsift.operators.labelling import LABELLED_QUESTIONS_SCHEMA
from modsift.operators.size_gate import (
    OK,
    OWN_ROWS,
    latest_exports,
    ledger_entries,
    own_exports,
    size_verdicts,
)
from modsift.sources.folders import Folder, Location, recover_replacement, unique_name
from modsift.sources.ledger import Ledger
from modsift.sources.scratch import create_local_df

log = logging.getLogger(__name__)

VISIBLE = "parquet"
PREVIOUS = "_previous"
WITHDRAWN = "_withdrawn"
STAGING_PREFIX = "_staging-"
PENDING_NOTE = "_pending.json"
EXPORT_NOTE = "_export.json"


class PublishError(RuntimeError):
    """Raised when a dataset cannot be published or recorded in the ledger."""


class SizeCheckResult(NamedTuple):
    """Result of the size check for one dataset."""

    dataset: Dataset
    staged_rows: int
    upper_bound: int
    last_count: int
    verdict: str
    checked_at: datetime

    @property
    def accepted(self) -> bool:
        return self.verdict == OK

    def __str__(self) -> str:
        return (
            f"{self.dataset.name!r}: {self.verdict} with {self.staged_rows} rows "
            f"(previous export {self.last_count}, upper bound {self.upper_bound})"
        )


class Publisher:
    """Publishes one build's datasets under ``root``.

    ``files`` is the maximum number of output files per dataset; by default it depends on the data size.
    Copies written by another run are moved, never deleted; ``retired`` maps their paths to sizes in bytes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Location,
        ledger: Ledger,
        build: str = SNAPSHOT_BUILD,
        files: int | None = None,
    ):
        if not build or "/" in build or build.startswith((".", "_")):
            raise ValueError(f"build {build!r} cannot name a folder")
        self.spark = spark
        self.root = Folder(spark, root)
        self.ledger = ledger
        self.build = build
        self.files = files
        self.retired: dict[str, int] = {}

    def for_build(self, build: str) -> Publisher:
        return Publisher(self.spark, self.root, self.ledger, build, self.files)

    def path(self, dataset: Dataset) -> str:
        """Return the dataset's published path, relative to the root."""
        return f"{dataset.folder(self.build)}/{VISIBLE}"

    def read(self, *datasets: Dataset) -> DataFrame:
        """Read and union the given datasets, skipping any that are not published."""
        folders = (self.root / self.path(dataset) for dataset in datasets)
        dfs = [
            folder.read_parquet(LABELLED_QUESTIONS_SCHEMA)
            for folder in folders
            if folder.exists()
        ]
        return reduce(
            DataFrame.unionByName,
            dfs or [create_local_df(self.spark, [], LABELLED_QUESTIONS_SCHEMA)],
        )

    def published_datasets(self) -> list[Dataset]:
        """List the datasets that this build has published and recorded in the ledger."""
        markers = (
            folder / self.build / VISIBLE / EXPORT_NOTE
            for folder in self.root.children()
        )
        exports = (marker.read_json() for marker in markers if marker.exists())
        return [Dataset(export["kind"], export["dataset"]) for export in exports]

    def publish(
        self, df: DataFrame, upper_bounds: Mapping[Dataset, int | None]
    ) -> list[SizeCheckResult]:
        """Stage the labelled rows of all given datasets in one pass, then validate and publish each independently.

        An upper bound of ``None`` defaults to the row count that Spark observed during the write. A failed
        size check is returned rather than raised, and leaves the published copy and the ledger unchanged.
        """
        datasets = list(upper_bounds)
        if not datasets:
            return []
        self._check_paths(datasets)
        self.recover(datasets)
        staging_dir = (self.root / unique_name(self._work_prefix(datasets))).create()
        try:
            staged_dirs = {
                dataset: staging_dir / f"rows/slot={slot}"
                for slot, dataset in enumerate(datasets)
            }
            results = self._check_sizes(
                datasets,
                self._stage(df, staging_dir / "rows", staged_dirs, upper_bounds),
            )
            self._commit([result for result in results if result.accepted], staged_dirs)
        except Exception as error:
            self.recover(datasets)
            raise PublishError(
                f"publishing build {self.build} below {self.root} failed: {error}"
            ) from error
        staging_dir.discard()
        for result in results:
            log.log(
                logging.INFO if result.accepted else logging.WARNING,
                "build %s, %s",
                self.build,
                result,
            )
        return results

    def report(self, results: Sequence[SizeCheckResult]) -> DataFrame:
        """Join the size check results with the published row and question counts and the latest ledger count."""
        checks_df = create_local_df(
            self.spark,
            [
                (
                    self.build,
                    dataset.kind,
                    dataset.name,
                    dataset.label,
                    self.path(dataset),
                    *check_fields,
                )
                for dataset, *check_fields in results
            ],
            "build_number string, kind string, dataset string, label string, path string, staged_rows bigint, "
            "upper_bound bigint, last_count bigint, verdict string, created_at timestamp_ntz",
        )
        published_counts = (
            self.read(*(result.dataset for result in results))
            .groupBy("label")
            .agg(
                F.count("*").alias("published_rows"),
                count_distinct("question_id").alias("questions"),
            )
        )
        ledger_counts = latest_exports(
            own_exports(self.ledger.read(**OWN_ROWS))
        ).select("dataset", "count")
        return (
            checks_df.join(published_counts, "label", "left")
            .fillna({"published_rows": 0, "questions": 0})
            .join(ledger_counts, "dataset", "left")
            .withColumn("recorded_count", when(col("verdict") == OK, col("count")))
            .drop("label", "count")
        )

    def recover(self, datasets: Collection[Dataset]) -> None:
        """Finalise or roll back an interrupted publish, so that these datasets match the ledger."""
        for dataset in datasets:
            version_dir = self.root / dataset.folder(self.build)
            self._note_retired((version_dir / WITHDRAWN).discard())
            pending_marker = version_dir / VISIBLE / PENDING_NOTE
            if pending_marker.exists() and not self._is_recorded(
                pending_marker.read_json()
            ):
                log.warning(
                    "%s was never recorded and is withdrawn", version_dir / VISIBLE
                )
                (version_dir / VISIBLE).move_to(version_dir / WITHDRAWN)
            self._finish(dataset)
        for staging_dir in self.root.children(self._work_prefix(datasets)):
            self._note_retired(staging_dir.discard())

    def _note_retired(self, retired_dir: Folder | None) -> None:
        if retired_dir is not None:
            self.retired[str(retired_dir)] = retired_dir.size()
            log.warning(
                "%s holds %d bytes that no reader needs",
                retired_dir,
                self.retired[str(retired_dir)],
            )

    def _check_paths(self, datasets: Sequence[Dataset]) -> None:
        if invalid_names := [
            dataset.name for dataset in datasets if "/" in dataset.name
        ]:
            raise ValueError(f"datasets {invalid_names} cannot name a folder")
        path_counts = Counter(self.path(dataset) for dataset in datasets)
        if colliding_names := [
            dataset.name for dataset in datasets if path_counts[self.path(dataset)] > 1
        ]:
            raise ValueError(f"datasets {colliding_names} would overwrite each other")
        for dataset in datasets:
            marker = self.root / self.path(dataset) / EXPORT_NOTE
            if (
                marker.exists()
                and (published_name := marker.read_json()["dataset"]) != dataset.name
            ):
                raise ValueError(
                    f"dataset {dataset.name!r} would overwrite the published {published_name!r}"
                )

    def _work_prefix(self, datasets: Collection[Dataset]) -> str:
        """Return a deterministic staging prefix, so that a restarted export cleans up only its own folders."""
        paths = "\n".join(sorted(self.path(dataset) for dataset in datasets))
        return f"{STAGING_PREFIX}{hashlib.sha256(paths.encode()).hexdigest()[:16]}"

    def _stage(
        self,
        df: DataFrame,
        table_dir: Folder,
        staged_dirs: Mapping[Dataset, Folder],
        upper_bounds: Mapping[Dataset, int | None],
    ) -> DataFrame:
        """Write each dataset to its partition of ``table_dir``; return the read-back row counts and upper bounds."""
        observation = Observation()
        df = (df if self.files is None else df.repartition(self.files)).observe(
            observation, F.count("*")
        )
        labels = [dataset.label for dataset in staged_dirs]
        folders = [folder.create() for folder in staged_dirs.values()]
        if len(folders) == 1:
            # Avoid a partitioned write, which would sort all the text first.
            folders[0].write_parquet(df)
        else:
            table_dir.write_parquet(
                df.withColumn("slot", array_position(lit(labels), col("label")) - 1),
                "slot",
            )
        counts = Counter(
            dict(
                table_dir.read_parquet(LABELLED_QUESTIONS_SCHEMA)
                .groupBy("label")
                .count()
                .collect()
            )
        )
        if unmatched_count := sum(
            count for label, count in counts.items() if label not in labels
        ):
            raise ValueError(
                f"{unmatched_count} rows carry the label of none of the datasets"
            )
        sizes = []
        for slot, (dataset, folder) in enumerate(staged_dirs.items()):
            if not folder.children("part-"):
                # Write an empty Parquet file so that readers can still infer the schema.
                folder.write_parquet(
                    create_local_df(self.spark, [], LABELLED_QUESTIONS_SCHEMA)
                )
            upper_bound = (
                sum(observation.get.values())
                if upper_bounds[dataset] is None
                else upper_bounds[dataset]
            )
            sizes.append((slot, dataset.name, counts[dataset.label], upper_bound))
        return create_local_df(
            self.spark,
            sizes,
            "slot int, dataset string, row_count bigint, upper_bound bigint",
        )

    def _check_sizes(
        self, datasets: Sequence[Dataset], sizes_df: DataFrame
    ) -> list[SizeCheckResult]:
        verdicts = size_verdicts(sizes_df, self.ledger.read(**OWN_ROWS)).collect()
        now = utc_now()
        return [
            SizeCheckResult(
                datasets[row.slot],
                row.row_count,
                row.upper_bound,
                row.last_count,
                row.verdict,
                # The new ledger row must be the latest, even if clock skew dated the previous one in the future.
                max(now, row.last_export_at or now),
            )
            for row in sorted(verdicts, key=lambda row: row.slot)
        ]

    def _commit(
        self,
        accepted_results: Sequence[SizeCheckResult],
        staged_dirs: Mapping[Dataset, Folder],
    ) -> None:
        for result in accepted_results:
            self._set_aside(result.dataset)
            self._install(result, staged_dirs[result.dataset])
        if accepted_results:
            self._record(accepted_results)
        for result in accepted_results:
            self._finish(result.dataset)

    def _set_aside(self, dataset: Dataset) -> None:
        version_dir = self.root / dataset.folder(self.build)
        if (version_dir / VISIBLE).exists():
            (version_dir / VISIBLE).move_to(version_dir / PREVIOUS)

    def _install(self, result: SizeCheckResult, staged_dir: Folder) -> None:
        (staged_dir / PENDING_NOTE).write_json(
            {
                "kind": result.dataset.kind,
                "dataset": result.dataset.name,
                "build_number": self.build,
                "count": result.staged_rows,
                "created_at": result.checked_at.isoformat(),
            }
        )
        staged_dir.move_to(self.root / self.path(result.dataset))

    def _record(self, accepted_results: Sequence[SizeCheckResult]) -> None:
        exports_df = create_local_df(
            self.spark,
            [
                (result.dataset.name, result.staged_rows, result.checked_at)
                for result in accepted_results
            ],
            "dataset string, row_count bigint, created_at timestamp_ntz",
        )
        self.ledger.append(ledger_entries(exports_df, self.build).coalesce(1))

    def _is_recorded(self, metadata: Mapping) -> bool:
        # A SQL ledger may store timestamps with only second precision.
        since = datetime.fromisoformat(metadata["created_at"]).replace(microsecond=0)
        matches = own_exports(self.ledger.read(**OWN_ROWS)).filter(
            col("created_at") >= timestamp_ntz_literal(since)
        )
        for column in ("dataset", "build_number", "count"):
            matches = matches.filter(col(column) == metadata[column])
        return not matches.isEmpty()

    def _finish(self, dataset: Dataset) -> None:
        version_dir = self.root / dataset.folder(self.build)
        if (version_dir / VISIBLE / PENDING_NOTE).exists():
            (version_dir / VISIBLE / PENDING_NOTE).move_to(
                version_dir / VISIBLE / EXPORT_NOTE
            )
        self._note_retired(
            recover_replacement(version_dir / VISIBLE, version_dir / PREVIOUS)
        )
        self._note_retired((version_dir / WITHDRAWN).discard())
