"""Folder operations and safe deletion on any Hadoop-compatible file system.

A run only deletes folders it created. ``Folder.create`` writes a marker file containing the run id,
so ownership is preserved across renames. Other folders are never deleted: when replaced or
discarded, they are archived under ``_retired`` for their owner to review.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from os import PathLike
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

RUN_ID = uuid.uuid4().hex
MARKER = "_made_by"
RETIRED = "_retired"


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


class Folder:
    """A Hadoop path wrapper with the file operations jobs need alongside Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        return Folder(
            self.spark,
            self._file_system.makeQualified(self._handle).getParent().toString(),
        )

    @property
    def absolute_path(self) -> str:
        """The absolute path, without the URI scheme or authority."""
        return self._file_system.makeQualified(self._handle).toUri().getPath()

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def is_folder(self) -> bool:
        return self._file_system.getFileStatus(self._handle).isDirectory()

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._file_system.getContentSummary(self._handle).getLength()

    def _names(self) -> Iterator[str]:
        statuses = self._file_system.listStatus(self._handle) if self.exists() else ()
        return (status.getPath().getName() for status in statuses)

    def children(self, prefix: str = "") -> list[Folder]:
        """Return entries starting with ``prefix``, sorted by name, or an empty list if the folder is missing."""
        return [
            self / name for name in sorted(self._names()) if name.startswith(prefix)
        ]

    def holds_data(self) -> bool:
        """Return whether the folder has any entry that Spark's readers would not skip as hidden."""
        return any(not name.startswith(("_", ".")) for name in self._names())

    def create(self) -> Folder:
        """Create a new folder and mark it as owned by this run."""
        if self.exists():
            raise FileExistsError(f"{self} exists already")
        (self / MARKER).write_bytes(RUN_ID.encode())
        return self

    def create_temporary(self) -> Folder:
        """Create a new folder that is deleted when the application exits."""
        self.create()
        self._file_system.deleteOnExit(self._handle)
        return self

    def made_by_this_run(self) -> bool:
        marker = self / MARKER
        return marker.exists() and marker.read_bytes() == RUN_ID.encode()

    def move_to(self, target: Folder) -> None:
        """Rename to ``target``. Raise if it exists, since the file system would nest the source inside it."""
        if target.exists():
            raise FileExistsError(f"cannot move {self} onto {target}")
        self._file_system.mkdirs(target.parent._handle)
        if not self._file_system.rename(self._handle, target._handle):
            raise OSError(f"could not move {self} to {target}")

    def discard(self) -> Folder | None:
        """Delete the folder if this run created it; otherwise archive it under ``_retired`` and return its new path."""
        if self.made_by_this_run():
            self._file_system.delete(self._handle, True)
        elif self.exists():
            archive_folder = self.parent / RETIRED / unique_name(self.name.lstrip("_"))
            self.move_to(archive_folder)
            log.warning(
                "%s was written by another run and is kept as %s", self, archive_folder
            )
            return archive_folder
        return None

    def read_parquet(self, schema: str | StructType | None = None) -> DataFrame:
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        # Disable globbing because dataset names may contain literal brackets or question marks.
        return reader.option("__globPaths__", "false").parquet(self.path)

    def write_parquet(self, rows: DataFrame, *partition_by: str) -> None:
        """Append the rows to the folder as Parquet files."""
        rows.write.parquet(
            self.path, mode="append", partitionBy=list(partition_by) or None
        )

    def read_bytes(self) -> bytes:
        with closing(self._file_system.open(self._handle)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, raising if it already exists."""
        with closing(self._file_system.create(self._handle, False)) as stream:
            stream.write(content)

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def write_json(self, value: Any) -> None:
        self.write_bytes(
            json.dumps(value, indent=2, ensure_ascii=False).encode() + b"\n"
        )


Location = str | PathLike | Folder


@contextmanager
def replacing(target: Folder) -> Iterator[Folder]:
    """Yield an empty staging folder that replaces ``target`` if the block succeeds.

    Readers never see partial output, and a failed job leaves the previous output intact. A non-empty
    target without an ownership marker is rejected, since its path was probably passed by mistake.
    """
    if not (target / MARKER).exists() and target.holds_data():
        raise FileExistsError(
            f"{target} is not empty and is not the output of an earlier job"
        )
    parent = target.parent
    backup = parent / f"_previous-{target.name}"
    recover_replacement(target, backup)
    staging_root = (parent / unique_name("_draft")).create()
    try:
        staging_folder = (staging_root / "content").create()
        yield staging_folder
        if target.exists():
            target.move_to(backup)
        staging_folder.move_to(target)
    finally:
        recover_replacement(target, backup)
        staging_root.discard()


def recover_replacement(target: Folder, backup: Folder) -> Folder | None:
    """Restore the backup if ``target`` is missing; otherwise discard the backup."""
    if target.exists():
        return backup.discard()
    if backup.exists():
        backup.move_to(target)
    return None


def replace_table(
    rows: DataFrame, path: Location, files: int | None = None
) -> DataFrame:
    """Create or replace the Parquet table at ``path`` with the given rows and read it back."""
    target = Folder(rows.sparkSession, path)
    with replacing(target) as staging_folder:
        staging_folder.write_parquet(rows if files is None else rows.repartition(files))
    return target.read_parquet(rows.schema)
