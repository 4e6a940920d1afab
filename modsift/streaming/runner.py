"""Helpers for reading file streams, starting streaming queries and committing their micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from modsift.sources.folders import Folder, Location, replace_table
from modsift.sources.scratch import create_local_df
from modsift.sources.tables import Table

BATCH_PREFIX = "batch="
OWNER_PREFIX = "_query-"


class CheckpointMismatchError(ValueError):
    """Raised when the output was written under a different checkpoint, whose batch ids refer to different rows."""


def read_batches(spark: SparkSession, path: Location, schema: str) -> DataFrame:
    """Read all micro-batches that a stream has committed at ``path``."""
    folder = Folder(spark, path)
    return (
        folder.read_parquet(schema).drop("batch")
        if folder.holds_data()
        else create_local_df(spark, [], schema)
    )


@dataclass(frozen=True)
class StreamRunner:
    """Runs a streaming job, resuming where it stopped when restarted with the same ``checkpoint``.

    With a trigger ``interval`` such as ``"1 minute"``, the job keeps running. Otherwise it processes
    the available files and terminates.
    """

    checkpoint: Location
    files_per_batch: int = 1000
    interval: str | None = None

    def read(self, spark: SparkSession, inbox: Location, table: Table) -> DataFrame:
        reader = spark.readStream.schema(table.schema).option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        return reader.parquet(str(inbox))

    def start(
        self,
        stream_df: DataFrame,
        output_path: Location,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with each micro-batch and its id, so it can detect replays.

        Batch ids restart from 0 under a new checkpoint, so a marker file in the output records the id of
        the owning query, and any other query is rejected.
        """
        folder = Folder(stream_df.sparkSession, output_path)
        metadata = Folder(stream_df.sparkSession, self.checkpoint) / "metadata"

        def get_owner_marker() -> Folder:
            return folder / f"{OWNER_PREFIX}{metadata.read_json()['id']}"

        if folder.holds_data() and not (
            metadata.exists() and get_owner_marker().exists()
        ):
            raise CheckpointMismatchError(
                f"{folder} was not written under the checkpoint {self.checkpoint}"
            )

        def mark_owner_and_write(batch_df: DataFrame, batch_id: int) -> None:
            if not (marker := get_owner_marker()).exists():
                marker.write_bytes(b"")
            write_batch(batch_df, batch_id)

        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": self.interval}
        )
        writer = stream_df.writeStream.foreachBatch(mark_owner_and_write).trigger(
            **trigger
        )
        return writer.option("checkpointLocation", str(self.checkpoint)).start()

    def append(
        self,
        stream_df: DataFrame,
        output_path: Location,
        transform: Callable[[DataFrame], DataFrame],
    ) -> StreamingQuery:
        """Apply ``transform`` to each micro-batch and commit the result exactly once with an atomic rename."""

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            folder = (
                Folder(batch_df.sparkSession, output_path) / f"{BATCH_PREFIX}{batch_id}"
            )
            if not folder.exists():
                replace_table(transform(batch_df), folder)

        return self.start(stream_df, output_path, commit_batch)
