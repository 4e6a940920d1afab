"""A merge-on-read Parquet table that supports upserts."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession

from modsift.sources.folders import Folder, Location, replace_table
from modsift.sources.scratch import create_local_df

STATE_PREFIX, DELTA_PREFIX = "state-", "delta-"
MAX_DELTAS = 30


def _parse_part_number(part: Folder) -> int:
    return int(part.name.partition("-")[2])


class KeyedTable:
    """A table with one row per key, stored as a snapshot plus numbered deltas that are merged on read.

    ``combine`` is the aggregate function, such as ``max`` or ``sum``, that merges new and existing values.
    Each part is committed with a single rename, so an interrupted upsert leaves the table unchanged.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Location,
        schema: str,
        keys: Sequence[str],
        combine: Callable[[str], Column],
    ):
        self.folder = Folder(spark, path)
        self.schema = schema
        self.keys = list(keys)
        self.combine = combine

    def upserts_done(self) -> int:
        return max(map(_parse_part_number, self._parts()), default=0)

    def read(self) -> DataFrame:
        part_dfs = [part.read_parquet(self.schema) for part in self._parts()]
        return (
            self._combined(part_dfs)
            if part_dfs
            else create_local_df(self.folder.spark, [], self.schema)
        )

    def upsert(self, rows: DataFrame) -> None:
        """Write the rows as a delta without modifying existing files. After ``MAX_DELTAS``, compact into a snapshot.

        Superseded parts are retained until the next compaction so that in-flight reads can finish.
        """
        parts = self._parts()
        version = f"{self.upserts_done() + 1:010d}"
        if parts and len(parts) <= MAX_DELTAS:
            replace_table(
                self._combined([rows]), self.folder / f"{DELTA_PREFIX}{version}"
            )
            return
        replace_table(
            self._combined([self.read(), rows]),
            self.folder / f"{STATE_PREFIX}{version}",
        )
        for part in self.folder.children(STATE_PREFIX) + self.folder.children(
            DELTA_PREFIX
        ):
            if (
                parts
                and _parse_part_number(part) < _parse_part_number(parts[0])
                and part.made_by_this_run()
            ):
                part.discard()

    def _parts(self) -> list[Folder]:
        """Return the latest snapshot and all subsequent deltas."""
        snapshot = self.folder.children(STATE_PREFIX)[-1:]
        return snapshot + [
            delta
            for delta in self.folder.children(DELTA_PREFIX)
            if _parse_part_number(delta) > _parse_part_number(snapshot[0])
        ]

    def _combined(self, part_dfs: Sequence[DataFrame]) -> DataFrame:
        union_df = reduce(
            DataFrame.unionByName,
            part_dfs,
            create_local_df(self.folder.spark, [], self.schema),
        )
        agg_exprs = (
            self.combine(column).alias(column)
            for column in union_df.columns
            if column not in self.keys
        )
        return union_df.groupBy(self.keys).agg(*agg_exprs)
