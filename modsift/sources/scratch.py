"""Scratch storage for intermediate results, using the shared checkpoint directory to survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modsift.sources.folders import RUN_ID, Folder, unique_name

_scratch_lock = threading.Lock()


def _get_scratch_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Folder(spark, checkpoint_dir)
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    # In local mode, all tasks run on this machine and can share its temp directory.
    return Folder(spark, f"file://{tempfile.gettempdir()}")


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """An unused path below ``spark.checkpoint.dir`` that lasts until the application ends."""
    with _scratch_lock:
        root = _get_scratch_root(spark) / f"modsift-{RUN_ID}"
        if not root.exists():
            root.create_temporary()
    return root / unique_name(prefix)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back to avoid recomputation.

    Unlike a cache, the table survives executor loss, and downstream reads benefit from column pruning.
    """
    folder = new_scratch_folder(df.sparkSession, prefix)
    folder.write_parquet(df)
    return folder.read_parquet(df.schema)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be scanned without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
