"""Helpers for repartitioning DataFrames and naming temporary columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def repartition_to_cores(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition ``df`` if it has fewer partitions than cores, so expensive per-row work uses every core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, partition_key)
        if df.rdd.getNumPartitions() < num_cores
        else df
    )


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that doesn't collide with any column in the given DataFrames."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
