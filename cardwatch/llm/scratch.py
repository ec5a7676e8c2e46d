"""Intermediate tables in the folder that all executors share.

A written table cuts lineage: a lost executor costs a reread, not a
recomputation from the source, and the optimiser knows the table's size.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cardwatch import config


def new_folder(spark: SparkSession, name: str) -> str:
    """An unused folder for one run of a job."""
    return f"{config.checkpoint_root(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Writes the rows as Parquet and returns the stored table."""
    path = new_folder(df.sparkSession, name)
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
