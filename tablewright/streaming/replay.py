"""Replay a stored table into a landing folder that a file stream reads in arrival order.

The rows are cut into ``n_files`` contiguous ranges of the arrival order
(range partitioning, so equal arrival keys share a file). All ranges are first
stored in one job, a folder for each, and then copied one after the other, so
every row is read twice however many files there are. A file stream consumes files in
modification order, so micro-batches follow arrival order, and
``maxFilesPerTrigger`` bounds the work of each trigger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def arrival_chunks(df: DataFrame, order: Sequence[Column | str], n_files: int, staging: str) -> DataFrame:
    """``df`` with ``_chunk`` in 0..n_files-1 following ``order``, stored under ``staging`` by chunk."""
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    chunks = df.repartitionByRange(n_files, *cols).withColumn("_chunk", F.spark_partition_id())
    chunks.write.partitionBy("_chunk").parquet(staging)
    return df.sparkSession.read.schema(chunks.schema).parquet(staging)


def replay(chunks: DataFrame, landing: str, first: int = 0, last: int | None = None) -> None:
    """Write chunks ``first .. last`` to ``landing``, one job per chunk, in order."""
    n = chunks.agg(F.max("_chunk")).first()[0]
    last = n if last is None else min(last, n)
    for i in range(first, last + 1):
        chunks.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.mode("append").parquet(landing)
