"""Relational tables over JDBC: partitioned scans and type-preserving writes.

Credentials are arguments, never defaults. A scan split by a numeric key reads
the key's bounds first (one small query) and then ``num_partitions`` ranges in
parallel; without a key the table is read by one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    split_by: str | None = None,
    num_partitions: int = 8,
    push_down_predicates: bool = True,
) -> DataFrame:
    """Scan ``table``; with ``split_by`` the scan is cut into ``num_partitions`` key ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    reader = reader.option("pushDownPredicate", str(push_down_predicates).lower())
    if split_by is None:
        return reader.load()
    bounds = (
        spark.read.format("jdbc").option("url", url).options(**properties)
        .option("query", f"SELECT MIN({split_by}) AS lo, MAX({split_by}) AS hi FROM {table}")
        .load().first()
    )
    if bounds["lo"] is None:
        return reader.load()
    return (
        reader.option("partitionColumn", split_by)
        .option("lowerBound", str(bounds["lo"]))
        .option("upperBound", str(bounds["hi"]))
        .option("numPartitions", str(num_partitions))
        .load()
    )


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    mode: str = "append",
    declared_types: Mapping[str, str] | None = None,
) -> None:
    """Append to or overwrite ``table``.

    Overwrite truncates instead of dropping, so the table keeps its declared keys
    and column types; values are cast to ``declared_types`` first (sums widen
    decimals).
    """
    out = df
    for c, t in (declared_types or {}).items():
        out = out.withColumn(c, F.col(c).cast(t))
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).options(**properties).mode(mode)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    writer.save()
