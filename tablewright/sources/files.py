"""File sources and catalog tables: header CSV, JSON envelopes, JSON-lines
documents, managed tables and labelled image folders."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, multiline: bool = False) -> DataFrame:
    """Header CSV with quoted values; types from ``schema`` or inferred when none is given."""
    reader = spark.read.option("header", "true").option("escape", '"').option("multiLine", str(multiline).lower())
    return reader.schema(schema).csv(path) if schema is not None else reader.option("inferSchema", "true").csv(path)


def read_json_records(spark: SparkSession, path: str, field: str, schema: T.StructType, multiline: bool = True) -> DataFrame:
    """The records listed under ``field`` of JSON envelopes, one row per record that isn't null.

    An envelope is a whole file or, without ``multiline``, a line; files of lines are read by many tasks.
    """
    envelopes = spark.read.schema(schema).option("multiLine", str(multiline).lower()).json(path)
    return envelopes.select(F.explode(field).alias("record")).where("record is not null").select("record.*")


def scan_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A JSON-lines export of a document collection; absent fields read as NULL."""
    return spark.read.schema(schema).json(path)


def create_managed(spark: SparkSession, database: str, table: str, df: DataFrame) -> bool:
    """Create ``database`` and a managed ``table`` loaded with ``df`` if absent; True when created."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if spark.catalog.tableExists(f"{database}.{table}"):
        return False
    df.write.mode("ignore").saveAsTable(f"{database}.{table}")
    return True


@F.pandas_udf(T.BinaryType())
def _bgr_to_rgb(data: pd.Series, channels: pd.Series) -> pd.Series:
    out = []
    for buf, c in zip(data, channels):
        if buf is None or c is None or c < 3:
            out.append(buf)
            continue
        px = np.frombuffer(bytes(buf), dtype=np.uint8).reshape(-1, int(c)).copy()
        px[:, [0, 2]] = px[:, [2, 0]]
        out.append(px[:, :3].tobytes())
    return pd.Series(out)


def read_image_folder(spark: SparkSession, root: str) -> DataFrame:
    """Images under ``root/<split>/<class>/<file>`` in the labelled-image layout.

    Spark's image source decodes the files (BGR order); pixels are returned as
    RGB bytes. Files that fail to decode keep their row with ``height = -1`` and
    NULL pixels, so a routing step can reject them.
    """
    images = spark.read.format("image").option("dropInvalid", "false").option("recursiveFileLookup", "true").load(root)
    parts = F.split(F.col("image.origin"), "/")
    size = F.size(parts)
    rel = F.concat_ws("/", F.element_at(parts, size - 2), F.element_at(parts, size - 1), F.element_at(parts, size))
    ok = F.col("image.height") > 0
    return images.select(
        F.xxhash64("image.origin").alias("image_id"),
        rel.alias("path"),
        F.element_at(parts, size - 1).alias("class_name"),
        F.when(ok, F.col("image.height")).otherwise(-1).alias("height"),
        F.when(ok, F.col("image.width")).otherwise(-1).alias("width"),
        F.when(ok, F.least(F.col("image.nChannels"), F.lit(3))).otherwise(-1).alias("n_channels"),
        F.when(ok, _bgr_to_rgb(F.col("image.data"), F.col("image.nChannels"))).alias("pixels"),
    )
