"""Loading source files of different formats into typed managed tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.session import run_folder
from tablewright.sources.delimited import HEADER_TEXT, read_text
from tablewright.sources.files import read_json_records, scan_documents


def replace_table(spark: SparkSession, database: str, table: str, rows: DataFrame) -> DataFrame:
    """Store ``rows`` as the managed table ``database.table``, in place of its earlier rows.

    Database and table are created if absent, a new database in a new folder. The new rows are written in full before the
    old ones go, so a run that fails leaves the table as it was, and ``rows`` may come from it.
    """
    name, new = f"{database}.{table}", f"{database}.{table}__new"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{run_folder(spark, database)}'")
    spark.sql(f"DROP TABLE IF EXISTS {new}")
    rows.write.format("parquet").saveAsTable(new)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
    return spark.table(name)


def load_source_files(spark: SparkSession, root: str, csv: Mapping[str, T.StructType], documents: Mapping[str, T.StructType], envelopes: Mapping[str, T.StructType], database: str = "landing") -> DataFrame:
    """Load the folders of files under ``root`` into tables of ``database`` with the same names; returns each one's ``row_count``.

    ``csv`` are comma-separated texts with a header row and ``\\N`` for NULL; ``documents`` have one
    JSON document per line, absent fields being NULL; ``envelopes`` have one JSON object per
    line, whose list of the folder's name gives a row for each element. The types are those given.
    """
    tables = {name: read_text(spark, f"{root}/{name}", schema, HEADER_TEXT) for name, schema in csv.items()}
    tables |= {name: scan_documents(spark, f"{root}/{name}", schema) for name, schema in documents.items()}
    for name, record in envelopes.items():
        schema = T.StructType([T.StructField(name, T.ArrayType(record))])
        tables[name] = read_json_records(spark, f"{root}/{name}", name, schema, multiline=False)
    counts = [replace_table(spark, database, name, rows).agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count")) for name, rows in tables.items()]
    result = counts[0]
    for count in counts[1:]:
        result = result.union(count)
    return result
