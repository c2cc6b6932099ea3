"""Copies of the shop tables to delimited text and back, and a warehouse catalog over them.

The text format (``WAREHOUSE_TEXT``: headerless, comma-separated, ``\\N`` for
NULL, quoted values where needed) is described once and used by both the
writer and every reader, so copies round-trip exactly.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.session import output_path, read_table, run_folder
from tablewright.sources.delimited import EXPORT_TEXT, WAREHOUSE_TEXT, TextFormat, read_text, write_text

SHOP_TABLES = ("shop_users", "shop_products", "shop_orders", "order_lines", "payments")


def _text_schema(schema: T.StructType) -> T.StructType:
    """Timestamps without zone are written and read as plain timestamps in UTC."""
    return T.StructType([
        T.StructField(f.name, T.TimestampType() if isinstance(f.dataType, T.TimestampNTZType) else f.dataType, True)
        for f in schema.fields
    ])


def import_tables(spark: SparkSession, tables: Mapping[str, DataFrame], root: str, fmt: TextFormat = WAREHOUSE_TEXT) -> DataFrame:
    """Write each table as text under ``root/NAME``, replacing earlier contents; report rows copied."""
    counts = []
    for name, df in tables.items():
        write_text(df, f"{root}/{name}", fmt)
        counts.append((name, read_text(spark, f"{root}/{name}", _text_schema(df.schema), fmt).count()))
    return spark.createDataFrame(counts, "table_name string, rows_written bigint")


def import_shop_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    tables = {n: read_table(spark, folder, n) for n in SHOP_TABLES}
    return import_tables(spark, tables, output_path(spark, "shop_text"))


def append_text_export(spark: SparkSession, path: str, schema: T.StructType, target: str, fmt: TextFormat = EXPORT_TEXT) -> DataFrame:
    """Parse a delimited export with the declared types and append it to the table at ``target``."""
    parsed = read_text(spark, path, _text_schema(schema), fmt)
    parsed.write.mode("append").parquet(target)
    return spark.read.parquet(target)


def _sql_type(dtype: T.DataType) -> str:
    return "TIMESTAMP" if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)) else dtype.simpleString().upper()


def register_tables(
    spark: SparkSession, database: str, schemas: Mapping[str, T.StructType], root: str, fmt: TextFormat = WAREHOUSE_TEXT
) -> DataFrame:
    """Create ``database`` and one typed text table per folder under ``root``, if absent.

    Returns the audit: one row per table of the database with its row count.
    Running it again creates nothing and returns the same rows.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    opts = ", ".join(f"'{k}' '{v}'" for k, v in fmt.reader_options().items() if k != "mode").replace("\\", "\\\\")
    for name, schema in schemas.items():
        cols = ", ".join(f"`{f.name}` {_sql_type(f.dataType)}" for f in schema.fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{name} ({cols}) USING csv OPTIONS ({opts}) LOCATION '{root}/{name}'"
        )
        spark.catalog.refreshTable(f"{database}.{name}")
    return audit_tables(spark, database)


def audit_tables(spark: SparkSession, database: str) -> DataFrame:
    """One row per table of ``database`` with its row count (one small count job per table)."""
    names = sorted(t.name for t in spark.catalog.listTables(database))
    parts = [
        spark.table(f"{database}.{n}").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(database).alias("database_name"), F.lit(n).alias("table_name"), "row_count")
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_warehouse_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Copy the shop tables to text, then declare the ``shop`` database over the copies."""
    tables = {n: read_table(spark, folder, n) for n in SHOP_TABLES}
    root = output_path(spark, "shop_text")
    import_tables(spark, tables, root)
    return register_tables(spark, "shop", {n: df.schema for n, df in tables.items()}, root)


def export_run_target(spark: SparkSession) -> str:
    return run_folder(spark, "shop_orders_loaded")
