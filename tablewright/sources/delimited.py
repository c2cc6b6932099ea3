"""Delimited text transfers described once and shared by reader and writer.

A ``TextFormat`` names the separator, the NULL marker and the quoting rules, so a
folder written with one format reads back to the same rows: NULL, empty
strings, separators, quotes and line breaks inside values all survive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Spark's writer strips spaces at the ends of text unless told otherwise.
KEEP_SPACES = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


@dataclass(frozen=True)
class TextFormat:
    sep: str = ","
    null: str = "\\N"
    header: bool = False

    def _common(self) -> dict[str, str]:
        return {
            "sep": self.sep,
            "nullValue": self.null,
            "header": str(self.header).lower(),
            "quote": '"',
            "escape": '"',
            "timestampFormat": TIMESTAMP_FORMAT,
            "timestampNTZFormat": TIMESTAMP_FORMAT,
        }

    def writer_options(self) -> dict[str, str]:
        return {**self._common(), "emptyValue": '""', **KEEP_SPACES, "quoteAll": "false", "escapeQuotes": "true"}

    def reader_options(self) -> dict[str, str]:
        return {**self._common(), "emptyValue": "", **KEEP_SPACES, "multiLine": "true", "mode": "FAILFAST"}


# Headerless comma text with \N for NULL: the warehouse copy of the shop tables.
WAREHOUSE_TEXT = TextFormat(sep=",", null="\\N")
# Comma text with a header row and \\N for NULL: source files of other projects.
HEADER_TEXT = TextFormat(header=True)
# Fields separated by byte 0x01 and \N for NULL: the database export format.
EXPORT_TEXT = TextFormat(sep="\x01", null="\\N")


def write_text(df: DataFrame, path: str, fmt: TextFormat, mode: str = "overwrite") -> None:
    df.write.mode(mode).options(**fmt.writer_options()).csv(path)


def read_text(spark: SparkSession, path: str, schema, fmt: TextFormat) -> DataFrame:
    return spark.read.options(**fmt.reader_options()).schema(schema).csv(path)


def write_header_csv(df: DataFrame, path: str) -> None:
    """Header CSV export, replacing ``path``; empty cells are NULL."""
    df.write.mode("overwrite").option("header", "true").option("escape", '"').options(**KEEP_SPACES).csv(path)
