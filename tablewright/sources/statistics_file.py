"""Published statistics files: a banner line, then a header line, then data rows."""

from __future__ import annotations

import csv
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _first_lines(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    lines = spark.read.text(path).limit(2).collect()
    if len(lines) < 2:
        raise ValueError(f"{path} has no header line after the banner")
    return next(csv.reader([lines[0].value])), next(csv.reader([lines[1].value]))


def header_names(spark: SparkSession, path: str, renames: dict[int, str] | None = None) -> list[str]:
    """Column names from the line after the banner (only two lines are read).

    ``renames`` maps 0-based positions to new names; blank names become
    ``_c<position>`` as Spark names headerless columns.
    """
    _, header = _first_lines(spark, path)
    names = [v.strip() or f"_c{i}" for i, v in enumerate(header)]
    for pos, name in (renames or {}).items():
        names[pos] = name
    return names


def read_promoted(spark: SparkSession, path: str, renames: dict[int, str] | None = None) -> DataFrame:
    """Read a banner-topped CSV file with its second line as header, all columns as text.

    Data rows are parsed by Spark's distributed CSV reader with the header's
    names as schema; the banner and header lines are filtered out.
    """
    banner, header = _first_lines(spark, path)
    names = header_names(spark, path, renames)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = spark.read.schema(schema).option("multiLine", "true").option("escape", '"').csv(path)

    def equals(cells: list[str]):
        cells = (cells + [None] * len(names))[: len(names)]
        cond = F.lit(True)
        for n, v in zip(names, cells):
            cond = cond & F.col(f"`{n}`").eqNullSafe(F.lit(v if v != "" else None))
        return cond

    return raw.where(~(equals(banner) | equals(header)))


def drop_unnamed(df: DataFrame) -> DataFrame:
    """Drop saved index columns: ``Unnamed: n`` from data-frame exports, ``_c<n>`` from Spark."""
    pattern = re.compile(r"^(Unnamed(: \d+)?|_c\d+)$")
    return df.drop(*[c for c in df.columns if pattern.match(c)])
