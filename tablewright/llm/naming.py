"""Names for columns that stand beside those of a caller's table for a while."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(table: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as make it differ from every column of ``table``, whatever their case."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name
