"""Dropping most rows that a join would not find, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Numbers of a set's bitmap, 64 bits each: about 12 MB when broadcast, whatever the set's size.
BITMAP = 1 << 19


def only_likely(rows: DataFrame, wanted: DataFrame, column: str = "hash") -> DataFrame:
    """``rows`` without most of those whose ``column``, a hash, is not in ``wanted``.

    A bitmap of the wanted hashes is broadcast. It never drops a wanted row; the
    larger the set, the more others stay, so what follows has to bear them.
    """
    slot, bit = F.pmod(column, F.lit(BITMAP)), F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(column, 58).cast("int"))
    bitmap = wanted.select(slot.alias("_slot"), bit.alias("_bit")).groupBy("_slot").agg(F.bit_or("_bit").alias("_bits"))
    return rows.withColumn("_slot", slot).join(F.broadcast(bitmap), "_slot").where(F.col("_bits").bitwiseAND(bit) != 0).drop("_slot", "_bits")
