"""Global orderings: positions, ranks and top-k without a single-partition window.

Spark runs ``row_number().over(Window.orderBy(...))`` in one task, which does not
survive a table that grows. ``global_row_number`` instead range-partitions the
rows, numbers them inside each range, and adds the row counts of the earlier
ranges, broadcast as a table with one row per range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.session import ensure_checkpoint_dir

_PART = "_tw_part"
_MONO = "_tw_mono"


def _as_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def global_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "row_no",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1..n following ``order``, which must be a total order.

    The ranged, sorted rows are written to the session's reliable checkpoint
    folder, so the per-range counts and the numbering read the same split of
    rows even if executors are lost in between.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = _as_columns(order)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_MONO, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # One row per range: bounded by the partition count, safe to broadcast.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(_PART)
        .agg(F.count(F.lit(1)).alias("_tw_n"))
        .withColumn("_tw_offset", F.coalesce(F.sum("_tw_n").over(before), F.lit(0)))
        .select(_PART, "_tw_offset")
    )
    local_index = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(name, F.col("_tw_offset") + local_index + F.lit(1))
        .drop(_PART, _MONO, "_tw_offset")
    )


def small_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "row_no") -> DataFrame:
    """Row number over an already aggregated, bounded table (one task)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*_as_columns(order))))


def rank_by_count(df: DataFrame, count_col: str, name: str = "rank") -> DataFrame:
    """``1 + number of rows with a strictly larger count``: SQL ``RANK()`` by count desc.

    Ranks come from the table of distinct count values. With d distinct counts
    summing to at most N rows, d(d+1)/2 <= N, so that table has at most
    sqrt(2N) rows and is broadcast back.
    """
    larger = Window.orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (
        df.groupBy(count_col)
        .agg(F.count(F.lit(1)).alias("_tw_holders"))
        .withColumn(name, F.lit(1) + F.coalesce(F.sum("_tw_holders").over(larger), F.lit(0)))
        .drop("_tw_holders")
    )
    return df.join(F.broadcast(ranks), count_col)


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as a bounded take-ordered)."""
    return df.orderBy(*_as_columns(order)).limit(k)


def top_k_with_ties(df: DataFrame, value: str, k: int) -> DataFrame:
    """Rows whose ``value`` is among the k largest, plus every row tied with the k-th."""
    kth = (
        df.where(F.col(value).isNotNull())
        .select(value)
        .orderBy(F.col(value).desc())
        .limit(k)
        .agg(F.min(value))
        .scalar()
    )
    return df.where(F.col(value) >= kth)


def position_within_group(df: DataFrame, group: str, order: Sequence[Column | str], name: str = "pos") -> DataFrame:
    """1-based position of each row inside its ``group`` following ``order``.

    Rows are numbered once over the whole table ordered by (group, order) with
    range partitions, then each group's starting offset is subtracted. A group
    holding most of the rows is therefore spread over many tasks instead of
    landing in one window partition.
    """
    numbered = global_row_number(df, [F.col(group).asc_nulls_first(), *_as_columns(order)], "_tw_global")
    starts = numbered.groupBy(group).agg(F.min("_tw_global").alias("_tw_start"))
    return numbered.join(starts, group).withColumn(
        name, F.col("_tw_global") - F.col("_tw_start") + F.lit(1)
    ).drop("_tw_global", "_tw_start")


def global_running_sum(
    df: DataFrame, order: Sequence[Column | str], value: str, name: str = "running", num_partitions: int | None = None
) -> DataFrame:
    """Add ``name`` = sum of ``value`` over all rows up to and including this one in ``order``.

    Like ``global_row_number``: rows are range-partitioned once (fixed by a
    reliable checkpoint), summed inside each range by a window over that range
    only, and the totals of earlier ranges are added from a broadcast table
    with one row per range. ``order`` must be a total order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    cols = _as_columns(order)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *cols).withColumn(_PART, F.spark_partition_id()).checkpoint(eager=True)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy(_PART)
        .agg(F.sum(value).alias("_tw_total"))
        .withColumn("_tw_offset", F.coalesce(F.sum("_tw_total").over(before), F.lit(0)))
        .select(_PART, "_tw_offset")
    )
    within = Window.partitionBy(_PART).orderBy(*cols).rowsBetween(Window.unboundedPreceding, 0)
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(name, F.col("_tw_offset") + F.sum(value).over(within))
        .drop(_PART, "_tw_offset")
    )
