"""Exact quantiles with linear interpolation, distributed over the distinct values.

Rows are counted per (group, value) with map-side combining; running counts
over the distinct values in (group, value) order come from range partitions
(``global_running_sum``), so no task ever holds all distinct values of a group.
For each group and quantile q, with n values and h = (n - 1) q, the values of
rank floor(h) and ceil(h) are picked by a range condition and interpolated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.ordering import global_running_sum


def grouped_quantiles(df: DataFrame, group: str, value: str, qs: Sequence[float]) -> DataFrame:
    """(group, q, quantile) for every group with at least one non-NULL value."""
    counts = df.where(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    running = global_running_sum(counts, [F.col(group).asc_nulls_first(), F.col(value)], "_c", "_upto")
    per_group = running.groupBy(group).agg(
        F.min(F.col("_upto") - F.col("_c")).alias("_start"), F.sum("_c").alias("_n")
    )
    ranked = running.join(per_group, group).select(
        group, value,
        (F.col("_upto") - F.col("_c") - F.col("_start")).alias("_from"),
        (F.col("_upto") - F.col("_start")).alias("_to"),
    )
    targets = per_group.select(group, "_n", F.explode(F.array(*[F.lit(float(q)) for q in qs])).alias("q")).select(
        group, "q",
        ((F.col("_n") - 1) * F.col("q")).alias("_h"),
    ).select(group, "q", "_h", F.floor("_h").cast("long").alias("_lo"), F.ceil("_h").cast("long").alias("_hi"))
    # One row per group and quantile: bounded by the number of groups.
    def at(rank):
        return (F.col("_from") <= rank) & (rank < F.col("_to"))

    picked = ranked.join(targets, group).where(at(F.col("_lo")) | at(F.col("_hi"))).groupBy(group, "q", "_h", "_lo").agg(
        F.max(F.when(at(F.col("_lo")), F.col(value))).alias("_v_lo"),
        F.max(F.when(at(F.col("_hi")), F.col(value))).alias("_v_hi"),
    )
    frac = F.col("_h") - F.col("_lo")
    return picked.select(
        group, "q", (F.col("_v_lo") + frac * (F.col("_v_hi") - F.col("_v_lo"))).cast("double").alias("quantile")
    )


# Largest number of distinct values a column may have for Spark's exact
# ``percentile`` (which buffers one entry per distinct value in one task).
MAX_BUFFERED_DISTINCT = 1_000_000


def column_quantiles(
    df: DataFrame, cols: Sequence[str], qs: Sequence[float], max_buffered: int = MAX_BUFFERED_DISTINCT
) -> dict[str, list[float | None]]:
    """Exact quantiles of each column, fetched as a small table.

    The columns are stacked into (column_name, value) rows. A first pass
    estimates each column's distinct values; columns proven small (10% margin
    over the estimate's error) use ``percentile`` grouped by column; larger ones
    go through ``grouped_quantiles``, so memory never depends on an unchecked
    distinct count.
    """
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols
    ])))
    # One row per column: the distinct estimate decides which path each column takes.
    distinct = {
        r.column_name: r.d
        for r in long.groupBy("column_name").agg(F.approx_count_distinct("v").alias("d")).collect()
    }
    small = [c for c in cols if distinct.get(c, 0) * 1.1 <= max_buffered]
    large = [c for c in cols if c not in small]
    out: dict[str, list[float | None]] = {c: [None] * len(qs) for c in cols}
    if small:
        buffered = long.where(F.col("column_name").isin(*small)).groupBy("column_name").agg(
            F.percentile("v", list(qs)).alias("q")
        )
        for r in buffered.collect():
            if r.q is not None:
                out[r.column_name] = list(r.q)
    if large:
        picked = grouped_quantiles(long.where(F.col("column_name").isin(*large)), "column_name", "v", qs).collect()
        found = {(r.column_name, r.q): r.quantile for r in picked}
        for c in large:
            out[c] = [found.get((c, float(q))) for q in qs]
    return out


def group_quantile_table(
    df: DataFrame, group: str, value: str, qs: Sequence[float], max_buffered: int = MAX_BUFFERED_DISTINCT
) -> DataFrame:
    """(group, q): each group's exact quantiles as an array in the order of ``qs``.

    When every group is proven to have at most ``max_buffered`` distinct values
    (estimate plus 10%), Spark's ``percentile`` runs per group; otherwise the
    order statistics come from ``grouped_quantiles``.
    """
    vals = df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).select(group, F.col(value).cast("double").alias(value))
    widest = vals.groupBy(group).agg(F.approx_count_distinct(value).alias("d")).agg(F.max("d")).first()[0] or 0
    if widest * 1.1 <= max_buffered:
        return vals.groupBy(group).agg(F.percentile(value, list(qs)).alias("q"))
    long = grouped_quantiles(vals, group, value, qs)
    return long.groupBy(group).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("q", "quantile"))), lambda s: s["quantile"]).alias("q")
    )
