"""Column statistics returned in long form.

Profiles and descriptions build all of their aggregates into a single ``agg``
(partial aggregation on every task, one small final merge) and unpivot the one
result row with ``inline``. Correlations and kernel densities instead emit a
fixed number of entries per row or per distinct value and aggregate per entry,
which keeps each aggregation small.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.quantiles import column_quantiles


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: the table's row count and the column's NULL count."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n_{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col("_rows").alias("row_count"), F.col(f"_n_{i}").alias("null_count"))
        for i, c in enumerate(df.columns)
    ])
    return one.select(F.inline(rows))


def describe_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, quartiles (linear interpolation) and max per column.

    Quartiles come from ``column_quantiles`` (distributed over distinct values);
    the other figures from one aggregation.
    """
    quart = column_quantiles(df, cols, [0.25, 0.5, 0.75])
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
        ]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("n"),
            F.col(f"mean{i}").alias("mean"),
            F.when(F.col(f"n{i}") >= 2, F.col(f"std{i}")).alias("std"),
            F.col(f"min{i}").alias("min"),
            *[F.lit(quart[c][k]).cast("double").alias(name) for k, name in enumerate(("p25", "p50", "p75"))],
            F.col(f"max{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ])
    return one.select(F.inline(rows))


def correlation_pairs(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation for every ordered pair of ``cols``, pairwise complete.

    ``corr`` is NULL with fewer than two complete rows or a constant column;
    ``n`` counts the complete rows. Each row emits one entry per unordered pair
    (a fixed number), aggregated per pair with map-side combining, so the plan
    stays a small aggregation however many columns are paired.
    """
    pairs = [(a, cols[j]) for i, a in enumerate(cols) for j in range(i, len(cols))]
    entries = F.array(*[
        F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
        for a, b in pairs
    ])
    stats = df.select(F.inline(entries)).groupBy("a", "b").agg(
        F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"), F.regr_count("y", "x").alias("n"),
    )
    corr = F.when((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    one_way = stats.select(F.col("a").alias("x"), F.col("b").alias("y"), corr.alias("corr"), "n")
    mirrored = one_way.where(F.col("x") != F.col("y")).select(F.col("y").alias("x"), F.col("x").alias("y"), "corr", "n")
    return one_way.unionByName(mirrored)


def quantile_edges(df: DataFrame, cols: Sequence[str], qs: Sequence[float]) -> dict[str, list[float]]:
    """Exact quantiles (linear interpolation) of each column, fetched as a small table."""
    return column_quantiles(df, cols, qs)


def equal_width_histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """``bins`` equal-width bins from min to max, the last one closed; empty bins kept."""
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    lo = vals.agg(F.min("v")).scalar()
    hi = vals.agg(F.max("v")).scalar()
    width = (hi - lo) / F.lit(bins)
    index = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - lo) / width) + 1, F.lit(bins))
    ).cast("int")
    counts = vals.groupBy(index.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("bin_low"),
        (lo + F.col("bin") * width).alias("bin_high"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def gaussian_kde(df: DataFrame, col: str, grid: Sequence[float]) -> DataFrame:
    """Gaussian kernel density on ``grid`` with Scott's bandwidth ``s * n^(-1/5)``.

    Values are first counted per distinct value; each distinct value then adds
    its weighted kernel at every grid point (a fixed number of points), summed
    per grid point, so the work is linear in the number of distinct values.
    """
    vals = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    stats = vals.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s")).first()
    n, s = stats["n"], stats["s"]
    spark = df.sparkSession
    if n is None or n < 2 or s is None or s == 0:
        return spark.createDataFrame([(float(x), None) for x in grid], "x double, density double")
    h = s * n ** (-0.2)
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    weighted = vals.groupBy("v").agg(F.count(F.lit(1)).alias("w"))
    points = weighted.select("v", "w", F.explode(F.array(*[F.lit(float(x)) for x in grid])).alias("x"))
    kernel = F.col("w") * F.exp(-0.5 * F.pow((F.col("x") - F.col("v")) / F.lit(h), 2))
    return points.groupBy("x").agg((F.sum(kernel) * F.lit(norm)).alias("density"))
