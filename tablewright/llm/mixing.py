"""Mixing sources to target weights with nested hash thresholds.

Every source has a token budget. Documents get a hash, and a source takes its
documents below a hash threshold. The threshold is found from histograms: tokens
are summed by source and hash bucket, the bucket in which the budget ends is cut
into finer buckets, and so on. No document is sorted, and only the boundary
bucket is looked at again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.operators.ordering import global_row_number
from tablewright.session import ensure_checkpoint_dir, read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Hash bits that one histogram resolves, and number of nested histograms.
BITS, LEVELS = 10, 4


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """One row per source of ``sizes`` (source, size): ``source_size`` and ``target``.

    Sources in code-point order, null last, take the weights in turn and share the
    total size by them. A target stops at ``max_repeats`` times its source's size;
    the excess is shared again by weight until no target is above its limit.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    numbered = global_row_number(totals, [F.col("source").asc_nulls_last()], "_n")
    weighted = numbered.withColumn("_w", F.element_at(cycle, ((F.col("_n") - 1) % len(weights) + 1).cast("int")))
    limit = F.col("source_size") * max_repeats
    share, limited = 0.0, -1
    while True:
        above = limit <= F.col("_w") * share
        row = weighted.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(above, limit).otherwise(0)).alias("held"),
            F.sum(F.when(above, 0.0).otherwise(F.col("_w"))).alias("open"),
            F.sum(above.cast("long")).alias("n"),
        ).first()
        # The share of one unit of weight only grows, so each pass limits more sources or is the last.
        if not row["open"] or (row["n"] == limited):
            break
        limited, share = row["n"], (row["total"] - row["held"]) / row["open"]
    target = F.least(limit.cast("double"), F.col("_w") * share)
    return weighted.select("source", "source_size", target.alias("target"))


def _bucket(level: int) -> Column:
    """The leading bits of the hash down to ``level``; level 0 is one bucket."""
    return F.shiftrightunsigned("_hash", 64 - BITS * level) if level else F.lit(0).cast("long")


def mix(
    documents: DataFrame, size: Column, identity: tuple[str, ...] = ("doc_id",), source: str = "source",
    weights: tuple[float, ...] = (5, 2, 1), max_repeats: int = 3,
) -> DataFrame:
    """How often the mix takes each document: columns of ``identity``, ``size``, ``source_size``, ``target``, ``copies``.

    A source whose target is q times its size and a remainder takes all its
    documents q times, and those below its threshold once more. A null size
    counts as 0. Rows that are equal in ``identity`` and size share a hash, so they
    are taken alike. The choice depends on the rows alone; reruns agree.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    other = [F.col(source).alias("source")] if "source" not in identity else []
    rows = documents.select(*identity, *other, F.coalesce(size, F.lit(0)).cast("long").alias("size"))
    rows = rows.withColumn("_hash", F.xxhash64(*identity, "size")).checkpoint()
    targets = source_targets(rows, weights, max_repeats)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("whole", whole).select(
        "*", F.lit(0).cast("long").alias("cut"), (F.col("target") - F.col("whole") * F.col("source_size")).alias("left")
    )
    plan = plan.checkpoint()
    for level in range(1, LEVELS + 1):
        inside = rows.alias("r").join(plan.alias("p"), F.expr("r.source <=> p.source")).where(_bucket(level - 1) == F.col("p.cut"))
        histogram = inside.groupBy("p.source", _bucket(level).alias("bucket")).agg(F.sum("size").alias("n"), F.first("p.left").alias("left"))
        # At most 2^BITS rows for a source.
        running = histogram.withColumn("upto", F.sum("n").over(Window.partitionBy("source").orderBy("bucket")))
        boundary = running.where("upto >= left").groupBy("source").agg(F.min_by(F.struct("bucket", "upto", "n"), "bucket").alias("b"))
        left = F.col("p.left") - (F.col("b.upto") - F.col("b.n"))
        # At the last level the boundary bucket is taken if that comes nearer to the budget.
        taken = (F.col("b.n") - left < left).cast("long") if level == LEVELS else F.lit(0)
        plan = (
            plan.alias("p").join(boundary.alias("x"), F.expr("p.source <=> x.source"), "left")
            .select(
                "p.source", "source_size", "target", "whole",
                F.when(F.col("b").isNotNull(), F.col("b.bucket") + taken).otherwise(F.shiftleft(F.col("p.cut") + 1, BITS)).alias("cut"),
                F.when(F.col("b").isNotNull(), left).otherwise(F.lit(0.0)).alias("left"),
            )
            .checkpoint()
        )
    extra = (_bucket(LEVELS) < F.col("p.cut")).cast("long")
    return rows.alias("r").join(plan.alias("p"), F.expr("r.source <=> p.source")).select(
        *[f"r.{c}" for c in identity], "r.size", "p.source_size", "p.target", (F.col("p.whole") + extra).alias("copies")
    )


def mixed_document_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents, three repeats at most, takes from each of them."""
    documents = read_table(spark, folder, "documents")
    mixed = mix(documents, F.regexp_count("text", F.lit(WORD)))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
