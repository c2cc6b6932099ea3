"""Near-duplicate documents: an exact Jaccard join on word shingles.

A document is the set of its distinct shingles, ordered rare first. Two sets that
are similar enough share a shingle within their first few (the prefix), so only
prefixes are joined; length, positional and suffix filters drop most pairs, and
the rest are verified once each on the whole sets.

Groups of copies don't grow into all their pairs. Equal sets are one node. Each
prefix shingle first links its members to one of them, its hub; only members that
this leaves in another component than the hub are then compared with the others.
Pairs within a component need no link of their own, so no component is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.components import connected_components
from tablewright.llm.shingles import mixed, shingle_hashes
from tablewright.session import ensure_checkpoint_dir, read_table

#: Counters of the shingle frequencies (4 bytes each); the table's size doesn't grow with the data.
COUNTERS = 1 << 20
#: Parts into which the suffix filter cuts a set.
PARTS = 16


def _frequencies(texts: DataFrame, words: int) -> np.ndarray:
    """Occurrences of all shingles, summed by the low bits of their hash."""

    def count(batches):
        counts = np.zeros(COUNTERS, np.uint32)
        for batch in batches:
            for hashes in shingle_hashes(batch.column(0), words):
                np.add.at(counts, (hashes & np.uint64(COUNTERS - 1)).astype("i8"), 1)
        yield pa.RecordBatch.from_pydict({"counts": [counts.tobytes()]})

    def add(a, b):
        total = np.frombuffer(a, "u4").astype("u8") + np.frombuffer(b, "u4")
        return np.minimum(total, 2**32 - 1).astype("u4").tobytes()

    parts = texts.mapInArrow(count, "counts binary").rdd.map(lambda row: bytes(row[0]))
    return np.frombuffer(parts.treeReduce(add, depth=3), "u4") if parts.getNumPartitions() else np.zeros(COUNTERS, "u4")


def _least_overlap(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` must share with any similar set."""
    return (percent * n + 99) // 100


def _node(found: np.ndarray) -> int:
    """Hash of a set of shingles."""
    return int((mixed(found + np.uint64(1)).sum(dtype=np.uint64) + np.uint64(len(found))).view("i8"))


def shingle_index(documents: DataFrame, words: int, percent: int, text: str = "text") -> DataFrame:
    """Per row: ``doc_id``, ``n`` (set size), ``node`` (hash of the set), ``parts`` and ``prefix``, its rarest shingles."""
    shared = documents.sparkSession.sparkContext.broadcast(_frequencies(documents.select(text), words))

    def index(batches):
        frequency = shared.value
        for batch in batches:
            rows = []
            for hashes in shingle_hashes(batch.column(1), words):
                found = np.unique(hashes)
                n = len(found)
                if not n:
                    rows.append((0, None, None, None))
                    continue
                often = frequency[(found & np.uint64(COUNTERS - 1)).astype("i8")]
                rare_first = found[np.argsort(often, kind="stable")]
                node = _node(found)
                parts = np.bincount((found >> np.uint64(60)).astype("i8"), minlength=PARTS).astype("i4")
                rows.append((n, node, parts, rare_first[: n - _least_overlap(n, percent) + 1].view("i8")))
            kinds = [pa.int32(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64())]
            columns = [pa.array(list(c), k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n", "node", "parts", "prefix"])

    return documents.select(F.col("doc_id").cast("long"), text).mapInArrow(
        index, "doc_id long, n int, node long, parts array<int>, prefix array<long>"
    )


def _shingle_sets(documents: DataFrame, words: int, text: str) -> DataFrame:
    def sets(batches):
        for batch in batches:
            found = [np.unique(h) for h in shingle_hashes(batch.column(0), words)]
            columns = [pa.array([_node(f) for f in found], pa.int64()), pa.array([f.view("i8") for f in found], pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["node", "shingles"])

    return documents.select(text).mapInArrow(sets, "node long, shingles array<long>")


def _can_reach(percent: int) -> Column:
    """Length and positional filter for a pair (x, y) that meets in a shingle at these positions of both."""
    most = F.least(F.col("x.n") - F.col("x.pos"), F.col("y.n") - F.col("y.pos"))
    return (100 * F.least("x.n", "y.n") >= percent * F.greatest("x.n", "y.n")) & (
        (100 + percent) * most >= percent * (F.col("x.n") + F.col("y.n"))
    )


def _verified(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, words: int, percent: int, text: str) -> DataFrame:
    """Of distinct ``pairs`` (a, b), those similar enough: suffix filter first, then the whole sets."""
    known = nodes.select("node", "n", "parts", "doc_id")
    both = pairs.join(known.select(*[F.col(c).alias(f"{c}_a") for c in known.columns]), F.col("a") == F.col("node_a")).join(
        known.select(*[F.col(c).alias(f"{c}_b") for c in known.columns]), F.col("b") == F.col("node_b")
    )
    most = F.aggregate(F.zip_with("parts_a", "parts_b", lambda p, q: F.least(p, q)), F.lit(0), lambda s, v: s + v)
    total = F.col("n_a") + F.col("n_b")
    left = both.where((100 + percent) * most >= percent * total).select("a", "b", "doc_id_a", "doc_id_b", total.alias("total")).checkpoint()
    needed = left.select(F.col("doc_id_a").alias("id")).union(left.select("doc_id_b")).distinct()
    # Rows that repeat an id may bring other texts along; their sets have other hashes and join with nothing.
    sets = _shingle_sets(documents.join(needed, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi"), words, text)
    x, y = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return left.join(x, "a").join(y, "b").where((100 + percent) * common >= percent * F.col("total")).select("a", "b").distinct()


def near_duplicate_components(
    documents: DataFrame, words: int = 5, percent: int = 80, text: str = "text"
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``documents``.

    Rows are linked when the Jaccard similarity of their shingle sets is at least
    ``percent`` / 100. The component is the smallest ``doc_id`` that links reach.
    Texts without words (null, empty) have no shingles and stay alone, with their
    own id. Rows that repeat an id are rows of their own. Other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    documents = documents.select("doc_id", text)
    index = shingle_index(documents, words, percent, text).checkpoint()
    nodes = index.where("n > 0").groupBy("node").agg(
        F.first("n").alias("n"), F.first("parts").alias("parts"), F.first("prefix").alias("prefix"), F.min("doc_id").alias("doc_id")
    )
    postings = nodes.select("node", "n", F.posexplode("prefix").alias("pos", "key"))
    # The hub is the member with the fewest rarer shingles, which is nearest to what the others share.
    hubs = postings.groupBy("key").agg(F.min(F.struct("pos", "n", "node")).alias("hub"), F.max("node").alias("top"), F.min("node").alias("bottom"))
    shared = postings.join(hubs.where("top != bottom").select("key", "hub"), "key").checkpoint()
    reach = _can_reach(percent)
    star = shared.select(F.struct("node", "n", "pos").alias("x"), F.col("hub").alias("y")).where("x.node != y.node").where(reach)
    known = nodes.select("node", "n", "parts", "doc_id")
    first_pairs = star.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
    links = _verified(first_pairs, known, documents, words, percent, text).checkpoint()
    found = connected_components(links)
    member = shared.join(found, "node", "left").select("key", "node", "n", "pos", "hub", F.coalesce("component", "node").alias("component"))
    hub_of = found.select(F.col("node").alias("hub_node"), F.col("component").alias("hub_component"))
    member = member.join(hub_of, F.col("hub.node") == F.col("hub_node"), "left").withColumn(
        "apart", F.col("component") != F.coalesce("hub_component", "hub.node")
    ).drop("hub", "hub_node", "hub_component").checkpoint()
    pairs = member.where("apart").alias("x").join(member.alias("y"), F.expr("x.key = y.key and x.component != y.component and (not y.apart or x.node < y.node)")).where(reach)
    second_pairs = pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct().join(first_pairs, ["a", "b"], "left_anti")
    links = links.union(_verified(second_pairs, known, documents, words, percent, text))
    of_node = connected_components(links)
    smallest = nodes.select("node", "doc_id").join(of_node, "node").groupBy("component").agg(F.min("doc_id").alias("least"))
    linked = of_node.join(smallest, "component").select("node", "least")
    alone = nodes.select("node", F.col("doc_id").alias("own"))
    of_set = alone.join(linked, "node", "left").select("node", F.coalesce("least", "own").alias("component_id"))
    return index.join(of_set, "node", "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share at least 85% of their four-word shingles."""
    return near_duplicate_components(read_table(spark, folder, "documents"), words=4, percent=85)
