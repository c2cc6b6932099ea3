"""Ranked lexical search for many queries at once, sharing what they have in common.

Queries that ask for the same terms would add up the same partial scores for every
document. Pairs of terms, then pairs of such sums, that several queries share are
therefore mined first and form a graph of additions. For a batch of documents each
sum is made once and serves all queries above it.

One pass over the texts writes, per document, its length and how often it has each
queried term. Document frequencies and scores are computed from that table. Queries are
taken in blocks of a bounded number of terms, so that a block's graph fits every worker.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII;
A-Z are taken as a-z.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from heapq import heapify, heappop, heappush
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.session import read_table, run_folder

#: Terms with repeats that a block of queries has on average.
BLOCK_TERMS = 50_000
#: Shared sums are looked for among so many terms of a query, its most shared ones. Scores don't depend on it.
MINED_TERMS = 64
#: Partial sums in memory at a time: nodes of the graph times documents of a batch.
_CELLS = 1 << 21
#: Texts that are split at a time.
_TEXTS = 200

_SPACES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_SPACES).split()


class SharedSums:
    """A graph of additions that yields every query's sum of term scores.

    Nodes 0 to ``leaves - 1`` are terms; ``sums[i]`` are the two nodes that node
    ``leaves + i`` adds up; ``queries`` lists the nodes whose sum is a query's score.
    """

    def __init__(self, queries: list[Counter], leaves: int):
        self.leaves, self.sums, self.queries = leaves, [], []
        repeated: dict[tuple[int, int], int] = {}
        for query in queries:
            nodes = set()
            for term, times in query.items():
                node = term
                for count in range(2, times + 1):
                    if (term, count) not in repeated:
                        repeated[term, count] = self._add(node, term)
                    node = repeated[term, count]
                nodes.add(node)
            self.queries.append(nodes)
        self._share()

    def _add(self, a: int, b: int) -> int:
        self.sums.append((a, b))
        return self.leaves + len(self.sums) - 1

    def _share(self) -> None:
        """Replace the pair of nodes that most queries share by its sum, until no two queries share a pair."""
        uses = Counter(node for query in self.queries for node in query)
        mined = [set(sorted((n for n in query if uses[n] > 1), key=lambda n: (-uses[n], n))[:MINED_TERMS]) for query in self.queries]
        holders = defaultdict(set)
        for i, nodes in enumerate(mined):
            for pair in combinations(sorted(nodes), 2):
                holders[pair].add(i)
        heap = [(-len(having), pair) for pair, having in holders.items() if len(having) > 1]
        heapify(heap)
        while heap:
            count, pair = heappop(heap)
            having = [i for i in holders[pair] if mined[i].issuperset(pair)]
            if len(having) < 2:
                continue
            if len(having) < -count:
                heappush(heap, (-len(having), pair))
                continue
            node, new = self._add(*pair), set()
            for i in having:
                mined[i] -= set(pair)
                for other in mined[i]:
                    holders[other, node].add(i)
                    new.add((other, node))
                mined[i].add(node)
                self.queries[i] = (self.queries[i] - set(pair)) | {node}
            for other in new:
                if len(holders[other]) > 1:
                    heappush(heap, (-len(holders[other]), other))

    def scores(self, of_terms: np.ndarray) -> np.ndarray:
        """Queries x documents, from the terms x documents scores ``of_terms``."""
        nodes = np.concatenate([of_terms, np.empty((len(self.sums), of_terms.shape[1]), np.int64)])
        for i, (a, b) in enumerate(self.sums, self.leaves):
            np.add(nodes[a], nodes[b], out=nodes[i])
        return np.stack([nodes[sorted(query)].sum(axis=0) for query in self.queries])


def _term_counts(documents: DataFrame, text: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, its number of terms ``n``, and the numbers (``term``) and counts (``tf``) of those in ``vocabulary``."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        number = shared.value.get
        for batch in batches:
            for start in range(0, len(batch), _TEXTS):
                part = batch.slice(start, _TEXTS)
                lengths, found = [], []
                for value in part.column(1):
                    words = terms(value.as_py())
                    lengths.append(len(words))
                    numbers = Counter(map(number, words))
                    numbers.pop(None, None)
                    found.append(numbers)
                ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
                flat = [pa.array([x for numbers in found for x in f(numbers)], pa.int32()) for f in (Counter.keys, Counter.values)]
                columns = [part.column(0), pa.array(lengths, pa.int64()), *(pa.ListArray.from_arrays(ends, x) for x in flat)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "term", "tf"])

    return documents.select(F.col("doc_id").cast("long"), F.col(text).cast("string")).mapInArrow(count, "doc_id long, n long, term array<int>, tf array<int>")


class _Best:
    """The ``k`` best documents of every query so far."""

    def __init__(self, queries: int, k: int):
        self.k, self.ids, self.scores = k, [np.zeros(0, np.int64)] * queries, [np.zeros(0, np.int64)] * queries
        self.least = np.ones(queries, np.int64)

    def take(self, ids: np.ndarray, scores: np.ndarray) -> None:
        for q in np.flatnonzero(scores.max(axis=1, initial=0) >= self.least):
            at = np.flatnonzero(scores[q] >= self.least[q])
            all_ids, all_scores = np.concatenate([self.ids[q], ids[at]]), np.concatenate([self.scores[q], scores[q, at]])
            order = np.lexsort((all_ids, -all_scores))[: self.k]
            self.ids[q], self.scores[q] = all_ids[order], all_scores[order]
            if len(order) == self.k:
                self.least[q] = self.scores[q][-1]


def _best_of_block(counts: DataFrame, item_ids: pa.Array, graph: SharedSums, weights: np.ndarray, documents: int, length: int, k: int) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score`` of the ``k`` best documents of every task."""
    shared = counts.sparkSession.sparkContext.broadcast((item_ids, graph, weights))

    def score(batches):
        item_ids, graph, weights = shared.value
        best, size = _Best(len(graph.queries), k), max(_CELLS // (graph.leaves + len(graph.sums) + len(graph.queries)), 1)
        for batch in batches:
            for start in range(0, len(batch), size):
                ids, n, term, tf = batch.slice(start, size).columns
                starts = term.offsets.to_numpy()
                doc = np.repeat(np.arange(len(ids)), np.diff(starts))
                term, tf = (x.flatten().to_numpy().astype(np.int64) for x in (term, tf))
                m = 75 + 25 * n.to_numpy() * documents // length
                of_terms = np.zeros((graph.leaves, len(ids)), np.int64)
                of_terms[term, doc] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m[doc]))
                best.take(ids.to_numpy(), graph.scores(of_terms))
        sizes = [len(x) for x in best.ids]
        items = item_ids.take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
        yield pa.RecordBatch.from_arrays([items, pa.array(np.concatenate(best.ids)), pa.array(np.concatenate(best.scores))], ["item_id", "doc_id", "score"])

    return counts.where("doc_id is not null and size(term) > 0").mapInArrow(score, "item_id long, doc_id long, score long")


def search(documents: DataFrame, items: DataFrame, k: int = 20, text: str = "text", block_terms: int = BLOCK_TERMS) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``: the ``k`` best ``documents`` for each of ``items``.

    A term's weight is 1000 times the logarithm of its rarity; the score grows with its
    count in the document and falls with the document's length, in whole numbers.
    Terms that an item repeats count as often. Equal scores rank by ``doc_id``;
    documents that score 0 are left out.

    Null and empty texts have no terms. Texts are read whole, however long. Documents
    without an id count in the statistics but cannot be results; rows that repeat an
    id are documents of their own. Of items that share an id, the one with the
    smallest text counts. Other columns are ignored. Term counts are written to a new
    folder of the session's warehouse.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "ranked-search")
    asked = items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min(F.col(text).cast("string")).alias("text"))
    total = asked.agg(F.sum(F.octet_length("text") / 6)).first()[0] or 0
    blocks, found = max(math.ceil(total / block_terms), 1), []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        numbers: dict[bytes, int] = {}
        queries = [Counter(numbers.setdefault(t, len(numbers)) for t in terms(r.text)) for r in rows]
        if not numbers:
            continue
        _term_counts(documents, text, numbers).write.parquet(f"{folder}/{block}")
        counts = spark.read.parquet(f"{folder}/{block}")
        n, length = counts.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if not n:
            continue
        frequency = dict(map(tuple, counts.select(F.explode("term").alias("term")).groupBy("term").count().collect()))
        weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * frequency.get(t, 0) + 1))) for t in range(len(numbers))], np.int64)
        item_ids = pa.array([r.item_id for r in rows], pa.int64())
        found.append(_best_of_block(counts, item_ids, SharedSums(queries, len(numbers)), weights, n, length, k))
    if not found:
        return asked.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    result = found[0]
    for other in found[1:]:
        result = result.union(other)
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    return result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that fit each benchmark item best."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
