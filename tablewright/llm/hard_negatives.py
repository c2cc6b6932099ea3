"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

For an anchor, its positives are the most similar rows of its own label. A hard
negative of a positive is a similar row of another label whose score lies in a
window below the positive's: similar enough to teach something, not so similar
that its label may be wrong.

Rows are dealt into blocks of a bounded size. Within a block every dimension has a
list of the rows sorted by that component. An anchor reads the lists from the end
that its own sign favours, all to the same depth, and scores each row when it first
appears. No unseen row can score above the threshold, the score of a row made of the
last values read. Reading stops once the threshold is below the worst of the best k
rows of every window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.session import ensure_checkpoint_dir, read_table

#: Rows of a candidate block and anchors that meet in one task.
BLOCK_ROWS, BLOCK_ANCHORS = 16_384, 512
#: Rows read from each list before the threshold is tested first; the depth then grows fourfold.
_FIRST_DEPTH = 64
#: Sums below this are exact in 32-bit and in 64-bit floats, which are multiplied faster than integers.
_EXACT = ((np.float32, 1 << 24), (np.float64, 1 << 53))


class SortedLists:
    """Integer vectors of candidate rows with one sorted list of the rows per dimension."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        self.order = np.argsort(vectors, axis=0, kind="stable").T.copy()
        self.ordered = np.sort(vectors, axis=0).T.copy()
        self.largest = int(np.abs(vectors).max(initial=0))
        self.floats: dict = {}

    def _scores(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        bound = self.largest * int(np.abs(anchor).sum())
        kind = next((k for k, most in _EXACT if bound < most), np.int64)
        if kind not in self.floats:
            self.floats[kind] = self.vectors.astype(kind)
        return (self.floats[kind][rows] @ anchor.astype(kind)).astype(np.int64)

    def best(self, anchor: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """(ids, scores) of the ``k`` best ``allowed`` rows with ``low <= score <= high``, for each window.

        Higher scores come first, ties by smaller id.
        """
        n, used = len(self.ids), np.flatnonzero(anchor)
        up = anchor[used] > 0
        seen, rows, scores = np.zeros(n, bool), np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, done = 0, 0
        while True:
            depth = min(max(4 * depth, _FIRST_DEPTH), n) if len(used) else n
            fresh = ~seen
            if 2 * depth >= n:  # nearly all rows are in some list's head by now; the last reading takes all
                depth = n
            else:
                heads = np.where(up[:, None], self.order[used, n - depth : n - done][:, ::-1], self.order[used, done:depth])
                fresh = np.zeros(n, bool)
                fresh[heads] = True
                fresh &= ~seen
            seen |= fresh
            new = np.flatnonzero(fresh & allowed)
            rows, scores, done = np.concatenate([rows, new]), np.concatenate([scores, self._scores(new, anchor)]), depth
            last = np.where(up, self.ordered[used, n - depth], self.ordered[used, depth - 1]) if n else np.zeros(0, np.int64)
            threshold = int(last @ anchor[used])
            found, open_ = [], False
            for a, b in zip(low, high, strict=True):
                inside = np.flatnonzero((scores >= a) & (scores <= b))
                if len(inside) > k:
                    kth = np.partition(scores[inside], len(inside) - k)[len(inside) - k]
                    inside = inside[scores[inside] >= kth]
                inside = inside[np.lexsort((self.ids[rows[inside]], -scores[inside]))][:k]
                found.append((self.ids[rows[inside]], scores[inside]))
                open_ |= threshold >= (scores[inside[-1]] if len(inside) == k else a)
            if depth >= n or not open_:
                return found


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0), np.int64)


def _blocks(rows: DataFrame, anchors: DataFrame):
    """Candidate blocks and anchor blocks, each pair of them under one key; both kinds have a bounded size."""
    sizes = [F.ceil(F.count("*") / F.lit(n)).cast("int") for n in (BLOCK_ROWS, BLOCK_ANCHORS)]
    n_rows, n_anchors = max(rows.agg(sizes[0]).first()[0], 1), max(anchors.agg(sizes[1]).first()[0], 1)
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda c, n: F.pmod(F.xxhash64(c), F.lit(n)).cast("int")
    left = rows.withColumn("row_block", dealt("id", n_rows)).withColumn("anchor_block", numbers(n_anchors))
    right = anchors.withColumn("anchor_block", dealt("id", n_anchors)).withColumn("row_block", numbers(n_rows))
    keys = ["row_block", "anchor_block"]
    return left.groupBy(keys).cogroup(right.groupBy(keys))


def _positives(k: int):
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = {"anchor_id": [], "positive_id": [], "positive_score": []}
        labels, ids, vectors = rows["label"].to_numpy(), rows["id"].to_numpy(), _vectors(rows["vector"])
        own_labels, own_ids, own = anchors["label"].to_numpy(), anchors["id"].to_numpy(), _vectors(anchors["vector"])
        for label in np.unique(own_labels):
            of_label = np.flatnonzero(labels == label)
            if not len(of_label):
                continue
            lists = SortedLists(vectors[of_label], ids[of_label])
            for i in np.flatnonzero(own_labels == label):
                wide = np.array([np.iinfo(np.int64).min]), np.array([np.iinfo(np.int64).max])
                ((found, scores),) = lists.best(own[i], lists.ids != own_ids[i], *wide, k)
                out["anchor_id"] += [own_ids[i]] * len(found)
                out["positive_id"] += found.tolist()
                out["positive_score"] += scores.tolist()
        return pa.table(out, pa.schema([(c, pa.int64()) for c in out]))

    return search


def _negatives(k: int, low: int, high: int):
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = {"anchor_id": [], "positive_id": [], "positive_score": [], "negative_id": [], "negative_score": []}
        if len(rows) and len(anchors):
            labels, lists = rows["label"].to_numpy(), SortedLists(_vectors(rows["vector"]), rows["id"].to_numpy())
            own = _vectors(anchors["vector"])
            for i, (anchor, label, positives) in enumerate(zip(*(anchors[c].to_pylist() for c in ("id", "label", "positives")), strict=True)):
                scores = [p["positive_score"] for p in positives]
                # Least and greatest integers within the window, rounded inwards.
                bounds = np.array([-(-low * s // 100) for s in scores]), np.array([high * s // 100 for s in scores])
                for p, (found, values) in zip(positives, lists.best(own[i], labels != label, *bounds, k), strict=True):
                    out["anchor_id"] += [anchor] * len(found)
                    out["positive_id"] += [p["positive_id"]] * len(found)
                    out["positive_score"] += [p["positive_score"]] * len(found)
                    out["negative_id"] += found.tolist()
                    out["negative_score"] += values.tolist()
        return pa.table(out, pa.schema([(c, pa.int64()) for c in out]))

    return search


def _top(found: DataFrame, keys: list[str], kind: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(f"{kind}_score").desc(), f"{kind}_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` and ``anchors`` have ``id`` long, ``label`` and ``vector``, an array of
    integers; anchors are rows of ``vectors`` as a rule. A score is the inner product
    with the anchor and must fit 64 bits. The first ``positives`` other rows of the
    anchor's label count; each gets the first ``negatives`` rows of other labels that
    score from ``low`` to ``high`` percent of it. Higher scores come first, ties by
    smaller id; anchors and positives without such rows give none.

    Rows with a null id, label, vector or component take no part. All vectors have one
    length. Of rows that share an id, the one with the smallest label, then vector,
    counts. Labels of whole numbers are expected; other columns are ignored.
    """
    def clean(rows: DataFrame) -> DataFrame:
        whole = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>")).dropna()
        whole = whole.where(~F.exists("vector", lambda x: x.isNull()))
        return whole.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector")

    ensure_checkpoint_dir(vectors.sparkSession)
    rows, asked = clean(vectors), clean(anchors)
    best = _blocks(rows, asked).applyInArrow(_positives(positives), "anchor_id long, positive_id long, positive_score long")
    best = _top(best, ["anchor_id"], "positive", positives).checkpoint()
    # A window above zero needs a positive score of zero or more.
    windows = best.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = _blocks(rows, asked.join(windows, "id")).applyInArrow(
        _negatives(negatives, low, high), "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    )
    return _top(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def scaled(column: str, scale: int = 256):
    """``floor(scale * x)`` of every component; null if the vector or any component is null or not finite."""
    parts = F.transform(column, lambda x: x.cast("double"))
    sound = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(sound, F.transform(parts, lambda x: F.floor(x * F.lit(float(scale)))))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every fiftieth row of the table ``embeddings``; every seventh has its label moved on by one."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), label.alias("label"), scaled("embedding").alias("vector"))
    return hard_negatives(rows, rows.where("id % 50 = 0"))
