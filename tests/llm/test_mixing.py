from collections import defaultdict

from pyspark.sql import functions as F

from tablewright.llm.mixing import mix, mixed_document_sizes, source_targets


def _targets_by_hand(sizes, weights=(5, 2, 1), most=3):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, fixed = sum(sizes.values()), {}
    while True:
        rest, w = total - sum(fixed.values()), sum(weight[s] for s in order if s not in fixed)
        above = [s for s in order if s not in fixed and rest * weight[s] / w > most * sizes[s]]
        if not above:
            return {s: fixed.get(s, rest * weight[s] / w if w else 0.0) for s in order}
        fixed |= {s: float(most * sizes[s]) for s in above}


def test_targets_are_reshared_until_none_is_above(spark):
    for sizes in ({"a": 10, "b": 500, "B": 90, "é": 1, None: 40}, {None: 7}, {"a": 0, "b": 0}, {"x": 1, "y": 1000, "z": 0}):
        rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
        got, want = {r.source: r.target for r in rows}, _targets_by_hand(sizes)
        assert got.keys() == want.keys()
        assert all(abs(got[s] - want[s]) < 1e-6 for s in want), (sizes, got, want)


def test_taken_words_come_near_the_target(spark, folder):
    rows = mixed_document_sizes(spark, folder).collect()
    documents = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert len(rows) == len(documents)
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        source = documents[r.doc_id].source
        assert r.taken % max(r.size, 1) == 0 and r.taken <= 3 * r.size
        taken[source] += r.taken
        target[source] = r.target
        largest[source] = max(largest[source], r.size)
    assert all(abs(taken[s] - target[s]) <= largest[s] for s in target)
    assert sorted(rows) == sorted(mixed_document_sizes(spark, folder).collect())


def test_odd_rows(spark):
    rows = [(None, None, None), (1, "a", 5), (1, "a", 5), (2, None, 0), (3, "b", 1000), (4, "b", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long")
    mixed = mix(docs, F.col("n")).collect()
    assert sorted(r.size for r in mixed) == [0, 0, 0, 5, 5, 1000]
    assert len({r.copies for r in mixed if r.doc_id == 1}) == 1
    assert mix(docs.limit(0), F.col("n")).collect() == []
