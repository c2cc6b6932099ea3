import random

import numpy as np
import pytest

from tablewright.llm import hard_negatives as module
from tablewright.llm.hard_negatives import SortedLists, hard_negatives, scaled

_SCHEMA = "id long, label int, vector array<long>"


def _by_hand(rows, anchors, k=5, m=3):
    out = []
    for a, label, v in anchors:
        score = lambda w: sum(x * y for x, y in zip(v, w, strict=True))
        ranked = sorted((-score(w), i, other) for i, other, w in rows)
        for p, positive, _ in [r for r in ranked if r[2] == label and r[1] != a][:k]:
            inside = [(-n, i) for n, i, other in ranked if other != label and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(a, positive, rank, i, -p, n) for rank, (n, i) in enumerate(inside[:m], 1)]
    return sorted(out)


def _rows(seed, n=300, size=6, spread=9):
    rng = random.Random(seed)
    return [(i, rng.choice([0, 0, 0, 1, 2]), [rng.randint(-spread, spread) for _ in range(size)]) for i in range(n)]


def test_equals_brute_force_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_ROWS", 90)
    monkeypatch.setattr(module, "BLOCK_ANCHORS", 11)
    rows = _rows(3)
    odd = [(None, 1, [9] * 6), (900, None, [9] * 6), (901, 1, None), (902, 1, [9, 9, None, 9, 9, 9]), rows[7], rows[7], (903, 0, [0] * 6)]
    table = spark.createDataFrame(rows + odd, _SCHEMA).selectExpr("*", "1 row_block", "2 rank")
    anchors = [r for r in rows if r[0] % 10 == 0] + [odd[-1]]
    got = hard_negatives(table, table.where("id % 10 = 0 or id = 903")).collect()
    assert sorted(map(tuple, got)) == _by_hand([*rows, odd[-1]], anchors)


def test_reading_stops_early_and_finds_the_best():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-5, 6, (4000, 3))
    vectors[:20] *= 50
    read = []

    class Counting(SortedLists):
        def _scores(self, rows, anchor):
            read.append(len(rows))
            return super()._scores(rows, anchor)

    lists, anchor = Counting(vectors, np.arange(4000)), np.array([3, -1, 0])
    ((ids, scores),) = lists.best(anchor, np.ones(4000, bool), np.array([-(10**9)]), np.array([10**9]), 5)
    every = vectors @ anchor
    assert list(ids) == sorted(range(4000), key=lambda i: (-every[i], i))[:5] and list(scores) == list(every[ids])
    assert sum(read) < 400


@pytest.mark.parametrize("size", [1 << 13, 1 << 28])
def test_large_components_are_scored_exactly(spark, size):
    rows = _rows(4, 40, 3, size)
    table = spark.createDataFrame(rows, _SCHEMA)
    assert sorted(map(tuple, hard_negatives(table, table.where("id < 5")).collect())) == _by_hand(rows, rows[:5])


def test_scaling_and_empty_tables(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("-inf")]), (6, [])]
    got = spark.createDataFrame(rows, "id int, v array<float>").select("id", scaled("v").alias("s")).collect()
    assert {r.id: r.s for r in got} == {1: [128, -1], 2: None, 3: None, 4: None, 5: None, 6: []}
    table = spark.createDataFrame(_rows(1, 5), _SCHEMA)
    assert hard_negatives(table.limit(0), table).count() == hard_negatives(table, table.limit(0)).count() == 0
