import math
import random
import re
from collections import Counter

import numpy as np

from tablewright.llm.ranked_search import SharedSums, search

_TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in _TERM.findall(text or "")]


def _by_hand(docs, items, k):
    bags = [(i, Counter(_terms(t))) for i, t in docs]
    n, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df, out = Counter(t for _, b in bags for t in b), []
    for item, text in items:
        scored = []
        for doc, bag in bags:
            m = 75 + 25 * bag.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 12 * m)) for t in _terms(text))
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


def _texts(rng, n, longest):
    vocabulary = ["the"] * 9 + ["of", "Of", "É", "é", "x y", " "] + [f"w{i}" for i in range(60)]
    return [rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, k=rng.randrange(longest))) for _ in range(n)]


def test_equals_brute_force(spark):
    rng = random.Random(2)
    docs = [*enumerate(_texts(rng, 120, 60)), (500, None), (501, ""), (502, "!?"), (None, "w1 w2 w3"), (7, "w1 the same id"), (503, "w1 w9 " * 4000), (504, "w5 w6"), (505, "W5 w6")]
    items = [*enumerate(_texts(rng, 15, 30)), (50, None), (51, "?"), (52, "the the the the w5"), (None, "w5 w6"), (53, "absent")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string")
    asked = spark.createDataFrame(items + items[:2], "item_id long, text string")
    want = _by_hand(docs, items, 5)
    for terms_in_block in (50_000, 60):
        assert sorted(map(tuple, search(table, asked, 5, block_terms=terms_in_block).collect()), key=str) == want


def test_shared_sums_equal_plain_ones_with_fewer_additions():
    rng = random.Random(3)
    common = [set(rng.sample(range(80), 6)) for _ in range(5)]
    queries = [Counter([*rng.choice(common), *rng.choice(common), *rng.sample(range(80), 3)]) for _ in range(60)] + [Counter()]
    scores = np.random.default_rng(3).integers(0, 10**9, (80, 7))
    graph = SharedSums(queries, 80)
    assert (graph.scores(scores) == np.stack([sum((n * scores[t] for t, n in q.items()), np.zeros(7, int)) for q in queries])).all()
    assert len(graph.sums) + sum(max(len(q) - 1, 0) for q in graph.queries) < sum(max(q.total() - 1, 0) for q in queries) / 2


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "some words")], "doc_id long, text string"), spark.createDataFrame([(1, "some")], "item_id long, text string")
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == 0
