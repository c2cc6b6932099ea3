import random
import re

from tablewright.llm.ngram_join import near_duplicate_components


def _by_hand(rows, words, percent):
    sets, up = [], list(range(len(rows)))
    for _, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[i : i + words]) for i in range(max(len(found) - words + 1, 1))} if found else set())

    def root(i):
        while up[i] != i:
            i = up[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                up[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[root(i)] = min(doc, least.get(root(i), doc))
    return sorted(((doc, len(sets[i]), least.get(root(i))) for i, (doc, _) in enumerate(rows)), key=str)


def _texts(seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    base = [rng.choices(vocabulary, k=rng.choice([3, 8, 40, 150])) for _ in range(12)]
    texts = [None, "", " \n", "one", "One", "one two", "a b c d", "A  b\tc\nd", "a b c d e", "é É", "a b c d"]
    for b in base:
        for _ in range(12):
            copy = list(b)
            for _ in range(rng.choice([0, 1, 1, 2, 3, 6])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy) + rng.choice(["", "", " " + passage]))
    return texts


def test_components_equal_brute_force(spark):
    for words, percent, seed in ((4, 85, 1), (5, 80, 2)):
        rows = [*enumerate(_texts(seed), 10), (11, "a b c d"), (12, "other words for one more text"), (None, "one two")]
        frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as n", "2 as node")
        got = near_duplicate_components(frame.repartition(3), words, percent).collect()
        assert sorted((tuple(r) for r in got), key=str) == _by_hand(rows, words, percent)


def test_no_rows_and_no_links(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_components(none).collect() == []
    alone = spark.createDataFrame([(3, "a b c d e f")], "doc_id long, text string")
    assert [tuple(r) for r in near_duplicate_components(alone).collect()] == [(3, 2, 3)]
