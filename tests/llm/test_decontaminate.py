import random
import re

from tablewright.llm.decontaminate import contamination

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return _WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _by_hand(docs, items, window=10):
    rows = []
    for doc_id, text in docs:
        words, hit, names = _words(text), set(), set()
        for item_id, item in items:
            item = _words(item)
            size = min(len(item), window)
            for s in range(len(item) - size + 1) if item else []:
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == item[s : s + size]:
                        hit |= set(range(at, at + size))
                        names.add("" if item_id is None else str(item_id))
        rows.append((doc_id, len(words), len(hit), sorted(names)))
    return sorted(rows, key=str)


def _case(seed):
    rng = random.Random(seed)
    vocabulary = ["the", "the", "of", "É", "é", "x1"] + [f"w{i}" for i in range(40)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, text(rng.choice([1, 2, 9, 10, 11, 30]))) for i in range(2, 14)]
    items += [(20, None), (21, ""), (22, " .,"), (None, "lone words of nobody"), items[3], (2, "another text of item two"), (23, "a " * 25), (24, "gone zzz" * 9)]
    docs = []
    for i in range(60):
        body = text(rng.choice([0, 5, 40])).split(" ")
        for _ in range(rng.choice([0, 1, 3])):
            part = (rng.choice(items)[1] or "").split(" ")
            at, cut = rng.randrange(len(body) + 1), rng.randrange(3)
            body[at:at] = part[cut:]
        docs.append((i, rng.choice([" ", ", ", "\n--"]).join(body).replace("w1", "W1")))
    docs += [(100, None), (101, ""), (102, "?!"), (None, items[2][1]), docs[5], (5, "other text, same id"), (103, "a " * 30), (104, "- " + (text(3000) + " " + items[5][1]) * 2)]
    return docs, items


def test_equals_brute_force_on_odd_rows(spark):
    docs, items = _case(1)
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, at string")
    got = contamination(table, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got), key=str) == _by_hand(docs, items)


def test_near_match_of_an_edited_passage(spark):
    item = [f"rare{i}" for i in range(24)]
    edited = [w for i, w in enumerate(item) if i % 8 != 5]
    docs = [(1, " ".join(item)), (2, "before " + " ".join(edited)), (3, "nothing of the kind"), (4, " and so on ".join(item[::9])), (5, "rare5 rare13 rare21")]
    got = {r.doc_id: r for r in contamination(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()}
    assert [(got[i].n_hit, got[i].item_ids, got[i].near_ids) for i in range(1, 6)] == [(24, ["7"], []), (0, [], ["7"]), *[(0, [], [])] * 3]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "some words")], "doc_id long, text string"), spark.createDataFrame([(1, "some")], "item_id long, text string")
    assert contamination(docs.limit(0), items).count() == 0
    assert [tuple(r) for r in contamination(docs, items.limit(0)).collect()] == [(1, 2, 0, [], [])]
