import random

from tablewright.llm.line_dedup import drop_repeated_lines


def _near(a, b):
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) <= 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _repeats(a, b, min_words):
    return a != [] and (a == b or min(len(a), len(b)) >= min_words and _near(a, b))


def _by_hand(rows, min_words):
    lines = [
        ((doc is None, doc or 0, no), line.split(), r)
        for r, (doc, text) in enumerate(rows) if text is not None for no, line in enumerate(text.split("\n"))
    ]
    out = []
    for r, (doc, text) in enumerate(rows):
        kept = [
            line for no, line in enumerate((text or "").split("\n"))
            if not any(at < (doc is None, doc or 0, no) and _repeats(line.split(), w, min_words) for at, w, _ in lines)
        ]
        out.append((doc, None if text is None else "\n".join(kept)))
    return sorted(out, key=str)


def test_kept_lines_equal_brute_force(spark):
    rng = random.Random(3)
    base = [[rng.choice("abcdef") * rng.randrange(1, 3) for _ in range(rng.choice([2, 4, 5, 6, 9]))] for _ in range(14)]

    def line():
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 0, 1, 1, 2])):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = [rng.choice("abxyz")] * rng.randrange(2)
            words = words or ["a"]
        return rng.choice([" ", "  ", "\t"]).join(words) + rng.choice(["", " "])

    rows = [(i, "\n".join(line() for _ in range(rng.randrange(5)))) for i in range(60)]
    rows += [(7, rows[7][1]), (61, None), (62, ""), (None, "a b c d e f\n\na b c d e g"), (63, "\n\n" + "long " * 3000), (64, "long " * 2999)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as line", "5 as hash", "9 as lines_dropped")
    got = drop_repeated_lines(docs.repartition(3)).collect()
    assert got[0].asDict().keys() == {"doc_id", "text", "line", "hash", "lines_dropped"}
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == _by_hand(rows, 5)
    assert sum(r.lines_dropped for r in got) > 20


def test_short_lines_go_only_when_equal(spark):
    rows = [(1, "Home\n\nAbout us\nread more here"), (2, "Home\n\n About  us\nread more there\nHome"), (3, "About\nHome")]
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.lines_dropped) for r in got} == {1: (rows[0][1], 0), 2: ("\nread more there", 3), 3: ("About", 1)}


def test_no_rows(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_clashing_names_shared_ids_and_many_repeated_lines(spark):
    many = "\n".join(["one line of some words"] * 20_000)
    rows = [(1, "x y\nkeep", 1, 2), (1, "keep\nx y", 1, 2), (2, many, 3, 4), (3, None, 5, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _found int, row int").selectExpr("*", "_found _id", "row keys", "0 lines_dropped")
    got = drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "_found", "row", "_id", "keys", "lines_dropped"]
    by_text = {(r.doc_id, r.text): r for r in got.collect()}
    assert by_text[2, "one line of some words"].lines_dropped == 19_999 and by_text[3, None].lines_dropped == 0
    assert all((r._found, r.row, r._id, r["keys"]) == (2 * r.doc_id - 1, 2 * r.doc_id, 2 * r.doc_id - 1, 2 * r.doc_id) for r in by_text.values() if r.doc_id > 1)
