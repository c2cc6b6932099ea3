import hashlib

from tablewright.llm import merkle


def test_equal_roots_and_located_edits():
    text = "\n".join(f"line {i} has some words of its own {i * i}" for i in range(60))
    edited = text.replace("line 7 has", "line 7 had")
    a, b = merkle.fingerprint(text), merkle.fingerprint(edited)
    assert merkle.fingerprint(text) == a != b
    assert merkle.differing_paragraphs(a, b) == [7] and merkle.differing_paragraphs(a, a) == []
    assert 0.9 < merkle.likeness(a, b) < 1 and merkle.likeness(a, merkle.fingerprint("new\n" + text)) > 0.9
    assert merkle.fingerprint(None) == merkle.fingerprint("") and merkle.likeness(merkle.fingerprint(""), a) == 0


def test_one_word_more_or_less_in_a_long_line():
    words = [f"word{i * i % 997}" for i in range(400)]
    whole = merkle.fingerprint(" ".join(words))
    for at in (0, 1, 200, 399):
        more, less = [*words[:at], "new", *words[at:]], words[:at] + words[at + 1 :]
        assert all(0.9 < merkle.likeness(whole, merkle.fingerprint(" ".join(w))) < 1 for w in (more, less))
    same = merkle.fingerprint("again " * 3000)
    assert merkle.likeness(same, merkle.fingerprint("new " + "again " * 3000)) > 0.9


def test_next_document_by_descending_id(spark):
    ids = [*range(0, 300, 3), 7, 7, None]
    rows = [(i, None if i == 9 else f"text {i} {n}" * 5) for n, i in enumerate(ids)]
    got = merkle.with_next(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    order = sorted(((i, t or "") for i, t in rows), key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    want = [(i, t, order[(n + 1) % len(order)][1]) for n, (i, t) in enumerate(order)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    one = spark.createDataFrame([(4, "x")], "doc_id long, text string")
    assert [tuple(r) for r in merkle.with_next(one).collect()] == [(4, "x", "x")]
    assert merkle.with_next(one.limit(0)).collect() == []


def test_edited_documents_stay_near(spark, folder):
    rows = merkle.document_fingerprints(spark, folder).collect()
    texts = sorted(((r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").collect()), reverse=True)
    edited = {}
    for n, (doc, text) in enumerate(texts):
        k = len(text) // 3
        edited[doc] = hashlib.sha256((text[: len(text) - k] + texts[(n + 1) % len(texts)][1][:k]).encode()).hexdigest()
    assert {r.doc_id: r.edited_sha256 for r in rows} == edited
    long = [r for r in rows if r.n_chars > 200]
    assert sum(r.near_edited > 0.5 for r in long) > 0.98 * len(long)
    assert sum(r.near_edited > r.near_next for r in rows) > 0.95 * len(rows)


def test_fingerprints_of_named_columns(spark):
    rows = [(1, "a b", None, 5), (1, "a b", None, 5), (2, "", "é" * 300_000, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _text_p string, p int")
    got = merkle.add_fingerprints(docs, {"p": "text", "q": "_text_p"}).collect()
    assert sorted(tuple(r) for r in got if r.doc_id == 1) == [(1, "a b", None, merkle.fingerprint("a b"), merkle.fingerprint(None))] * 2
    assert [r.q for r in got if r.doc_id == 2] == [merkle.fingerprint("é" * 300_000)]
