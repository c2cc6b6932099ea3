from pyspark.sql import functions as F

from tablewright.llm.language_id import document_languages, pick_texts, predict, train
from tests.conftest import data_dir


def test_held_out_documents_are_recognised(spark):
    folder = data_dir("sf0.1")
    rows = document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "n_chars"), "doc_id").collect()
    assert len(rows) == 10_000 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.lang]
    right = lambda some: sum(r.lang == r.lang_pred for r in some) / len(some)
    assert right(held) > 0.97 and right([r for r in held if r.n_chars > 100]) > 0.99


def test_odd_texts_and_single_languages(spark):
    rows = [(1, None, "de"), (2, "", "de"), (3, "12 ... !?", None), (4, "ein Wort", "de"), (5, "x" * 300_000, None), (6, "ß", "xx"), (7, "½ ²", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "7 as score")
    got = {r.doc_id: r for r in predict(docs, train(docs.where("doc_id < 6"))).collect()}
    assert [got[i].lang_pred for i in range(1, 8)] == ["und", "und", "und", "de", "de", "de", "und"]
    assert {r.lang_pred for r in predict(docs, train(docs.limit(0))).collect()} == {"und"}
    assert predict(docs.limit(0), train(docs)).collect() == []


def test_sample_is_the_different_texts_with_the_first_hashes(spark):
    rows = [("a", f"text {i % 300}") for i in range(900)] + [("a", "copied text")] * 500 + [("b", "text 1"), ("b", "text 2"), ("b", "text 2")]
    known = spark.createDataFrame(rows, "lang string, text string")
    hashes = known.distinct().select("lang", "text", F.xxhash64("text").alias("hash")).collect()
    for sample in (1, 40, 1000):
        first = lambda lang: sorted((r.hash % 2**64, r.text) for r in hashes if r.lang == lang)[:sample]
        assert sorted(map(tuple, pick_texts(known, sample).collect())) == sorted((lang, text) for lang in "ab" for _, text in first(lang))
