import numpy as np
import pyarrow as pa

from tablewright.llm.quality import CLASSES, _count_words, divergence, document_quality, judge, language_references


def test_distance():
    assert divergence(np.array([1.0, 0]), np.array([1.0, 0])) == 0
    assert divergence(np.array([1.0, 0]), np.array([0, 1.0])) == 1


def test_counts_of_small_texts(spark):
    texts = [None, "", "a b c a b c", "x\n\nx\nx y\n \n \nx", "é# <b> |", "a a a a", "a b c d " * 40]
    docs = spark.createDataFrame([(i, t, None, 5) for i, t in enumerate(texts)], "doc_id long, text string, lang string, kept int")
    rows = {r.doc_id: r for r in judge(docs).collect()}
    got = [(rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines, rows[i].n_repeat_words) for i in range(7)]
    assert got == [(0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (6, 6, 0, 0, 6), (5, 5, 0, 2, 0), (3, 6, 4, 0, 0), (4, 4, 0, 0, 4), (160, 160, 0, 0, 160)]
    assert all(r.base_failed and not r.kept for r in rows.values())
    assert judge(docs.limit(0)).collect() == []


def test_references_cover_every_language(spark, folder):
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    references = language_references(documents)
    assert {r["lang"] for r in references} == {r.lang for r in documents.select("lang").distinct().collect() if r.lang}
    assert all(len(r["classes"]) == len(CLASSES) + 1 and abs(r["classes"].sum() - 1) < 1e-9 for r in references)


def test_labelled_good_texts_stay_and_most_bad_ones_go(spark):
    from tests.conftest import data_dir

    judged = document_quality(spark, data_dir("sf0.1")).where("not base_failed")
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    rows = judged.join(labels, "doc_id").select("quality", "kept", "class_distance", "word_distance").collect()
    share = lambda q: np.mean([r.kept for r in rows if r.quality == q])
    assert share(1) > 0.995 and share(0) < 0.05, (share(0), share(1))


def test_words_are_added_up_over_batches():
    batch = pa.RecordBatch.from_pydict({"lang": ["en", "en"], "text": ["a b", "a"]})
    rows = [r for part in _count_words(iter([batch, batch])) for r in part.to_pylist()]
    assert rows == [{"lang": "en", "word": "a", "n": 4}, {"lang": "en", "word": "b", "n": 2}]
