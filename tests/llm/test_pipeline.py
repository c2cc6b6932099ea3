import corpus_pipeline
from tablewright.llm.bpe import decode


def test_every_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    whole = docs.count()
    counts = [whole]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder).checkpoint()
        assert result.columns == docs.columns, name
        docs = result
        counts.append(docs.count())
    good, lines, alone, mixed = counts[1:]
    assert whole * 0.5 < good < whole and alone <= lines <= good and docs.select("doc_id").distinct().count() <= alone
    assert docs.groupBy("doc_id").count().where("count > 3").count() == 0 and mixed > 0
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert encoded.where("n_tokens = 0").count() == 0 and encoded.count() == mixed


def test_odd_rows_pass_through(spark):
    text = "the cat and the dog of a man went to the old house by the river " + " ".join(f"word{i}" for i in range(60))
    rows = [(1, text, "en", None, 5), (1, text, "en", None, 5), (None, text + " end", None, "b", None), (2, None, None, None, None), (3, "", "en", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for some, texts in ((docs, 1), (docs.limit(0), 0)):
        for _, stage in corpus_pipeline.STAGES:
            some = stage(spark, some, "").checkpoint()
        assert some.select("token_ids").distinct().count() == texts


def test_one_of_each_group_stays_and_no_text_is_lost_to_a_shared_id(spark):
    texts = [" ".join(f"{c}{i}" for i in range(80)) for c in "abc"]
    rows = [(7, texts[0]), (7, texts[1]), (7, texts[1]), (9, texts[0] + " end"), (None, texts[2]), (None, texts[1] + " end"), (8, "end " + texts[2]), (3, None), (4, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(((r.doc_id, r.text) for r in got), key=str) == sorted([rows[0], rows[1], rows[6], rows[7], rows[8]], key=str)
