import hashlib
import os
import random

from tokenizers import Tokenizer

from tablewright.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [
    None, "", " ", "\n\n", "a  b", "it's we'll I'M 'tis ''s", "x<|endoftext|>y", "two  <|endoftext|>!!<|endoftext|>  b <|endoftext|>",
    "<|endoftext|", "tab\t\tnbsp  x  y \u0085z   w", "é é ñandú ß 日本語 🙂🙂 x", "1234 5½ ²³", "a" * 40_000, "?!" * 20_000,
    "word " * 5_000, "\x1c\x1d\x00 x", "same", "same",
]


def _random_text(rng):
    return "".join(rng.choice("ab Z\n\t'st09.,!é  　​漢🙂<|>") for _ in range(rng.randrange(60)))


def test_ids_equal_the_tokenizer_library_and_decode_to_the_text(spark):
    rng = random.Random(5)
    texts = ODD + [_random_text(rng) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, decoded string")
    rows = bpe.decode(bpe.encode(docs.repartition(3), FILE), FILE).collect()
    assert len(rows) == len(texts)
    library = Tokenizer.from_file(FILE)
    for r in rows:
        text = texts[r.doc_id] or ""
        want = library.encode(text, add_special_tokens=False).ids
        assert [int.from_bytes(r.token_ids[i : i + 4], "little") for i in range(0, len(r.token_ids), 4)] == want, repr(text)
        assert r.decoded == library.decode(want, skip_special_tokens=False)


def test_digests_equal_those_of_the_columns(spark, tmp_path):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)], "doc_id long, text string")
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    got = {r.doc_id: tuple(r)[1:] for r in bpe.token_digests(docs, FILE, str(tmp_path / "digests")).collect()}
    sha = lambda data: hashlib.sha256(data).hexdigest()
    want = {r.doc_id: (len(r.token_ids) // 4, sha(r.token_ids), sha(r.decoded.encode())) for r in bpe.decode(bpe.encode(docs, FILE), FILE).collect()}
    assert got == want and spark.conf.get(key) == before


def test_a_small_word_table_changes_nothing(spark):
    docs = spark.createDataFrame([(i, f"one two two three {i % 7}") for i in range(50)], "doc_id long, text string")
    small = bpe.encode(docs, FILE, max_words=2).collect()
    assert sorted(small) == sorted(bpe.encode(docs, FILE).collect())


def test_no_rows(spark):
    assert bpe.decode(bpe.encode(spark.createDataFrame([], "doc_id long, text string"), FILE), FILE).collect() == []
