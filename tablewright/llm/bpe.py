"""Byte-level BPE encoding and decoding through a table of distinct words.

Spark splits every text into words and counts them. Words that occur more than
once go into a distinct-word table, are encoded once each, and the table (of a
bounded size) is broadcast; every text then takes the ids of its words by
position. A word outside the table, as a rule one that occurs once in the whole
corpus, is encoded where it stands. Decoding looks every id up in the table of
pieces and concatenates them in order.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from tablewright.session import ensure_checkpoint_dir, read_table, run_folder

#: White space as Unicode defines it; Java's own class is narrower.
_SPACE = r"\t-\r \u0085\u00A0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: The word pattern of byte-level BPE vocabularies.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)
#: Entries of the broadcast word table: at most about 20 MB.
MAX_TABLE_WORDS = 500_000
#: Rows in an Arrow batch, and words encoded at a time: with ids and pieces a text takes many times its size.
_ROWS, _WORDS = 500, 5000


def split_words(text: Column, special: str | None) -> Column:
    """Array of the words of ``text``; concatenated they give the text again.

    The ``special`` token in a text is a word of its own and ends the text before it.
    """
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    if special is None:
        return words
    quoted = "".join(c if c.isalnum() else "\\" + c for c in special)
    parts = F.transform(
        F.split(text, quoted, -1),
        lambda part, i: F.concat(
            F.when(i > 0, F.array(F.lit(special))).otherwise(F.array().cast("array<string>")),
            F.regexp_extract_all(part, F.lit(WORD_PATTERN), 0),
        ),
    )
    return F.when(F.contains(text, F.lit(special)), F.flatten(parts)).otherwise(words)


def _special(model: str) -> str | None:
    tokens = [t["content"] for t in json.loads(model).get("added_tokens", [])]
    if len(tokens) > 1:
        raise ValueError("vocabularies with more than one special token are not supported")
    return tokens[0] if tokens else None


def _tokenizer(model: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_list(tokenizer, words: list[str]) -> pa.Array:
    packed = []
    for start in range(0, len(words), _WORDS):
        packed += [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(words[start : start + _WORDS], add_special_tokens=False)]
    return pa.array(packed, pa.binary())


def _joined(parts: pa.Array, starts: np.ndarray) -> pa.Array:
    """Values i of ``starts`` to i + 1 of the binary ``parts`` joined to one."""
    if not len(parts):
        return pa.array([b""] * (len(starts) - 1), pa.binary())
    ends = np.frombuffer(parts.buffers()[1], "i4")[: len(parts) + 1]
    return pa.Array.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(ends[starts].tobytes()), parts.buffers()[2]])


def distinct_word_table(words: DataFrame, model: str, max_words: int = MAX_TABLE_WORDS) -> pa.Table:
    """Encode the most frequent distinct values of ``words.word`` once each.

    The table takes every word that occurs at least n times, for the smallest
    n >= 2 that leaves at most ``max_words`` entries.
    """
    spark = words.sparkSession
    ensure_checkpoint_dir(spark)
    counts = words.groupBy("word").count().where("count > 1").checkpoint()
    # One row per distinct count: at most the square root of twice the corpus, and few above a thousand.
    by_count = counts.select(F.least("count", F.lit(100_000)).alias("n")).groupBy("n").count().toPandas()
    by_count = by_count.sort_values("n", ascending=False)
    fitting = by_count[by_count["count"].cumsum() <= max_words]
    least = int(fitting["n"].min()) if len(fitting) else 100_001

    def encode(batches):
        tokenizer = _tokenizer(model)
        for batch in batches:
            column = batch.column(0)
            yield pa.RecordBatch.from_arrays([column, _encode_list(tokenizer, column.to_pylist())], ["word", "ids"])

    return counts.where(F.col("count") >= least).select("word").mapInArrow(encode, "word string, ids binary").toArrow()


def _encoder(documents: DataFrame, tokenizer_file: str, text: str, ids: str, max_words: int) -> tuple[DataFrame, Callable]:
    """``documents`` with their words as the last column, and the function that turns these into ``ids``."""
    if ids == text:
        raise ValueError("ids and text must be different columns")
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()
    special = _special(model)
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    table = distinct_word_table(
        documents.select(F.explode(split_words(content, special)).alias("word")), model, max_words
    )
    shared = spark.sparkContext.broadcast((model, table))

    def lookup(batches):
        model_text, known = shared.value
        tokenizer = _tokenizer(model_text)
        known_words, known_ids = (known.column(i).combine_chunks() for i in range(2))
        for whole in batches:
            for row in range(0, len(whole), _ROWS):
                batch = whole.slice(row, _ROWS)
                lists = batch.column(batch.num_columns - 1)
                starts = lists.offsets.to_numpy()
                coded = lists.values.slice(starts[0], starts[-1] - starts[0]).dictionary_encode()
                distinct = coded.dictionary
                at = pc.index_in(distinct, value_set=known_words)
                missing = pc.is_null(at)
                new = _encode_list(tokenizer, distinct.filter(missing).to_pylist())
                # Entries after the known ones stand for the words encoded here, in order.
                slots = at.fill_null(0).to_numpy().astype("i8")
                gaps = missing.to_numpy(zero_copy_only=False)
                slots[gaps] = len(known_ids) + np.arange(gaps.sum())
                of_distinct = pa.chunked_array([known_ids, new], pa.binary()).take(pa.array(slots)).combine_chunks()
                packed = _joined(of_distinct.take(coded.indices), starts - starts[0])
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], packed], [*batch.schema.names[:-1], ids])

    return documents.drop(ids).select("*", split_words(content, special).alias("_words")), lookup


def encode(
    documents: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids", max_words: int = MAX_TABLE_WORDS
) -> DataFrame:
    """Add ``ids``: the token ids of ``text``, packed as little-endian unsigned 32-bit integers.

    The ids equal those of the tokenizers library for the same file without
    added special tokens. A null or empty text has no ids (empty, not null); a very
    long one is encoded whole. Rows, repeated ones included, and other columns stay as
    they are; a column already named ``ids`` is replaced.
    """
    rows, lookup = _encoder(documents, tokenizer_file, text, ids, max_words)
    return rows.mapInArrow(lookup, StructType([*rows.schema.fields[:-1], StructField(ids, BinaryType())]))


def _byte_alphabet() -> dict[str, int]:
    """Characters that stand for the 256 bytes in byte-level vocabularies: printable ones for themselves, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def piece_table(tokenizer_file: str) -> pa.Array:
    """Bytes of every token, at the position of its id; its size is that of the vocabulary."""
    with open(tokenizer_file, encoding="utf-8") as f:
        model = json.load(f)
    alphabet = _byte_alphabet()
    pieces = {i: bytes(alphabet[c] for c in token) for token, i in model["model"]["vocab"].items()}
    pieces |= {t["id"]: t["content"].encode() for t in model.get("added_tokens", [])}
    return pa.array([pieces.get(i, b"") for i in range(max(pieces) + 1)], pa.binary())


def _decoder(spark: SparkSession, tokenizer_file: str) -> Callable[[pa.Array], list[str]]:
    """A function that turns an array of packed ids into their texts."""
    shared = spark.sparkContext.broadcast(piece_table(tokenizer_file))

    def texts(packed: pa.Array) -> list[str]:
        pieces, out = shared.value, []
        for value in packed:
            at = np.frombuffer(value.as_buffer(), "<u4")
            found = pieces.take(pa.array(at[at < len(pieces)]))
            out.append(_joined(found, np.array([0, len(found)]))[0].as_py().decode("utf-8", "replace"))
        return out

    return texts


def decode(encoded: DataFrame, tokenizer_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add ``text``: the pieces of the packed ``ids`` joined in order and read as UTF-8.

    Ids outside the vocabulary have an empty piece; bytes that are not UTF-8
    become U+FFFD. Null ids give an empty text. An existing column ``text`` is replaced.
    """
    texts = _decoder(encoded.sparkSession, tokenizer_file)
    kept = encoded.drop(text).withColumn("_ids", F.coalesce(F.col(ids), F.lit(b"")))
    names = [*kept.columns[:-1], text]

    def join_pieces(batches):
        for batch in batches:
            for row in range(0, batch.num_rows, _ROWS):
                rows = batch.slice(row, _ROWS)
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array(texts(rows.column(rows.num_columns - 1)), pa.string())], names)

    schema = StructType([*kept.schema.fields[:-1], StructField(text, StringType())])
    return kept.mapInArrow(join_pieces, schema)


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Arrow batches of ``_ROWS`` rows for what runs inside, so that the workers fit beside an executor's heap."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(_ROWS))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def token_digests(documents: DataFrame, tokenizer_file: str, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``, the digests of a text's packed ids and of the text decoded from them.

    Ids are decoded where they were made, so neither they nor the texts leave the task. The result is written to the new folder ``path``.
    """
    spark = documents.sparkSession
    rows, lookup = _encoder(documents.select("doc_id", "text"), tokenizer_file, "text", "token_ids", MAX_TABLE_WORDS)
    texts, digest = _decoder(spark, tokenizer_file), lambda data: hashlib.sha256(data).hexdigest()

    def digests(batches):
        for batch in lookup(batches):
            packed = batch.column(batch.num_columns - 1)
            of_ids = [digest(value.as_buffer()) for value in packed]
            counts = pc.cast(pc.divide(pc.binary_length(packed), 4), pa.int64())
            of_texts = [digest(text.encode()) for text in texts(packed)]
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, pa.array(of_ids), pa.array(of_texts)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    with _small_batches(spark):
        rows.drop("text").mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string").write.parquet(path)
    return spark.read.parquet(path)


def document_token_digests(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text decoded from them."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_digests(read_table(spark, folder, "documents"), path, run_folder(spark, "token-digests"))
