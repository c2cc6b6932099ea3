"""Quality rules for documents: simple counts, and distance from how a language looks.

Every language of the corpus gets two references, both taken from all its
documents: how often its words have each class of character, and how often each of
its most common words occurs. A document is compared with them by Jensen-Shannon
distance and rejected when it is far from every language.
"""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.session import ensure_checkpoint_dir, read_table

#: What separates words. ``bytes.split`` and ``bytes.strip`` use the same characters.
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
COMMON_WORDS = 100
#: Largest distances (0 to 1) of a document that is kept. Prose of 50 words stays below 0.26 and 0.45,
#: longer prose far below; texts full of symbols or without function words lie above 0.34 or 0.52.
MOST_CLASS_DISTANCE, MOST_WORD_DISTANCE = 0.3, 0.5
#: Words that a text needs for its distances to mean something.
LEAST_WORDS = 50
#: Texts measured at a time, and distinct words that a task counts before it passes them on.
_ROWS, _WORDS = 500, 50_000
#: Character classes: upper case, other letters and marks, digits, punctuation, anything else.
CLASSES = (r"\p{Lu}", r"\p{L}\p{M}&&[^\p{Lu}]", r"\p{N}", r"\p{P}&&[^#*%&]")


def _class_table() -> np.ndarray:
    """Class of every code point up to U+FFFF, in the order of ``CLASSES``; 4 is anything else, 5 a space."""
    def of(c: str) -> int:
        kind = unicodedata.category(c)
        if c in SPACES:
            return 5
        if kind == "Lu":
            return 0
        if c in SYMBOLS:
            return 4
        return {"L": 1, "M": 1, "N": 2, "P": 3}.get(kind[0], 4)

    return np.array([of(chr(i)) for i in range(0x10000)], np.uint8)


def _slices(batches):
    """The Arrow batches in parts of ``_ROWS`` rows, so that few texts are Python objects at a time."""
    return (batch.slice(start, _ROWS) for batch in batches for start in range(0, batch.num_rows, _ROWS))


def _count_words(batches):
    """Words of each language with their counts, added up until a task holds ``_WORDS`` of them."""
    counts = defaultdict(Counter)

    def added():
        for lang, words in counts.items():
            columns = [pa.array([lang] * len(words), pa.string()), pa.array(list(words), pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(list(words.values()), pa.int64())], ["lang", "word", "n"])
        counts.clear()

    for batch in _slices(batches):
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            counts[lang].update(text.split())
        if sum(map(len, counts.values())) >= _WORDS:
            yield from added()
    yield from added()


def language_references(documents: DataFrame, text: str = "text", lang: str = "lang", common: int = COMMON_WORDS) -> list[dict]:
    """Per language: ``classes``, shares of the character classes, and ``words``, shares of its common words.

    Counted over all documents with a language. The result has one entry of
    bounded size for each language.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = documents.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(lang).cast("string"), text)
    counts = rows.mapInArrow(_count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).checkpoint()
    in_class = [F.sum(F.regexp_count("word", F.lit(f"[{c}]")) * F.col("n")).alias(f"c{i}") for i, c in enumerate(CLASSES)]
    totals = counts.groupBy("lang").agg(F.sum("n").alias("words"), F.sum(F.length("word") * F.col("n")).alias("letters"), *in_class)
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= common)
    top = top.groupBy("lang").agg(F.map_from_entries(F.collect_list(F.struct("word", "n"))).alias("common"))
    references = []
    for r in totals.join(top, "lang").orderBy("lang").collect():
        known = [r[f"c{i}"] for i in range(len(CLASSES))]
        classes = np.array([*known, r["letters"] - sum(known)], float) / r["letters"]
        references.append({"lang": r["lang"], "classes": classes, "words": {w: n / r["words"] for w, n in r["common"].items()}})
    return references


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of distributions along the last axis: 0 if equal, 1 if they share nothing."""
    middle = (p + q) / 2

    def part(a: np.ndarray) -> np.ndarray:
        ratio = np.divide(a, middle, out=np.ones(middle.shape), where=(a > 0) & (middle > 0))
        return np.sum(a * np.log2(ratio), axis=-1)

    return np.sqrt(np.maximum(0.0, (part(p) + part(q)) / 2))


def _repeated_window_words(words: list[bytes]) -> int:
    """Words in 3-word windows that occur at least twice in the text, first occurrences included."""
    if len(set(zip(words, words[1:], words[2:]))) == max(0, len(words) - 2):
        return 0
    windows = list(zip(words, words[1:], words[2:]))
    counts, covered, total = Counter(windows), 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(i, covered)
            covered = i + 3
    return total


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


class _Measure:
    """Measures texts, given as UTF-8, against the references of all languages at once."""

    def __init__(self, references: list[dict]):
        self.class_of = _class_table()
        self.classes = np.array([r["classes"] for r in references])
        # Every language's common words as positions in one vocabulary, padded with a word that never occurs.
        vocabulary = sorted({w for r in references for w in r["words"]})
        self.position = {w.encode(): i for i, w in enumerate(vocabulary)}
        width = max((len(r["words"]) for r in references), default=0)
        self.common = np.full((len(references), width), len(vocabulary))
        shares = np.zeros((len(references), width + 1))
        for i, reference in enumerate(references):
            words = list(reference["words"])
            self.common[i, : len(words)] = [self.position[w.encode()] for w in words]
            shares[i, : len(words)] = list(reference["words"].values())
        shares[:, width] = np.maximum(0.0, 1 - shares.sum(axis=1))
        self.shares = shares

    def word_distance(self, words: list[bytes]) -> float:
        """Distance of the common words from the nearest language."""
        known = [i for i in map(self.position.get, words) if i is not None]
        own = np.bincount(known, minlength=len(self.position) + 1)[self.common] / len(words)
        own = np.hstack([own, 1 - own.sum(axis=1, keepdims=True)])
        return float(divergence(own, self.shares).min())

    def __call__(self, text: bytes) -> tuple:
        words = text.split()
        codes = np.frombuffer(text.decode().encode("utf-32-le"), "<u4")
        classes = np.bincount(self.class_of[np.minimum(codes, 0xFFFF)], minlength=6)[:5]
        n, letters, repeated = len(words), int(classes.sum()), _repeated_window_words(words)
        failed = n < LEAST_WORDS or 100 * repeated > 50 * n
        class_distance = word_distance = None
        near = True
        if n >= LEAST_WORDS and len(self.classes):
            class_distance = float(divergence(classes / letters, self.classes).min())
            word_distance = self.word_distance(words)
            near = class_distance <= MOST_CLASS_DISTANCE and word_distance <= MOST_WORD_DISTANCE
        symbols = sum(map(text.count, SYMBOLS.encode()))
        return n, letters, symbols, _duplicate_lines(text), repeated, failed, class_distance, word_distance, near and not failed


def judge(documents: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add the counts, ``base_failed``, ``class_distance``, ``word_distance`` and ``kept`` to every row.

    A text fails the base rules with fewer than 50 words, or when more than half
    of its words lie in repeated 3-word windows. It is kept if it passes them and is
    near enough to a language in both respects. A null text has no words. Without
    any labelled language only the base rules count. Existing columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(_Measure(language_references(documents, text, lang)))
    added = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, class_distance double, word_distance double, kept boolean"
    )
    names = [field.split()[0] for field in added.split(",")]
    rest = documents.drop(*names)
    rest_names = rest.columns
    # The text travels once, unless its own column is among those replaced.
    place = rest_names.index(text) if text in rest_names else len(rest_names)
    sent = rest if text in rest_names else rest.select("*", documents[text].alias("_text"))

    def measure(batches):
        for batch in _slices(batches):
            texts = batch.column(place).cast(pa.binary()).to_pylist()
            rows = [shared.value(text or b"") for text in texts]
            kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64(), pa.float64(), pa.bool_()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(rest_names)], *columns], [*rest_names, *names])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields), added])
    return sent.mapInArrow(measure, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    judged = judge(read_table(spark, folder, "documents").select("doc_id", "text", "lang"))
    return judged.drop("text", "lang")
