"""Document fingerprints: a hash tree over sections, paragraphs and phrases.

A paragraph is a line and a section a run of paragraphs that ends where a
paragraph's own hash says so; an insertion therefore changes few sections. Long
lines are cut into phrases of a few words, which end where a word's own hash says
so; a word inserted or removed therefore changes few phrases. Every branch is hashed over its
children, so equal roots mean equal texts, and the branches that differ show where
texts differ.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice, pairwise
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablewright.session import read_table

#: One word in so many ends its phrase. Where none does, a phrase ends after ``LONGEST_PHRASE`` words.
PHRASE_WORDS, LONGEST_PHRASE = 4, 16
_WORD = re.compile(r"\s*\S+|\s+")
#: One paragraph in so many ends its section.
SECTION_PARAGRAPHS = 8
#: Rows returned at a time.
_ROWS = 200


def _hash(data: str, digits: int) -> str:
    return hashlib.blake2b(data.encode(), digest_size=digits // 2).hexdigest()


def _cut(line: str) -> list[str]:
    """The phrases of a line, with the spaces between them."""
    words, cuts = _WORD.findall(line), [0]
    ends = [i for i, word in enumerate(words, 1) if crc32(word.lstrip().encode()) % PHRASE_WORDS == 0]
    for end in [*ends, len(words)]:
        cuts += range(cuts[-1] + LONGEST_PHRASE, end, LONGEST_PHRASE)
        if end > cuts[-1]:
            cuts.append(end)
    return ["".join(words[a:b]) for a, b in pairwise(cuts)]


def fingerprint(text: str | None) -> str:
    """``root|section/section/...``; a section is its hash, ``:`` and its paragraphs joined by ``.``; a paragraph is its phrases' hashes.

    A null text has the fingerprint of an empty one.
    """
    text = text or ""
    sections, paragraphs = [], []
    for line in text.split("\n"):
        paragraphs.append("".join([_hash(phrase, 6) for phrase in _cut(line)]))
        if int(_hash(paragraphs[-1], 2), 16) % SECTION_PARAGRAPHS == 0:
            sections.append(".".join(paragraphs))
            paragraphs = []
    if paragraphs:
        sections.append(".".join(paragraphs))
    # Leaves are short; the root covers the text itself, so that equal roots mean equal texts.
    return _hash(text, 32) + "|" + "/".join(f"{_hash(s, 8)}:{s}" for s in sections)


def _sections(print_: str) -> list[str]:
    return print_.partition("|")[2].split("/")


def _phrases(sections: list[str]) -> Counter:
    return Counter(p[i : i + 6] for s in sections for p in s.partition(":")[2].split(".") for i in range(0, len(p), 6))


def likeness(a: str, b: str) -> float:
    """Share of phrases that two fingerprints have in common, from 0 to 1; 1 only for equal roots.

    Equal sections count as a whole; only the others are compared phrase by phrase.
    """
    if a.partition("|")[0] == b.partition("|")[0]:
        return 1.0
    x, y = Counter(_sections(a)), Counter(_sections(b))
    same = sum(_phrases(list((x & y).elements())).values())
    left, right = _phrases(list((x - y).elements())), _phrases(list((y - x).elements()))
    total = 2 * same + left.total() + right.total()
    return min(2 * (same + (left & right).total()) / total, 0.9999) if total else 0.0


def differing_paragraphs(a: str, b: str) -> list[int]:
    """Line numbers (from 0) of ``a`` whose paragraph is not in ``b``."""
    known = {p for s in _sections(b) for p in s.partition(":")[2].split(".")}
    lines = [p for s in _sections(a) for p in s.partition(":")[2].split(".")]
    return [] if a.partition("|")[0] == b.partition("|")[0] else [i for i, p in enumerate(lines) if p not in known]


def add_fingerprints(documents: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add the fingerprint of each text column: ``columns`` maps new names to text columns. Existing columns of these names are replaced.

    Every row has its own fingerprint, also one that repeats another; texts are read whole, however long.
    """
    names = documents.columns
    kept = [c for c in names if c not in columns]

    def compute(batches):
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                rows = batch.slice(start, _ROWS)
                made = [pa.array([fingerprint(t.as_py()) for t in rows.column(names.index(text))], pa.string()) for text in columns.values()]
                yield pa.RecordBatch.from_arrays([*(rows.column(names.index(c)) for c in kept), *made], [*kept, *columns])

    fields = [*(documents.schema[c] for c in kept), *(StructField(c, StringType()) for c in columns)]
    return documents.mapInArrow(compute, StructType(fields))


def _by_descending_id(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``part`` and ``extra``, each task's rows in order of descending id.

    Ids are cut into ranges (``part``), as many as the session has shuffle partitions. The
    first document of each range also stands, as ``extra``, behind the range before it,
    and the very first one behind the last range, so every range shows all its successors.
    Equal ids are ordered by text; null ids come last.
    """
    n = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    cuts = rows.agg(F.percentile_approx("doc_id", [i / n for i in range(1, n)] or [0.5], 10_000)).first()[0] or []
    cuts = sorted(set(cuts), reverse=True)[: n - 1]
    # Range 0 has the largest ids; null ids share the last range.
    bounds = F.array(*[F.lit(c) for c in cuts]).cast("array<long>")
    part = F.when(F.col("doc_id").isNull(), len(cuts)).otherwise(F.size(F.filter(bounds, lambda c: F.col("doc_id") <= c)))
    placed = rows.withColumn("part", part.cast("int"))
    tops = placed.groupBy("part").agg(F.max("doc_id").alias("top"))
    used = sorted(r[0] for r in tops.collect())
    before = F.create_map(*[F.lit(x) for i, p in enumerate(used) for x in (p, used[i - 1])]) if used else F.create_map(F.lit(0), F.lit(0))
    # One row per range.
    heads = placed.join(F.broadcast(tops), "part").where(F.col("doc_id").eqNullSafe(F.col("top"))).groupBy("part", "doc_id").agg(F.min("text").alias("text"))
    heads = heads.select("doc_id", "text", before[F.col("part")].alias("part"), F.lit(True).alias("extra"))
    both = placed.withColumn("extra", F.lit(False)).unionByName(heads)
    return both.repartitionById(n, F.col("part")).sortWithinPartitions("part", "extra", F.col("doc_id").desc_nulls_last(), "text")


def _with_successors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, str, str]]:
    """(doc_id, text, text of the next document) for the rows of ``_by_descending_id``."""
    last = None
    for batch in batches:
        for doc_id, text, part, extra in zip(*batch.columns, strict=True):
            doc_id, text, part = doc_id.as_py(), text.as_py(), part.as_py()
            if last is not None and last[2] == part:
                yield last[0], last[1], text
            last = None if extra.as_py() else (doc_id, text, part)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, _ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some, strict=True), schema, strict=True)], schema=schema)


def with_next(documents: DataFrame) -> DataFrame:
    """(doc_id, text, next_text): each text with that of the next document by descending id; the last has the first."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("next_text", pa.string())])
    return _by_descending_id(documents).mapInArrow(lambda batches: _in_batches(_with_successors(batches), schema), "doc_id long, text string, next_text string")


_COMPARED = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Each document beside its edit and the next document, whose fingerprint is kept for its own turn."""
    following, of_following = None, None
    for doc_id, text, next_text in _with_successors(batches):
        own = of_following if text is following else fingerprint(text)
        following, of_following = next_text, fingerprint(next_text)
        third = len(text) // 3
        edited = text[: len(text) - third] + next_text[:third]
        edit = fingerprint(edited)
        yield doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest(), own, edit, likeness(own, edit), likeness(own, of_following)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edit of it whose last third comes from the next document."""
    return _by_descending_id(read_table(spark, folder, "documents")).mapInArrow(
        lambda batches: _in_batches(_compared(batches), _COMPARED),
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double",
    )
