"""Removing lines that repeat an earlier line, up to one word.

Two lines are near when one word inserted, removed or replaced makes them equal.
Deleting each of its words in turn gives a line's variants; near lines have a
variant in common, at the same place when a word was replaced, or a variant of one
is the other line itself. Grouping hashed variants by content and place therefore
finds and verifies near lines without forming pairs, and each group only keeps
its earliest line.

Most lines have no near line. Since one changed word leaves the first or the
second half of a line as it was, variants are made only for lines that share a
half with a different line. In a line of few words one changed word is a large
part, so those count as repeats only when they are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.bitmap import only_likely
from tablewright.session import ensure_checkpoint_dir, read_table

#: Shorter lines are near by chance; only equal ones count as repeats.
MIN_WORDS = 5


def _normal(text: Column) -> Column:
    """The text with single spaces between words and none around a line; most texts are so already."""
    odd = F.lit(False)
    for part in ("  ", " \n", "\n ", "\t", "\r", "\x0b", "\x0c"):
        odd |= F.contains(text, F.lit(part))
    plain = F.regexp_replace(F.translate(text, "\t\r\x0b\x0c", "    "), " *\n *", "\n")
    return F.trim(F.when(odd, F.regexp_replace(plain, " +", " ")).otherwise(text))


def _first(n: Column) -> Column:
    return F.call_function("substring_index", F.col("line"), F.lit(" "), n)


def _half_keys() -> Column:
    """Hashes of both halves, for near lines of the same length and for those one word shorter or longer."""
    keys = []
    for length in (F.col("words"), F.col("words") - 1):
        half = F.floor(length / 2).cast("int")
        keys += [F.xxhash64(length, F.lit(0), _first(half)), F.xxhash64(length, F.lit(1), _first(half - length))]
    return F.array(*keys)


def _lines(documents: DataFrame, text: str) -> DataFrame:
    """``at`` (place: id, null last, and line number), ``line`` and its number of ``words``, for lines with any."""
    rows = documents.select("doc_id", F.posexplode(F.split(_normal(F.col(text)), "\n", -1)).alias("no", "line"))
    spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit("")))
    at = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "no").alias("at")
    return rows.where("line != ''").select(at, "line", (spaces + 1).alias("words"))


def repeated_lines(documents: DataFrame, text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Lines that equal an earlier line or, from ``min_words`` words on, are near to one that long.

    Lines without a word are never repeats.
    Lines are ordered by ``doc_id`` (null last) and place in the text. Returns
    ``doc_id``, ``line_no`` (from 0), ``line_hash``, and ``first_doc_id`` and
    ``first_line_no`` of the earliest line that it repeats. Rows that repeat an id
    share its place in the order, so equal rows are treated alike.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    lines, long = _lines(documents, text), F.col("words") >= min_words
    slim = lines.select("at", F.xxhash64("line").alias("hash"), F.when(long, _half_keys()).alias("halves")).checkpoint()
    distinct = slim.groupBy("hash").agg(F.min("at").alias("at"), F.count("*").alias("copies"), F.first("halves").alias("halves"))
    halves = distinct.select("hash", "at", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low != high").select("half")
    candidates = halves.join(shared, "half", "left_semi").select("hash", "at").distinct().checkpoint()

    whole = only_likely(lines.where(long).withColumn("hash", F.xxhash64("line")), candidates).join(candidates.withColumnRenamed("at", "earliest"), "hash").where("at = earliest").drop("earliest").checkpoint()
    deleted = F.explode(F.sequence(F.lit(-1), F.col("words") - 1)).alias("place")
    rest = F.trim(F.concat(_first(F.col("place")), F.lit(" "), _first(F.col("place") + 1 - F.col("words"))))
    variant = F.when(F.col("place") < 0, F.col("line")).otherwise(rest)
    variants = whole.select("hash", "at", "line", "words", deleted).select(
        "hash", "at", "place", F.xxhash64(variant).alias("key"), F.xxhash64(F.lit(1), variant).alias("check")
    )
    # Most variants are alone; only the others are grouped with all they carry.
    repeated = variants.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    variants = only_likely(variants, repeated, "key").checkpoint()
    same_place = variants.groupBy("key", "check", "place").agg(F.min("at").alias("first"))
    whole_line, shorter = F.min(F.when(F.col("place") < 0, F.col("first"))), F.min(F.when(F.col("place") >= 0, F.col("first")))
    any_place = same_place.groupBy("key", "check").agg(whole_line.alias("whole_line"), shorter.alias("shorter"))
    earliest = same_place.join(any_place, ["key", "check"]).select(
        "key", "check", "place", F.least("first", F.when(F.col("place") < 0, F.col("shorter")).otherwise(F.col("whole_line"))).alias("first")
    )
    near = variants.join(earliest, ["key", "check", "place"]).where("first < at").groupBy("hash").agg(F.min("first").alias("near"))
    kept = distinct.join(near, "hash", "left").where("copies > 1 or near is not null").select("hash", F.least("at", "near").alias("first"))
    return slim.select("hash", "at").join(kept, "hash").where("first < at").select(
        "at.doc_id", F.col("at.no").alias("line_no"), F.col("hash").alias("line_hash"),
        F.col("first.doc_id").alias("first_doc_id"), F.col("first.no").alias("first_line_no"),
    )


def _line_key(no: Column, hash_: Column) -> Column:
    """A line's number, and below it half of its hash, which tells texts apart that share an id."""
    return F.call_function("shiftleft", no.cast("long"), F.lit(32)) + F.shiftrightunsigned(hash_, 32)


def drop_repeated_lines(documents: DataFrame, text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` without the lines that ``repeated_lines`` finds, and ``lines_dropped``, their number.

    Every row and every other column stays; a null text stays null, and a text
    whose lines all go becomes empty. Very long texts are treated whole, in time that
    grows with their length. An existing ``lines_dropped`` is replaced.
    """
    key = _line_key(F.col("line_no"), F.col("line_hash"))
    found = repeated_lines(documents, text, min_words).groupBy("doc_id").agg(F.collect_set(key).alias("keys"))
    # The row travels as one column, so that none of its names can clash.
    rows = documents.drop("lines_dropped")
    joined = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")).alias("a").join(found.alias("b"), F.col("a.row.doc_id").eqNullSafe(F.col("b.doc_id")), "left")
    content = F.col("row").getField(text)
    keys = F.transform(F.split(_normal(content), "\n", -1), lambda line, no: _line_key(no, F.xxhash64(line)))
    # One struct binds the lines and the keys of those that stay, so each is made once.
    both = F.array(F.struct(F.split(content, "\n", -1).alias("lines"), F.array_except(keys, "keys").alias("stay")))
    kept = F.transform(both, lambda b: F.struct(
        F.array_join(F.transform(b["stay"], lambda k: b["lines"][F.shiftright(k, 32).cast("int")]), "\n").alias("text"),
        (F.size(b["lines"]) - F.size(b["stay"])).alias("dropped"),
    ))[0]
    result = joined.select("row", F.when(F.col("keys").isNotNull() & content.isNotNull(), kept).alias("kept"))
    columns = [F.coalesce("kept.text", content).alias(c) if c == text else F.col("row").getField(c).alias(c) for c in rows.columns]
    return result.select(*columns, F.coalesce("kept.dropped", F.lit(0)).alias("lines_dropped"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, each without the lines that an earlier document or line already has."""
    return drop_repeated_lines(read_table(spark, folder, "documents")).select("doc_id", "text", "lines_dropped")
