"""Finding benchmark passages in training documents with a positional index.

Every window of consecutive words of a benchmark item is looked for. Its rarest
words are known from one count over all documents. Only their postings (document
and position) are stored; shifted by the word's place in the item, the lists of
two such words meet exactly where the item may lie. There the document's own words
decide. Rare words of an item that stand close together without making up a whole
window are reported as a near match.

Words are runs of ASCII letters and digits and of all characters beyond ASCII;
A-Z are taken as a-z. All work is done by SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.bitmap import only_likely
from tablewright.session import read_table, run_folder

#: Consecutive words that count as a copied passage; a shorter item is one window.
WINDOW = 10
#: Share of an item's rare words that makes a near match, and the least number of them.
NEAR_SHARE, NEAR_WORDS = 0.6, 3

_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_DOCUMENT = ["doc_id", "text_hash"]


def _lower(word: Column) -> Column:
    """A-Z as a-z; Spark's quick ``lower`` serves words that are ASCII throughout."""
    return F.when(F.octet_length(word) == F.length(word), F.lower(word)).otherwise(F.translate(word, _UPPER, _LOWER))


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), _GAP, -1), "")


def _documents(documents: DataFrame, text: str) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``words``; both keys together tell texts apart that share an id."""
    return documents.select("doc_id", F.xxhash64(text).alias("text_hash"), _words(text).alias("words"))


def benchmark_words(benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``item`` (a key of id and text), ``item_id`` and ``words`` of every item that has any; repeated rows count once."""
    rows = benchmark.select(F.xxhash64("item_id", text).alias("item"), "item_id", F.transform(_words(text), _lower).alias("words"))
    return rows.where(F.size("words") > 0).dropDuplicates(["item"])


def rare_pairs(documents: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """The two rarest words of every window of ``items``: ``item``, ``n`` (the item's words), ``place`` and ``term``, ``place2`` and ``term2``.

    Rarity is the number of occurrences in all ``documents``. Windows with a word
    that no document has are left out, as they occur nowhere.
    """
    vocabulary = items.select(F.explode("words").alias("term")).distinct()
    found = _documents(documents, text).select(F.explode("words").alias("word")).select(_lower(F.col("word")).alias("term"))
    counts = found.join(vocabulary, "term").groupBy("term").count()
    length = F.least(F.size("words"), F.lit(window))
    starts = items.select("item", "words", F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("start"))
    places = starts.select("item", F.size("words").alias("n"), "start", F.posexplode(F.slice("words", F.col("start") + 1, length)).alias("at", "term"))
    known = places.join(counts, "term", "left")
    rarest = F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)).alias("count"), (F.col("start") + F.col("at")).alias("place"), "term")))
    pairs = known.groupBy("item", "n", "start").agg(rarest.alias("rarest")).where("rarest[0].count > 0")
    second = F.coalesce(F.try_element_at("rarest", F.lit(2)), F.col("rarest")[0])
    return pairs.select("item", "n", "rarest", second.alias("second")).selectExpr(
        "item", "n", "rarest[0].place place", "rarest[0].term term", "second.place place2", "second.term term2"
    ).distinct()


def positional_index(documents: DataFrame, terms: DataFrame, text: str = "text") -> DataFrame:
    """Postings of ``terms.term``: ``doc_id``, ``text_hash``, ``term`` and its position ``at`` (from 0).

    The empty term has one posting per document, at its end, so its position is
    the number of words. A null text has no words.
    """
    ended = _documents(documents, text).withColumn("words", F.array_append("words", F.lit("")))
    postings = ended.select(*_DOCUMENT, F.posexplode("words").alias("at", "word")).select(*_DOCUMENT, _lower(F.col("word")).alias("term"), "at")
    wanted = terms.select("term").union(terms.sparkSession.range(1).select(F.lit("").alias("term"))).distinct()
    return postings.join(wanted, "term")


def phrase_matches(documents: DataFrame, items: DataFrame, index: DataFrame, pairs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """``doc_id``, ``text_hash``, ``item`` and ``start``, the position of the first word, of every window of an item in a document."""
    pair = ["item", "place", "place2"]
    first = index.join(pairs, "term").select(*_DOCUMENT, *pair, (F.col("at") - F.col("place")).alias("shift")).distinct()
    second = index.withColumnRenamed("term", "term2").join(pairs, "term2").select(*_DOCUMENT, *pair, (F.col("at") - F.col("place2")).alias("shift"))
    same = [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in [*_DOCUMENT, *pair, "shift"]]
    met = first.alias("a").join(second.alias("b"), same, "left_semi").select(*_DOCUMENT, "item", "shift").distinct()
    lengths = items.select("item", F.size("words").alias("n"))
    spots = met.join(lengths, "item").groupBy(*_DOCUMENT).agg(F.collect_list(F.struct("item", "shift", "n")).alias("spots"))

    likely = only_likely(documents.select("doc_id", F.col(text).alias("text"), F.xxhash64(text).alias("text_hash")), spots, "text_hash")
    read = likely.alias("a").join(spots.alias("b"), [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in _DOCUMENT]).select("a.doc_id", "a.text_hash", "spots", _words("text").alias("words"))
    # What stands where the item would; places before the text are null.
    there = lambda s: F.concat(F.array_repeat(F.lit(None).cast("string"), F.greatest(-s["shift"], F.lit(0))), F.slice("words", F.greatest(s["shift"], F.lit(0)) + 1, s["n"]))
    cut = read.select(*_DOCUMENT, F.explode(F.transform("spots", lambda s: F.struct(s["item"].alias("item"), s["shift"].alias("shift"), there(s).alias("there")))).alias("spot"))
    cut = cut.select(*_DOCUMENT, "spot.item", "spot.shift", F.transform("spot.there", _lower).alias("there"))
    length = F.least(F.size("words"), F.lit(window))
    equal = F.filter(F.sequence(F.lit(0), F.size("words") - length), lambda s: F.slice("words", s + 1, length) == F.slice("there", s + 1, length))
    return cut.join(items.select("item", "words"), "item").select(*_DOCUMENT, "item", F.explode(F.transform(equal, lambda s: s + F.col("shift"))).alias("start")).distinct()


def near_matches(index: DataFrame, pairs: DataFrame, share: float = NEAR_SHARE, least: int = NEAR_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``item`` where at least ``share`` of an item's rare words, and ``least`` of them, stand within four times its length.

    Positions are cut into overlapping stretches of four item lengths, so words
    within twice the item's length always share one.
    """
    rare = pairs.select("item", "n", "place", "term").distinct()
    needed = rare.groupBy("item").agg(F.greatest(F.ceil(F.countDistinct("term") * share), F.lit(least)).alias("needed"))
    stretch = F.floor(F.col("at") / (2 * F.col("n")))
    spread = index.join(rare.select("item", "n", "term").distinct(), "term").select(*_DOCUMENT, "item", "term", F.explode(F.array(stretch, stretch - 1)).alias("stretch"))
    found = spread.distinct().groupBy(*_DOCUMENT, "item", "stretch").count()
    return found.join(needed, "item").where("count >= needed").select(*_DOCUMENT, "item").distinct()


def contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """What of ``benchmark`` (``item_id``, ``text``) each document holds; one row per row of ``documents``.

    ``n_words`` in the document, ``n_hit`` of them inside copied windows,
    ``item_ids`` of the items with such windows (as strings, sorted) and
    ``near_ids`` of other items whose rare words stand close together. Null and
    empty texts have no words; an item without words is in no document. Very long
    texts are read whole. Rows that repeat an id are judged by their own text. Of
    other columns none is needed or kept.

    The index is written to a new folder of the session's warehouse.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "benchmark-index")
    benchmark_words(benchmark, text).write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    rare_pairs(documents, items, text, window).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    terms = pairs.select("term").union(pairs.select("term2"))
    positional_index(documents, terms, text).sortWithinPartitions("term").write.parquet(f"{folder}/postings")
    index = spark.read.parquet(f"{folder}/postings")

    names = items.select("item", F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("name"), F.least(F.size("words"), F.lit(window)).alias("length"))
    exact = phrase_matches(documents, items, index, pairs, text, window).join(names, "item")
    words = exact.select(*_DOCUMENT, "name", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("at"))
    near = near_matches(index, pairs).join(names, "item").select(*_DOCUMENT, F.lit(None).cast("string").alias("name"), F.lit(None).cast("int").alias("at"), F.col("name").alias("near"))
    found = words.withColumn("near", F.lit(None).cast("string")).unionByName(near).groupBy(*_DOCUMENT, "at").agg(F.collect_set("name").alias("names"), F.collect_set("near").alias("near"))
    sets = found.groupBy(*_DOCUMENT).agg(F.count("at").alias("hit"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("names")))).alias("items"), F.flatten(F.collect_set("near")).alias("near"))
    none = F.array().cast("array<string>")
    ends = index.where("term = ''").alias("a").join(sets.alias("b"), [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in _DOCUMENT], "left")
    return ends.select(
        "a.doc_id", F.col("at").cast("long").alias("n_words"), F.coalesce("hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("item_ids"), F.coalesce(F.array_sort(F.array_except("near", "items")), none).alias("near_ids"),
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is copied from benchmark items, and from which."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_ids").cast("long").alias("n_near"),
    )
