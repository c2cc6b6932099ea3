"""Finding secrets in texts: known forms, and strings that look random.

Known forms are found by pattern. Other candidates are long runs of the characters
that keys are written in. A window slides over each; its Shannon entropy follows
from the counts of the one character that enters and the one that leaves. A
candidate is reported when a window reaches the threshold of its character class
and no allow-list pattern fits it. Known forms and placeholder words inside a
candidate are cut out first, and what stands beside them is judged alone. Everything is a Spark SQL expression on the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.naming import unused
from tablewright.session import read_table

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: A run that is long enough as a whole; shorter runs hold no other match.
ACCESS, HEX = "AKIA[A-Z0-9]{14,}", "[0-9a-f]{16,}"
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
#: Bits per character in a window of 20; random hex digits have about 3.3, random base-64 characters about 4.1.
HEX_BITS, BASE64_BITS = 3.0, 3.8
#: What addresses, paths and identifiers are made of: words in one case or capitalised, letters that stand alone, and
#: numbers that end a part. A string with nothing else but separators is harmless.
ORDINARY = "[A-Z]?[a-z]{2,}|[A-Z]{2,}|(?<![A-Za-z0-9])[A-Za-z](?![A-Za-z])|[0-9]++(?![A-Za-z])"
#: Harmless strings of these forms: UUIDs, rulers and padding.
ALLOWED = (
    "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    "^[0-9+/_=-]+$",
)
#: Words of placeholders and alphabets.
HARMLESS = ("example", "abcdefghij", "0123456789")
_SPAN = "array<struct<start:int,rank:int,stop:int,value:string>>"
_BLOCK = 500


def _starts(lengths: Column) -> Column:
    """Running sums of (gap, match) lengths: where each match starts.

    Sums are appended by blocks, so that long lists aren't copied for each element.
    """
    def step(state, pair):
        start = state["end"] + pair["gap"]
        return F.struct((start + pair["match"]).alias("end"), F.concat(state["starts"], F.array(start)).alias("starts"))

    def block(state, i):
        part = F.aggregate(F.slice(lengths, i * _BLOCK + 1, F.lit(_BLOCK)), F.struct(state["end"].alias("end"), F.array().cast("array<int>").alias("starts")), step)
        return F.struct(part["end"].alias("end"), F.concat(state["blocks"], F.array(part["starts"])).alias("blocks"))

    empty = F.struct(F.lit(0).alias("end"), F.array().cast("array<array<int>>").alias("blocks"))
    return F.flatten(F.aggregate(F.sequence(F.lit(0), F.floor(F.size(lengths) / _BLOCK).cast("int")), empty, block)["blocks"])


def find_spans(text: Column, pattern: str, rank: int, keep_group: int = 0, at_least: int = 0) -> Column:
    """Leftmost matches of ``pattern`` that don't overlap: start and stop in code points, and the string.

    Matches whose ``keep_group`` has fewer than ``at_least`` characters are dropped afterwards.
    """
    found, group = F.regexp_extract_all(text, F.lit(pattern), 0), F.regexp_extract_all(text, F.lit(pattern), keep_group)
    gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    lengths = F.zip_with(gaps, found, lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("match")))
    rows = F.arrays_zip(_starts(lengths).alias("start"), found.alias("value"), group.alias("part"))
    kept = F.filter(rows, lambda x: F.length(x["part"]) >= at_least)
    spans = F.transform(kept, lambda x: F.struct(x["start"].alias("start"), F.lit(rank).alias("rank"), (x["start"] + F.length(x["value"])).alias("stop"), x["value"].alias("value")))
    return F.when(F.rlike(text, F.lit(pattern)), spans).otherwise(F.array().cast(_SPAN))


def highest_entropy(value: Column, window: int = WINDOW) -> Column:
    """Largest Shannon entropy, in bits per character, of the windows of ``value`` (0 if it is shorter).

    Each piece of 100 characters is read with the start of the next one, so that no
    window is lost and the time grows with the length only.
    """
    pieces = f"(?s)(.{{1,100}})(?=(.{{0,{window - 1}}}))"
    piece, ahead = (F.regexp_extract_all(value, F.lit(pieces), group) for group in (1, 2))
    found = F.zip_with(piece, ahead, lambda a, b: _piece_entropy(F.concat(a, b), window))
    return F.coalesce(F.array_max(found), F.lit(0.0))


def _piece_entropy(value: Column, window: int) -> Column:
    weight = lambda n: F.when(n > 0, n * F.log2(n)).otherwise(0.0)

    def step(state, i):
        # What stays in the window while one character leaves and one enters.
        staying = F.substring(value, F.greatest(i - window + 1, F.lit(1)), F.least(i - 1, F.lit(window - 1)))
        count = lambda place: (F.length(staying) - F.length(F.replace(staying, F.substring(value, place, F.lit(1)), F.lit("")))).cast("double")
        leaves = F.when(i > window, count(i - window))
        enters = count(i)
        total = state["total"] - F.coalesce(weight(leaves + 1) - weight(leaves), F.lit(0.0)) + weight(enters + 1) - weight(enters)
        entropy = F.when(i >= window, F.log2(F.lit(float(window))) - total / window).otherwise(0.0)
        return F.struct(total.alias("total"), F.greatest(state["best"], entropy).alias("best"))

    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.length(value), F.lit(1))), start, step, lambda s: s["best"])


def _allowed(value: Column) -> Column:
    allowed = F.rlike(F.regexp_replace(value, ORDINARY, ""), F.lit("^[-_/=+]*$"))
    for pattern in ALLOWED:
        allowed |= F.rlike(value, F.lit(pattern))
    return allowed


def _parts(run: Column, known: Column) -> Column:
    """``run``, or what is left of it, where long enough, beside the spans ``known`` and harmless words."""
    inside = F.filter(known, lambda b: (b["start"] < run["stop"]) & (run["start"] < b["stop"]))

    def blank(value, b):
        start, stop = F.greatest(b["start"] - run["start"], F.lit(0)), F.least(b["stop"], run["stop"]) - run["start"]
        return F.concat(F.substring(value, F.lit(1), start), F.repeat(F.lit(" "), stop - start), F.substring(value, stop + 1, F.length(value)))

    rest = F.aggregate(inside, run["value"], blank)
    for word in HARMLESS:
        rest = F.regexp_replace(rest, f"(?i){word}", " " * len(word))
    place = lambda s: F.struct((s["start"] + run["start"]).alias("start"), s["rank"].alias("rank"), (s["stop"] + run["start"]).alias("stop"), s["value"].alias("value"))
    # A part can begin with the separator that joined it to what was cut out.
    parts = F.filter(find_spans(rest, CANDIDATE, 3), lambda s: ~_allowed(F.regexp_replace(s["value"], "^[+/_=-]+", "")))
    touched = (F.size(inside) > 0) | F.rlike(run["value"], F.lit("(?i)" + "|".join(HARMLESS)))
    return F.when(touched, F.transform(parts, place)).otherwise(F.array(run))


def _looks_random(value: Column) -> Column:
    least = F.when(F.rlike(value, F.lit("^[0-9a-fA-F]+$")), HEX_BITS).otherwise(BASE64_BITS)
    return F.when(_allowed(value), False).otherwise(highest_entropy(value) >= least)


def _listed(spans: Column, kinds: tuple[str, ...]) -> Column:
    name = lambda rank: F.element_at(F.array(*[F.lit(k) for k in kinds]), rank + 1)
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", name(s["rank"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")


KINDS = ("assign", "access", "hex", "entropy")


def scan(documents: DataFrame, text: str = "text", spans: str = "secrets") -> DataFrame:
    """Add ``spans``: every secret as (start, rank, stop, value), rank being the place of its kind in ``KINDS``.

    Places count code points, the stop excluded. Strings that only look random
    never overlap a known form; keys of small letters alone pass for words. A null or empty text
    has none, and very long ones are scanned whole. All rows and other columns stay; an existing column ``spans`` is replaced.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(find_spans(content, ASSIGN, 0, 1, 12), find_spans(content, ACCESS, 1), find_spans(content, HEX, 2))
    known, candidates = unused(documents, "_base"), unused(documents, "_candidates")
    rows = documents.withColumn(known, base).withColumn(candidates, find_spans(content, CANDIDATE, 3))
    parts = F.flatten(F.transform(candidates, lambda c: _parts(c, F.col(known))))
    more = F.filter(parts, lambda c: _looks_random(c["value"]))
    return rows.withColumn(spans, F.array_sort(F.concat(known, more))).drop(known, candidates)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = scan(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    count = lambda rank: F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")
    base = F.filter("secrets", lambda s: s["rank"] < 3)
    return found.select(
        "doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:3])],
        F.sha2(_listed(base, KINDS), 256).alias("base_sha256"), _listed(F.col("secrets"), KINDS).alias("spans"),
    )
