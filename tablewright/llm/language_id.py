"""Language identification in two steps: the family first, then the language within it.

Families are told apart first; closely related languages are then separated by
linear support vector machines, one for each pair of languages of the family, that
vote. All work on hashed character pairs and triples of the text alone. They
are fitted on a bounded sample of labelled documents and applied to whole texts.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.session import ensure_checkpoint_dir, read_table

#: Languages by family. A language that isn't listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "fy", "lb", "yi"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "bs", "sl", "mk"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz", "tk", "ky"),
    "indic": ("hi", "bn", "mr", "pa", "gu", "ur", "ne"),
}
#: Features, and labelled documents per language that the models are fitted on.
FEATURES, SAMPLE = 2048, 1000
_BLOCK = 1 << 20


def features(text: str) -> np.ndarray:
    """Shares of hashed character pairs and triples, scaled to length one, for a whole text."""
    total = np.zeros(FEATURES)
    for start in range(0, len(text), _BLOCK):
        # One character more on each side, so that no triple is lost between blocks.
        codes = np.frombuffer(text[max(start - 2, 0) : start + _BLOCK].lower().encode("utf-32-le", "replace"), "<u4").astype("u8")
        pairs = codes[:-1] * np.uint64(0x9E3779B1) + codes[1:]
        triples = pairs[:-1] * np.uint64(0x85EBCA6B) + codes[2:]
        for grams in (pairs, triples):
            total += np.bincount((((grams * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(40)) % np.uint64(FEATURES)).astype("i8"), minlength=FEATURES)
    total = np.sqrt(total)
    return total / max(np.linalg.norm(total), 1e-9)


def _family(lang: str) -> str:
    return next((name for name, members in FAMILIES.items() if lang.lower().split("-")[0] in members), lang)


def _fit(rows: DataFrame, one: list[str], other: list[str]) -> tuple[np.ndarray, float]:
    """Weights of a linear machine whose value is positive for languages of ``one``."""
    both = rows.where(F.col("lang").isin([*one, *other]))
    labelled = both.select("features", F.col("lang").isin(one).cast("double").alias("label"))
    model = LinearSVC(maxIter=30, regParam=1e-4, standardization=False).fit(labelled)
    return model.coefficients.toArray(), float(model.intercept)


def pick_texts(known: DataFrame, sample: int) -> DataFrame:
    """The ``sample`` different texts of each ``lang`` in ``known`` whose hashes come first (all, if fewer).

    Counts by language and leading bits of the hash tell how far to read, so only hashes
    near the limit are ranked, and only the chosen texts move between tasks.
    """
    hashed = known.select("lang", "text", F.xxhash64("text").alias("hash"))
    different = hashed.select("lang", "hash").distinct().withColumn("bucket", F.shiftrightunsigned("hash", 52))
    upto = F.sum("count").over(Window.partitionBy("lang").orderBy("bucket"))
    counts = different.groupBy("lang", "bucket").count().withColumn("before", upto - F.col("count"))
    last = counts.where(F.col("before") < sample).groupBy("lang").agg(F.max("bucket").alias("last"))
    near = different.join(F.broadcast(last), "lang").where("bucket <= last")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("bucket", "hash"))
    # At most `sample` rows for each language.
    chosen = near.withColumn("rank", rank).where(F.col("rank") <= sample).select("lang", "hash")
    return hashed.join(F.broadcast(chosen), ["lang", "hash"], "left_semi").groupBy("lang", "hash").agg(F.min("text").alias("text")).drop("hash")


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> dict:
    """Fit the machines on at most ``sample`` different texts with letters of each language, chosen by hash.

    Returns ``families`` (name to languages) and ``machines`` (pair of names to weights).
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    known = labelled.where(F.col(lang).isNotNull() & F.rlike(text, F.lit(r"\p{L}"))).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def featurize(batches):
        for batch in batches:
            made = pa.array([features(t) for t in batch.column(1).to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), made], ["lang", "features"])

    rows = pick_texts(known, sample).mapInArrow(featurize, "lang string, features array<double>")
    # A bounded sample: a few partitions are enough for the fits.
    rows = rows.select("lang", array_to_vector("features").alias("features")).repartition(6).checkpoint()
    families: dict[str, list[str]] = {}
    for name in sorted(r[0] for r in rows.select("lang").distinct().collect()):
        families.setdefault(_family(name), []).append(name)
    machines = {}
    for a, b in itertools.combinations(sorted(families), 2):
        machines["family", a, b] = _fit(rows, families[a], families[b])
    for members in families.values():
        for a, b in itertools.combinations(members, 2):
            machines["language", a, b] = _fit(rows, [a], [b])
    return {"families": families, "machines": machines}


def _vote(level: str, names: list[str], values: dict) -> tuple[str, float]:
    """The name with most wins, larger margins deciding ties; and its certainty in its closest duel."""
    if len(names) == 1:
        return names[0], 1.0
    duels = {n: [values[level, n, o] if (level, n, o) in values else -values[level, o, n] for o in names if o != n] for n in names}
    best = max(names, key=lambda n: (sum(v > 0 for v in duels[n]), sum(duels[n])))
    return best, float(1 / (1 + np.exp(-2 * min(duels[best]))))


def predict(documents: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, from ``text`` alone.

    A null text or one without a letter is ``und`` with score 0, and so is every text if
    the model knows no language. Existing columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rest = documents.drop("lang_pred", "score")
    names = rest.columns

    def classify(batches):
        families, machines = shared.value["families"], shared.value["machines"]
        keys = list(machines)
        weights = np.array([machines[k][0] for k in keys]).reshape(len(keys), FEATURES)
        offsets = np.array([machines[k][1] for k in keys])
        for batch in batches:
            found = []
            for value in batch.column(batch.num_columns - 1).to_pylist():
                if not families or value is None or not any(map(str.isalpha, value)):
                    found.append(("und", 0.0))
                    continue
                values = dict(zip(keys, weights @ features(value) + offsets, strict=True))
                family, sure = _vote("family", sorted(families), values)
                name, surer = _vote("language", families[family], values)
                found.append((name, sure * surer))
            columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], [*names, "lang_pred", "score"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema.fields), "lang_pred string, score double"])
    return rest.select("*", F.col(text).alias("_text")).mapInArrow(classify, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that has not seen the held-out fifth of them."""
    documents = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train(documents.where(~held_out))
    return predict(documents.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
