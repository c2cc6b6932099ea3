"""Features of game-store listings for rating prediction.

``games`` is the store export: labelled games carry ``average_user_rating``;
the others are to be scored. Every feature is a native column expression, so
one ``select`` computes them inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.numeric import finite_or_null
from tablewright.functions.text import number_list_stats, text_length, token_count
from tablewright.operators.ordering import global_row_number
from tablewright.operators.quantiles import column_quantiles
from tablewright.session import read_table

FEATURES = (
    "is_free", "iap_count", "iap_avg", "size_mb", "lang_count", "app_age_days", "desc_length", "age_num",
    "log_rating_count",
)
LABEL = "average_user_rating"
# Stop words removed from descriptions before counting terms.
STOP_WORDS = ("the", "and", "of", "with", "your", "for", "in", "to")
# Runs of two or more letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def labelled(games: DataFrame) -> Column:
    return F.col(LABEL).isNotNull()


def day_first_date(text: Column) -> Column:
    """A day/month/year date; invalid text gives NULL."""
    return F.try_to_date(text, "d/M/yyyy")


def game_features(games: DataFrame) -> DataFrame:
    """One row per game with the numeric features; infinities become NULL."""
    iap_count, iap_avg = number_list_stats(F.col("in_app_purchases"))
    return games.select(
        "id",
        F.when(F.col("price") == 0, 1).otherwise(0).cast("int").alias("is_free"),
        iap_count.alias("iap_count"),
        finite_or_null(iap_avg).alias("iap_avg"),
        finite_or_null(F.col("size") / 1048576).alias("size_mb"),
        token_count(F.col("languages")).alias("lang_count"),
        F.datediff(day_first_date(F.col("current_version_release_date")), day_first_date(F.col("original_release_date"))).alias("app_age_days"),
        text_length(F.col("description")).alias("desc_length"),
        finite_or_null(F.regexp_replace("age_rating", r"\+", "").try_cast("double")).alias("age_num"),
        finite_or_null(F.log1p("user_rating_count")).alias("log_rating_count"),
    )


def label_codes(games: DataFrame, columns: Sequence[str] = ("primary_genre", "developer")) -> DataFrame:
    """0-based alphabetical codes of each column's distinct values; NULL is the text 'nan'.

    Values are numbered with range-partitioned positions, so a column with a
    very large vocabulary never sorts in one task.
    """
    parts = []
    for c in columns:
        values = games.select(F.coalesce(F.col(c), F.lit("nan")).alias("value")).distinct()
        numbered = global_row_number(values, ["value"], "_pos")
        parts.append(numbered.select(F.lit(c).alias("column_name"), "value", (F.col("_pos") - 1).cast("int").alias("code")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def encode(games: DataFrame, codes: DataFrame, columns: Sequence[str] = ("primary_genre", "developer")) -> DataFrame:
    """``id`` with one ``<column>_code`` per encoded column."""
    out = games.select("id", *[F.coalesce(F.col(c), F.lit("nan")).alias(c) for c in columns])
    for c in columns:
        mapping = codes.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("code").alias(f"{c}_code"))
        out = out.join(mapping, c, "left").drop(c)
    return out


def term_counts(games: DataFrame, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """(id, term, tf, is_labelled): term counts of each game's lower-cased description."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce("description", F.lit(""))), F.lit(TOKEN_PATTERN), 0)
    exploded = games.select("id", labelled(games).alias("is_labelled"), F.explode(tokens).alias("term"))
    kept = exploded.where(~F.col("term").isin(*stop_words)) if stop_words else exploded
    return kept.groupBy("id", "is_labelled", "term").agg(F.count(F.lit(1)).alias("tf"))


def tfidf_vocabulary(counts: DataFrame, n_labelled: Column | int, max_features: int = 300) -> DataFrame:
    """The ``max_features`` terms with the largest labelled count, with smoothed idf."""
    fitted = counts.where("is_labelled").groupBy("term").agg(F.sum("tf").alias("total"), F.count(F.lit(1)).alias("df"))
    top = fitted.orderBy(F.col("total").desc(), "term").limit(max_features)
    return top.select("term", (F.log((F.lit(1) + n_labelled) / (F.lit(1) + F.col("df"))) + 1).alias("idf"))


def description_tfidf(games: DataFrame, max_features: int = 300, stop_words: Sequence[str] = STOP_WORDS) -> DataFrame:
    """Unit-length tf-idf weights of every game over a vocabulary fitted on labelled games.

    The vocabulary has at most ``max_features`` rows and is broadcast; each
    game's norm is a window over its own terms, at most ``max_features`` rows.
    """
    counts = term_counts(games, stop_words)
    n_labelled = games.where(labelled(games)).agg(F.count(F.lit(1))).scalar()
    vocab = tfidf_vocabulary(counts, n_labelled, max_features)
    weighted = counts.join(F.broadcast(vocab), "term").select("id", "term", (F.col("tf") * F.col("idf")).alias("w"))
    norm = F.sqrt(F.sum(F.col("w") * F.col("w")).over(Window.partitionBy("id")))
    return weighted.select("id", "term", (F.col("w") / norm).alias("weight")).where(F.col("weight") != 0)


def impute_median(features: DataFrame, fit_on: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Fill NULL features with the column median over ``fit_on`` (mean of the two middle values)."""
    medians = column_quantiles(fit_on, columns, [0.5])
    return features.select(
        "id", *[F.coalesce(F.col(c).cast("double"), F.lit(medians[c][0]).cast("double")).alias(c) for c in columns]
    )


def hash_fraction(key: Column, seed: int) -> Column:
    """A number in [0, 1) from the md5 of ``key`` and ``seed``: portable and repeatable."""
    digest = F.md5(F.concat_ws(":", key.cast("string"), F.lit(str(seed))))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def holdout_split(df: DataFrame, key: str = "id", fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """``split`` = 'validation' for a seeded ``fraction`` of rows, else 'train'."""
    return df.withColumn(
        "split", F.when(hash_fraction(F.col(key), seed) < fraction, "validation").otherwise("train")
    )


def _games(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "games")


def game_features_job(spark, folder):
    return game_features(_games(spark, folder))


def game_label_encode_job(spark, folder):
    return label_codes(_games(spark, folder))


def game_description_tfidf_job(spark, folder):
    return description_tfidf(_games(spark, folder))


def game_impute_median_job(spark, folder):
    games = _games(spark, folder)
    feats = game_features(games)
    fit_on = feats.join(games.where(labelled(games)).select("id"), "id", "left_semi")
    return impute_median(feats, fit_on)


def game_holdout_split_job(spark, folder):
    games = _games(spark, folder)
    return holdout_split(games.where(labelled(games)).select("id"))
