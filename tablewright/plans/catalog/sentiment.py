"""Which review comments are negative, learned from the reviews that carry a rating."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import keyword_flag
from tablewright.plans.catalog.reviews import explode_catalog_reviews_job
from tablewright.session import run_folder

#: Slots that words, and pairs of words, are hashed into.
TERM_SLOTS = 1 << 14


def plain_comment(comment: Column) -> Column:
    """``comment`` in one case, without white space at its ends."""
    return F.lower(F.upper(F.regexp_replace(comment, r"(?U)^\s+|\s+$", "")))


def review_parts(reviews: DataFrame, seed: int = 42) -> DataFrame:
    """Reviews with a comment, whether they are ``negative`` (fewer than three stars), and their ``part``.

    Reviews without a rating are ``unrated``; a hash of product, position and ``seed`` puts a fifth of the others into ``test``.
    """
    tested = F.pmod(F.xxhash64("product_id", "review_pos", F.lit(seed)), F.lit(5)) == 0
    part = F.when(F.col("rating").isNull(), "unrated").when(tested, "test").otherwise("train")
    return reviews.where("comment is not null").select("product_id", "review_pos", "comment", part.alias("part"), (F.col("rating") < 3).alias("negative"))


def _classifier() -> Pipeline:
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+")
    pairs = NGram(inputCol="words", outputCol="pairs", n=2)
    counted = [HashingTF(inputCol=c, outputCol=f"{c}_slots", numFeatures=TERM_SLOTS, binary=True) for c in ("words", "pairs")]
    joined = VectorAssembler(inputCols=["words_slots", "pairs_slots"], outputCol="features")
    return Pipeline(stages=[words, pairs, *counted, joined, LogisticRegression(family="binomial", regParam=0.01, maxIter=50)])


def classify_reviews(spark: SparkSession, reviews: DataFrame, root: str, seed: int = 42) -> DataFrame:
    """The ``probability`` that each comment is negative, learned from the ``train`` reviews.

    Stored under ``root``: the ``model``, and a ``report`` of its accuracy on the
    ``test`` reviews beside that of the fixed word list and the share of the commoner class.
    """
    rows = review_parts(reviews, seed).withColumn("text", plain_comment(F.col("comment")))
    train = rows.where("part = 'train'").select("text", F.col("negative").cast("double").alias("label"))
    _classifier().fit(train).write().save(f"{root}/model")

    scored = PipelineModel.load(f"{root}/model").transform(rows).withColumn("probability", vector_to_array("probability")[1])
    scored.select("product_id", "review_pos", "part", "negative", "probability", keyword_flag(F.col("comment")).alias("listed")).write.parquet(f"{root}/reviews")
    judged = spark.read.parquet(f"{root}/reviews")
    share = F.avg(F.col("negative").cast("double"))
    right = lambda guess: F.avg((guess == F.col("negative")).cast("double"))
    judged.where("part = 'test'").agg(
        right(F.col("probability") > 0.5).alias("accuracy"), right(F.col("listed")).alias("word_list"),
        F.greatest(share, 1 - share).alias("commoner_class"), F.count("*").alias("reviews"),
    ).write.parquet(f"{root}/report")
    return judged.drop("listed")


def review_sentiment_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    return classify_reviews(spark, explode_catalog_reviews_job(spark, folder), run_folder(spark, "review_sentiment"))
