"""Movie recommendations from users' ratings.

A rating is explained by the mean of all ratings, how far the movie and the user lie
from it, and the product of learned taste factors for what is left. The movie list doesn't
grow with the ratings, so the movies' factors travel to every task, where each user's
best movies are chosen; pairs of users and movies are never stored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.splits import hash_fraction
from tablewright.plans.movies.warehouse import dim_movie, dim_user
from tablewright.session import read_table, run_folder

#: Ratings by which the mean of a movie's or a user's few ratings is drawn towards the common one.
SHRINK = 10
#: Movies whose factors are sent to the tasks: at most about 100 MB.
MAX_MOVIES = 500_000


def latest_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``user_key``, ``movie_key`` and ``rating``: each user's last rating of every known movie, of equal times the higher."""
    last = ratings.groupBy("user_id", "movie_id").agg(F.max(F.struct("rated_ts", "rating")).alias("last"))
    known = last.join(dim_movie(movies).select("movie_id", "movie_key"), "movie_id").join(dim_user(ratings), "user_id")
    return known.select("user_id", F.col("user_key").cast("int"), F.col("movie_key").cast("int"), "last.rating")


@dataclass
class TasteModel:
    mean: float
    movies: DataFrame  # movie_key, movie_offset
    users: DataFrame  # user_key, user_offset
    factors: ALSModel

    @classmethod
    def fit(cls, rated: DataFrame, rank: int = 8, penalty: float = 0.2, seed: int = 7) -> TasteModel:
        mean = rated.agg(F.avg("rating")).first()[0] or 0.0
        offset = lambda x: F.sum(x) / (F.count("*") + SHRINK)
        movies = rated.groupBy("movie_key").agg(offset(F.col("rating") - mean).alias("movie_offset"))
        rest = rated.join(movies, "movie_key").withColumn("rest", F.col("rating") - mean - F.col("movie_offset"))
        users = rest.groupBy("user_key").agg(offset(F.col("rest")).alias("user_offset"))
        left = rest.join(users, "user_key").select("user_key", "movie_key", (F.col("rest") - F.col("user_offset")).alias("rest"))
        als = ALS(rank=rank, maxIter=8, regParam=penalty, userCol="user_key", itemCol="movie_key", ratingCol="rest", seed=seed)
        return cls(mean, movies, users, als.fit(left))

    def save(self, path: str) -> None:
        self.movies.withColumn("mean", F.lit(self.mean)).write.parquet(f"{path}/movies")
        self.users.write.parquet(f"{path}/users")
        self.factors.save(f"{path}/factors")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TasteModel:
        movies = spark.read.parquet(f"{path}/movies")
        return cls(movies.first()["mean"], movies.drop("mean"), spark.read.parquet(f"{path}/users"), ALSModel.load(f"{path}/factors"))

    def predict(self, pairs: DataFrame) -> DataFrame:
        """``pairs`` (``user_key``, ``movie_key``) with ``score``; an unknown user or movie counts as an average one."""
        zero = lambda c: F.coalesce(F.nanvl(F.col(c), F.lit(None).cast("double")), F.lit(0.0))
        scored = self.factors.transform(pairs.join(self.movies, "movie_key", "left").join(self.users, "user_key", "left"))
        score = self.mean + zero("movie_offset") + zero("user_offset") + zero("prediction")
        return scored.select(*pairs.columns, score.alias("score"))

    def best(self, rated: DataFrame, k: int = 10) -> DataFrame:
        """``user_key``, ``rank``, ``movie_key`` and ``score``: for each user the ``k`` best of the movies that others have rated.

        ``rated`` has the movies that each user knows; equal scores rank by ``movie_key``.
        """
        known = self.movies.join(self.factors.itemFactors.withColumnRenamed("id", "movie_key"), "movie_key").orderBy("movie_key")
        if known.count() > MAX_MOVIES:
            raise ValueError(f"more than {MAX_MOVIES} movies; recommend within parts of the catalogue")
        table = known.toPandas()
        shared = rated.sparkSession.sparkContext.broadcast((table.movie_key.to_numpy(), table.movie_offset.to_numpy() + self.mean, np.stack(table.features.to_numpy()) if len(table) else np.zeros((0, 1))))
        # A user's list of movies has at most as many entries as there are movies.
        users = rated.groupBy("user_key").agg(F.collect_set("movie_key").alias("seen")).join(self.users, "user_key")
        users = users.join(self.factors.userFactors.withColumnRenamed("id", "user_key"), "user_key")

        def choose(batches):
            keys, offsets, factors = shared.value
            for batch in batches:
                rows = []
                for user, seen, offset, taste in zip(batch.user_key, batch.seen, batch.user_offset, batch.features):
                    scores = offsets + offset + factors @ np.asarray(taste, float)
                    scores[np.searchsorted(keys, np.asarray(seen))] = -np.inf
                    order = np.argsort(-scores, kind="stable")[:k]
                    rows += [(user, rank, keys[i], scores[i]) for rank, i in enumerate(order, 1) if scores[i] > -np.inf]
                yield pd.DataFrame(rows, columns=["user_key", "rank", "movie_key", "score"])

        return users.mapInPandas(choose, "user_key int, rank int, movie_key int, score double")


def recommend_movies(spark: SparkSession, ratings: DataFrame, movies: DataFrame, root: str) -> DataFrame:
    """``user_id``, ``rank``, ``movie_id``, ``title`` and ``score``: ten movies for every user with a rating.

    Stored under ``root``: the ``model``, and a ``report`` with the errors of a model fitted
    without a fifth of the ratings, and of their mean, on that fifth.
    """
    latest_ratings(ratings, movies).write.parquet(f"{root}/rated")
    rated = spark.read.parquet(f"{root}/rated")
    kept_out = hash_fraction(F.concat_ws("-", "user_key", "movie_key"), 3) < 0.2
    trial = TasteModel.fit(rated.where(~kept_out))
    error = lambda c: F.sqrt(F.avg((F.col("rating") - c) ** 2))
    tested = trial.predict(rated.where(kept_out).select("user_key", "movie_key", "rating"))
    tested.agg(error(F.col("score")).alias("rmse"), error(F.lit(trial.mean)).alias("mean_rmse"), F.count("*").alias("ratings")).write.parquet(f"{root}/report")

    TasteModel.fit(rated).save(f"{root}/model")
    best = TasteModel.load(spark, f"{root}/model").best(rated)
    titles = dim_movie(movies).select(F.col("movie_key").cast("int"), "movie_id", "title")
    users = rated.select("user_key", "user_id").distinct()
    return best.join(titles, "movie_key").join(users, "user_key").select("user_id", "rank", "movie_id", "title", "score")


def movie_recommendations_job(spark: SparkSession, folder: str) -> DataFrame:
    return recommend_movies(spark, read_table(spark, folder, "movie_ratings"), read_table(spark, folder, "movies"), run_folder(spark, "recommendations"))
