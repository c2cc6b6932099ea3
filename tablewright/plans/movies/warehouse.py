"""Movie-rating star schema and its reports.

``movies`` is the movie list (ids unique, titles not cleaned); ``movie_ratings``
holds one row per rating event in epoch seconds, where a user may re-rate a
movie later and a few rows repeat verbatim. The fact keeps re-ratings and drops
verbatim repeats and ratings of unknown movies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.ordering import global_row_number, rank_by_count, small_row_number
from tablewright.session import output_path, read_table


class DuplicateKeyError(ValueError):
    """A dimension's natural key repeats, so surrogate keys would be ambiguous."""


def require_unique(df: DataFrame, key: str) -> None:
    repeated = df.groupBy(key).count().where(F.col("count") > 1).select(key).limit(10).collect()
    if repeated:
        raise DuplicateKeyError(f"{key} repeats: {[r[key] for r in repeated]}")


def dim_movie(movies: DataFrame) -> DataFrame:
    """One keyed row per movie id; ``movie_key`` follows ascending ``movie_id``.

    The movie list does not grow with rating volume, so the numbering runs on
    one ordered partition.
    """
    distinct = movies.dropDuplicates(["movie_id"]).select("movie_id", "title", "genres")
    keyed = small_row_number(distinct, ["movie_id"], "movie_key")
    return keyed.select(F.col("movie_key").cast("bigint"), "movie_id", "title", "genres")


def dim_user(ratings: DataFrame) -> DataFrame:
    """One keyed row per user who rated anything; ``user_key`` follows ascending ``user_id``.

    Users grow with the data, so keys come from range-partitioned numbering.
    """
    users = ratings.select("user_id").distinct()
    keyed = global_row_number(users, ["user_id"], "user_key")
    return keyed.select(F.col("user_key").cast("bigint"), "user_id")


def rated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Distinct ratings of known movies with title, genres and UTC date parts.

    Verbatim repeats are removed on the full row, which shuffles evenly even
    when one user rates a great deal. The movie list is small and joins by
    broadcast when its measured size allows.
    """
    rated_at = F.timestamp_seconds("rated_ts")
    return ratings.dropDuplicates().join(movies.select("movie_id", "title", "genres"), "movie_id").select(
        "user_id", "movie_id", "rating",
        rated_at.alias("rated_at"),
        F.to_date(rated_at).alias("rating_date"),
        F.month(rated_at).alias("rating_month"),
        F.year(rated_at).alias("rating_year"),
        "title", "genres",
    )


def fact_ratings(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """The rating fact: ``rated_movies`` with the surrogate keys of both dimensions.

    The join to the user dimension is a shuffle join; adaptive execution splits
    the partition of a user who rates a great deal.
    """
    facts = rated_movies(ratings, movies).join(movies.select("movie_id", "movie_key"), "movie_id")
    return facts.join(users.select("user_id", "user_key"), "user_id").select(
        "user_key", "movie_key", "user_id", "movie_id", "rating", "rated_at",
        "rating_date", "rating_month", "rating_year", "title", "genres",
    )


def _mean2(c: str) -> Column:
    """Mean rounded to 2 decimals, halves away from zero, computed exactly."""
    exact = F.try_divide(F.sum(F.col(c).cast("decimal(12,1)")), F.count(c).cast("decimal(20,0)"))
    return F.round(exact, 2).cast("double")


def top_rated_movies(fact: DataFrame, min_ratings: int = 50, k: int = 10) -> DataFrame:
    per = fact.groupBy("movie_id").agg(
        F.first("title").alias("title"), _mean2("rating").alias("avg_rating"), F.count(F.lit(1)).alias("rating_count")
    )
    return per.where(F.col("rating_count") >= min_ratings).orderBy(
        F.col("avg_rating").desc(), F.col("rating_count").desc(), "movie_id"
    ).limit(k)


def most_rated_movies(fact: DataFrame, k: int = 10) -> DataFrame:
    per = fact.groupBy("movie_id").agg(F.first("title").alias("title"), F.count(F.lit(1)).alias("rating_count"))
    return per.orderBy(F.col("rating_count").desc(), "movie_id").limit(k)


def genre_ratings(fact: DataFrame) -> DataFrame:
    """Mean and count per genre, each rating counting once per listed genre.

    Ratings are summed per movie first; only the per-movie totals are split
    into genres and re-aggregated, so the rating rows are never multiplied.
    """
    per_movie = fact.groupBy("movie_id", "genres").agg(
        F.sum(F.col("rating").cast("decimal(12,1)")).alias("total"), F.count(F.lit(1)).alias("n")
    )
    per_genre = per_movie.select(F.explode(F.split("genres", r"\|")).alias("genre"), "total", "n").groupBy("genre").agg(
        F.sum("total").alias("total"), F.sum("n").alias("rating_count")
    )
    avg = F.round(F.try_divide(F.col("total"), F.col("rating_count").cast("decimal(20,0)")), 2).cast("double")
    return per_genre.select("genre", avg.alias("avg_rating"), "rating_count")


def monthly_rating_trend(fact: DataFrame) -> DataFrame:
    return fact.groupBy("rating_year", "rating_month").agg(
        F.count(F.lit(1)).alias("rating_count"), _mean2("rating").alias("avg_rating")
    )


def user_rating_rank(fact: DataFrame) -> DataFrame:
    """``RANK()`` of users by number of ratings (ties share a rank, then a gap)."""
    per_user = fact.groupBy("user_id").agg(F.count(F.lit(1)).alias("rating_count"))
    ranked = rank_by_count(per_user, "rating_count", "user_rank")
    return ranked.select("user_id", "rating_count", F.col("user_rank").cast("bigint"))


def build_star(ratings: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    movie_dim = dim_movie(movies)
    user_dim = dim_user(ratings)
    return movie_dim, user_dim, fact_ratings(ratings, user_dim, movie_dim)


def movie_warehouse_build(spark: SparkSession, ratings: DataFrame, movies: DataFrame, root: str) -> DataFrame:
    """Write the star schema under ``root``, replacing earlier tables.

    Checks movie ids are unique, writes both dimensions with surrogate keys and
    the fact partitioned by ``rating_year``. Returns rows written per table and
    per fact partition.
    """
    require_unique(movies, "movie_id")
    movie_dim = dim_movie(movies)
    movie_dim.write.mode("overwrite").parquet(f"{root}/dim_movie")
    user_dim = dim_user(ratings)
    user_dim.write.mode("overwrite").parquet(f"{root}/dim_user")
    written_movies = spark.read.parquet(f"{root}/dim_movie")
    written_users = spark.read.parquet(f"{root}/dim_user")
    fact = fact_ratings(ratings, written_users, written_movies)
    fact.sortWithinPartitions("rating_year").write.mode("overwrite").partitionBy("rating_year").parquet(
        f"{root}/fact_ratings"
    )
    written_fact = spark.read.parquet(f"{root}/fact_ratings")
    totals = spark.createDataFrame(
        [("dim_movie", written_movies.count()), ("dim_user", written_users.count())],
        "output_name string, rows_written bigint",
    )
    per_year = written_fact.groupBy("rating_year").agg(F.count(F.lit(1)).alias("rows_written"))
    fact_total = per_year.agg(F.lit("fact_ratings").alias("output_name"), F.sum("rows_written").cast("bigint").alias("rows_written"))
    partitions = per_year.select(
        F.concat(F.lit("fact_ratings/rating_year="), F.col("rating_year").cast("string")).alias("output_name"),
        F.col("rows_written").cast("bigint"),
    )
    return totals.unionByName(fact_total).unionByName(partitions)


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "movie_ratings"), read_table(spark, folder, "movies")


def _fact(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of known movies, for reports that need no surrogate keys."""
    ratings, movies = _inputs(spark, folder)
    return rated_movies(ratings, movies)


def dim_movie_job(spark, folder):
    return dim_movie(read_table(spark, folder, "movies"))


def dim_user_job(spark, folder):
    return dim_user(read_table(spark, folder, "movie_ratings"))


def fact_ratings_job(spark, folder):
    ratings, movies = _inputs(spark, folder)
    return build_star(ratings, movies)[2]


def top_rated_movies_job(spark, folder):
    return top_rated_movies(_fact(spark, folder))


def most_rated_movies_job(spark, folder):
    return most_rated_movies(_fact(spark, folder))


def genre_ratings_job(spark, folder):
    return genre_ratings(_fact(spark, folder))


def monthly_rating_trend_job(spark, folder):
    return monthly_rating_trend(_fact(spark, folder))


def user_rating_rank_job(spark, folder):
    return user_rating_rank(_fact(spark, folder))


def movie_warehouse_build_job(spark, folder):
    ratings, movies = _inputs(spark, folder)
    return movie_warehouse_build(spark, ratings, movies, output_path(spark, "movie_warehouse"))
