"""Adding a later delivery of ratings to the stored movie warehouse."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.ordering import global_row_number
from tablewright.plans.movies.warehouse import fact_ratings, movie_warehouse_build
from tablewright.session import read_table, run_folder

#: 2020-01-01 00:00 UTC.
CUTOFF = 1_577_836_800
_FACT = ["user_id", "movie_id", "rating", "rated_at"]


def _new_members(arrived: DataFrame, stored: DataFrame, id_column: str, key: str) -> DataFrame:
    """Rows of ``arrived`` whose id ``stored`` lacks, with the next keys after its highest one, by ascending id."""
    highest = stored.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    new = arrived.dropDuplicates([id_column]).join(stored.select(id_column), id_column, "left_anti")
    return global_row_number(new, [id_column], key).withColumn(key, (F.col(key) + highest).cast("bigint")).select(stored.columns)


def append_delivery(spark: SparkSession, ratings: DataFrame, movies: DataFrame, root: str) -> DataFrame:
    """Extend the warehouse that ``movie_warehouse_build`` wrote under ``root``; existing keys and facts stay as they are.

    New movies and users get the next keys, and the fact table gains the ratings that
    it lacks, so the same delivery once more adds nothing, also after a run that broke
    off. Returns a row for each user of the warehouse: ``user_id``, ``user_key``,
    ``facts_before`` and ``facts_added``.
    """
    delivery = f"{root}/deliveries/{uuid.uuid4().hex}"
    for name, arrived, id_column, key in (("dim_movie", movies, "movie_id", "movie_key"), ("dim_user", ratings, "user_id", "user_key")):
        _new_members(arrived, spark.read.parquet(f"{root}/{name}"), id_column, key).write.parquet(f"{delivery}/{name}")
        spark.read.parquet(f"{delivery}/{name}").write.mode("append").parquet(f"{root}/{name}")
    users, known_movies = (spark.read.parquet(f"{root}/{name}") for name in ("dim_user", "dim_movie"))

    stored = spark.read.parquet(f"{root}/fact_ratings")
    arrived = fact_ratings(ratings, users, known_movies)
    arrived.join(stored.select(_FACT), _FACT, "left_anti").write.parquet(f"{delivery}/facts")
    added = spark.read.parquet(f"{delivery}/facts")
    both = stored.select("user_id", F.lit(0).alias("new")).union(added.select("user_id", F.lit(1)))
    counts = both.groupBy("user_id").agg(F.count_if(F.col("new") == 0).alias("facts_before"), F.sum("new").alias("facts_added"))
    none = F.lit(0).cast("bigint")
    users.join(counts, "user_id", "left").select(
        "user_id", "user_key", F.coalesce("facts_before", none).alias("facts_before"), F.coalesce("facts_added", none).alias("facts_added")
    ).write.parquet(f"{delivery}/report")
    added.sortWithinPartitions("rating_year").write.mode("append").partitionBy("rating_year").parquet(f"{root}/fact_ratings")
    return spark.read.parquet(f"{delivery}/report")


def movie_warehouse_append_job(spark: SparkSession, folder: str, cutoff: int = CUTOFF) -> DataFrame:
    """Build the warehouse from the ratings before ``cutoff`` (epoch seconds), then add the delivery of all ratings."""
    ratings, movies, root = read_table(spark, folder, "movie_ratings"), read_table(spark, folder, "movies"), run_folder(spark, "movie_append")
    movie_warehouse_build(spark, ratings.where(F.col("rated_ts") < cutoff), movies, root)
    return append_delivery(spark, ratings, movies, root)
