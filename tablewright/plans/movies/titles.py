"""Movie titles split into title and year, with titles that several movies share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.session import read_table

YEAR_AT_END = r"\(([0-9]{4})\)[ \t\r\n]*\z"


def clean_titles(movies: DataFrame) -> DataFrame:
    """``clean_title``, ``year`` and whether other movies share the title, in any or in the same year.

    One year in round brackets at the end is taken off, and runs of white space become
    one space. Titles are compared without regard to case.
    """
    year = F.regexp_extract("title", YEAR_AT_END, 1)
    rest = F.regexp_replace("title", YEAR_AT_END, "")
    titles = movies.dropDuplicates(["movie_id"]).select(
        "movie_id", F.trim(F.regexp_replace(rest, r"[ \t\r\n]+", " ")).alias("clean_title"),
        F.when(year != "", year.cast("int")).alias("year"),
    ).withColumn("folded", F.lower("clean_title"))
    shared = lambda *keys: F.count("*").over(Window.partitionBy(*keys)) > 1
    return titles.select(
        "movie_id", "clean_title", "year", shared("folded").alias("title_shared"), shared("folded", "year").alias("same_year_shared")
    )


def movie_title_cleaning_job(spark: SparkSession, folder: str) -> DataFrame:
    return clean_titles(read_table(spark, folder, "movies"))
