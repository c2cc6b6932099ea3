"""Published statistics as numbers, each from its newest revision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import read_table, run_folder

#: What the publisher writes where a figure isn't known.
MISSING = ".."


def published_number(value: str) -> Column:
    """The number that the text ``value`` states, with commas between thousands; null for any other text."""
    plain = F.replace(F.regexp_replace(value, r"^\s+|\s+$", ""), F.lit(","), F.lit(""))
    return F.when(F.rlike(plain, F.lit(r"^-?[0-9]+(\.[0-9]+)?\z")), plain.cast("double"))


def unreadable_values(rows: DataFrame) -> DataFrame:
    """Rows whose value is neither a number nor marked as missing."""
    missing = F.regexp_replace("value", r"^\s+|\s+$", "").eqNullSafe(F.lit(MISSING))
    return rows.where(published_number("value").isNull() & ~missing)


def population_latest_values(rows: DataFrame) -> DataFrame:
    """For each region, year and series the number of its newest revision that has one.

    Equal revisions are decided by the higher ``row_id``; a source that names no
    revision is older than any. ``revisions`` counts the revisions with a number.
    """
    revision = F.regexp_extract("source", "([0-9]{4}) revision", 1).try_cast("int")
    numbers = rows.select("row_id", "region_code", "year", "series", published_number("value").alias("value"), revision.alias("revision")).where("value is not null")
    newest = F.max_by(F.struct("value", "revision"), F.struct(F.coalesce("revision", F.lit(-1)), "row_id"))
    return numbers.groupBy("region_code", "year", "series").agg(newest.alias("newest"), F.count_distinct("revision").alias("revisions")).select(
        "region_code", "year", "series", "newest.value", "newest.revision", "revisions"
    )


def population_latest_values_job(spark: SparkSession, folder: str) -> DataFrame:
    """The latest values; rows with an unreadable value are listed in a new folder."""
    rows = read_table(spark, folder, "population_rows")
    unreadable_values(rows).write.parquet(run_folder(spark, "population_unreadable"))
    return population_latest_values(rows)
