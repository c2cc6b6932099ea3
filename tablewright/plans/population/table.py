"""The stored population table and the set-based changes made to it.

``population_rows`` holds the data rows of the published file in file order
(``row_id``); the stored table renames the first two columns, numbers rows
from 1 and keeps every value as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.mutations import Change, contains_ignore_case, delete_where
from tablewright.operators.ordering import global_row_number
from tablewright.session import read_table, run_folder
from tablewright.sources.landing import replace_table
from tablewright.sources.statistics_file import drop_unnamed, read_promoted

COLUMNS = (
    "id", "region_country_area", "population_density_surface_area", "year", "series", "value", "footnotes", "source",
)


def conform_population(rows: DataFrame) -> DataFrame:
    """Rename and order the columns, number rows 1..n in file order, blank NULL footnotes."""
    numbered = global_row_number(rows, ["row_id"], "id")
    return numbered.select(
        F.col("id").cast("int"),
        F.col("region_code").alias("region_country_area"),
        F.col("region_name").alias("population_density_surface_area"),
        "year", "series", "value",
        F.coalesce("footnotes", F.lit("")).alias("footnotes"),
        "source",
    )


def published_rows(spark: SparkSession, path: str) -> DataFrame:
    """The data rows of the published file in ``conform_population``'s columns, numbered in file order.

    The header is the line below the banner; it leaves the second column without a name.
    Saved index columns go. Quoted line breaks make the file one task's work.
    """
    rows = drop_unnamed(read_promoted(spark, path, {1: "Name"}))
    names = ["region_code", "region_name", "year", "series", "value", "footnotes", "source"]
    return rows.toDF(*names).withColumn("row_id", F.monotonically_increasing_id())


def population_reload(spark: SparkSession, path: str, database: str = "statistics", table: str = "population") -> DataFrame:
    """Replace all rows of the stored table by those of the published file at ``path``; returns the table.

    The table ``loads`` of the same database gains the time and the number of records of this load.
    """
    stored = replace_table(spark, database, table, conform_population(published_rows(spark, path)))
    report = stored.agg(F.lit(table).alias("table_name"), F.current_timestamp().alias("loaded_at"), F.count("*").alias("records"))
    report.write.mode("append").format("parquet").saveAsTable(f"{database}.loads")
    return stored


def search_filters(region: str | None = None, year: str | None = None, series: str | None = None) -> list[Column]:
    """Filters of a search: region and series contain the text ignoring case
    (``%`` and ``_`` act as wildcards), year equals the text; empty arguments
    are ignored."""
    conds = []
    if region:
        conds.append(contains_ignore_case(F.col("region_country_area"), region))
    if year:
        conds.append(F.col("year") == year)
    if series:
        conds.append(contains_ignore_case(F.col("series"), series))
    return conds


def search_page(
    table: DataFrame,
    region: str | None = None,
    year: str | None = None,
    series: str | None = None,
    limit: int = 100,
    offset: int = 0,
) -> DataFrame:
    """Rows ``offset + 1 .. offset + limit`` of the matching rows in ascending id."""
    if not 1 <= limit <= 1000:
        raise ValueError("limit must be between 1 and 1000")
    if offset < 0:
        raise ValueError("offset must be >= 0")
    matched = table
    for c in search_filters(region, year, series):
        matched = matched.where(c)
    return matched.orderBy("id").offset(offset).limit(limit)


def delete_matching(
    table: DataFrame,
    region: str | None = None,
    year: str | None = None,
    series: str | None = None,
    delete_all: bool = False,
) -> Change:
    return delete_where(table, search_filters(region, year, series), delete_all)


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    return conform_population(read_table(spark, folder, "population_rows"))


def population_search_page_job(spark: SparkSession, folder: str) -> DataFrame:
    return search_page(_stored(spark, folder), region="1", year="2020", series="POPULATION", limit=50, offset=10)


def population_delete_where_job(spark: SparkSession, folder: str) -> DataFrame:
    """Delete rows of 2015 whose series mentions males; write the rest to a new folder."""
    change = delete_matching(_stored(spark, folder), year="2015", series="males")
    change.table.write.parquet(run_folder(spark, "population_remaining"))
    return change.report
