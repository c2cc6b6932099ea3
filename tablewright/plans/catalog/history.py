"""How products' prices and stocks change between fetches of the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.session import read_table


def product_states(pages: DataFrame) -> DataFrame:
    """``product_id``, ``fetch_id``, ``fetched_at`` (when the fetch began), ``price`` and ``stock`` of every product in every fetch.

    Where a fetch lists a product repeatedly, the last page's last entry counts.
    """
    began = pages.groupBy("fetch_id").agg(F.min("fetched_at").alias("fetched_at"))
    listed = pages.select("fetch_id", "page_no", "page_id", F.posexplode("products").alias("place", "product")).where("product.id is not null")
    state = F.max_by(F.struct("product.price", "product.stock"), F.struct("page_no", "page_id", "place")).alias("state")
    states = listed.groupBy(F.col("product.id").alias("product_id"), "fetch_id").agg(state)
    return states.join(began, "fetch_id").select("product_id", "fetch_id", "fetched_at", "state")


def catalog_price_history(pages: DataFrame) -> DataFrame:
    """A row for each fetch in which a product's price or stock differs from the last earlier fetch that lists it."""
    before = F.lag("state").over(Window.partitionBy("product_id").orderBy("fetched_at", "fetch_id"))
    changed = product_states(pages).withColumn("before", before).where("before is not null and not (before <=> state)")
    return changed.select(
        "product_id", "fetch_id", F.col("fetched_at").alias("changed_at"), F.col("before.price").alias("previous_price"), "state.price",
        F.col("before.stock").alias("previous_stock"), "state.stock",
    )


def stock_runout_forecast(pages: DataFrame) -> DataFrame:
    """For each product its last known stock, the units sold between fetches, and the days that the stock lasts at that pace.

    A fall in stock is a sale, a rise a delivery. Products that never sold, or were seen once, have no ``days_left``.
    """
    known = product_states(pages).where("state.stock is not null").select("product_id", "fetch_id", "fetched_at", "state.stock")
    before = F.lag("stock").over(Window.partitionBy("product_id").orderBy("fetched_at", "fetch_id"))
    sold = F.greatest(F.coalesce(before.cast("bigint") - F.col("stock"), F.lit(0)), F.lit(0))
    days = (F.unix_micros(F.max("fetched_at").cast("timestamp")) - F.unix_micros(F.min("fetched_at").cast("timestamp"))) / 86_400_000_000
    products = known.withColumn("sold", sold).groupBy("product_id").agg(
        F.max("fetched_at").alias("last_seen_at"), F.max_by("stock", F.struct("fetched_at", "fetch_id")).alias("stock"),
        F.sum("sold").alias("units_sold"), days.alias("days_observed"),
    )
    left = F.greatest(F.col("stock"), F.lit(0)) / (F.col("units_sold") / F.col("days_observed"))
    return products.withColumn("days_left", F.when((F.col("units_sold") > 0) & (F.col("days_observed") > 0), left))


def stock_runout_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return stock_runout_forecast(read_table(spark, folder, "catalog_fetches"))


def catalog_price_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_price_history(read_table(spark, folder, "catalog_fetches"))
