"""Catalogue ingestion and the one-row dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import NEGATIVE_WORDS
from tablewright.sources import catalog_feed as feed
from tablewright.sources.delimited import write_header_csv
from tablewright.session import output_path


def catalog_ingest(spark: SparkSession, pages: DataFrame, root: str) -> DataFrame:
    """Read every page of every feed, write the flat products, the reviews and a CSV export.

    Fails before writing anything when a feed is missing a page. Returns one row
    per written table with its row count.
    """
    feed.require_complete(pages)
    products = feed.catalog_products(pages).persist()
    try:
        flat = feed.flat_products(products)
        flat.write.mode("overwrite").parquet(f"{root}/products")
        feed.explode_reviews(products).write.mode("overwrite").parquet(f"{root}/reviews")
    finally:
        products.unpersist()
    written_products = spark.read.parquet(f"{root}/products")
    write_header_csv(written_products, f"{root}/products_csv")
    counts = [
        ("products", written_products.count()),
        ("reviews", spark.read.parquet(f"{root}/reviews").count()),
    ]
    return spark.createDataFrame(counts, "output_name string, rows_written bigint")


def catalog_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    return catalog_ingest(spark, feed.read_pages(spark, folder), output_path(spark, "catalog"))


def business_kpis(products: DataFrame, low_stock: int = 10) -> DataFrame:
    """One row of catalogue figures, from one pass over the distinct products.

    Review figures come from each product's nested review list with array
    functions, so reviews are never exploded or shuffled.
    """
    reviews = F.coalesce(F.col(feed.REVIEWS_FIELD), F.array())
    rated = F.filter(reviews, lambda r: r["rating"].isNotNull())
    negative = F.filter(
        reviews,
        lambda r: F.coalesce(
            F.exists(F.array(*[F.lit(w) for w in NEGATIVE_WORDS]), lambda w: F.lower(r["comment"]).contains(w)),
            F.lit(False),
        ),
    )
    per = products.select(
        "category", "brand", "price", "stock", "discountPercentage", "rating",
        F.size(reviews).alias("n_reviews"),
        F.size(rated).alias("n_rated"),
        F.aggregate(rated, F.lit(0).cast("bigint"), lambda acc, r: acc + r["rating"]).alias("rating_sum"),
        F.size(negative).alias("n_negative"),
    )
    mean_review = F.col("rating_sum") / F.when(F.col("n_rated") > 0, F.col("n_rated"))
    top_category = (
        products.where(F.col("category").isNotNull()).groupBy("category").count()
        .orderBy(F.col("count").desc(), "category").limit(1).select("category").scalar()
    )
    return per.agg(
        F.sum(F.col("price") * F.col("stock")).alias("inventory_value"),
        F.avg("discountPercentage").alias("mean_discount"),
        F.count_if(F.col("stock") < low_stock).alias("restock_count"),
        F.avg("price").alias("mean_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.count(F.lit(1)).alias("product_count"),
        F.sum("n_reviews").alias("review_count"),
        F.avg("rating").alias("mean_product_rating"),
        F.try_divide(F.sum("rating_sum"), F.sum("n_rated")).alias("mean_review_rating"),
        F.count_if(F.col("n_reviews") > 0).alias("reviewed_products"),
        F.count_if(F.col("n_reviews") == 0).alias("unreviewed_products"),
        (F.sum("n_reviews") / F.count(F.lit(1))).alias("reviews_per_product"),
        F.try_divide(F.sum("n_negative") * 100.0, F.sum("n_reviews")).alias("negative_review_pct"),
        F.avg(F.abs(F.col("rating") - mean_review)).alias("mean_abs_rating_gap"),
        F.count_distinct("category").alias("category_count"),
        F.count_distinct("brand").alias("brand_count"),
    ).withColumn("top_category", top_category)


def business_kpis_job(spark: SparkSession, folder: str) -> DataFrame:
    fields = ("category", "brand", "price", "stock", "discountPercentage", "rating", feed.REVIEWS_FIELD)
    return business_kpis(feed.catalog_products(feed.read_pages(spark, folder), fields))
