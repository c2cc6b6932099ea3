"""Catalogue review reports.

Reviews are nested inside each product, so "reviews joined to their product"
needs no join: ``enriched_reviews`` explodes each distinct product's review list
while carrying the product columns the reports use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.numeric import round_half_even
from tablewright.functions.text import NEGATIVE_WORDS, keyword_flag
from tablewright.operators.ordering import small_row_number, top_k_with_ties
from tablewright.sources import catalog_feed as feed

PRODUCT_COLUMNS = ("title", "category", "brand", "price", "rating", "returnPolicy", "warrantyInformation")


def enriched_reviews(products: DataFrame) -> DataFrame:
    """One row per review with its product's columns; the product's listed rating
    is ``product_rating`` and the review's own is ``rating``. Product columns that
    ``products`` does not hold are left out."""
    held = [c for c in PRODUCT_COLUMNS if c in products.columns]
    return products.select(
        F.col("id").alias("product_id"),
        *[F.col(c).alias("product_rating") if c == "rating" else F.col(c) for c in held],
        F.posexplode(feed.REVIEWS_FIELD).alias("review_pos", "review"),
    ).select("*", "review.*").drop("review")


def _products(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    """Products with their id, reviews and the named fields."""
    return feed.catalog_products(feed.read_pages(spark, folder), (feed.REVIEWS_FIELD, *fields))


def explode_catalog_reviews_job(spark: SparkSession, folder: str) -> DataFrame:
    return feed.explode_reviews(_products(spark, folder))


def _timed(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("ts", feed.review_time("date")).where(F.col("ts").isNotNull())


def monthly_review_trend(reviews: DataFrame) -> DataFrame:
    return _timed(reviews).groupBy(F.date_format("ts", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("mean_rating")
    )


def cumulative_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews per UTC day and running total; the per-day table is bounded by the calendar."""
    daily = _timed(reviews).groupBy(F.to_date("ts").alias("review_date")).agg(
        F.count(F.lit(1)).alias("daily_count")
    )
    running = Window.orderBy("review_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("cumulative_count", F.sum("daily_count").over(running))


def review_activity_heatmap(reviews: DataFrame) -> DataFrame:
    """Reviews per weekday (Monday = 1) and UTC hour; all 168 cells present."""
    counts = _timed(reviews).groupBy(
        (F.weekday("ts") + 1).alias("weekday_no"), F.hour("ts").alias("hour")
    ).agg(F.count(F.lit(1)).alias("review_count"))
    cells = reviews.sparkSession.range(7 * 24).select(
        (F.floor(F.col("id") / 24) + 1).cast("int").alias("weekday_no"), (F.col("id") % 24).cast("int").alias("hour")
    )
    names = F.element_at(
        F.array(*[F.lit(d) for d in ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")]),
        F.col("weekday_no"),
    )
    return cells.join(counts, ["weekday_no", "hour"], "left").select(
        "weekday_no", names.alias("weekday"), "hour", F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count")
    )


def negative_review_flags(reviews: DataFrame, words=NEGATIVE_WORDS) -> DataFrame:
    flagged = reviews.withColumn("negative", keyword_flag(F.col("comment"), words))
    return flagged.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("review_count"), F.count_if("negative").alias("negative_count")
    ).withColumn("negative_pct", F.col("negative_count") * 100.0 / F.col("review_count"))


def reviews_per_product(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("product_id").agg(
        F.count("rating").alias("rating_count"),
        F.avg("rating").alias("mean_rating"),
        F.stddev_samp("rating").alias("std_rating"),
        F.count("comment").alias("comment_count"),
    ).withColumn("std_rating", F.when(F.col("rating_count") >= 2, F.col("std_rating")))


def rating_comparison(enriched: DataFrame) -> DataFrame:
    """Listed rating against the mean review rating, per product with both."""
    per = enriched.groupBy("product_id").agg(
        F.first("product_rating").alias("product_rating"),
        F.avg("rating").alias("mean_review_rating"),
        F.first("price").alias("price"),
        F.first("title").alias("title"),
    ).where(F.col("mean_review_rating").isNotNull() & F.col("product_rating").isNotNull())
    return per.withColumn(
        "rating_diff", round_half_even(F.col("product_rating") - F.col("mean_review_rating"), 2)
    )


def rating_discrepancies(enriched: DataFrame, gap: float = 1.0, k: int = 5) -> DataFrame:
    """Products whose listed rating most exceeds their reviews (top k with ties)."""
    big = rating_comparison(enriched).where(F.abs("rating_diff") > gap)
    return top_k_with_ties(big, "rating_diff", k).select(
        "product_id", "title", "product_rating", "mean_review_rating", "rating_diff"
    )


def category_performance(enriched: DataFrame) -> DataFrame:
    per = enriched.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.avg("rating").alias("avg_review_rating"),
        F.avg("price").alias("avg_price"),
        F.count(F.lit(1)).alias("review_count"),
    )
    ranked = small_row_number(per, [F.col("avg_review_rating").desc_nulls_last(), "category"], "rating_rank")
    return ranked.withColumn("rating_rank", F.col("rating_rank").cast("int"))


def brand_performance(enriched: DataFrame, min_reviews: int = 0) -> DataFrame:
    per = enriched.where(F.col("brand").isNotNull()).groupBy("brand").agg(
        F.avg("rating").alias("avg_rating"),
        F.count("rating").alias("review_count"),
        F.avg("price").alias("avg_price"),
    )
    return per.where(F.col("review_count") >= min_reviews) if min_reviews > 0 else per


def top_brands_by_rating(enriched: DataFrame, min_reviews: int = 5, k: int = 10) -> DataFrame:
    return brand_performance(enriched, min_reviews).orderBy(F.col("avg_rating").desc_nulls_last(), "brand").limit(k)


def most_reviewed_products(enriched: DataFrame, k: int = 10) -> DataFrame:
    per = enriched.groupBy("product_id").agg(F.first("title").alias("title"), F.count(F.lit(1)).alias("review_count"))
    return per.orderBy(F.col("review_count").desc(), "product_id").limit(k)


def policy_impact(enriched: DataFrame) -> DataFrame:
    """Mean review rating and reviewed products per return policy and per warranty."""

    def by(dim: str) -> DataFrame:
        return enriched.where(F.col(dim).isNotNull()).groupBy(F.col(dim).alias("value")).agg(
            F.avg("rating").alias("avg_rating"), F.count_distinct("product_id").alias("product_count")
        ).select(F.lit(dim).alias("dimension"), "value", "avg_rating", "product_count")

    return by("returnPolicy").unionByName(by("warrantyInformation"))


def policy_warranty_matrix(enriched: DataFrame, k: int = 5) -> DataFrame:
    """Mean review rating per (return policy, warranty), for the k warranties with
    the highest mean over all policies, empty cells counted as 0."""
    both = enriched.where(F.col("returnPolicy").isNotNull() & F.col("warrantyInformation").isNotNull())
    cells = both.groupBy("returnPolicy", "warrantyInformation").agg(F.avg("rating").alias("mean_rating"))
    warranties = both.agg(F.sort_array(F.collect_set("warrantyInformation"))).scalar()
    grid = both.select("returnPolicy").distinct().select(
        "returnPolicy", F.explode(warranties).alias("warrantyInformation")
    )
    full = grid.join(cells, ["returnPolicy", "warrantyInformation"], "left").select(
        "returnPolicy", "warrantyInformation", F.coalesce("mean_rating", F.lit(0.0)).alias("mean_rating")
    )
    top = (
        full.groupBy("warrantyInformation").agg(F.avg("mean_rating").alias("col_mean"))
        .orderBy(F.col("col_mean").desc(), "warrantyInformation").limit(k).select("warrantyInformation")
    )
    return full.join(F.broadcast(top), "warrantyInformation", "left_semi").select(
        "returnPolicy", "warrantyInformation", "mean_rating"
    )


def top_reviewers(reviews: DataFrame, min_reviews: int = 3, k: int = 10) -> DataFrame:
    per = reviews.where(F.col("reviewerName").isNotNull()).groupBy("reviewerName").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("rating").alias("mean_rating")
    )
    return per.where(F.col("review_count") >= min_reviews).orderBy(F.col("review_count").desc(), "reviewerName").limit(k)


def most_negative_products(enriched: DataFrame, k: int = 5, words=NEGATIVE_WORDS) -> DataFrame:
    neg = enriched.where(keyword_flag(F.col("comment"), words))
    per = neg.groupBy("title").agg(F.count(F.lit(1)).alias("negative_reviews"))
    return per.orderBy(F.col("negative_reviews").desc(), F.col("title").asc_nulls_last()).limit(k)


def _reviews(spark, folder):
    return feed.explode_reviews(_products(spark, folder))


def _enriched(spark, folder, *fields):
    return enriched_reviews(_products(spark, folder, *fields))


def monthly_review_trend_job(spark, folder):
    return monthly_review_trend(_reviews(spark, folder))


def cumulative_reviews_job(spark, folder):
    return cumulative_reviews(_reviews(spark, folder))


def review_activity_heatmap_job(spark, folder):
    return review_activity_heatmap(_reviews(spark, folder))


def negative_review_flags_job(spark, folder):
    return negative_review_flags(_reviews(spark, folder))


def reviews_per_product_job(spark, folder):
    return reviews_per_product(_reviews(spark, folder))


def rating_comparison_job(spark, folder):
    return rating_comparison(_enriched(spark, folder, "title", "price", "rating")).select(
        "product_id", "product_rating", "mean_review_rating", "rating_diff", "price"
    )


def rating_discrepancies_job(spark, folder):
    return rating_discrepancies(_enriched(spark, folder, "title", "price", "rating"))


def category_performance_job(spark, folder):
    return category_performance(_enriched(spark, folder, "category", "price"))


def brand_performance_job(spark, folder):
    return brand_performance(_enriched(spark, folder, "brand", "price"))


def top_brands_by_rating_job(spark, folder):
    return top_brands_by_rating(_enriched(spark, folder, "brand", "price"))


def most_reviewed_products_job(spark, folder):
    return most_reviewed_products(_enriched(spark, folder, "title"))


def policy_impact_job(spark, folder):
    return policy_impact(_enriched(spark, folder, "returnPolicy", "warrantyInformation"))


def policy_warranty_matrix_job(spark, folder):
    return policy_warranty_matrix(_enriched(spark, folder, "returnPolicy", "warrantyInformation"))


def top_reviewers_job(spark, folder):
    return top_reviewers(_reviews(spark, folder))


def most_negative_products_job(spark, folder):
    return most_negative_products(_enriched(spark, folder, "title"))
