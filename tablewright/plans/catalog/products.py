"""Catalogue product reports over the flat product table.

Every report starts from ``flat``: one row per distinct product (see
``tablewright.sources.catalog_feed.flat_products``). Grouped reports drop NULL
group keys. Grids (category by segment and the like) are produced by
exploding the label list beside each group, so no cross join is planned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.bins import (
    DISCOUNT_BINS,
    PRICE_SEGMENTS,
    discount_bin,
    price_segment,
    stock_level,
)
from tablewright.operators.ordering import global_row_number
from tablewright.operators.quantiles import group_quantile_table
from tablewright.operators.stats import (
    correlation_pairs,
    describe_columns,
    equal_width_histogram,
    gaussian_kde,
    null_profile,
    quantile_edges,
)
from tablewright.sources import catalog_feed as feed

NUMERIC_COLUMNS = (
    "price", "discountPercentage", "rating", "stock", "weight", "minimumOrderQuantity",
    "dimensions_width", "dimensions_height", "dimensions_depth",
)
#: Feed fields that hold the numeric columns.
NUMERIC_FIELDS = ("price", "discountPercentage", "rating", "stock", "weight", "minimumOrderQuantity", "dimensions")


def flat_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """One flat row per catalogue product (nested objects lifted, lists joined)."""
    pages = feed.read_pages(spark, folder)
    fields = [f for f in pages.schema["products"].dataType.elementType.names if f != feed.REVIEWS_FIELD]
    return feed.flat_products(feed.catalog_products(pages, tuple(fields)))


def _labels(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _categorised(flat: DataFrame) -> DataFrame:
    return flat.where(F.col("category").isNotNull())


def catalog_null_profile(flat: DataFrame) -> DataFrame:
    return null_profile(flat)


def catalog_describe_numeric(flat: DataFrame) -> DataFrame:
    return describe_columns(flat, NUMERIC_COLUMNS)


def catalog_correlations(flat: DataFrame) -> DataFrame:
    return correlation_pairs(flat, NUMERIC_COLUMNS)


def price_rating_trend(flat: DataFrame) -> DataFrame:
    """Least-squares line ``rating = intercept + slope * price``."""
    both = flat.where(F.col("price").isNotNull() & F.col("rating").isNotNull())
    sxx = F.regr_sxx("rating", "price")
    slope = F.try_divide(F.regr_sxy("rating", "price"), F.when(sxx > 0, sxx))
    return both.agg(
        slope.alias("slope"),
        (F.avg("rating") - slope * F.avg("price")).alias("intercept"),
        F.count(F.lit(1)).alias("n"),
    ).select(
        F.when(F.col("n") >= 2, F.col("slope")).alias("slope"),
        F.when(F.col("n") >= 2, F.col("intercept")).alias("intercept"),
        "n",
    )


def price_histogram(flat: DataFrame, bins: int = 30) -> DataFrame:
    return equal_width_histogram(flat, "price", bins)


def rating_density(flat: DataFrame) -> DataFrame:
    grid = [round(i * 0.05, 2) for i in range(101)]
    return gaussian_kde(flat, "rating", grid)


def category_share(flat: DataFrame) -> DataFrame:
    """Each category's count and percentage of products that have a category."""
    cat = _categorised(flat)
    total = cat.agg(F.count(F.lit(1))).scalar()
    return cat.groupBy("category").agg(F.count(F.lit(1)).alias("product_count")).select(
        "category", "product_count", (F.col("product_count") * 100.0 / total).alias("share_pct")
    )


def top_categories(flat: DataFrame, n: int) -> DataFrame:
    """The ``n`` categories with most products, ties by name (at most n rows)."""
    counts = _categorised(flat).groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), "category").limit(n).select("category")


def top_category_products(flat: DataFrame, n: int = 8) -> DataFrame:
    top = top_categories(flat, n)
    return flat.join(F.broadcast(top), "category", "left_semi").select("id", "category", "price", "rating", "stock")


def price_box_stats(flat: DataFrame, n: int = 8) -> DataFrame:
    """Quartiles, whiskers at the last prices within 1.5 IQR, and outlier counts."""
    top = top_categories(flat, n)
    priced = flat.where(F.col("price").isNotNull()).join(F.broadcast(top), "category", "left_semi")
    quart = group_quantile_table(priced, "category", "price", [0.25, 0.5, 0.75]).select(
        "category", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")
    )
    # At most n rows, so the quartiles are broadcast back to the prices.
    with_q = priced.join(F.broadcast(quart), "category")
    iqr = F.col("q3") - F.col("q1")
    low_fence = F.col("q1") - 1.5 * iqr
    high_fence = F.col("q3") + 1.5 * iqr
    inside = (F.col("price") >= low_fence) & (F.col("price") <= high_fence)
    return with_q.groupBy("category", "q1", "median", "q3").agg(
        F.min(F.when(F.col("price") >= low_fence, F.col("price"))).alias("whisker_low"),
        F.max(F.when(F.col("price") <= high_fence, F.col("price"))).alias("whisker_high"),
        F.count_if(~inside).alias("outliers"),
    )


def price_by_category(flat: DataFrame) -> DataFrame:
    """Price figures, mean discount and total stock per category; the median is exact.

    Medians come from ``group_quantile_table``; the per-category table has one
    row per category.
    """
    cat = _categorised(flat)
    medians = group_quantile_table(cat, "category", "price", [0.5]).select(
        "category", F.col("q")[0].alias("median_price")
    )
    stats = cat.groupBy("category").agg(
        F.avg("price").alias("mean_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("discountPercentage").alias("mean_discount"),
        F.sum("stock").cast("bigint").alias("total_stock"),
    )
    return stats.join(medians, "category", "left").select(
        "category", "mean_price", "median_price", "min_price", "max_price", "mean_discount", "total_stock"
    )


def price_segments(flat: DataFrame) -> DataFrame:
    """Every price segment with mean rating, total stock and product count."""
    segmented = flat.withColumn("price_segment", price_segment(F.col("price")))
    # Pivot to one row holding the known segments, then unpivot: every segment appears.
    wide = segmented.groupBy().pivot("price_segment", list(PRICE_SEGMENTS)).agg(
        F.avg("rating").alias("r"), F.sum("stock").alias("s"), F.count(F.lit(1)).alias("c")
    )
    rows = F.inline(F.array(*[
        F.struct(
            F.lit(seg).alias("price_segment"),
            F.col(f"`{seg}_r`").alias("mean_rating"),
            F.coalesce(F.col(f"`{seg}_s`"), F.lit(0)).cast("bigint").alias("total_stock"),
            F.coalesce(F.col(f"`{seg}_c`"), F.lit(0)).cast("bigint").alias("product_count"),
        )
        for seg in PRICE_SEGMENTS
    ]))
    return wide.select(rows)


def stock_by_category(flat: DataFrame, k: int = 10) -> DataFrame:
    per = _categorised(flat).groupBy("category").agg(F.sum("stock").cast("bigint").alias("total_stock"))
    return per.orderBy(F.col("total_stock").desc_nulls_last(), "category").limit(k)


def category_segment_rating(flat: DataFrame) -> DataFrame:
    """Mean listed rating for every (category, price segment) pair; 0 for empty pairs."""
    cat = _categorised(flat)
    cells = cat.withColumn("price_segment", price_segment(F.col("price"))).where(
        F.col("price_segment").isNotNull()
    ).groupBy("category", "price_segment").agg(F.avg("rating").alias("mean_rating"))
    grid = cat.select("category").distinct().select("category", F.explode(_labels(PRICE_SEGMENTS)).alias("price_segment"))
    return grid.join(cells, ["category", "price_segment"], "left").select(
        "category", "price_segment", F.coalesce("mean_rating", F.lit(0.0)).alias("mean_rating")
    )


def stock_availability_matrix(flat: DataFrame) -> DataFrame:
    """Units in stock for every category and availability status; 0 where absent.

    The statuses form a small closed vocabulary, gathered as one sorted array
    and exploded beside each category.
    """
    cat = _categorised(flat)
    statuses = flat.where(F.col("availabilityStatus").isNotNull()).agg(
        F.sort_array(F.collect_set("availabilityStatus"))
    ).scalar()
    cells = cat.where(F.col("availabilityStatus").isNotNull()).groupBy("category", "availabilityStatus").agg(
        F.sum("stock").alias("stock")
    )
    grid = cat.select("category").distinct().select("category", F.explode(statuses).alias("availabilityStatus"))
    return grid.join(cells, ["category", "availabilityStatus"], "left").select(
        "category", "availabilityStatus", F.coalesce("stock", F.lit(0)).cast("bigint").alias("stock")
    )


def volume_by_category(flat: DataFrame) -> DataFrame:
    volume = F.col("dimensions_width") * F.col("dimensions_height") * F.col("dimensions_depth")
    return _categorised(flat).groupBy("category").agg(
        F.avg(volume).alias("mean_volume"), F.avg("price").alias("mean_price"), F.avg("weight").alias("mean_weight")
    )


def stock_levels(flat: DataFrame) -> DataFrame:
    return flat.select("id", "price", "discountPercentage", "stock", stock_level(F.col("stock")).alias("stock_level"))


def discount_segment_rating(flat: DataFrame) -> DataFrame:
    """Mean listed rating for every discount band and price segment (20 cells)."""
    cells = flat.select(
        discount_bin(F.col("discountPercentage")).alias("discount_bin"),
        price_segment(F.col("price")).alias("price_segment"),
        "rating",
    ).where(F.col("discount_bin").isNotNull() & F.col("price_segment").isNotNull())
    wide = cells.groupBy("discount_bin").pivot("price_segment", list(PRICE_SEGMENTS)).agg(F.avg("rating"))
    bins = flat.sparkSession.createDataFrame([(b,) for b in DISCOUNT_BINS], "discount_bin string")
    full = bins.join(wide, "discount_bin", "left")
    return full.select(
        "discount_bin",
        F.inline(F.array(*[
            F.struct(F.lit(s).alias("price_segment"), F.col(f"`{s}`").cast("double").alias("mean_rating"))
            for s in PRICE_SEGMENTS
        ])),
    )


def revenue_potential(flat: DataFrame, k: int = 10) -> DataFrame:
    potential = F.col("price") * F.col("stock")
    discounted = potential * (1 - F.col("discountPercentage") / 100)
    per = _categorised(flat).groupBy("category").agg(
        (F.sum(potential) / 1000).alias("potential_k"), (F.sum(discounted) / 1000).alias("discounted_k")
    )
    return per.orderBy(F.col("potential_k").desc_nulls_last(), "category").limit(k)


class RepeatedEdgeError(ValueError):
    """Quantile edges coincide, so the bins would not be distinct."""


def price_rating_terciles(flat: DataFrame) -> DataFrame:
    """Products per (price tercile, rating tercile); all nine pairs appear."""
    both = flat.where(F.col("price").isNotNull() & F.col("rating").isNotNull())
    edges = quantile_edges(both, ["price", "rating"], [0.0, 1 / 3, 2 / 3, 1.0])
    for name, values in edges.items():
        if any(a == b for a, b in zip(values, values[1:])):
            raise RepeatedEdgeError(f"{name} tercile edges repeat: {values}")

    def tercile(c: str) -> Column:
        e = edges[c]
        return (
            F.when(F.col(c) <= e[1], "Low").when(F.col(c) <= e[2], "Medium").otherwise("High")
        )

    labels = ["Low", "Medium", "High"]
    wide = both.select(tercile("price").alias("price_tercile"), tercile("rating").alias("rating_tercile")).groupBy(
        "price_tercile"
    ).pivot("rating_tercile", labels).count()
    terciles = flat.sparkSession.createDataFrame([(t,) for t in labels], "price_tercile string")
    return terciles.join(wide, "price_tercile", "left").select(
        "price_tercile",
        F.inline(F.array(*[
            F.struct(F.lit(r).alias("rating_tercile"), F.coalesce(F.col(r), F.lit(0)).cast("bigint").alias("product_count"))
            for r in labels
        ])),
    )


def low_stock_restock(flat: DataFrame, below: int = 10) -> DataFrame:
    """Products with ``stock < below``, lowest stock first, numbered from 1."""
    low = flat.where(F.col("stock") < below).select("id", "title", "stock", "category", "price")
    ranked = global_row_number(low, [F.col("stock").asc(), F.col("id").asc()], "restock_order")
    return ranked.withColumn("restock_order", F.col("restock_order").cast("int"))


def discounted_low_rated(flat: DataFrame, min_discount: float = 15, max_rating: float = 3) -> DataFrame:
    return flat.where((F.col("discountPercentage") > min_discount) & (F.col("rating") < max_rating)).select(
        "id", "title", "discountPercentage", "rating", "price"
    )


def overpriced_and_overstocked(flat: DataFrame, q: float = 0.75) -> DataFrame:
    """Products above the price quantile with rating below 3, and above the stock quantile."""
    edges = quantile_edges(flat, ["price", "stock"], [q])
    p_price, p_stock = F.lit(edges["price"][0]), F.lit(edges["stock"][0])
    cols = ["id", "title", "price", "rating", "stock"]
    over_priced = flat.where((F.col("price") > p_price) & (F.col("rating") < 3)).select(F.lit("overpriced").alias("kind"), *cols)
    over_stocked = flat.where(F.col("stock") > p_stock).select(F.lit("overstocked").alias("kind"), *cols)
    return over_priced.unionByName(over_stocked)


def unreviewed_products(products: DataFrame) -> DataFrame:
    """Products whose review list is empty or absent (from the nested products)."""
    return products.where(F.coalesce(F.size(feed.REVIEWS_FIELD), F.lit(0)) <= 0).select("id", "title", "category")


def category_price_quantiles_approx(flat: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate price quartiles and 90th percentile per category.

    ``percentile_approx`` keeps a bounded sketch per group, so one huge
    category costs memory proportional to ``accuracy``, not to its size.
    """
    priced = _categorised(flat).where(F.col("price").isNotNull())
    return priced.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price", [0.25, 0.5, 0.75, 0.9], accuracy).alias("q"),
    ).select(
        "category", "n",
        F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"), F.col("q")[3].alias("p90"),
    )


def _flat(spark: SparkSession, folder: str, *fields: str) -> DataFrame:
    """The flat product table with ``id`` and the columns of the named feed fields only."""
    return feed.flat_products(feed.catalog_products(feed.read_pages(spark, folder), fields))


def catalog_null_profile_job(spark, folder):
    return catalog_null_profile(flat_products_job(spark, folder))


def catalog_describe_numeric_job(spark, folder):
    return catalog_describe_numeric(_flat(spark, folder, *NUMERIC_FIELDS))


def catalog_correlations_job(spark, folder):
    return catalog_correlations(_flat(spark, folder, *NUMERIC_FIELDS))


def price_rating_trend_job(spark, folder):
    return price_rating_trend(_flat(spark, folder, "price", "rating"))


def price_histogram_job(spark, folder):
    return price_histogram(_flat(spark, folder, "price"))


def rating_density_job(spark, folder):
    return rating_density(_flat(spark, folder, "rating"))


def category_share_job(spark, folder):
    return category_share(_flat(spark, folder, "category"))


def top_category_products_job(spark, folder):
    return top_category_products(_flat(spark, folder, "category", "price", "rating", "stock"))


def price_box_stats_job(spark, folder):
    return price_box_stats(_flat(spark, folder, "category", "price"))


def price_by_category_job(spark, folder):
    return price_by_category(_flat(spark, folder, "category", "price", "discountPercentage", "stock"))


def price_segments_job(spark, folder):
    return price_segments(_flat(spark, folder, "price", "rating", "stock"))


def stock_by_category_job(spark, folder):
    return stock_by_category(_flat(spark, folder, "category", "stock"))


def category_segment_rating_job(spark, folder):
    return category_segment_rating(_flat(spark, folder, "category", "price", "rating"))


def stock_availability_matrix_job(spark, folder):
    return stock_availability_matrix(_flat(spark, folder, "category", "availabilityStatus", "stock"))


def volume_by_category_job(spark, folder):
    return volume_by_category(_flat(spark, folder, "category", "dimensions", "price", "weight"))


def stock_levels_job(spark, folder):
    return stock_levels(_flat(spark, folder, "price", "discountPercentage", "stock"))


def discount_segment_rating_job(spark, folder):
    return discount_segment_rating(_flat(spark, folder, "discountPercentage", "price", "rating"))


def revenue_potential_job(spark, folder):
    return revenue_potential(_flat(spark, folder, "category", "price", "stock", "discountPercentage"))


def price_rating_terciles_job(spark, folder):
    return price_rating_terciles(_flat(spark, folder, "price", "rating"))


def low_stock_restock_job(spark, folder):
    return low_stock_restock(_flat(spark, folder, "title", "stock", "category", "price"))


def discounted_low_rated_job(spark, folder):
    return discounted_low_rated(_flat(spark, folder, "title", "discountPercentage", "rating", "price"))


def overpriced_and_overstocked_job(spark, folder):
    return overpriced_and_overstocked(_flat(spark, folder, "title", "price", "rating", "stock"))


def unreviewed_products_job(spark, folder):
    pages = feed.read_pages(spark, folder)
    return unreviewed_products(feed.catalog_products(pages, ("title", "category", feed.REVIEWS_FIELD)))


def category_price_quantiles_approx_job(spark, folder):
    return category_price_quantiles_approx(_flat(spark, folder, "category", "price"))

