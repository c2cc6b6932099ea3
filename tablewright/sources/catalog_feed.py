"""The paged product-catalogue feed.

The catalogue is served as independent feeds, each read in pages of ``limit``
products from ``skip`` until ``skip + limit >= total``. Each fetched page is one
row of ``product_pages`` with the page's products as an array of nested
records. When the catalogue moves during paging a product repeats at the head
of the next page, so products are keyed by ``id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.session import read_table

REVIEWS_FIELD = "reviews"


class IncompleteFeedError(RuntimeError):
    """A feed is missing pages, so the catalogue would be read partially."""


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_pages")


def feed_gaps(pages: DataFrame) -> DataFrame:
    """One row per feed whose pages do not cover ``0 .. total``.

    A feed is complete when it holds every page number from 0 to the page where
    ``skip + limit >= total``. The result has one row per feed at most.
    """
    per_feed = pages.groupBy("feed_id").agg(
        F.max("total").alias("total"),
        F.min("limit").alias("page_size"),
        F.count_distinct("page_no").alias("pages_seen"),
        F.max("page_no").alias("last_page"),
        F.max(F.col("skip") + F.col("limit")).alias("covered"),
    )
    expected = F.greatest(F.ceil(F.col("total") / F.col("page_size")), F.lit(1))
    return per_feed.where(
        (F.col("covered") < F.col("total"))
        | (F.col("pages_seen") != F.col("last_page") + 1)
        | (F.col("pages_seen") < expected)
    )


def require_complete(pages: DataFrame) -> None:
    """Fail when any feed is missing a page (collects at most one row per bad feed)."""
    bad = feed_gaps(pages).select("feed_id").limit(20).collect()
    if bad:
        raise IncompleteFeedError(f"feeds with missing pages: {[r.feed_id for r in bad]}")


def catalog_products(pages: DataFrame, fields: tuple[str, ...] = ()) -> DataFrame:
    """One product record per distinct product ``id``, with ``id`` and the named fields (all by default).

    The fields are taken out of the page's records before the records become rows,
    so the scan reads only them. Of repeated copies, the one fetched first (lowest
    feed, page and position) is kept; ``min_by`` aggregates partially on each task
    before the shuffle on ``id``, so repeats never travel twice. Records without an
    id are left out.
    """
    record = pages.schema["products"].dataType.elementType
    names = [f for f in record.names if not fields or f == "id" or f in fields]
    lists = pages.select("feed_id", "page_no", *[F.col("products").getField(f).alias(f) for f in names])
    items = lists.select("feed_id", "page_no", F.posexplode(F.arrays_zip(*names)).alias("pos", "product"))
    return (
        items.where(F.col("product.id").isNotNull())
        .groupBy(F.col("product.id").alias("id"))
        .agg(F.min_by("product", F.struct("feed_id", "page_no", "pos")).alias("product"))
        .select("product.*")
    )


def flatten_records(df: DataFrame, sep: str = "_", drop: tuple[str, ...] = (REVIEWS_FIELD,)) -> DataFrame:
    """Lift nested objects to ``parent_child`` columns and join string lists.

    Struct fields become columns (NULL when the object is absent); arrays of
    strings become ``', '``-joined text, ``''`` when empty or absent. Fields in
    ``drop`` (child record lists) are left out.
    """
    cols = []
    for field in df.schema.fields:
        if field.name in drop:
            continue
        dtype = field.dataType
        if isinstance(dtype, T.StructType):
            for child in dtype.fields:
                cols.append(F.col(field.name).getField(child.name).alias(f"{field.name}{sep}{child.name}"))
        elif isinstance(dtype, T.ArrayType) and isinstance(dtype.elementType, T.StringType):
            cols.append(F.coalesce(F.array_join(field.name, ", "), F.lit("")).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


FLAT_COLUMNS = [
    "id", "title", "description", "category", "price", "discountPercentage", "rating", "stock",
    "brand", "sku", "weight", "warrantyInformation", "shippingInformation", "availabilityStatus",
    "returnPolicy", "minimumOrderQuantity", "dimensions_width", "dimensions_height",
    "dimensions_depth", "meta_createdAt", "meta_updatedAt", "meta_barcode", "meta_qrCode", "tags",
    "images", "thumbnail",
]


def flat_products(products: DataFrame) -> DataFrame:
    """The flat product table: one row per product, in the catalogue's column order.

    Columns of fields that ``products`` does not hold are left out.
    """
    flat = flatten_records(products)
    return flat.select(*[c for c in FLAT_COLUMNS if c in flat.columns])


def explode_reviews(products: DataFrame) -> DataFrame:
    """One row per review with its product id and 0-based position in the list."""
    return products.select(
        F.col("id").alias("product_id"), F.posexplode(REVIEWS_FIELD).alias("review_pos", "review")
    ).select(
        "product_id",
        F.col("review_pos").cast("int"),
        "review.rating",
        "review.comment",
        "review.date",
        "review.reviewerName",
        "review.reviewerEmail",
    )


def review_time(date_text: str = "date"):
    """A review's date text read as an ISO-8601 timestamp in UTC; junk, and a time without a date, give NULL."""
    return F.when(F.col(date_text).rlike(r"^\s*\d{4}-\d"), F.try_to_timestamp(F.col(date_text)))
