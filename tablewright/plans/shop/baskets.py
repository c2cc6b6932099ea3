"""Which products are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import read_table


def products_bought_together(orders: DataFrame, lines: DataFrame, min_orders: int = 5) -> DataFrame:
    """Pairs of products that at least ``min_orders`` paid or shipped orders contain both, and how far above chance.

    ``lift`` is the number of such orders divided by the number expected if the
    products were bought independently. A pair can't be in more orders than either
    product, so rarer products are left out before orders are paired with
    themselves; Spark splits the join where one order has very many products.
    """
    counted = orders.where(F.col("order_status").isin("paid", "shipped")).select("order_id")
    baskets = lines.select("order_id", "product_id").distinct().join(counted, "order_id", "left_semi")
    total = baskets.agg(F.count_distinct("order_id")).scalar()
    products = baskets.groupBy("product_id").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders)
    common = baskets.join(products.select("product_id"), "product_id", "left_semi")
    a, b = (common.select("order_id", F.col("product_id").alias(f"product_{x}")) for x in "ab")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    for x in "ab":
        pairs = pairs.join(products.select(F.col("product_id").alias(f"product_{x}"), F.col("orders").alias(f"orders_{x}")), f"product_{x}")
    lift = F.col("orders_together") * total / (F.col("orders_a") * F.col("orders_b"))
    return pairs.where(F.col("orders_together") >= min_orders).select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def products_bought_together_job(spark: SparkSession, folder: str) -> DataFrame:
    return products_bought_together(read_table(spark, folder, "shop_orders"), read_table(spark, folder, "order_lines"))
