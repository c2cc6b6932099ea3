"""Customers ranked by what they have spent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.ordering import global_row_number, global_running_sum
from tablewright.plans.shop.marts import user_order_summary
from tablewright.session import read_table


def customer_value_segments(orders: DataFrame, segments: int = 10) -> DataFrame:
    """Each customer's lifetime value, rank, one of ``segments`` equal segments, and the share of all spending up to them.

    Ranks and running totals are made range by range, so no task holds all customers.
    """
    spent = user_order_summary(orders).where("total_spent is not null").select("user_id", F.col("total_spent").alias("lifetime_value"))
    ranked = global_row_number(spent, [F.col("lifetime_value").desc(), F.col("user_id")], "value_rank")
    summed = global_running_sum(ranked, ["value_rank"], "lifetime_value", "running")
    total = spent.agg(F.count("*").alias("n"), F.sum("lifetime_value").alias("value")).first()
    share = F.lit(None).cast("double") if not total.value else F.col("running").cast("double") / F.lit(float(total.value)) * 100
    segment = F.floor((F.col("value_rank") - 1) * segments / F.lit(total.n)) + 1
    return summed.select("user_id", "lifetime_value", F.col("value_rank").cast("bigint"), segment.cast("int").alias("segment"), share.alias("cumulative_pct"))


def customer_value_segments_job(spark: SparkSession, folder: str) -> DataFrame:
    return customer_value_segments(read_table(spark, folder, "shop_orders"))
