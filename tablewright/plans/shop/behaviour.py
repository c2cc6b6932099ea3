"""How customers return, and how failed payments end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.session import read_table


def repeat_buyers_by_month(orders: DataFrame, days: int = 30) -> DataFrame:
    """Per month, users whose first order falls in it, and those who order again within ``days``.

    Orders that are cancelled, or have no status or date, don't count. Only each user's
    two earliest orders matter; Spark cuts the others before the shuffle, so a
    user with very many orders is no burden.
    """
    kept = orders.where("order_status != 'cancelled' and order_date is not null").select("user_id", "order_date", "order_id")
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("order_date", "order_id"))
    earliest = kept.withColumn("place", place).where("place <= 2")
    users = earliest.groupBy("user_id").agg(
        F.min("order_date").alias("first"), F.max(F.when(F.col("place") == 2, F.col("order_date"))).alias("second")
    )
    returned = F.col("second") <= F.col("first") + F.make_dt_interval(F.lit(days))
    return users.groupBy(F.date_format("first", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("new_buyers"), F.count_if(returned).alias("repeat_buyers")
    )


def payment_retry_outcomes(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order with a finished payment attempt: failures before the first success, and the time they cost.

    Attempts without a time, and those neither failed nor successful, don't count.
    Removing repeated records, ordering and counting share one shuffle by order.
    """
    attempts = (
        payments.where(F.col("payment_status").isin("success", "failed") & F.col("paid_at").isNotNull())
        .select("order_id", "payment_id", "payment_status", F.col("paid_at").cast("timestamp").alias("paid_at"))
        .repartition("order_id").dropDuplicates(["order_id", "payment_id"])
    )
    at, success = F.struct("paid_at", "payment_id"), F.col("payment_status") == "success"
    placed = attempts.withColumn("won", F.min(F.when(success, at)).over(Window.partitionBy("order_id")))
    lost = ~success & (F.col("won").isNull() | (at < F.col("won")))
    outcomes = placed.groupBy("order_id").agg(
        F.count_if(lost).cast("int").alias("failed_attempts"),
        F.min("won.paid_at").alias("first_success_at"),
        F.min(F.when(lost, F.col("paid_at"))).alias("first_failure_at"),
    )
    return orders.select("order_id", "order_status").join(outcomes, "order_id").select(
        "order_id", "order_status", "failed_attempts", "first_success_at",
        F.expr("(unix_micros(first_success_at) - unix_micros(first_failure_at)) div 1000000").alias("retry_delay_seconds"),
    )


def repeat_buyers_by_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_buyers_by_month(read_table(spark, folder, "shop_orders"))


def payment_retry_outcomes_job(spark: SparkSession, folder: str) -> DataFrame:
    return payment_retry_outcomes(read_table(spark, folder, "shop_orders"), read_table(spark, folder, "payments"))
