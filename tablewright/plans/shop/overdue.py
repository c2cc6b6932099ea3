"""Orders that were not paid in time, followed over two streams: orders and payments."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import read_table, run_folder
from tablewright.streaming.frames import run_batches
from tablewright.streaming.replay import arrival_chunks, replay

WAIT = dt.timedelta(hours=24)
# Files that each table is replayed in.
FILES = 8


def follow_orders(orders: DataFrame, root: str) -> None:
    """Record the dated orders of a stream and which of them have to be paid."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/orders/batch_id={batch_id}")

    due = F.coalesce(F.col("order_status") != "cancelled", F.lit(False)).alias("to_pay")
    dated = orders.where("order_date is not null")
    rows = dated.select("order_id", "user_id", "total_amount", F.col("order_date").cast("timestamp").alias("order_date"), due)
    run_batches(rows, handle, f"{root}/_checkpoints/orders")


def follow_payments(payments: DataFrame, root: str) -> None:
    """Record each order's earliest successful payment in every micro-batch of a stream."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("order_id").agg(F.min("paid_at").alias("paid_at"))
        first.write.mode("overwrite").parquet(f"{root}/payments/batch_id={batch_id}")

    paid = payments.where("payment_status = 'success' and paid_at is not null")
    run_batches(paid.select("order_id", F.col("paid_at").cast("timestamp").alias("paid_at")), handle, f"{root}/_checkpoints/payments")


def overdue_orders(spark: SparkSession, root: str, wait: dt.timedelta = WAIT) -> DataFrame:
    """Orders recorded under ``root`` without a successful payment up to ``wait`` after their date.

    The newest order tells the time: an order whose wait ends later is still open.
    Can be read between micro-batches too, once both streams have reached the same time.
    """
    orders, payments = (spark.read.parquet(f"{root}/{kind}") for kind in ("orders", "payments"))
    now = orders.agg(F.max("order_date")).first()[0]
    overdue_at = F.col("order_date") + F.make_dt_interval(secs=F.lit(wait.total_seconds()))
    waited = orders.where("to_pay").withColumn("overdue_at", overdue_at).where(F.col("overdue_at") <= F.lit(now))
    paid = payments.groupBy("order_id").agg(F.min("paid_at").alias("paid_at"))
    unpaid = F.col("paid_at").isNull() | (F.col("paid_at") > F.col("overdue_at"))
    found = waited.dropDuplicates(["order_id"]).join(paid, "order_id", "left").where(unpaid)
    return found.select("order_id", "user_id", "total_amount", "overdue_at")


def overdue_payment_alerts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replay orders and payments in the order of their times, stopping and restarting both streams halfway."""
    root = run_folder(spark, "overdue_payments")
    tables = [("shop_orders", "order_date", follow_orders), ("payments", "paid_at", follow_payments)]
    chunks = {}
    for name, time, _ in tables:
        chunks[name] = arrival_chunks(read_table(spark, folder, name), [time], FILES, f"{root}/staging/{name}")
    for first, last in ((0, FILES // 2 - 1), (FILES // 2, None)):
        for name, _, follow in tables:
            landing = f"{root}/landing/{name}"
            replay(chunks[name], landing, first, last)
            schema = chunks[name].drop("_chunk").schema
            follow(spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(landing), root)
    return overdue_orders(spark, root)
