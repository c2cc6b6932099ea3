"""How likely each customer is to order again soon, learned from what customers did before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.session import read_table, run_folder

AS_OF = dt.datetime(2024, 12, 1, tzinfo=dt.timezone.utc)
AHEAD = dt.timedelta(days=30)
#: Earlier dates to learn from, each ``AHEAD`` before the next.
PAST_DATES = 6
FEATURES = ("log_orders", "log_last_month", "log_last_quarter", "log_since_last", "log_since_first", "usual_chance")


def customer_states(orders: DataFrame, dates: list[dt.datetime], ahead: dt.timedelta = AHEAD) -> DataFrame:
    """Per date and user with an order before it: ``FEATURES`` of these orders, and ``reordered`` within ``ahead`` from the date.

    Cancelled orders and those without status or date don't count. Every figure is a
    sum or an extreme, so a user with very many orders is combined before the shuffle.
    """
    kept = orders.where("order_status != 'cancelled' and order_date is not null")
    at = F.explode(F.array(*[F.lit(d) for d in dates])).alias("at")
    placed = kept.select("user_id", F.col("order_date").cast("timestamp").alias("order_date"), at)
    placed = placed.withColumn("age", (F.unix_micros("at") - F.unix_micros("order_date")) / 86_400_000_000)
    past, age = F.col("age") > 0, F.col("age")
    states = placed.where(F.col("age") > -ahead / dt.timedelta(days=1)).groupBy("at", "user_id").agg(
        F.count_if(past).alias("orders"), F.count_if(past & (age <= 30)).alias("last_month"),
        F.count_if(past & (age <= 90)).alias("last_quarter"), F.min(F.when(past, age)).alias("since_last"),
        F.max(F.when(past, age)).alias("since_first"), F.max((~past).cast("int")).alias("reordered"),
    ).where("orders > 0")
    logs = {f"log_{c}": F.log1p(c) for c in ("orders", "last_month", "last_quarter", "since_last", "since_first")}
    monthly = F.col("orders") * 30 / (F.col("since_first") + 30)
    return states.withColumns({**logs, "usual_chance": 1 - F.exp(-monthly)}).select("at", "user_id", "reordered", *FEATURES)


def reorder_forecast(spark: SparkSession, orders: DataFrame, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """``user_id``, ``probability`` of an order in the 30 days from ``as_of``, and whether there was one.

    Learned from ``PAST_DATES`` earlier dates, whose 30 days end no later than ``as_of``.
    Stored under ``root``: the ``model``, and a ``report`` of its mean squared error
    beside that of giving everyone the share of reorders among the examples.
    """
    examples = customer_states(orders, [as_of - AHEAD * (k + 1) for k in range(PAST_DATES)]).persist()
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    Pipeline(stages=[assembler, LogisticRegression(labelCol="reordered", family="binomial", regParam=0.001)]).fit(examples).write().save(f"{root}/model")
    share = examples.agg(F.avg("reordered")).first()[0]
    examples.unpersist()

    scored = PipelineModel.load(f"{root}/model").transform(customer_states(orders, [as_of]))
    scored.select("user_id", vector_to_array("probability")[1].alias("probability"), (F.col("reordered") == 1).alias("reordered")).write.parquet(f"{root}/forecast")
    forecast = spark.read.parquet(f"{root}/forecast")
    actual = F.col("reordered").cast("double")
    forecast.agg(
        F.avg((F.col("probability") - actual) ** 2).alias("model_error"), F.avg((F.lit(share) - actual) ** 2).alias("constant_error")
    ).write.parquet(f"{root}/report")
    return forecast


def customer_reorder_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    return reorder_forecast(spark, read_table(spark, folder, "shop_orders"), run_folder(spark, "customer_reorder"))
