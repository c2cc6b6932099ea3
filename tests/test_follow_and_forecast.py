"""Camera sessions, overdue payments, reorder forecasts and the judgement of review comments."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablewright.plans import frames, shop
from tablewright.plans.catalog.reviews import explode_catalog_reviews_job
from tablewright.plans.catalog.sentiment import classify_reviews
from tablewright.plans.frames.jobs import camera_sessions_job
from tablewright.plans.shop.overdue import follow_orders, follow_payments, overdue_orders, overdue_payment_alerts_job
from tablewright.plans.shop.reorder import AS_OF, customer_states, reorder_forecast
from tablewright.streaming.sessions import camera_sessions
from tests.conftest import data_dir
from tests.oracle import assert_same

START = dt.datetime(2024, 5, 1, 12, 59, 50)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,package,name", [(camera_sessions_job, frames, "camera_sessions"), (overdue_payment_alerts_job, shop, "overdue_payment_alerts")])
def test_streams_match_sql(spark, sf, job, package, name):
    assert_same(job(spark, data_dir(sf)), data_dir(sf), package.oracle(name))


def test_sessions_join_across_hours_up_to_the_silence(spark):
    seconds = [("a", 0), ("a", 10), ("a", 20), ("a", 30.000001), ("b", 0), ("a", 20)]
    rows = [(i, c, START + dt.timedelta(seconds=s), i % 2 == 0) for i, (c, s) in enumerate(seconds)]
    frames_sent = spark.createDataFrame([*rows, rows[0]], "msg_id long, client_id string, sent_at timestamp, has_face boolean")
    got = sorted((r.client_id, (r.ended_at - r.started_at).total_seconds(), r.frames, r.frames_with_faces) for r in camera_sessions(frames_sent).collect())
    assert got == [("a", 0, 1, 0), ("a", 20, 4, 2), ("b", 0, 1, 1)]


def test_payment_at_the_last_moment_and_late_ones(spark, tmp_path):
    day, root = dt.timedelta(days=1), str(tmp_path / "out")
    orders = [(1, START), (2, START), (3, START), (4, START + day), (5, START + day / 2), (6, None)]
    spark.createDataFrame([(i, 7, None, at, "paid") for i, at in orders], "order_id long, user_id long, total_amount decimal(12,2), order_date timestamp, order_status string").write.parquet(f"{tmp_path}/orders")
    paid = [(1, START + day), (2, START + day + dt.timedelta(microseconds=1)), (2, START + 2 * day), (3, START - day), (3, START + 3 * day)]
    spark.createDataFrame([(i, at, "success") for i, at in paid], "order_id long, paid_at timestamp, payment_status string").write.parquet(f"{tmp_path}/payments")
    for _ in range(2):
        for name, follow in (("orders", follow_orders), ("payments", follow_payments)):
            schema = spark.read.parquet(f"{tmp_path}/{name}").schema
            follow(spark.readStream.schema(schema).parquet(f"{tmp_path}/{name}"), root)
        assert [(r.order_id, r.overdue_at) for r in overdue_orders(spark, root).collect()] == [(2, START + day)]


def test_customer_state_at_a_date(spark):
    at = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    days = [(1, -1), (1, -40), (1, 0), (2, 0), (3, -5), (3, 30), (4, -5), (4, 29)]
    orders = spark.createDataFrame([(u, at + dt.timedelta(days=d), "paid") for u, d in days] + [(3, at, "cancelled"), (3, at, None)], "user_id long, order_date timestamp, order_status string")
    got = {r.user_id: (round(2.718281828459045**r.log_orders) - 1, r.reordered) for r in customer_states(orders, [at]).collect()}
    assert got == {1: (2, 1), 3: (1, 0), 4: (1, 1)}


def test_forecast_beats_the_constant_share_and_knows_no_future(spark, folder, tmp_path):
    orders = spark.read.parquet(f"{folder}/shop_orders.parquet")
    full = reorder_forecast(spark, orders, str(tmp_path / "full"))
    report = spark.read.parquet(f"{tmp_path}/full/report").first()
    assert report.model_error < report.constant_error
    past = reorder_forecast(spark, orders.where(F.col("order_date") < F.lit(AS_OF)), str(tmp_path / "past"))
    both = full.join(past.select("user_id", F.col("probability").alias("p")), "user_id", "full")
    assert both.where("probability is null or p is null or abs(probability - p) > 1e-6").count() == 0
    assert past.where("reordered").count() == 0 < full.where("reordered").count()


def test_comments_are_judged_better_than_by_the_word_list(spark, folder, tmp_path):
    reviews = explode_catalog_reviews_job(spark, folder)
    shouted = reviews.limit(50).withColumns({"product_id": -F.col("product_id"), "rating": F.lit(None).cast("int"), "comment": F.concat(F.lit("\t "), F.upper("comment"), F.lit(" "))})
    judged = classify_reviews(spark, reviews.union(shouted), str(tmp_path / "out"))
    report = spark.read.parquet(f"{tmp_path}/out/report").first()
    assert report.reviews >= 100 and report.accuracy > max(report.word_list, report.commoner_class)
    assert judged.count() == reviews.where("comment is not null").count() + shouted.where("comment is not null").count()
    assert judged.where("probability is null or (negative is null) != (part = 'unrated')").count() == 0
    said = judged.join(reviews.select("product_id", "review_pos", "comment"), ["product_id", "review_pos"])
    pair = judged.where("product_id < 0").select((-F.col("product_id")).alias("product_id"), "review_pos", F.col("probability").alias("p"))
    assert said.join(pair, ["product_id", "review_pos"]).where("abs(p - probability) > 1e-12").count() == 0
