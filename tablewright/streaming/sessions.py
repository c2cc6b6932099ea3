"""When each camera was sending: frames joined into sessions that end with a silence."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.streaming.frames import drop_late, read_frame_stream, run_batches

SILENCE = dt.timedelta(seconds=10)


def record_frame_times(spark: SparkSession, landing: str, schema: T.StructType, root: str, files_per_trigger: int = 2) -> None:
    """Record when every frame that isn't late was sent, and whether it shows a face: a few bytes for each."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        has_face = F.coalesce(F.size("faces") > 0, F.lit(False)).alias("has_face")
        rows = batch.select("msg_id", "client_id", "sent_at", "received_at", has_face).persist()
        try:
            kept = drop_late(spark, rows, batch_id, f"{root}/max_sent").drop("received_at")
            kept.write.mode("overwrite").parquet(f"{root}/frame_times/batch_id={batch_id}")
        finally:
            rows.unpersist()

    run_batches(read_frame_stream(spark, landing, schema, files_per_trigger), handle, f"{root}/_checkpoints/sessions")


def _join_spans(spans: DataFrame, keys: list[str], silence: Column) -> DataFrame:
    """Join spans of the same ``keys`` that start at most ``silence`` after the end of an earlier one."""
    order = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    last_end = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("started_at") > last_end + silence, F.lit(True)).cast("int")
    numbered = spans.withColumn("starts", starts).withColumn("session", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("frames").alias("frames"), F.sum("frames_with_faces").alias("frames_with_faces"),
    ).drop("session")


def camera_sessions(frames: DataFrame, silence: dt.timedelta = SILENCE) -> DataFrame:
    """One row per session of a camera: its first and last frame, and how many frames it has, also with faces.

    A session goes on as long as each frame was sent at most ``silence`` after the one
    before. Frames are first joined within each hour, and the few spans that
    this leaves across hours, so the busiest camera is spread over many tasks.
    """
    gap = F.make_dt_interval(secs=F.lit(silence.total_seconds()))
    hourly = frames.withColumn("hour", F.date_trunc("hour", "sent_at")).repartition("client_id", "hour")
    single = hourly.dropDuplicates(["client_id", "hour", "msg_id"]).select(
        "client_id", "hour", F.col("sent_at").alias("started_at"), F.col("sent_at").alias("ended_at"),
        F.lit(1).alias("frames"), F.col("has_face").cast("int").alias("frames_with_faces"),
    )
    spans = _join_spans(single, ["client_id", "hour"], gap)
    return _join_spans(spans, ["client_id"], gap).select("client_id", "started_at", "ended_at", "frames", "frames_with_faces")


def sessions_so_far(spark: SparkSession, root: str, silence: dt.timedelta = SILENCE) -> DataFrame:
    """The sessions of all frames recorded under ``root``, those still open included."""
    return camera_sessions(spark.read.parquet(f"{root}/frame_times").drop("batch_id"), silence)
