"""How late camera frames arrive, compared with frames that were sent after them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.session import read_table
from tablewright.streaming.frames import with_event_times


def arrival_lateness(frames: DataFrame) -> DataFrame:
    """Per camera: frames, those received after a later-sent one, their share, and the largest delay in seconds.

    Each frame is compared with the earliest arrival among all later-sent frames.
    Within an hour that is a window over the camera's hour; later hours count
    with one row each, so a camera with very many frames is spread over its hours.
    """
    times = with_event_times(frames.dropDuplicates(["msg_id"]).select("client_id", "sent_at", "received_at")).select(
        "client_id", F.date_trunc("hour", "sent_at").alias("hour"), F.unix_micros("sent_at").alias("sent"), F.unix_micros("received_at").alias("received")
    )
    newest_first = Window.partitionBy("client_id").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = times.groupBy("client_id", "hour").agg(F.min("received").alias("earliest"))
    hours = hours.select("client_id", "hour", F.min("earliest").over(newest_first).alias("later_hours"))
    later_sent = Window.partitionBy("client_id", "hour").orderBy(-F.col("sent")).rangeBetween(Window.unboundedPreceding, -1)
    compared = times.withColumn("same_hour", F.min("received").over(later_sent)).join(hours, ["client_id", "hour"])
    delay = F.col("received") - F.least("same_hour", "later_hours")
    return compared.groupBy("client_id").agg(
        F.count("*").alias("frames"), F.count_if(delay > 0).alias("late_frames"),
        (F.count_if(delay > 0) / F.count("*")).alias("late_share"),
        (F.max(F.when(delay > 0, delay)) / 1_000_000).alias("max_delay_seconds"),
    )


def frame_arrival_lateness_job(spark: SparkSession, folder: str) -> DataFrame:
    return arrival_lateness(read_table(spark, folder, "frame_feed"))
