"""Camera frame stream: decode, archive, dead letters, throttling, progress, detection.

Frames arrive as rows of ``frame_feed``: a base64 image payload (usually with a
``data:image/...;base64,`` prefix), the client's clock ``sent_at``, the
arrival time ``received_at`` and face boxes from an upstream detector. A
message may be delivered twice verbatim; copies share ``received_at``.

Every sink is written by ``foreachBatch`` into a folder named by the batch id
with overwrite, so a retried batch replaces its own output and never appends
twice; the query checkpoint makes a restart resume where it stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.session import path_exists

BASE64 = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?\z"
LATE_AFTER = dt.timedelta(minutes=15)


def payload_body(payload: Column) -> Column:
    """The payload after the first comma (the data-URL prefix), or all of it."""
    comma = F.instr(payload, ",")
    return F.when(comma > 0, payload.substr(comma + 1, F.lit(2**31 - 1))).otherwise(payload)


def decode_frames(frames: DataFrame) -> DataFrame:
    """Add ``image`` (decoded bytes), ``mime``, ``n_bytes``, ``status`` and ``reason``.

    Reasons, first that applies: empty_payload (NULL or ''), bad_base64 (not
    standard padded base64), unsupported_type (not JPEG, PNG or WebP by its
    leading bytes).
    """
    body = payload_body(F.col("payload"))
    valid = body.rlike(BASE64)
    image = F.when(valid, F.unbase64(body))
    head = F.hex(F.substring(image, 1, 12))
    mime = (
        F.when(head.startswith("FFD8FF"), "jpeg")
        .when(head.startswith("89504E470D0A1A0A"), "png")
        .when(head.startswith("52494646") & (F.substring(head, 17, 8) == "57454250"), "webp")
    )
    reason = (
        F.when(F.col("payload").isNull() | (F.col("payload") == ""), "empty_payload")
        .when(~valid, "bad_base64")
        .when(mime.isNull(), "unsupported_type")
    )
    return frames.withColumns({
        "image": F.when(reason.isNull(), image),
        "mime": F.when(reason.isNull(), mime),
        "reason": reason,
    }).withColumns({
        "status": F.when(F.col("reason").isNull(), "ok").otherwise("dead_letter"),
        "n_bytes": F.when(F.col("reason").isNull(), F.octet_length("image")).cast("int"),
    })


def with_event_times(frames: DataFrame) -> DataFrame:
    """Zone-less timestamps as UTC timestamps (watermarks need zoned ones)."""
    return frames.withColumns({"sent_at": F.col("sent_at").cast("timestamp"), "received_at": F.col("received_at").cast("timestamp")})


def pad_boxes(frames: DataFrame, ratio: float = 0.1) -> DataFrame:
    """One row per face box: padded by ``floor(ratio * min(w, h))`` and clamped to the frame."""
    boxes = frames.select("msg_id", "width", "height", F.posexplode("faces").alias("box_pos", "b"))
    pad = F.floor(F.lit(ratio) * F.least("b.w", "b.h")).cast("int")
    x1 = F.greatest(F.lit(0), F.col("b.x") - pad)
    y1 = F.greatest(F.lit(0), F.col("b.y") - pad)
    x2 = F.least(F.col("width"), F.col("b.x") + F.col("b.w") + pad)
    y2 = F.least(F.col("height"), F.col("b.y") + F.col("b.h") + pad)
    return boxes.select(
        "msg_id", F.col("box_pos").cast("int"), x1.cast("int").alias("x"), y1.cast("int").alias("y"),
        (x2 - x1).cast("int").alias("w"), (y2 - y1).cast("int").alias("h"),
    )


def read_frame_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_trigger: int = 2) -> DataFrame:
    """The landing folder as a stream, at most ``files_per_trigger`` files per micro-batch.

    Every row is passed on, however late its file lands. Repeated deliveries of a
    message come through too; the results read from the sinks keep one of each.
    """
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)
    return with_event_times(stream)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Pass all that has landed since the last run to ``handler``, one micro-batch at a time."""
    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


ARCHIVE_COLUMNS = ["msg_id", "client_id", "frame_no", "sent_at", "received_at", "width", "height", "payload", "faces", "mime", "n_bytes"]
DEAD_COLUMNS = ["msg_id", "client_id", "frame_no", "sent_at", "received_at", "reason"]


def ingest_frames(spark: SparkSession, landing: str, schema: T.StructType, root: str, files_per_trigger: int = 2) -> None:
    """Run the ingest stream over what has landed: archive good frames with their raw
    payload and face boxes, and divert bad ones to the dead-letter sink."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_frames(batch).persist()
        try:
            decoded.where(F.col("status") == "ok").select(*ARCHIVE_COLUMNS).write.mode("overwrite").parquet(
                f"{root}/archive/batch_id={batch_id}"
            )
            decoded.where(F.col("status") == "dead_letter").select(*DEAD_COLUMNS).write.mode("overwrite").parquet(
                f"{root}/dead_letters/batch_id={batch_id}"
            )
        finally:
            decoded.unpersist()

    run_batches(read_frame_stream(spark, landing, schema, files_per_trigger), handle, f"{root}/_checkpoints/ingest")


def _read_sink(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns).dropDuplicates(["msg_id"])


def ingest_result(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct message: ok with type and size, or dead_letter with the reason."""
    ok = _read_sink(spark, f"{root}/archive", ARCHIVE_COLUMNS).select(
        "msg_id", "client_id", "frame_no", "sent_at", F.lit("ok").alias("status"), F.lit(None).cast("string").alias("reason"),
        "mime", "n_bytes",
    )
    dead = _read_sink(spark, f"{root}/dead_letters", DEAD_COLUMNS).select(
        "msg_id", "client_id", "frame_no", "sent_at", F.lit("dead_letter").alias("status"), "reason",
        F.lit(None).cast("string").alias("mime"), F.lit(None).cast("int").alias("n_bytes"),
    )
    return ok.unionByName(dead)


def dead_letters(spark: SparkSession, root: str) -> DataFrame:
    return _read_sink(spark, f"{root}/dead_letters", DEAD_COLUMNS).select("msg_id", "client_id", "frame_no", "received_at", "reason")


def drop_late(spark: SparkSession, batch: DataFrame, batch_id: int, state: str) -> DataFrame:
    """The frames of a micro-batch that are not late.

    A frame is late when its ``sent_at`` is more than 15 minutes before the
    largest ``sent_at`` received before it. Each micro-batch orders its rows by
    arrival and combines a running maximum (a window over the bounded batch)
    with the maximum of all earlier batches, kept under ``state`` as one row per batch.
    """
    prior = None
    if path_exists(spark, state):
        prior = spark.read.parquet(state).where(F.col("batch_id") < batch_id).agg(F.max("max_sent")).first()[0]
    # The batch is bounded by the files per trigger, so its arrival order is one window.
    arrival = Window.orderBy("received_at", "msg_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = F.max("sent_at").over(arrival)
    if prior is not None:
        seen = F.greatest(seen, F.lit(prior))
    batch.agg(F.max("sent_at").alias("max_sent")).withColumn("batch_id", F.lit(batch_id)).write.mode(
        "overwrite"
    ).parquet(f"{state}/batch_id={batch_id}")
    oldest = F.col("seen_max") - F.expr(f"INTERVAL {int(LATE_AFTER.total_seconds())} SECONDS")
    return batch.withColumn("seen_max", seen).where(F.col("seen_max").isNull() | (F.col("sent_at") >= oldest)).drop("seen_max")


def throttle_frames(
    spark: SparkSession, landing: str, schema: T.StructType, root: str, period_ms: int = 200, files_per_trigger: int = 2
) -> None:
    """Keep the earliest frame of each client and ``period_ms`` event-time slot; late frames don't count.

    Each batch writes the earliest frame per (client, slot); the final result takes
    the earliest over batches.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("msg_id", "client_id", "sent_at", "received_at").persist()
        try:
            slot = F.floor(F.unix_micros("sent_at") / F.lit(period_ms * 1000)).cast("bigint")
            drop_late(spark, rows, batch_id, f"{root}/max_sent").groupBy("client_id", slot.alias("slot")).agg(
                F.min_by(F.struct("msg_id", "sent_at"), F.struct("sent_at", "msg_id")).alias("first")
            ).select("client_id", "slot", "first.msg_id", "first.sent_at").write.mode("overwrite").parquet(
                f"{root}/candidates/batch_id={batch_id}"
            )
        finally:
            rows.unpersist()

    run_batches(read_frame_stream(spark, landing, schema, files_per_trigger), handle, f"{root}/_checkpoints/throttle")


def throttle_result(spark: SparkSession, root: str, period_ms: int = 200) -> DataFrame:
    candidates = spark.read.parquet(f"{root}/candidates")
    first = candidates.groupBy("client_id", "slot").agg(
        F.min_by(F.struct("msg_id", "sent_at"), F.struct("sent_at", "msg_id")).alias("first")
    )
    return first.select(
        "client_id",
        F.timestamp_micros(F.col("slot") * F.lit(period_ms * 1000)).alias("slot_start"),
        "first.msg_id",
        "first.sent_at",
    )


def progress_frames(spark: SparkSession, landing: str, schema: T.StructType, root: str, files_per_trigger: int = 2) -> None:
    """Record every processed frame with its number of faces, a few bytes for each."""
    decoded = decode_frames(read_frame_stream(spark, landing, schema, files_per_trigger)).where(F.col("status") == "ok")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root}/progress/batch_id={batch_id}")

    processed = decoded.select("client_id", "msg_id", "sent_at", F.size("faces").alias("n_faces"))
    run_batches(processed, handle, f"{root}/_checkpoints/progress")


def progress_result(spark: SparkSession, root: str) -> DataFrame:
    """Per client: distinct frames processed so far and the latest of them (largest ``sent_at``, then ``msg_id``)."""
    frames = spark.read.parquet(f"{root}/progress").dropDuplicates(["msg_id"])
    per_client = frames.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("frames_processed"),
        F.max_by(F.struct("msg_id", "sent_at", "n_faces"), F.struct("sent_at", "msg_id")).alias("last"),
    )
    return per_client.select(
        "client_id", "frames_processed", F.col("last.msg_id").alias("last_msg_id"),
        F.col("last.sent_at").alias("last_sent_at"), F.col("last.n_faces").cast("int").alias("last_face_count"),
    )
