"""Frame jobs over ``frame_feed`` and ``gate_frames``, replayed as a file stream in arrival order.

Each job replays the table into a fresh landing folder and runs its stream
with ``trigger(availableNow=True)``. The ingest job stops after half the
files have landed and restarts from its checkpoint for the rest, so its result
also shows that a restart neither loses nor repeats rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.partitions import in_parts
from tablewright.plans.images.classifier import ROWS, ImageClassifier, fit_logistic, labelled_features
from tablewright.session import read_table, run_folder
from tablewright.streaming import frames as fs
from tablewright.streaming.detect import score_batch, unmasked_by_camera, watch_masks
from tablewright.streaming.models import publish, swap_scoring_result, swap_scoring_stream
from tablewright.streaming.replay import arrival_chunks, replay
from tablewright.streaming.sessions import record_frame_times, sessions_so_far

# At least this many landing files, and more as the feed grows, so that each
# micro-batch (two files) stays bounded.
MIN_FILES = 8
ROWS_PER_FILE = 100_000


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "frame_feed")


def _landed(spark: SparkSession, folder: str, job: str, table: str = "frame_feed"):
    feed = read_table(spark, folder, table)
    root = run_folder(spark, job)
    n_files = max(MIN_FILES, math.ceil(feed.count() / ROWS_PER_FILE))
    chunks = arrival_chunks(feed, ["received_at", "msg_id"], n_files, f"{root}/staging")
    return feed.schema, chunks, root, f"{root}/landing", n_files


def frame_pad_boxes_job(spark, folder):
    return fs.pad_boxes(_feed(spark, folder).dropDuplicates(["msg_id"]))


def run_ingest(spark: SparkSession, folder: str, job: str = "frames_ingest") -> str:
    schema, chunks, root, landing, n_files = _landed(spark, folder, job)
    half = n_files // 2
    replay(chunks, landing, 0, half - 1)
    fs.ingest_frames(spark, landing, schema, root)
    replay(chunks, landing, half)
    fs.ingest_frames(spark, landing, schema, root)
    return root


def frame_stream_ingest_job(spark, folder):
    return fs.ingest_result(spark, run_ingest(spark, folder))


def frame_dead_letters_job(spark, folder):
    return fs.dead_letters(spark, run_ingest(spark, folder, "frames_dead_letters"))


def frame_stream_throttle_job(spark, folder):
    schema, chunks, root, landing, _ = _landed(spark, folder, "frames_throttle")
    replay(chunks, landing)
    fs.throttle_frames(spark, landing, schema, root)
    return fs.throttle_result(spark, root)


def frame_stream_progress_job(spark, folder):
    schema, chunks, root, landing, n_files = _landed(spark, folder, "frames_progress")
    replay(chunks, landing, 0, n_files // 2 - 1)
    fs.progress_frames(spark, landing, schema, root)
    replay(chunks, landing, n_files // 2)
    fs.progress_frames(spark, landing, schema, root)
    return fs.progress_result(spark, root)


def camera_sessions_job(spark: SparkSession, folder: str) -> DataFrame:
    schema, chunks, root, landing, n_files = _landed(spark, folder, "camera_sessions")
    for first, last in ((0, n_files // 2 - 1), (n_files // 2, None)):
        replay(chunks, landing, first, last)
        record_frame_times(spark, landing, schema, root)
    return sessions_so_far(spark, root)


def _mask_classifier(images: DataFrame, path: str, seed: int = 42) -> DataFrame:
    """Fit a mask classifier on the training images and save it; return its ``accuracy`` on the others and their ``majority`` share."""
    spark, table = images.sparkSession, in_parts(labelled_features(images, seed), ROWS)
    model = fit_logistic(table)
    model.save(spark, f"{path}/classifier")
    kept_out = ImageClassifier.load(spark, f"{path}/classifier").with_features(table.where("split != 'train'"))
    right = (F.col("class_label") == (F.col("p1") > 0.5).cast("int")).cast("double")
    share = F.avg(F.col("class_label").cast("double"))
    model.score_features(kept_out).agg(F.avg(right).alias("accuracy"), F.greatest(share, 1 - share).alias("majority"), F.count("*").alias("images")).write.parquet(f"{path}/report")
    table.unpersist()
    return spark.read.parquet(f"{path}/report")


def mask_watch(spark: SparkSession, folder: str) -> tuple[DataFrame, str]:
    """Learn masks from ``image_samples``, watch ``gate_frames``, stopping and restarting halfway; the result per camera, and where all is stored."""
    schema, chunks, root, landing, n_files = _landed(spark, folder, "mask_watch", "gate_frames")
    _mask_classifier(read_table(spark, folder, "image_samples"), root)
    for first, last in ((0, n_files // 2 - 1), (n_files // 2, None)):
        replay(chunks, landing, first, last)
        watch_masks(spark, landing, schema, root, f"{root}/classifier")
    return unmasked_by_camera(spark, root), root


def mask_watch_by_camera_job(spark: SparkSession, folder: str) -> DataFrame:
    return mask_watch(spark, folder)[0]


def frame_detect_masks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Learn masks from the labelled images, then list the faces of every gate frame that decodes."""
    root = run_folder(spark, "frames_detect")
    _mask_classifier(read_table(spark, folder, "image_samples"), root)
    score_batch(spark, fs.with_event_times(read_table(spark, folder, "gate_frames")), root, 0, ImageClassifier.load(spark, f"{root}/classifier"))
    return spark.read.parquet(f"{root}/detections").select("msg_id", "client_id", "frame_no", "count", "detections")


def _save_mask_version(images: DataFrame, seed: int, path: str) -> None:
    table = in_parts(labelled_features(images, seed), ROWS)
    fit_logistic(table).save(images.sparkSession, path)
    table.unpersist()


def frame_swap_model_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the gate frames' stream while version 2 of the mask classifier, fitted on other images, is published halfway."""
    schema, chunks, root, landing, n_files = _landed(spark, folder, "frames_swap", "gate_frames")
    images = read_table(spark, folder, "image_samples")
    for version, (first, last) in enumerate(((0, n_files // 2 - 1), (n_files // 2, None)), 1):
        publish(f"{root}/models", version, lambda path: _save_mask_version(images, version, path))
        replay(chunks, landing, first, last)
        swap_scoring_stream(spark, landing, schema, root, f"{root}/models")
    return swap_scoring_result(spark, root)
