"""Mask detection on camera frames: pixels from Spark's image source, labels from a saved classifier.

The image source reads files, so a batch's images are first stored as files, one for
each frame, in a folder that lives as long as the batch. Face boxes are padded
inside the frame's row, cut out of the pixels and scored as images of their own.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.partitions import SLICE_ROWS
from tablewright.plans.images.classifier import ImageClassifier
from tablewright.session import remove_folder
from tablewright.streaming import frames as fs

BOX = "struct<x:int,y:int,w:int,h:int>"
DETECTIONS = f"array<struct<label:string,confidence:double,box:{BOX}>>"
#: What every complete PNG file ends with.
_PNG_END = b"IEND\xae\x42\x60\x82"


def padded_faces(ratio: float = 0.1) -> Column:
    """The frame's face boxes padded by ``floor(ratio * min(w, h))`` and clamped; incomplete ones and those without area are left out."""

    def pad(b):
        p = F.floor(F.lit(ratio) * F.least(b["w"], b["h"])).cast("int")
        x1 = F.greatest(F.lit(0), b["x"] - p)
        y1 = F.greatest(F.lit(0), b["y"] - p)
        x2 = F.least(F.col("width"), b["x"] + b["w"] + p)
        y2 = F.least(F.col("height"), b["y"] + b["h"] + p)
        return F.struct(x1.alias("x"), y1.alias("y"), (x2 - x1).alias("w"), (y2 - y1).alias("h"))

    whole = F.filter(F.coalesce("faces", F.array()), lambda b: b["x"].isNotNull() & b["y"].isNotNull() & b["w"].isNotNull() & b["h"].isNotNull())
    return F.filter(F.transform(whole, pad), lambda b: (b["w"] > 0) & (b["h"] > 0))


def _store_images(folder: str):
    def store(rows) -> None:
        from pyarrow import fs as files

        system, root = files.FileSystem.from_uri(folder)
        for row in rows:
            with system.open_output_stream(f"{root}/{row.msg_id}") as out:
                out.write(bytes(row.image))

    return store


def read_pictures(images: DataFrame, folder: str) -> DataFrame:
    """``msg_id`` and ``picture`` (height, width, nChannels, data) of those ``images`` (``msg_id``, ``image``) that decode.

    The images are stored as files in the new folder ``folder``, which must exist until the result has been used.
    """
    spark = images.sparkSession
    whole = images.where(~F.startswith("image", F.lit(b"\x89PNG")) | F.contains("image", F.lit(_PNG_END)))
    # A folder without files can't be read, so an empty one stands beside them.
    spark.createDataFrame([], "value string").write.text(f"{folder}/files")
    whole.select("msg_id", "image").foreachPartition(_store_images(f"{folder}/files"))
    read = spark.read.format("image").load(f"{folder}/files").where("image.height > 0")
    return read.select(F.element_at(F.split("image.origin", "/"), -1).try_cast("long").alias("msg_id"), F.struct("image.height", "image.width", "image.nChannels", "image.data").alias("picture")).where("msg_id is not null")


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each face: its pixels as RGB, or grey if the picture is."""
    columns = ["msg_id", "place", "box", "pixels", "height", "width", "n_channels"]
    for batch in (whole.iloc[start : start + SLICE_ROWS] for whole in batches for start in range(0, len(whole), SLICE_ROWS)):
        crops = []
        for msg_id, picture, boxes in zip(batch["msg_id"], batch["picture"], batch["boxes"]):
            pixels = np.frombuffer(picture["data"], np.uint8).reshape(picture["height"], picture["width"], picture["nChannels"])
            if pixels.shape[2] > 1:
                pixels = pixels[:, :, 2::-1]  # stored as blue, green, red
            for place, b in enumerate(boxes):
                crop = pixels[b["y"] : b["y"] + b["h"], b["x"] : b["x"] + b["w"]]
                if crop.shape[2] == 1:
                    crop = crop.repeat(3, axis=2)
                if crop.size:
                    crops.append((msg_id, place, dict(b), crop.tobytes(), *crop.shape))
        yield pd.DataFrame(crops, columns=columns)


def detect_masks(frames: DataFrame, classifier: ImageClassifier | None, threshold: float = 0.5) -> DataFrame:
    """``msg_id``, ``client_id``, ``frame_no``, ``count`` and ``detections`` of ``frames``, which have a ``picture``.

    Each face has a label, a confidence (4 decimals) and its padded box, in the order of
    ``faces``. A frame without faces, or scored without a classifier, has none.
    """
    kept = frames.select("msg_id", "client_id", "frame_no")
    none = F.array().cast(DETECTIONS)
    if classifier is None:
        return kept.select("*", F.lit(0).alias("count"), none.alias("detections"))
    faces = frames.select("msg_id", "picture", padded_faces().alias("boxes")).where(F.size("boxes") > 0)
    crops = faces.mapInPandas(_cut, f"msg_id long, place int, box {BOX}, pixels binary, height int, width int, n_channels int")
    scored = classifier.score(crops.withColumn("image_id", F.xxhash64("msg_id", "place")))
    second = F.col("p1") > threshold
    found = F.struct(
        "place", F.when(second, classifier.classes[1]).otherwise(classifier.classes[0]).alias("label"),
        F.round(F.when(second, F.col("p1")).otherwise(1 - F.col("p1")), 4).alias("confidence"), "box",
    )
    lists = scored.groupBy("msg_id").agg(F.sort_array(F.collect_list(found)).alias("found"))
    detections = F.transform("found", lambda d: F.struct(d["label"].alias("label"), d["confidence"].alias("confidence"), d["box"].alias("box")))
    return kept.join(lists, "msg_id", "left").select(
        "msg_id", "client_id", "frame_no", F.coalesce(F.size(F.coalesce("found", F.array())), F.lit(0)).alias("count"), F.coalesce(detections, none).alias("detections"),
    )


def score_batch(spark: SparkSession, batch: DataFrame, root: str, batch_id: int, classifier: ImageClassifier | None, version: int | None = None) -> None:
    """Write the detections of a batch's good frames and the reasons for its bad ones, each to a folder of the batch."""
    staged = f"{root}/pictures/{uuid.uuid4().hex}"
    decoded = fs.decode_frames(batch.dropDuplicates(["msg_id"])).persist()
    try:
        good = decoded.where("status = 'ok'")
        pictures = read_pictures(good, staged)
        scored = detect_masks(good.join(pictures, "msg_id"), classifier)
        scored.withColumn("model_version", F.lit(version).cast("int")).write.mode("overwrite").parquet(f"{root}/detections/batch_id={batch_id}")
        bad = decoded.join(pictures.select("msg_id"), "msg_id", "left_anti").withColumn("reason", F.coalesce("reason", F.lit("undecodable_image")))
        bad.select(*fs.DEAD_COLUMNS).write.mode("overwrite").parquet(f"{root}/dead_letters/batch_id={batch_id}")
    finally:
        decoded.unpersist()
        remove_folder(spark, staged)


def watch_masks(spark: SparkSession, landing: str, schema, root: str, classifier_path: str) -> None:
    """Run the stream over what has landed, with the classifier saved at ``classifier_path``."""
    classifier = ImageClassifier.load(spark, classifier_path)
    stream = fs.read_frame_stream(spark, landing, schema)
    fs.run_batches(stream, lambda batch, batch_id: score_batch(spark, batch, root, batch_id, classifier), f"{root}/_checkpoints/watch")


def unmasked_by_camera(spark: SparkSession, root: str, label: str = "without_mask") -> DataFrame:
    """``client_id``, ``frames``, ``bad_frames``, ``faces`` and ``unmasked_faces`` of all frames seen so far; a message counts once."""
    unmasked = F.size(F.filter("detections", lambda d: d["label"] == label))
    good = spark.read.parquet(f"{root}/detections").select("msg_id", "client_id", F.lit(0).alias("bad"), F.col("count").alias("faces"), unmasked.alias("unmasked"))
    bad = spark.read.parquet(f"{root}/dead_letters").select("msg_id", "client_id", F.lit(1).alias("bad"), F.lit(0).alias("faces"), F.lit(0).alias("unmasked"))
    return good.unionByName(bad).dropDuplicates(["msg_id"]).groupBy("client_id").agg(
        F.count("*").alias("frames"), F.sum("bad").alias("bad_frames"), F.sum("faces").alias("faces"), F.sum("unmasked").alias("unmasked_faces"),
    )
