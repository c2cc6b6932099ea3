"""Labelled image samples: routing, labels, histograms and standardised features.

``image_samples`` holds one row per image file: ``path`` is
``split/class/file``, ``pixels`` the decoded RGB bytes row-major (NULL when the
file failed to decode, with ``height = -1``).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.session import read_table, run_folder

ALLOWED_EXTENSIONS = ("jpg", "jpeg", "png", "webp")
BINS = 32


def class_folder(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), 2)


def split_folder(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), 1)


def route_images(images: DataFrame) -> DataFrame:
    """Label and route every image.

    ``class_label`` is the position of the class folder among all class folder
    names in ascending order (a small vocabulary, gathered as one sorted
    array). Files with another extension are rejected as ``bad_type``; files
    with a non-positive size, no pixels or a pixel count that disagrees with
    the size as ``decode_failed``.
    """
    classes = images.agg(F.sort_array(F.collect_set(class_folder(F.col("path"))))).scalar()
    ext = F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1))
    bad_type = ~ext.isin(*ALLOWED_EXTENSIONS)
    size_ok = (F.col("height") > 0) & (F.col("width") > 0) & (F.col("n_channels") > 0)
    decoded = (
        size_ok
        & F.col("pixels").isNotNull()
        & (F.octet_length("pixels") == F.col("height") * F.col("width") * F.col("n_channels"))
    )
    reason = F.when(bad_type, "bad_type").when(~F.coalesce(decoded, F.lit(False)), "decode_failed")
    return images.select(
        "*",
        (F.array_position(classes, class_folder(F.col("path"))) - 1).cast("int").alias("class_label"),
        F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
        reason.alias("reason"),
    )


def accepted(images: DataFrame) -> DataFrame:
    return route_images(images).where(F.col("status") == "accepted").drop("status", "reason")


def image_ingest_route(spark: SparkSession, images: DataFrame, root: str) -> DataFrame:
    """Write accepted images and the reject list (with reasons) under ``root``;
    return the routing of every image as written."""
    routed = route_images(images)
    cols = ["image_id", "class_name", "class_label", "status", "reason"]
    routed.where(F.col("status") == "accepted").write.parquet(f"{root}/accepted")
    routed.where(F.col("status") == "rejected").select(*cols, "path").write.parquet(f"{root}/rejected")
    return spark.read.parquet(f"{root}/accepted").select(*cols).unionByName(
        spark.read.parquet(f"{root}/rejected").select(*cols)
    )


@F.pandas_udf(T.ArrayType(T.LongType()))
def channel_histograms(pixels: pd.Series, channels: pd.Series) -> pd.Series:
    """32 counts per channel over v / 255 in [b/32, (b+1)/32), the last bin closed."""
    out = []
    for buf, c in zip(pixels, channels):
        values = np.frombuffer(buf, dtype=np.uint8).reshape(-1, int(c))
        bins = np.minimum((values.astype(np.int64) * BINS) // 255, BINS - 1)
        counts = [np.bincount(bins[:, k], minlength=BINS) for k in range(int(c))]
        out.append(np.concatenate(counts).astype(np.int64))
    return pd.Series(out)


def color_histograms(images: DataFrame) -> DataFrame:
    """(image_id, channel, bin, count) for every accepted image, all bins present.

    Each image's histogram is computed inside its own row (Arrow batches of
    images, no shuffle), then unpivoted with ``posexplode``.
    """
    ok = accepted(images)
    hist = ok.select("image_id", channel_histograms("pixels", "n_channels").alias("h"))
    return hist.select("image_id", F.posexplode("h").alias("pos", "count")).select(
        "image_id",
        (F.col("pos") / BINS).cast("int").alias("channel"),
        (F.col("pos") % BINS).cast("int").alias("bin"),
        "count",
    )


def histogram_vectors(images: DataFrame) -> DataFrame:
    """(image_id, class_name, class_label, path, hist, pixels): the 96 fractions of each accepted image, and its size."""
    ok = accepted(images)
    return ok.select(
        "image_id", "class_name", "class_label", "path",
        F.transform(
            channel_histograms("pixels", "n_channels"), lambda x: x / (F.col("height") * F.col("width"))
        ).alias("hist"),
        (F.col("height") * F.col("width")).cast("long").alias("pixels"),
    )


def standardize_features(values: DataFrame, train_ids: DataFrame) -> DataFrame:
    """(image_id, feature, value) standardised with training mean and population std.

    The statistics table has one row per feature and is broadcast back.
    """
    stats = values.join(train_ids, "image_id", "left_semi").groupBy("feature").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std")
    )
    joined = values.join(F.broadcast(stats), "feature")
    z = F.when(F.col("std") > 0, (F.col("value") - F.col("mean")) / F.col("std")).otherwise(F.lit(0.0))
    return joined.select("image_id", "feature", z.alias("value"))


def _images(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "image_samples")


def image_ingest_route_job(spark, folder):
    return image_ingest_route(spark, _images(spark, folder), run_folder(spark, "images"))


def image_color_histograms_job(spark, folder):
    return color_histograms(_images(spark, folder))


def standardize_image_features_job(spark, folder):
    images = _images(spark, folder)
    hist = color_histograms(images).select(
        "image_id", (F.col("channel") * BINS + F.col("bin")).alias("feature"), F.col("count").cast("double").alias("value")
    )
    train = accepted(images).where(F.col("path").startswith("train/")).select("image_id")
    return standardize_features(hist, train)


def image_class_weights(images: DataFrame) -> DataFrame:
    """Weights ``n / (k * n_class)`` over accepted training images."""
    train = accepted(images).where(F.col("path").startswith("train/"))
    per = train.groupBy("class_name").agg(F.count(F.lit(1)).alias("n_class"))
    n = train.agg(F.count(F.lit(1))).scalar()
    k = per.agg(F.count(F.lit(1))).scalar()
    return per.select("class_name", "n_class", (n / (k * F.col("n_class"))).alias("weight"))


def image_class_weights_job(spark, folder):
    return image_class_weights(_images(spark, folder))
