"""Model versions for a running stream: publish, resolve once per micro-batch, record.

Versions live under a registry folder as ``version=N``. Each micro-batch
resolves the newest version when it starts and records that choice under its
batch id before scoring; a retried batch reads the recorded choice back, so a
replay scores with the same version even if a newer one was published since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.plans.images.classifier import ImageClassifier
from tablewright.session import path_exists
from tablewright.streaming import frames as fs
from tablewright.streaming.detect import score_batch


def publish(registry: str, version: int, save: Callable[[str], object]) -> str:
    """Save a new model version with ``save(path)``; later micro-batches pick it up."""
    path = f"{registry}/version={version}"
    save(path)
    return path


def latest_version(spark: SparkSession, registry: str) -> int | None:
    if not path_exists(spark, registry):
        return None
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(registry)
    fs_ = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = [
        int(st.getPath().getName().split("=", 1)[1])
        for st in fs_.listStatus(root)
        if st.isDirectory() and st.getPath().getName().startswith("version=")
        and path_exists(spark, f"{registry}/{st.getPath().getName()}/learned/_SUCCESS")
    ]
    return max(versions) if versions else None


def version_for_batch(spark: SparkSession, root: str, registry: str, batch_id: int) -> int | None:
    """The version recorded for ``batch_id``, or the newest one, recorded now."""
    record = f"{root}/batch_versions/batch_id={batch_id}"
    if path_exists(spark, f"{record}/_SUCCESS"):
        return spark.read.parquet(record).first()["version"]
    version = latest_version(spark, registry)
    spark.createDataFrame([(version,)], T.StructType([T.StructField("version", T.IntegerType())])).write.mode(
        "overwrite"
    ).parquet(record)
    return version


def swap_scoring_stream(spark: SparkSession, landing: str, schema: T.StructType, root: str, registry: str) -> None:
    """Score every decodable frame with the version current when its micro-batch started."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        version = version_for_batch(spark, root, registry, batch_id)
        classifier = ImageClassifier.load(spark, f"{registry}/version={version}") if version is not None else None
        score_batch(spark, batch, root, batch_id, classifier, version)

    fs.run_batches(fs.read_frame_stream(spark, landing, schema), handle, f"{root}/_checkpoints/swap")


def swap_scoring_result(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/detections").select(
        "msg_id", "client_id", "frame_no", "model_version", "count", "detections"
    ).dropDuplicates(["msg_id"])
