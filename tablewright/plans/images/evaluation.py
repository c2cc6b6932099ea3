"""Evaluation of the nearest-neighbour image classifier, and image splits and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import metrics
from tablewright.operators.splits import first_per_group, stratified_split
from tablewright.plans.images.ingest import accepted, class_folder
from tablewright.plans.images.knn import knn_rows
from tablewright.session import read_table, run_folder


def class_names(images: DataFrame):
    """The class folder names in label order (a small sorted array)."""
    return images.agg(F.sort_array(F.collect_set(class_folder(F.col("path"))))).scalar()


def _knn(spark: SparkSession, folder: str) -> tuple[DataFrame, object]:
    """The kNN rows written once to a fresh folder and read back, so each metric
    reads them instead of recomputing the neighbours."""
    images = read_table(spark, folder, "image_samples")
    target = run_folder(spark, "image_knn")
    knn_rows(images).write.parquet(target)
    return spark.read.parquet(target), class_names(images)


def binary_decision_job(spark, folder):
    rows, classes = _knn(spark, folder)
    decided = metrics.binary_decision(rows, "p1", F.element_at(classes, 1), F.element_at(classes, 2))
    return decided.select("image_id", "label", "confidence")


def binary_log_loss_job(spark, folder):
    rows, classes = _knn(spark, folder)
    y = (F.col("actual") == F.element_at(classes, 2)).cast("double")
    return metrics.binary_log_loss(rows, y, "p1")


def confusion_matrix_job(spark, folder):
    rows, _ = _knn(spark, folder)
    return metrics.confusion_matrix(rows).select("actual", "predicted", "count", "row_pct")


def classification_report_job(spark, folder):
    rows, _ = _knn(spark, folder)
    return metrics.classification_report(rows)


def roc_auc_job(spark, folder):
    rows, classes = _knn(spark, folder)
    return metrics.roc_auc(rows, F.col("actual") == F.element_at(classes, 2), "p1")


def image_stratified_split(images: DataFrame, seed: int = 42) -> DataFrame:
    """Per class 70/10/20 of accepted images by seeded hash order."""
    ok = accepted(images).select("image_id", "class_name")
    return stratified_split(ok, "class_name", "image_id", seed=seed).select("image_id", "class_name", "split")


def image_stratified_split_job(spark, folder):
    return image_stratified_split(read_table(spark, folder, "image_samples"))


def image_balanced_sample(images: DataFrame, n: int = 1000) -> DataFrame:
    ok = accepted(images).select("image_id", "class_name")
    return first_per_group(ok, "class_name", ["image_id"], n).select("image_id", "class_name")


def image_balanced_sample_job(spark, folder):
    return image_balanced_sample(read_table(spark, folder, "image_samples"))
