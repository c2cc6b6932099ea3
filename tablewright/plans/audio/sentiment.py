"""Sentiment of short voice clips: cepstral features, a chosen and saved classifier, labels for new clips."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.operators.metrics import argmax_label, categorical_log_loss
from tablewright.operators.partitions import in_parts
from tablewright.operators.splits import stratified_split
from tablewright.plans.audio.mfcc import mfcc
from tablewright.session import read_table, run_folder

#: Strengths of regularisation that are tried.
PENALTIES = (0.001, 0.01, 0.1, 1.0)
#: Clips in a partition while classifiers are fitted: about 20 MB of features.
ROWS = 20_000


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def mean_coefficients(pcm: pd.Series, rate: pd.Series) -> pd.Series:
    """128 mel-frequency cepstral coefficients of mono 16-bit samples, each averaged over time."""
    samples = [np.frombuffer(data, "<i2", len(data) // 2) / 32768.0 for data in pcm]
    return pd.Series([mfcc(x, int(r)).mean(axis=1) for x, r in zip(samples, rate)])


def route_clips(clips: DataFrame) -> DataFrame:
    """``clips`` with ``reason``: why one can't be used (``no_samples``, ``no_rate``), or null."""
    silent = F.coalesce(F.octet_length("pcm"), F.lit(0)) < 2
    return clips.withColumn("reason", F.when(silent, "no_samples").when(F.coalesce("sample_rate", F.lit(0)) <= 0, "no_rate"))


def clip_features(clips: DataFrame) -> DataFrame:
    """``clip_id``, ``class_name``, ``sample_rate`` and ``mfcc`` of every usable clip."""
    usable = route_clips(clips).where("reason is null")
    return usable.select("clip_id", "class_name", "sample_rate", mean_coefficients("pcm", "sample_rate").alias("mfcc"))


def _predicted(model: PipelineModel, rows: DataFrame, classes: list[str]) -> DataFrame:
    probabilities = vector_to_array("probability")
    scored = model.transform(rows).withColumn("probabilities", probabilities)
    label = F.element_at(F.lit(classes), argmax_label(F.col("probabilities")).cast("int") + 1)
    return scored.select("clip_id", "class_name", "label", "probabilities", label.alias("predicted"), F.array_max("probabilities").alias("probability"))


def classify_clips(spark: SparkSession, clips: DataFrame, root: str, seed: int = 42) -> DataFrame:
    """``clip_id``, ``class_name``, ``predicted`` and ``probability`` of the test clips and of those without a label.

    A fifth of every class's clips are for testing. Of the others a fifth choose the
    strength of regularisation, before the model is fitted on all of them. Stored under
    ``root``: the ``model``, ``unusable`` clips with reasons, and a ``report`` of the
    test accuracy, the majority's share of the training clips and the cross-entropy.
    """
    route_clips(clips).where("reason is not null").select("clip_id", "reason").write.parquet(f"{root}/unusable")
    table = clip_features(clips).select("clip_id", "class_name", array_to_vector("mfcc").alias("raw")).persist()
    known = table.where("class_name is not null")
    parts = stratified_split(known.select("clip_id", "class_name"), "class_name", "clip_id", (("test", 0.2), ("train", 0.8)), seed)
    train_ids = parts.where("split = 'train'").select("clip_id", "class_name")
    inner = stratified_split(train_ids, "class_name", "clip_id", (("choose", 0.2), ("fit", 0.8)), seed + 1)
    classes = [r.class_name for r in train_ids.select("class_name").distinct().orderBy("class_name").collect()]
    label = (F.array_position(F.lit(classes), F.col("class_name")) - 1).cast("double")
    placed = parts.select("clip_id", "split").join(inner.select("clip_id", F.col("split").alias("inner")), "clip_id", "left")
    rows = in_parts(table.join(placed, "clip_id", "left").withColumn("label", label), ROWS)

    def fit(train: DataFrame, penalty: float) -> PipelineModel:
        scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        return Pipeline(stages=[scaler, LogisticRegression(regParam=penalty, maxIter=200, standardization=False)]).fit(train)

    right = F.avg((F.col("predicted") == F.col("class_name")).cast("double"))
    choose = rows.where("inner = 'choose'")
    accuracy = {p: _predicted(fit(rows.where("inner = 'fit'"), p), choose, classes).agg(right).first()[0] or 0.0 for p in PENALTIES}
    best = max(PENALTIES, key=lambda p: (accuracy[p], p))
    fit(rows.where("split = 'train'"), best).write().save(f"{root}/model")

    result = _predicted(PipelineModel.load(f"{root}/model"), rows.where("split = 'test' or class_name is null"), classes)
    tested = result.where("class_name is not null").withColumn("at", F.col("label").cast("int"))
    majority = train_ids.groupBy("class_name").count().agg(F.max("count") / F.sum("count")).first()[0]
    report = tested.agg(right.alias("accuracy"), F.lit(majority).alias("majority"), F.lit(best).alias("penalty"))
    report.join(categorical_log_loss(tested, "at", "probabilities"), how="inner").write.parquet(f"{root}/report")
    result.select("clip_id", "class_name", "predicted", "probability").write.parquet(f"{root}/predictions")
    rows.unpersist()
    table.unpersist()
    return spark.read.parquet(f"{root}/predictions")


def audio_sentiment_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    return classify_clips(spark, read_table(spark, folder, "audio_clips"), run_folder(spark, "audio_sentiment"))


def audio_mfcc_features_job(spark: SparkSession, folder: str) -> DataFrame:
    return clip_features(read_table(spark, folder, "audio_clips"))
