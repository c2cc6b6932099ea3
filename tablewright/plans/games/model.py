"""Boosted-tree rating model for games: fit with early stopping, evaluate, save and reload.

Features are the median-filled listing features, the label codes of genre and
developer and the description tf-idf weights as a dense vector over the fitted
vocabulary. Boosting uses MLlib's ``GBTRegressor`` (learning rate 0.03, depth 5
for about 31 leaves, 0.8 row sampling). Rounds are chosen on a hash hold-out:
the model is grown in stages until ``patience`` rounds pass without a lower
validation RMSE or ``max_rounds`` is reached; the best round count is refitted
on every labelled game.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.numeric import clip
from tablewright.operators.partitions import in_parts
from tablewright.plans.games.features import (
    FEATURES,
    LABEL,
    description_tfidf,
    encode,
    game_features,
    holdout_split,
    impute_median,
    label_codes,
    labelled,
)
from tablewright.session import output_path, read_table, run_folder
from tablewright.sources.delimited import write_header_csv
from tablewright.sources.statistics_file import drop_unnamed

CODE_COLUMNS = ("primary_genre_code", "developer_code")


@dataclass
class BoostSettings:
    step_size: float = 0.03
    max_depth: int = 5
    subsampling_rate: float = 0.8
    max_rounds: int = 2000
    patience: int = 100
    # Rows a leaf must hold: the boosting library's usual default of 20.
    min_rows_per_leaf: int = 20
    seed: int = 7
    # Training rows per partition; small training sets fit in one task.
    rows_per_partition: int = 20_000
    # Rounds between reliable checkpoints of the boosting state: a lost
    # executor recomputes at most this many rounds.
    checkpoint_interval: int = 10


def tfidf_vectors(weights: DataFrame) -> tuple[DataFrame, int]:
    """(id, tfidf) with each game's term weights as a dense vector over the vocabulary,
    and the vocabulary size (at most the fitted number of terms)."""
    vocab = weights.select("term").distinct()
    indexed = vocab.withColumn("idx", F.row_number().over(Window.orderBy("term")) - 1)
    size = vocab.count()
    per_game = weights.join(F.broadcast(indexed), "term").groupBy("id").agg(
        F.map_from_entries(F.collect_list(F.struct("idx", "weight"))).alias("m")
    )
    dense = F.transform(F.sequence(F.lit(0), F.lit(max(size - 1, 0))), lambda i: F.coalesce(F.col("m")[i], F.lit(0.0)))
    return per_game.select("id", array_to_vector(dense).alias("tfidf")), size


def model_table(games: DataFrame) -> DataFrame:
    """One row per game: id, label (NULL when unlabelled) and the assembled ``features`` vector."""
    games = drop_unnamed(games)
    feats = game_features(games)
    labelled_ids = games.where(labelled(games)).select("id")
    filled = impute_median(feats, feats.join(labelled_ids, "id", "left_semi"))
    codes = encode(games, label_codes(games))
    vectors, size = tfidf_vectors(description_tfidf(games))
    empty = array_to_vector(F.array_repeat(F.lit(0.0), max(size, 1)))
    table = (
        games.select("id", F.col(LABEL).alias("label"))
        .join(filled, "id")
        .join(codes, "id")
        .join(vectors, "id", "left")
        .withColumn("tfidf", F.coalesce("tfidf", empty))
        .fillna(0.0, subset=list(FEATURES))
        .fillna(0, subset=list(CODE_COLUMNS))
    )
    assembler = VectorAssembler(inputCols=[*FEATURES, *CODE_COLUMNS, "tfidf"], outputCol="features")
    return assembler.transform(table).select("id", "label", "features")


def _regressor(s: BoostSettings, rounds: int) -> GBTRegressor:
    return GBTRegressor(
        featuresCol="features", labelCol="label", maxIter=rounds, stepSize=s.step_size, maxDepth=s.max_depth,
        subsamplingRate=s.subsampling_rate, minInstancesPerNode=s.min_rows_per_leaf, seed=s.seed,
        checkpointInterval=s.checkpoint_interval,
    )


def stopping_round(losses: Sequence[float], patience: int) -> tuple[int, bool]:
    """The round (from 1) with the lowest loss before ``patience`` rounds bring no gain, and whether they were reached."""
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best]:
            best = i
        elif i - best >= patience:
            return best + 1, True
    return best + 1, False


def best_round(train: DataFrame, validation: DataFrame, s: BoostSettings) -> tuple[int, GBTRegressionModel]:
    """Rounds with the lowest validation RMSE, grown until ``patience`` rounds bring no gain.

    Each round's row sample is seeded by the round number, so a longer refit
    repeats the earlier rounds exactly. A stage grows the ensemble to ``best + patience``
    rounds, the least that can confirm the stop, or by half if that is more, so that all
    stages together cost a few times the last one. Returns the best number of
    rounds and the last model fitted on ``train``.
    """
    rounds = min(s.patience + 1, s.max_rounds)
    train = in_parts(train, s.rows_per_partition)
    while True:
        model = _regressor(s, rounds).fit(train)
        losses = model.evaluateEachIteration(validation, "squared")
        best, stopped = stopping_round(losses, s.patience)
        if rounds >= s.max_rounds or stopped:
            train.unpersist()
            return best, model
        rounds = min(max(best + s.patience, rounds * 3 // 2), s.max_rounds)


@dataclass
class RatingModel:
    rounds: int
    model: GBTRegressionModel
    table: DataFrame


def fit_rating_model(games: DataFrame, s: BoostSettings | None = None) -> RatingModel:
    """Choose rounds on a 20% hold-out of labelled games, then refit on all labelled games."""
    s = s or BoostSettings()
    table = model_table(games).persist()
    known = holdout_split(table.where(F.col("label").isNotNull()))
    train = known.where(F.col("split") == "train")
    validation = known.where(F.col("split") == "validation")
    rounds, _ = best_round(train, validation, s)
    everything = in_parts(known, s.rows_per_partition)
    final = _regressor(s, rounds).fit(everything)
    everything.unpersist()
    return RatingModel(rounds, final, table)


def predict(model, table: DataFrame, name: str = "rating") -> DataFrame:
    scored = model.transform(table)
    return scored.select("id", F.coalesce(clip(F.col("prediction"), 0.0, 5.0), F.lit(0.0)).alias(name))


def game_rating_model(spark: SparkSession, games: DataFrame, root: str, s: BoostSettings | None = None) -> DataFrame:
    """Predict unlabelled games' ratings; write them as header CSV and save the model."""
    fitted = fit_rating_model(games, s)
    try:
        unlabelled = fitted.table.where(F.col("label").isNull())
        ratings = predict(fitted.model, unlabelled)
        fitted.model.write().overwrite().save(f"{root}/model")
        write_header_csv(ratings, f"{root}/predictions_csv")
    finally:
        fitted.table.unpersist()
    return spark.read.option("header", "true").schema("id bigint, rating double").csv(f"{root}/predictions_csv")


def game_rating_rmse(games: DataFrame, s: BoostSettings | None = None) -> DataFrame:
    """Validation RMSE of the model fitted on the training side, against the training mean."""
    s = s or BoostSettings()
    table = model_table(games).persist()
    try:
        known = holdout_split(table.where(F.col("label").isNotNull()))
        train = known.where(F.col("split") == "train")
        validation = known.where(F.col("split") == "validation")
        rounds, _ = best_round(train, validation, s)
        fit_rows = in_parts(train, s.rows_per_partition)
        model = _regressor(s, rounds).fit(fit_rows)
        fit_rows.unpersist()
        mean = train.agg(F.avg("label")).first()[0]
        scored = model.transform(validation).select("label", clip(F.col("prediction"), 0.0, 5.0).alias("pred"))
        row = scored.agg(
            F.count(F.lit(1)).alias("n"),
            F.sqrt(F.avg(F.pow(F.col("label") - F.col("pred"), 2))).alias("model_rmse"),
            F.sqrt(F.avg(F.pow(F.col("label") - F.lit(mean), 2))).alias("baseline_rmse"),
        ).first()
    finally:
        table.unpersist()
    # One row of three figures, built from the collected aggregate.
    return games.sparkSession.createDataFrame([tuple(row)], "n bigint, model_rmse double, baseline_rmse double")


def game_model_reload_score(spark: SparkSession, games: DataFrame, root: str, s: BoostSettings | None = None) -> DataFrame:
    """Score unlabelled games before saving and after reloading the saved model."""
    fitted = fit_rating_model(games, s)
    try:
        unlabelled = fitted.table.where(F.col("label").isNull())
        path = f"{root}/model"
        fitted.model.write().overwrite().save(path)
        reloaded = GBTRegressionModel.load(path)
        before = predict(fitted.model, unlabelled, "rating")
        after = predict(reloaded, unlabelled, "reloaded_rating")
        before.join(after, "id").write.mode("overwrite").parquet(f"{root}/scores")
    finally:
        fitted.table.unpersist()
    return spark.read.parquet(f"{root}/scores")


def game_rating_model_job(spark, folder):
    return game_rating_model(spark, read_table(spark, folder, "games"), output_path(spark, "games"))


def game_rating_rmse_job(spark, folder):
    return game_rating_rmse(read_table(spark, folder, "games"))


def game_model_reload_score_job(spark, folder):
    return game_model_reload_score(spark, read_table(spark, folder, "games"), run_folder(spark, "games_model"))

