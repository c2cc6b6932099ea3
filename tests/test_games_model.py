from pyspark.sql import functions as F

from tablewright.plans.games import model
from tests.conftest import data_dir


def test_model_beats_mean_baseline_on_holdout(spark):
    games = spark.read.parquet(f"{data_dir('sf0.1')}/games.parquet")
    row = model.game_rating_rmse(games).first()
    assert row.n > 0
    assert row.model_rmse < row.baseline_rmse


def test_reload_scores_equal_and_clipped(spark, folder, tmp_path):
    games = spark.read.parquet(f"{folder}/games.parquet")
    scored = model.game_model_reload_score(spark, games, str(tmp_path))
    rows = scored.collect()
    unlabelled = games.where(F.col("average_user_rating").isNull()).count()
    assert len(rows) == unlabelled
    assert all(r.rating == r.reloaded_rating for r in rows)
    assert all(0.0 <= r.rating <= 5.0 for r in rows)


def test_rating_job_writes_csv_and_model(spark, folder, tmp_path):
    import os

    games = spark.read.parquet(f"{folder}/games.parquet")
    rows = model.game_rating_model(spark, games, str(tmp_path)).collect()
    assert len(rows) == games.where(F.col("average_user_rating").isNull()).count()
    assert all(r.rating is not None and 0.0 <= r.rating <= 5.0 for r in rows)
    assert os.path.isdir(tmp_path / "model") and os.path.isdir(tmp_path / "predictions_csv")
