import pytest

from tablewright.plans.games import features, oracle
from tests.oracle import assert_same

JOBS = [
    ("game_features", features.game_features_job),
    ("game_label_encode", features.game_label_encode_job),
    ("game_description_tfidf", features.game_description_tfidf_job),
    ("game_impute_median", features.game_impute_median_job),
    ("game_holdout_split", features.game_holdout_split_job),
]


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_matches_sql(spark, folder, name, job):
    assert_same(job(spark, folder), folder, oracle(name))


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_matches_sql_on_odd_rows(spark, name, job):
    from tests.conftest import data_dir

    odd = data_dir("odd")
    assert_same(job(spark, odd), odd, oracle(name))


def test_list_and_date_edges(spark):
    from pyspark.sql import functions as F

    from tablewright.functions.text import number_list_stats, token_count

    df = spark.createDataFrame([("1.99, 3.99",), ("",), (None,)], "s string")
    n, mean = number_list_stats(F.col("s"))
    got = [(r.n, round(r.m, 2), r.t) for r in df.select(n.alias("n"), mean.alias("m"), token_count(F.col("s")).alias("t")).collect()]
    assert got == [(2, 2.99, 2), (0, 0.0, 1), (0, 0.0, 1)]
    dates = spark.createDataFrame([("3/7/2008",), ("x",)], "d string")
    assert [str(r[0]) for r in dates.select(features.day_first_date(F.col("d"))).collect()] == ["2008-07-03", "None"]


def test_split_share_and_stability(spark, folder):
    games = spark.read.parquet(f"{folder}/games.parquet").where("average_user_rating is not null").select("id")
    a = {r.id: r.split for r in features.holdout_split(games).collect()}
    b = {r.id: r.split for r in features.holdout_split(games.repartition(3)).collect()}
    assert a == b
    n = len(a)
    share = sum(v == "validation" for v in a.values()) / n
    assert abs(share - 0.2) <= 3 / n ** 0.5
