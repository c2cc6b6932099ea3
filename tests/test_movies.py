import pytest

from tablewright.plans.movies import oracle, warehouse
from tests.oracle import assert_same

JOBS = [
    ("dim_movie", warehouse.dim_movie_job),
    ("dim_user", warehouse.dim_user_job),
    ("fact_ratings", warehouse.fact_ratings_job),
    ("top_rated_movies", warehouse.top_rated_movies_job),
    ("most_rated_movies", warehouse.most_rated_movies_job),
    ("genre_ratings", warehouse.genre_ratings_job),
    ("monthly_rating_trend", warehouse.monthly_rating_trend_job),
    ("user_rating_rank", warehouse.user_rating_rank_job),
    ("movie_warehouse_build", warehouse.movie_warehouse_build_job),
]


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_matches_sql(spark, folder, name, job):
    assert_same(job(spark, folder), folder, oracle(name))


def test_rank_ties_share_and_gap(spark):
    from tablewright.operators.ordering import rank_by_count

    df = spark.createDataFrame([(1, 5), (2, 5), (3, 3)], "user_id long, n long")
    got = {r.user_id: r.rank for r in rank_by_count(df, "n").collect()}
    assert got == {1: 1, 2: 1, 3: 3}


def test_global_row_number_is_dense_and_ordered(spark):
    from pyspark.sql import functions as F

    from tablewright.operators.ordering import global_row_number

    df = spark.range(0, 5000, 1, 7).select(((F.col("id") * 7919) % 5000).alias("k"))
    rows = global_row_number(df, ["k"], "rn", num_partitions=5).collect()
    assert sorted(r.rn for r in rows) == list(range(1, 5001))
    assert all(r.rn == r.k + 1 for r in rows)


def test_duplicate_movie_ids_refused(spark):
    movies = spark.createDataFrame([(1, "a", "x"), (1, "b", "y")], "movie_id long, title string, genres string")
    with pytest.raises(warehouse.DuplicateKeyError):
        warehouse.require_unique(movies, "movie_id")


def test_global_running_sum_matches_cumulative(spark):
    from pyspark.sql import functions as F

    from tablewright.operators.ordering import global_running_sum

    df = spark.range(0, 3000, 1, 5).select(((F.col("id") * 7919) % 3000).alias("k"), (F.col("id") % 7).alias("v"))
    rows = {r.k: (r.v, r.running) for r in global_running_sum(df, ["k"], "v", num_partitions=4).collect()}
    total = 0
    for k in range(3000):
        total += rows[k][0]
        assert rows[k][1] == total
