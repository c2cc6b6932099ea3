from tablewright.plans.movies.recommend import TasteModel, latest_ratings, recommend_movies
from tests.conftest import data_dir


def test_recommendations_are_new_ranked_and_better_than_the_mean(spark, tmp_path):
    ratings, movies = (spark.read.parquet(f"{data_dir('sf0.1')}/{t}.parquet") for t in ("movie_ratings", "movies"))
    rows = recommend_movies(spark, ratings, movies, str(tmp_path)).collect()
    known = {r.movie_id: r.title for r in movies.collect()}
    seen, rated = {}, set()
    for r in ratings.collect():
        if r.movie_id in known:
            seen.setdefault(r.user_id, set()).add(r.movie_id)
            rated.add(r.movie_id)
    of_user = {}
    for r in rows:
        of_user.setdefault(r.user_id, []).append(r)
        assert r.movie_id in rated - seen[r.user_id] and r.title == known[r.movie_id]
    assert set(of_user) == set(seen)
    for user, own in of_user.items():
        own.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, min(10, len(rated - seen[user])) + 1))
        assert len({r.movie_id for r in own}) == len(own)
        assert [(-r.score, r.movie_id) for r in own] == sorted((-r.score, r.movie_id) for r in own)
    report = spark.read.parquet(f"{tmp_path}/report").first()
    assert report.rmse < report.mean_rmse


def test_best_equals_predictions_of_all_pairs(spark):
    movies = spark.createDataFrame([(i, f"m{i}", "x") for i in range(20)], "movie_id long, title string, genres string")
    rows = [(u, m, 0.5 * (1 + (u * m + m) % 9), 100 * t) for t in range(2) for u in range(12) for m in range(19) if (u * 7 + m * (t + 1)) % 3 or u == 11]
    rated = latest_ratings(spark.createDataFrame([*rows, (0, 99, 5.0, 1)], "user_id long, movie_id long, rating double, rated_ts long"), movies)
    model = TasteModel.fit(rated)
    pairs = rated.select("user_key").distinct().join(rated.select("movie_key").distinct(), how="cross").join(rated, ["user_key", "movie_key"], "left_anti")
    want = {}
    for r in model.predict(pairs).collect():
        want.setdefault(r.user_key, []).append((-round(r.score, 4), r.movie_key))
    got = {}
    for r in model.best(rated, 3).collect():
        got.setdefault(r.user_key, []).append((-round(r.score, 4), r.movie_key))
    assert {u: sorted(x)[0][0] for u, x in got.items()} == {u: sorted(x)[0][0] for u, x in want.items()}
    assert {u: len(x) for u, x in got.items()} == {u: min(3, len(x)) for u, x in want.items()}
