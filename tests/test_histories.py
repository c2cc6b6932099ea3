"""Jobs that follow deliveries, revisions and repeated fetches, and what is bought together."""

import datetime as dt

import pytest

from tablewright.plans import catalog, movies, population, shop
from tablewright.plans.catalog.history import catalog_price_history, catalog_price_history_job, stock_runout_forecast_job
from tablewright.plans.movies.append import append_delivery, movie_warehouse_append_job
from tablewright.plans.movies.warehouse import movie_warehouse_build
from tablewright.plans.population.latest import population_latest_values, population_latest_values_job, unreadable_values
from tablewright.plans.shop.baskets import products_bought_together, products_bought_together_job
from tablewright.plans.shop.segments import customer_value_segments_job
from tests.conftest import data_dir
from tests.oracle import assert_same

JOBS = {
    "catalog_price_history": (catalog_price_history_job, catalog),
    "stock_runout_forecast": (stock_runout_forecast_job, catalog),
    "customer_value_segments": (customer_value_segments_job, shop),
    "movie_warehouse_append": (movie_warehouse_append_job, movies),
    "population_latest_values": (population_latest_values_job, population),
    "products_bought_together": (products_bought_together_job, shop),
}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, name, sf):
    job, package = JOBS[name]
    assert_same(job(spark, data_dir(sf)), data_dir(sf), package.oracle(name))


def test_skipped_fetches_and_repeated_products(spark):
    at = lambda minute: dt.datetime(2024, 5, 1, 10, minute)
    fetch = lambda page, fetch_id, page_no, minute, *products: (page, fetch_id, page_no, at(minute), list(products))
    pages = [
        fetch(1, 9, 0, 0, (1, "a", 5.0, 3), (2, "b", None, 1), None, (None, "x", 1.0, 1)),
        fetch(2, 4, 0, 10, (2, "b", None, 1), (2, "b", 7.0, 1)),
        fetch(3, 4, 1, 11, (2, "b", None, 1)),
        fetch(4, 7, 1, 21, (1, "a", 5.0, 4)),
        fetch(5, 7, 0, 20, (1, "a", 9.0, 9), (2, "b", 2.0, 1)),
    ]
    schema = "page_id long, fetch_id long, page_no int, fetched_at timestamp_ntz, products array<struct<id:long,title:string,price:double,stock:int>>"
    got = sorted(map(tuple, catalog_price_history(spark.createDataFrame(pages, schema)).collect()))
    assert got == [(1, 7, at(20), 5.0, 5.0, 3, 4), (2, 7, at(20), None, 2.0, 1, 1)]


def test_same_delivery_again_adds_nothing_and_the_whole_equals_a_full_build(spark, folder, tmp_path):
    ratings, films = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("movie_ratings", "movies"))
    grown, full = str(tmp_path / "grown"), str(tmp_path / "full")
    movie_warehouse_build(spark, ratings.where("rated_ts < 1577836800"), films.where("movie_id % 3 != 0"), grown)
    movie_warehouse_build(spark, ratings, films, full)
    append_delivery(spark, ratings, films, grown)
    again = append_delivery(spark, ratings, films, grown)
    assert again.where("facts_added > 0").count() == 0
    for table, keys in (("dim_user", ["user_key"]), ("dim_movie", ["movie_key"]), ("fact_ratings", ["user_key", "movie_key"])):
        a, b = (spark.read.parquet(f"{root}/{table}").drop(*keys) for root in (grown, full))
        assert a.columns == b.columns and a.exceptAll(b).count() == b.exceptAll(a).count() == 0
    users = spark.read.parquet(f"{grown}/dim_user")
    assert users.selectExpr("max(user_key) = count(*) and count(distinct user_key) = count(*) ok").first().ok


def test_numbers_missing_values_and_revisions(spark):
    values = [("..", "UN, 2021 revision."), (" 1,234.5 ", "UN, 2019 revision."), ("7", "UN"), ("-2", "UN, 2019 revision."), ("1.", "x"), ("n/a", "2022 revision"), (" .. ", "x")]
    rows = spark.createDataFrame([(i, "1", "2020", "s", v, s) for i, (v, s) in enumerate(values)], "row_id long, region_code string, year string, series string, value string, source string")
    assert [tuple(r) for r in population_latest_values(rows).collect()] == [("1", "2020", "s", -2.0, 2019, 1)]
    assert sorted(r.value for r in unreadable_values(rows).collect()) == ["1.", "n/a"]


def test_every_order_counts_large_ones_too(spark):
    large = [(o, p) for o in range(5) for p in range(60)]
    lines = spark.createDataFrame([*large, *large, (5, 0), (6, 1), (7, 0), (7, 1)], "order_id long, product_id long")
    orders = spark.createDataFrame([(o, "paid") for o in range(6)] + [(6, "shipped"), (7, "pending"), (8, "paid")], "order_id long, order_status string")
    got = {(r.product_a, r.product_b): tuple(r)[2:] for r in products_bought_together(orders, lines).collect()}
    assert len(got) == 60 * 59 // 2 and got[0, 1] == (5, 6, 6, 5 * 7 / 36) and got[2, 3] == (5, 5, 5, 7 / 5)
