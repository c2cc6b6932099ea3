import datetime as dt

import pytest

from tablewright.plans import frames, movies, shop
from tablewright.plans.frames.lateness import frame_arrival_lateness_job
from tablewright.plans.movies.titles import clean_titles, movie_title_cleaning_job
from tablewright.plans.shop import behaviour
from tests.oracle import assert_same

JOBS = {
    "repeat_buyers_by_month": (behaviour.repeat_buyers_by_month_job, shop),
    "payment_retry_outcomes": (behaviour.payment_retry_outcomes_job, shop),
    "frame_arrival_lateness": (frame_arrival_lateness_job, frames),
    "movie_title_cleaning": (movie_title_cleaning_job, movies),
}


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, folder, name):
    job, package = JOBS[name]
    assert_same(job(spark, folder), folder, package.oracle(name))


def test_thirty_days_include_their_end(spark):
    first = dt.datetime(2024, 1, 31, 12)
    rows = [(1, 1, "paid", first), (2, 1, "pending", first + dt.timedelta(days=30)),
            (3, 2, "paid", first), (4, 2, "paid", first + dt.timedelta(days=30, seconds=1)),
            (5, 3, "cancelled", first), (6, 3, None, first), (7, 4, "paid", first), (8, 4, "paid", first)]
    orders = spark.createDataFrame(rows, "order_id long, user_id long, order_status string, order_date timestamp_ntz")
    assert [tuple(r) for r in behaviour.repeat_buyers_by_month(orders).collect()] == [("2024-01", 3, 2)]


def test_only_the_last_year_leaves_a_title(spark):
    rows = [(1, "(12) Kalo (2009) "), (2, "kalo\t (1999) (2001)"), (3, "(12)  KALO"), (4, "(1984)")]
    got = {r.movie_id: tuple(r)[1:] for r in clean_titles(spark.createDataFrame(rows, "movie_id long, title string")).collect()}
    assert got == {1: ("(12) Kalo", 2009, True, False), 2: ("kalo (1999)", 2001, False, False),
                   3: ("(12) KALO", None, True, False), 4: ("", 1984, False, False)}
