import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from tablewright.operators.mutations import patch_by_key, write_patched
from tablewright.plans.shop import accounts, oracle, transfer
from tablewright.sources.delimited import EXPORT_TEXT, WAREHOUSE_TEXT, read_text, write_text
from tests.oracle import assert_same

JOBS = [
    ("recompute_order_totals", accounts.recompute_order_totals_job),
    ("check_shop_constraints", accounts.check_shop_constraints_job),
    ("resolve_line_owners", accounts.resolve_line_owners_job),
    ("orders_per_user_status", accounts.orders_per_user_status_job),
    ("update_users_where", accounts.update_users_where_job),
    ("delete_banned_users_detach_orders", accounts.delete_banned_users_detach_orders_job),
    ("import_shop_tables", transfer.import_shop_tables_job),
    ("register_warehouse_tables", transfer.register_warehouse_tables_job),
]


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_matches_sql(spark, folder, name, job):
    assert_same(job(spark, folder), folder, oracle(name))


def test_register_is_idempotent(spark, folder):
    first = sorted(transfer.register_warehouse_tables_job(spark, folder).collect())
    second = sorted(transfer.register_warehouse_tables_job(spark, folder).collect())
    assert first == second


@pytest.mark.parametrize("fmt", [WAREHOUSE_TEXT, EXPORT_TEXT], ids=["comma", "ctrl-a"])
def test_text_round_trip_keeps_awkward_values(spark, tmp_path, fmt):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("s", T.StringType())])
    rows = [(1, None), (2, ""), (3, "x,y"), (4, 'say "hi"'), (5, "two\nlines"), (6, "a\x01b")]
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "t")
    write_text(df, path, fmt)
    back = sorted(read_text(spark, path, schema, fmt).collect())
    assert [tuple(r) for r in back] == rows


def test_update_one_changes_lowest_key(spark):
    users = spark.createDataFrame(
        [(5, "banned"), (2, "banned"), (3, None), (4, "active")], "user_id long, status string"
    )
    change = accounts.update_users_where(users, one=True)
    report = change.report.first()
    assert (report.matched, report.changed) == (2, 1)
    got = {r.user_id: r.status for r in change.table.collect()}
    assert got == {5: "banned", 2: "inactive", 3: None, 4: "active"}


ORDERS = "order_id long, user_id long, order_status string, order_date timestamp, total_amount decimal(12,2)"
LINES = "order_item_id long, order_id long, product_id long, quantity int, unit_price decimal(10,2)"


def test_repaired_totals_are_stored_and_counted(spark, tmp_path):
    # Order 1 is right, 2 has a stale total, 3 has no lines, 4 never had a total.
    day = dt.datetime(2023, 6, 4)
    stored = {1: "31.50", 2: "8.00", 3: "5.25", 4: None}
    orders = spark.createDataFrame([(i, 7, "paid", day, t and Decimal(t)) for i, t in stored.items()], ORDERS)
    prices = [(11, 1, 3, "10.50"), (12, 2, 2, "2.75"), (12, 2, 2, "2.75"), (13, 2, 1, "0.40"), (14, 4, 1, "6.00")]
    lines = spark.createDataFrame([(i, o, 5, n, Decimal(p)) for i, o, n, p in prices], LINES)
    got = accounts.repair_order_totals(orders, lines, str(tmp_path / "run")).collect()
    assert {r.order_id: (str(r.new_total), r.changed) for r in got} == {
        1: ("31.50", False), 2: ("5.90", True), 3: ("0.00", True), 4: ("6.00", True)
    }
    assert spark.read.parquet(str(tmp_path / "run/counts")).first().changed == 3
    assert {str(r.total_amount) for r in spark.read.parquet(str(tmp_path / "run/orders")).collect()} == {"31.50", "5.90", "0.00", "6.00"}


def test_removed_users_and_detached_orders_are_counted(spark, tmp_path):
    users = spark.createDataFrame([(1, "banned"), (2, "active"), (3, None), (4, "banned")], "user_id long, status string")
    orders = spark.createDataFrame([(10, 1), (11, 1), (12, 2), (13, None), (14, 99)], "order_id long, user_id long")
    got = accounts.remove_banned_users(users, orders, str(tmp_path / "run")).collect()
    assert {r.order_id: r.user_id for r in got} == {10: None, 11: None, 12: 2, 13: None, 14: 99}
    assert tuple(spark.read.parquet(str(tmp_path / "run/counts")).first()) == (2, 2)
    assert {r.user_id for r in spark.read.parquet(str(tmp_path / "run/users")).collect()} == {2, 3}


def test_patched_table_is_stored_with_its_reports(spark, tmp_path):
    users = spark.createDataFrame([(1, "a"), (2, "b")], "user_id long, status string")
    patches = spark.createDataFrame([(2, None, ["status"]), (9, "x", ["status"])], "user_id long, status string, set_fields array<string>")
    target = str(tmp_path / "run")
    got = write_patched(patch_by_key(users, patches, "user_id", ["status"]), target).collect()
    assert sorted(map(tuple, got)) == [(1, "a", False), (2, None, True)]
    assert [r.user_id for r in spark.read.parquet(f"{target}/unknown_keys").collect()] == [9]
    assert spark.read.parquet(f"{target}/counts").first().patched == 1
