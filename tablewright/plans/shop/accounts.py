"""Shop integrity checks, order-total repair and set-based account changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.mutations import Change, detach_references, update_where
from tablewright.plans.shop.marts import unique_lines
from tablewright.session import read_table, run_folder

USER_STATUSES = ("active", "inactive", "banned")
ORDER_STATUSES = ("pending", "paid", "shipped", "cancelled")
PAYMENT_STATUSES = ("success", "failed", "pending")


def recompute_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each order's total recomputed from its distinct lines; 0.00 without lines.

    The per-order line totals come out of the de-duplication already hashed on
    ``order_id``, so joining them to the orders moves only the orders.
    """
    per_order = unique_lines(lines).groupBy("order_id").agg(
        F.round(F.sum(F.col("quantity") * F.col("unit_price")), 2).alias("line_total")
    )
    joined = orders.join(per_order, "order_id", "left")
    new_total = F.coalesce(F.col("line_total"), F.lit(0)).cast("decimal(12,2)")
    return joined.select(
        "order_id",
        F.col("total_amount").alias("old_total"),
        new_total.alias("new_total"),
        (F.col("total_amount").isNull() | (F.col("total_amount") != new_total)).alias("changed"),
        "user_id", "order_status", "order_date",
    )


def corrected_orders(recomputed: DataFrame) -> DataFrame:
    return recomputed.select("order_id", "user_id", "order_status", "order_date", F.col("new_total").alias("total_amount"))


def repair_order_totals(orders: DataFrame, lines: DataFrame, target: str) -> DataFrame:
    """Store the corrected orders under the new folder ``target``; returns old and new totals per order.

    ``target/totals`` holds the comparison, ``target/orders`` the corrected table and
    ``target/counts`` one row with the number of ``changed`` orders.
    """
    recompute_order_totals(orders, lines).write.parquet(f"{target}/totals")
    totals = orders.sparkSession.read.parquet(f"{target}/totals")
    corrected_orders(totals).write.parquet(f"{target}/orders")
    totals.agg(F.count_if("changed").alias("changed")).write.parquet(f"{target}/counts")
    return totals.select("order_id", "old_total", "new_total", "changed")


def recompute_order_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    orders, lines = read_table(spark, folder, "shop_orders"), read_table(spark, folder, "order_lines")
    return repair_order_totals(orders, lines, run_folder(spark, "shop_orders_corrected"))


def _rule(table: str, rule: str, count) -> F.Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), count.cast("bigint").alias("violations"))


def _key_and_required(df: DataFrame, table: str, key: str, required: list[str], extra=()) -> DataFrame:
    rules = [_rule(table, "primary_key", F.count(F.lit(1)) - F.count_distinct(key))]
    rules += [_rule(table, f"not_null_{c}", F.count_if(F.col(c).isNull())) for c in required]
    rules += list(extra)
    return df.agg(F.array(*rules).alias("r")).select(F.inline("r"))


def _enum(col: str, allowed) -> F.Column:
    return F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(*allowed))


def _orphans(child: DataFrame, ref: str, parent: DataFrame, key: str, table: str, rule: str) -> DataFrame:
    # References are counted per key first, so a parent with a large share of the rows is one row in the join.
    refs = child.where(F.col(ref).isNotNull()).groupBy(F.col(ref).alias("_tw_ref")).agg(F.count(F.lit(1)).alias("n"))
    missing = refs.join(parent.select(F.col(key).alias("_tw_ref")), "_tw_ref", "left_anti")
    return missing.agg(F.array(_rule(table, rule, F.coalesce(F.sum("n"), F.lit(0)))).alias("r")).select(F.inline("r"))


def check_shop_constraints(
    users: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """One row per declared rule with its number of violating rows (0 included)."""
    email = F.lower(F.trim(F.col("email")))
    parts = [
        _key_and_required(users, "shop_users", "user_id", ["email", "password_hash"], [
            _rule("shop_users", "email_unique", F.count(email) - F.count_distinct(email)),
            _rule("shop_users", "enum_status", _enum("status", USER_STATUSES)),
        ]),
        _key_and_required(products, "shop_products", "product_id", ["name", "price"]),
        _key_and_required(orders, "shop_orders", "order_id", ["user_id"], [
            _rule("shop_orders", "enum_status", _enum("order_status", ORDER_STATUSES)),
        ]),
        _key_and_required(
            lines, "order_lines", "order_item_id", ["order_item_id", "order_id", "product_id", "quantity", "unit_price"]
        ),
        _key_and_required(payments, "payments", "payment_id", ["order_id"], [
            _rule("payments", "enum_status", _enum("payment_status", PAYMENT_STATUSES)),
        ]),
        _orphans(orders, "user_id", users, "user_id", "shop_orders", "fk_user"),
        _orphans(lines, "order_id", orders, "order_id", "order_lines", "fk_order"),
        _orphans(payments, "order_id", orders, "order_id", "payments", "fk_order"),
        _orphans(lines, "product_id", products, "product_id", "order_lines", "fk_product"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_shop_constraints_job(spark: SparkSession, folder: str) -> DataFrame:
    t = {n: read_table(spark, folder, n) for n in ("shop_users", "shop_products", "shop_orders", "order_lines", "payments")}
    return check_shop_constraints(t["shop_users"], t["shop_products"], t["shop_orders"], t["order_lines"], t["payments"])


def resolve_line_owners(lines: DataFrame, orders: DataFrame, users: DataFrame) -> DataFrame:
    """Each distinct line with its order's status and user and that user's email.

    Broken references give NULLs instead of dropping the line (left joins).
    """
    return (
        unique_lines(lines).select("order_item_id", "order_id")
        .join(orders.select("order_id", "order_status", "user_id"), "order_id", "left")
        .join(users.select("user_id", "email"), "user_id", "left")
        .select("order_item_id", "order_id", "order_status", "user_id", "email")
    )


def resolve_line_owners_job(spark, folder):
    return resolve_line_owners(
        read_table(spark, folder, "order_lines"), read_table(spark, folder, "shop_orders"), read_table(spark, folder, "shop_users")
    )


def orders_of_user(users: DataFrame, orders: DataFrame, email: str) -> DataFrame:
    """Orders of the account whose email matches after trimming and lower-casing
    (the smallest user id when several match); none if no account matches."""
    wanted = email.strip().lower()
    owner = users.where(F.lower(F.trim("email")) == wanted).agg(F.min("user_id")).scalar()
    return orders.where(F.col("user_id") == owner).select(
        "order_id", "user_id", "order_status", F.col("order_date").cast("timestamp"), "total_amount"
    )


def orders_per_user_status(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders and ordering users per account status; orders of missing users left out.

    Orders are counted per user before the join, so a user holding a large
    share of all orders becomes a single row.
    """
    per_user = orders.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.join(users.select("user_id", "status"), "user_id").groupBy("status").agg(
        F.sum("n").cast("bigint").alias("order_count"), F.count(F.lit(1)).alias("user_count")
    )


def orders_per_user_status_job(spark, folder):
    return orders_per_user_status(read_table(spark, folder, "shop_users"), read_table(spark, folder, "shop_orders"))


def update_users_where(users: DataFrame, status_is: str = "banned", new_status: str = "inactive", one: bool = False) -> Change:
    return update_where(users, F.col("status") == status_is, {"status": F.lit(new_status)}, "user_id", one)


def update_users_where_job(spark, folder):
    """Set banned users inactive; write the updated users to a new folder; report counts."""
    change = update_users_where(read_table(spark, folder, "shop_users"))
    change.table.write.parquet(run_folder(spark, "shop_users_updated"))
    return change.report


def delete_banned_users_detach_orders(users: DataFrame, orders: DataFrame) -> Change:
    """Remove banned users and clear ``user_id`` on their orders.

    Returns the remaining users as the table and the orders (with
    ``detached``) as the report.
    """
    banned = F.coalesce(F.col("status") == "banned", F.lit(False))
    gone = users.where(banned).select("user_id")
    return Change(users.where(~banned), detach_references(orders, gone, "user_id", "user_id"))


def remove_banned_users(users: DataFrame, orders: DataFrame, target: str) -> DataFrame:
    """Store the remaining users and detached orders under the new folder ``target``; returns the orders.

    ``target/counts`` holds one row: ``deleted_users`` and ``detached_orders``.
    """
    change = delete_banned_users_detach_orders(users, orders)
    change.table.write.parquet(f"{target}/users")
    change.report.write.parquet(f"{target}/orders")
    stored = users.sparkSession.read.parquet(f"{target}/orders")
    deleted = users.agg(F.count_if(F.col("status") == "banned")).scalar()
    counts = stored.agg(F.count_if("detached").alias("detached_orders"))
    counts.select(deleted.alias("deleted_users"), "detached_orders").write.parquet(f"{target}/counts")
    return stored.select("order_id", "user_id", "detached")


def delete_banned_users_detach_orders_job(spark, folder):
    users, orders = read_table(spark, folder, "shop_users"), read_table(spark, folder, "shop_orders")
    return remove_banned_users(users, orders, run_folder(spark, "shop_banned_removed"))
