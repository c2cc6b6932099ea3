"""Set-based table changes: patch, update, delete, append with fresh keys.

Parquet tables are immutable, so every change returns the new table as a
DataFrame together with what changed; callers write the new table to a new
location (never over a path the plan is still reading).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.ordering import global_row_number

SET_FIELDS = "set_fields"


@dataclass
class Change:
    """A changed table and a report of the change."""

    table: DataFrame
    report: DataFrame


def patch_by_key(table: DataFrame, patches: DataFrame, key: str, fields: Sequence[str]) -> Change:
    """Apply partial updates by key.

    ``patches`` holds ``key``, one column per field in ``fields`` and
    ``set_fields``, the names of the fields a patch supplies. A supplied field
    takes the patch value, even NULL; an omitted field keeps its value. The new
    table gains ``patched``; the report lists patch keys with no row. Two patches
    for one key are an error, since neither can be said to come last.
    """
    repeated = patches.groupBy(key).count().where("count > 1").select(key).limit(5).collect()
    if repeated:
        raise ValueError(f"several patches for the same {key}: {[r[0] for r in repeated]}")
    incoming = patches.select(
        key, F.col(SET_FIELDS).alias("_tw_set"), *[F.col(f).alias(f"_tw_new_{f}") for f in fields]
    )
    joined = table.join(incoming, key, "left")
    cols = []
    for c in table.columns:
        if c in fields:
            cols.append(
                F.when(F.array_contains(F.col("_tw_set"), c), F.col(f"_tw_new_{c}")).otherwise(F.col(c)).alias(c)
            )
        else:
            cols.append(F.col(c))
    patched = joined.select(*cols, F.col("_tw_set").isNotNull().alias("patched"))
    unknown = incoming.select(key).join(table.select(key), key, "left_anti")
    return Change(patched, unknown)


def write_patched(change: Change, target: str) -> DataFrame:
    """Store a patched table with its reports under the new folder ``target``; returns the stored table.

    ``target/table`` holds the rows, ``target/unknown_keys`` the patch keys without
    a row, and ``target/counts`` one row with the number of ``patched`` rows.
    """
    change.table.write.parquet(f"{target}/table")
    stored = change.table.sparkSession.read.parquet(f"{target}/table")
    change.report.write.parquet(f"{target}/unknown_keys")
    stored.agg(F.count_if("patched").alias("patched")).write.parquet(f"{target}/counts")
    return stored


def delete_by_key(table: DataFrame, keys: DataFrame, key: str) -> Change:
    """Delete rows whose ``key`` is in ``keys``; report each requested key and whether it existed."""
    requested = keys.select(key).distinct()
    existing = table.select(key).distinct().withColumn("deleted", F.lit(True))
    report = requested.join(existing, key, "left").select(key, F.coalesce("deleted", F.lit(False)).alias("deleted"))
    return Change(table.join(requested, key, "left_anti"), report)


class UnfilteredDeleteError(ValueError):
    """A delete without any filter was asked for without ``delete_all``."""


def contains_ignore_case(c: Column, pattern: str) -> Column:
    """Case-insensitive containment where ``%`` and ``_`` in ``pattern`` act as wildcards."""
    return c.ilike(f"%{pattern}%")


def delete_where(table: DataFrame, conditions: Sequence[Column], delete_all: bool = False) -> Change:
    """Delete rows matching every condition.

    With no condition the delete is refused unless ``delete_all``; then every
    row goes. Rows whose match is NULL survive. The report has one row with
    ``deleted_count`` and ``remaining_count``.
    """
    if not conditions and not delete_all:
        raise UnfilteredDeleteError("refusing to delete every row without delete_all=True")
    match = F.lit(True)
    for c in conditions:
        match = match & c
    flagged = table.withColumn("_tw_match", F.coalesce(match, F.lit(False)))
    report = flagged.agg(
        F.count_if("_tw_match").alias("deleted_count"), F.count_if(~F.col("_tw_match")).alias("remaining_count")
    )
    return Change(flagged.where(~F.col("_tw_match")).drop("_tw_match"), report)


def update_where(
    table: DataFrame, condition: Column, values: Mapping[str, Column], key: str, one: bool = False
) -> Change:
    """Set columns on rows meeting ``condition`` (on the lowest ``key`` only when ``one``).

    The report has ``matched`` (rows meeting the condition) and ``changed``
    (rows whose values really differ afterwards, NULL-safe).
    """
    hit = F.coalesce(condition, F.lit(False))
    flagged = table.withColumn("_tw_hit", hit)
    if one:
        first = flagged.where("_tw_hit").agg(F.min(key)).scalar()
        flagged = flagged.withColumn("_tw_apply", F.col("_tw_hit") & (F.col(key) == first))
    else:
        flagged = flagged.withColumn("_tw_apply", F.col("_tw_hit"))
    differs = None
    for c, v in values.items():
        d = ~F.col(c).eqNullSafe(v)
        differs = d if differs is None else (differs | d)
    updated = flagged.select(
        *[F.when(F.col("_tw_apply"), values[c]).otherwise(F.col(c)).alias(c) if c in values else F.col(c) for c in table.columns],
        F.col("_tw_hit"),
        (F.col("_tw_apply") & differs).alias("_tw_changed"),
    )
    report = updated.agg(F.count_if("_tw_hit").alias("matched"), F.count_if("_tw_changed").alias("changed"))
    return Change(updated.drop("_tw_hit", "_tw_changed"), report)


def apply_defaults(rows: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add each column in ``defaults`` that ``rows`` lacks, filled with its default."""
    return rows.withColumns({c: v for c, v in defaults.items() if c not in rows.columns})


def append_with_keys(table: DataFrame, rows: DataFrame, key: str, order: Sequence[Column | str]) -> DataFrame:
    """Give ``rows`` fresh keys ``max(key) + 1, + 2, ...`` following ``order``.

    Keys continue from the table's current maximum, so they never collide with
    existing rows or with rows appended by earlier runs.
    """
    start = table.agg(F.coalesce(F.max(key), F.lit(0))).scalar()
    numbered = global_row_number(rows, order, "_tw_n")
    return numbered.withColumn(key, (start + F.col("_tw_n")).cast("bigint")).drop("_tw_n")


def detach_references(child: DataFrame, removed_parents: DataFrame, ref: str, parent_key: str) -> DataFrame:
    """Clear ``ref`` on child rows pointing to a removed parent; adds ``detached``."""
    gone = removed_parents.select(F.col(parent_key).alias("_tw_gone")).distinct().withColumn("_tw_hit", F.lit(True))
    joined = child.join(gone, child[ref] == gone["_tw_gone"], "left")
    hit = F.coalesce(F.col("_tw_hit"), F.lit(False))
    return joined.select(
        *[F.when(hit, F.lit(None).cast(child.schema[ref].dataType)).otherwise(F.col(ref)).alias(ref) if c == ref else F.col(c) for c in child.columns],
        hit.alias("detached"),
    )
