"""Upsert changes into a target table by key.

Assignments are SQL expressions over ``old`` (the target row) and ``new`` (the change), as in MERGE.
Those that compare feed positions make the merge idempotent and independent of batch order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermart.operators.sizes import fits_broadcast

IS_INSERT = "old._stored IS NULL"

_ID_BUCKETS = 4_096


def update_if(condition: str, *columns: str) -> dict[str, str]:
    """Build assignments that update the columns where the condition is true."""
    return {
        column: f"IF({condition}, new.{column}, old.{column})" for column in columns
    }


def is_earlier(position_col: str) -> str:
    """Build a SQL predicate: the change precedes the target row's position, if it has one."""
    return f"new.{position_col} < old.{position_col}"


def last_wins(position_col: str, *columns: str) -> dict[str, str]:
    """Build last-write-wins assignments ordered by position, treating null as the earliest."""
    is_later = f"coalesce(new.{position_col} > old.{position_col}, new.{position_col} IS NOT NULL)"
    return update_if(is_later, position_col, *columns)


def first_wins(position_col: str, *columns: str) -> dict[str, str]:
    """Build first-write-wins assignments; existing rows with a null position keep their values."""
    return update_if(
        f"{IS_INSERT} OR {is_earlier(position_col)}", position_col, *columns
    )


def on_insert(**values: str) -> dict[str, str]:
    """Build assignments that apply only to inserted rows."""
    return {
        column: f"IF({IS_INSERT}, {value}, old.{column})"
        for column, value in values.items()
    }


def _join_and_assign(
    target: DataFrame,
    changes: DataFrame,
    key: list[str],
    assignments: Mapping[str, str],
    how: str,
) -> DataFrame:
    old = target.selectExpr("*", "true AS _stored").alias("old")
    new = changes.selectExpr("*", "true AS _changed").alias("new")

    def build_merge_expr(column: str) -> str:
        if column in assignments:
            return f"IF(new._changed, {assignments[column]}, old.{column}) AS {column}"
        return column if column in key else f"old.{column}"

    return old.join(new, key, how).selectExpr(*map(build_merge_expr, target.columns))


def upsert(
    target: DataFrame,
    changes: DataFrame,
    key: list[str],
    assignments: Mapping[str, str],
    *,
    insert: bool = True,
    narrowed: bool = False,
) -> DataFrame:
    """Return ``target`` merged with ``changes``, which must have at most one row per key.

    Columns without an assignment keep their existing value, or are null in inserted rows.
    If ``insert`` is false, unmatched changes are ignored. When the target is large and the changed
    keys fit the broadcast threshold, unaffected rows bypass the join's shuffle. Set ``narrowed``
    if the caller has already filtered those rows out.
    """
    how = "full" if insert else "left"
    changed_keys = changes.select(key)
    if narrowed or fits_broadcast(target) or not fits_broadcast(changed_keys):
        return _join_and_assign(target, changes, key, assignments, how)
    matched = target.join(F.broadcast(changed_keys), key, "left_semi")
    unmatched = target.join(F.broadcast(changed_keys), key, "left_anti")
    return unmatched.unionByName(
        _join_and_assign(matched, changes, key, assignments, how)
    )


def with_new_ids(
    changes: DataFrame, key: list[str], max_id: Column | int, id_column: str
) -> DataFrame:
    """Assign each change a surrogate id above ``max_id``, the highest id in use.

    Keys are hashed into buckets that are numbered in parallel and interleaved. Ids may have gaps
    but are deterministic, so a retried task assigns the same ones.
    """
    key_sql = ", ".join(key)
    row_number = f"row_number() OVER (PARTITION BY _lane ORDER BY {key_sql})"
    return (
        changes.withColumn("_lane", F.expr(f"pmod(xxhash64({key_sql}), {_ID_BUCKETS})"))
        .withColumn(
            id_column, F.expr(f"({row_number} - 1L) * {_ID_BUCKETS} + _lane + 1")
        )
        .withColumn(id_column, F.col(id_column) + max_id)
        .drop("_lane")
    )


def with_is_new(df: DataFrame, previous: DataFrame, key: list[str]) -> DataFrame:
    """Add an ``is_new`` flag for rows whose key is absent from the ``previous`` snapshot."""
    joined = df.join(previous.selectExpr(*key, "false AS is_new"), key, "left")
    return joined.withColumn("is_new", F.isnull("is_new"))


def outcome(is_inserted: str, is_updated: str) -> Column:
    """Label rows 'inserted' or 'updated' by two SQL predicates, or 'untouched' if neither holds."""
    status = F.when(F.expr(is_inserted), "inserted").when(F.expr(is_updated), "updated")
    return status.otherwise("untouched").alias("outcome")
