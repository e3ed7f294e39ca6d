"""Manage pending rating sheets, which arrived before their company.

Pending sheets are stored parsed in the parked_sheets table and count as consumed from the feed.
Only companies written since the last check can resolve them, so the table is not read unless a
company changes. A sheet's content is read only once more, when it is loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.operators.joins import lookup_join, prefilter_by_keys, union_all
from tendermart.sources.schemas import TABLES
from tendermart.sources.warehouse import Warehouse

_PENDING_TABLE = "parked_sheets"
_COMPANIES_CHECKED_KEY = "companies checked for parked sheets"


def get_resolved_sheets(warehouse: Warehouse) -> DataFrame:
    """Return the pending sheets whose company now exists."""
    checked_version = int(warehouse.noted(_COMPANIES_CHECKED_KEY) or 0)
    if (
        not warehouse.has_written(_PENDING_TABLE)
        or warehouse.last_change("companies") <= checked_version
    ):
        return warehouse.no_rows(_PENDING_TABLE)
    changed_keys = warehouse.read_since("companies", checked_version).select("stir")
    pending_keys = warehouse.read_keys(_PENDING_TABLE, changed_keys).select("stir")
    resolved_keys = warehouse.stage(
        pending_keys.distinct().join(
            prefilter_by_keys(changed_keys, pending_keys), "stir", "left_semi"
        )
    )
    if resolved_keys.isEmpty():
        return warehouse.no_rows(_PENDING_TABLE)
    candidates = warehouse.read_keys(_PENDING_TABLE, resolved_keys).select(
        *TABLES[_PENDING_TABLE].columns
    )
    return lookup_join(
        candidates, resolved_keys, "stir", spread_by="response_id", how="left_semi"
    )


def update_pending_sheets(
    warehouse: Warehouse, resolved: DataFrame, unresolved: DataFrame
) -> None:
    """Start removing ``resolved`` sheets from the pending table and adding ``unresolved`` ones.

    The calling load must have added all its companies before calling ``get_resolved_sheets``.
    """
    affected_keys = union_all(
        sheets.select("stir", "response_id") for sheets in (resolved, unresolved)
    )
    unresolved = unresolved.dropDuplicates(["response_id"])
    if not affected_keys.isEmpty():
        warehouse.merge(
            _PENDING_TABLE,
            affected_keys,
            ["response_id"],
            lambda pending: union_all(
                [pending.join(resolved, "response_id", "left_anti"), unresolved]
            ),
        )
    warehouse.note(_COMPANIES_CHECKED_KEY, str(warehouse.version + 1))


def summarize_missing_companies(warehouse: Warehouse) -> DataFrame:
    """Return the pending sheet count, indicator count and earliest fetch time per company."""
    return (
        warehouse.read(_PENDING_TABLE)
        .groupBy("stir")
        .agg(
            F.expr("count(*) AS sheets"),
            F.expr("zeroifnull(sum(array_size(indicators))) AS indicators"),
            F.expr("min(fetched_at) AS waiting_since"),
        )
    )
