"""Maintain deal aggregates incrementally using signed deltas.

Each stream stores the measures that every deal contributes in its own narrow table, bucketed by
deal id. An incoming deal retracts its previous contribution and adds the new one, so a
micro-batch appends new deals and rewrites only the parts that contain updated ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.operators.joins import prefilter_by_keys
from tendermart.operators.upsert import first_wins, last_wins, upsert
from tendermart.sources.deal_feed import (
    IS_VALID_SQL,
    explode_deal_entries,
    with_verdict,
)
from tendermart.sources.warehouse import Warehouse

_MERGE_KEY = ["deal_id"]
_UPDATABLE_COLUMNS = ("deal_date", "start_cost", "deal_cost")
_MERGE_RULES = last_wins("last_position", *_UPDATABLE_COLUMNS) | first_wins(
    "first_position", "provider_stir"
)


def _with_sign(deals: DataFrame, sign: int) -> DataFrame:
    return deals.selectExpr("provider_stir", *_UPDATABLE_COLUMNS, f"{sign} AS sign")


def initialize_contributions(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Start backfilling the table from the stored deals and return them with a ``sign`` of 1."""
    warehouse.replace(table_name, warehouse.deals)
    return _with_sign(warehouse.deals, 1)


def merge_contributions(
    warehouse: Warehouse, table_name: str, pages: DataFrame
) -> DataFrame:
    """Start upserting the pages' deals into the table, using the deal load's merge rules.

    Returns each deal's before image with a ``sign`` of -1 and its after image with 1. The two
    cancel out for duplicate or superseded records.
    """
    entries = with_verdict(explode_deal_entries(pages), warehouse.keywords).selectExpr(
        "deal_id",
        "position",
        "provider_stir",
        *_UPDATABLE_COLUMNS,
        f"{IS_VALID_SQL} AS kept",
    )
    changes_df = warehouse.stage(
        warehouse.stage(entries)
        .filter("kept")
        .groupBy(_MERGE_KEY)
        .agg(
            F.expr(
                "min(struct(position AS first_position, provider_stir)) AS earliest"
            ),
            F.expr(
                f"max(struct(position AS last_position, {', '.join(_UPDATABLE_COLUMNS)})) AS latest"
            ),
        )
        .select(*_MERGE_KEY, "earliest.*", "latest.*")
    )
    candidates_df = prefilter_by_keys(
        warehouse.read_keys(table_name, changes_df), changes_df.select(_MERGE_KEY)
    )
    before_df = warehouse.stage(candidates_df.join(changes_df, _MERGE_KEY, "left_semi"))
    warehouse.merge(
        table_name,
        changes_df,
        _MERGE_KEY,
        lambda existing_df: upsert(existing_df, changes_df, _MERGE_KEY, _MERGE_RULES),
    )
    return _with_sign(before_df, -1).union(
        _with_sign(upsert(before_df, changes_df, _MERGE_KEY, _MERGE_RULES), 1)
    )
