"""Audit trail for the deal load: the applied and ignored field changes of each landed record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.operators.joins import lookup_join, prefilter_by_keys, union_all
from tendermart.operators.ranking import with_lag
from tendermart.plans.ingest.deals import CORRECTABLE
from tendermart.sources.deal_feed import (
    IS_VALID_SQL,
    explode_deal_entries,
    with_region,
    with_verdict,
)
from tendermart.sources.responses import parse_and_deduplicate
from tendermart.sources.warehouse import Warehouse

_STATE = f"struct({', '.join(CORRECTABLE)}) AS state"


def accepted_deal_records(warehouse: Warehouse) -> DataFrame:
    """Return deduplicated valid records with their deal ID, ``position``, winner and ``state``."""

    def parse(pages: DataFrame) -> DataFrame:
        classified = with_verdict(explode_deal_entries(pages), warehouse.keywords)
        return with_region(classified, warehouse.regions).selectExpr(
            f"IF({IS_VALID_SQL}, struct(deal_id, position, provider_stir, {_STATE}), NULL) AS record"
        )

    records = warehouse.stage(
        parse_and_deduplicate(warehouse.read("deal_pages"), "page_id", parse)
    )
    return records.filter("record IS NOT NULL").select("record.*")


def audit_trail(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per changed field for each record from ``accepted_deal_records``.

    Each record is compared with the deal's previous version in feed order, starting from the stored
    row. The first version's winner is retained, so a different winner has ``applied`` set to false.
    """
    ids = records.select("deal_id")
    matched = prefilter_by_keys(stored, ids).join(
        ids.distinct(), "deal_id", "left_semi"
    )
    versions = union_all(
        [records, matched.selectExpr("deal_id", "provider_stir", _STATE)]
    )
    winners = (
        versions.groupBy("deal_id")
        .agg(
            F.expr("min(struct(position, provider_stir)) AS first"),
            F.expr("count(*) AS n"),
        )
        .filter("n > 1")
        .selectExpr("deal_id", "first.provider_stir AS winner")
    )
    column_pairs = {name: (f"before.{name}", f"state.{name}") for name in CORRECTABLE}
    diff_structs = ", ".join(
        f"struct('{name}' AS field_name, string({old}) AS old_value, string({new}) AS new_value)"
        for name, (old, new) in (
            column_pairs | {"provider_stir": ("winner", "provider_stir")}
        ).items()
    )
    lagged = with_lag(versions, "deal_id", "position", "state", name="before")
    updates = lagged.filter("before IS NOT NULL")
    return (
        lookup_join(
            updates,
            winners,
            "deal_id",
            spread_by="position",
            how="inner",
            sized_like=ids,
        )
        .selectExpr("deal_id", "position.*", f"inline(array({diff_structs}))")
        .filter("old_value IS DISTINCT FROM new_value")
        .selectExpr(
            "response_id AS page_id",
            "record_no",
            "field_name",
            "deal_id",
            "fetched_at",
            "old_value",
            "new_value",
            "field_name != 'provider_stir' AS applied",
        )
    )
