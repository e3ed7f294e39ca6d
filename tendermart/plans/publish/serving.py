"""The rankings and searches that the enriched companies table answers without any deal."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tendermart.operators.joins import union_all
from tendermart.plans.enrich.job import enrich
from tendermart.plans.reports import queries as reports
from tendermart.scope import Lookback
from tendermart.sources.warehouse import Warehouse

# Each report, and its column with a company's place.
_SERVED_REPORTS = {
    reports.top_contractors: "place",
    reports.company_position: "rank_wins",
    reports.company_leaderboard: "rank_by_wins",
    reports.search_companies: "place",
}
_METRIC_COLUMNS = (
    "company_type",
    "region",
    "total_wins",
    "total_contract_value",
    "avg_discount_pct",
)


def materialize_reports(
    warehouse: Warehouse,
    stage: str,
    lookback: Lookback,
    filling_load: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Store each report as table ``<stage>_<report>``, and return their companies in one list.

    The warehouse is enriched first, unless its statistics are of these deals and this lookback.
    A ``filling_load`` precedes that, as in ``enrich``.
    """
    enrich(warehouse, lookback, filling_load, only_if_stale=True)
    for report in _SERVED_REPORTS:
        rows = report(warehouse.spark, warehouse.folder, lookback=lookback)
        warehouse.report(f"{stage}_{report.__name__}", rows)
    warehouse.commit()

    def listed(section: str, place: str) -> DataFrame:
        rows = warehouse.read(f"{stage}_{section}")
        term = "term" if "term" in rows.columns else "'' AS term"
        return rows.selectExpr(
            f"'{section}' AS section", term, "stir", f"bigint({place}) AS place"
        )

    places = union_all(
        listed(report.__name__, place) for report, place in _SERVED_REPORTS.items()
    )
    return places.join(warehouse.companies, "stir").selectExpr(
        f"'{stage}' AS stage", *places.columns, *_METRIC_COLUMNS
    )
