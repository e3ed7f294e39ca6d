"""Emit one alert for each large tender in the capital."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tendermart.plans.reports.market import filter_large_capital_deals, with_winner
from tendermart.scope import Lookback
from tendermart.sources.warehouse import Warehouse
from tendermart.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    read_commit_stream,
    read_landing_stream,
    start,
)

_DEALS_TABLE = "tender_results"
_ALERTED_VERSION = "alerted_version"


def append_new_alerts(
    warehouse: Warehouse, large_deals: DataFrame, focus_stir: str
) -> None:
    """Append an alert for each deal that does not already have one.

    ``below_focus`` is true if the winner's rating score is lower than the focus company's, meaning
    the focus company's rating would not have prevented it from winning the tender.
    """
    new_deals = large_deals.dropDuplicates(["deal_id"]).join(
        warehouse.read("big_tender_alerts"), "deal_id", "left_anti"
    )
    companies = warehouse.companies
    focus_score = (
        companies.filter(F.col("stir") == focus_stir)
        .agg(F.max("rating_score"))
        .scalar()
    )
    alerts = with_winner(
        new_deals, companies, ["rating_letter AS winner_rating", "rating_score"]
    )
    below_focus = F.col("rating_score") < focus_score
    warehouse.append("big_tender_alerts", alerts.withColumn("below_focus", below_focus))
    warehouse.commit()


def start_alerts(
    warehouse: Warehouse,
    focus_stir: str,
    lookback: Lookback,
    min_cost: int,
    trigger: TriggerConfig = CATCH_UP,
) -> StreamingQuery:
    """Start a stream that appends to ``big_tender_alerts`` as deals are stored.

    Deals come from the input files until a job writes the warehouse's deals table. After that,
    each commit triggers a micro-batch that reads the parts written since the last alerted version.
    """

    def process_batch(batch_warehouse: Warehouse, batch_df: DataFrame) -> None:
        alerted_version = int(batch_warehouse.noted(_ALERTED_VERSION) or 0)
        if batch_warehouse.last_change(_DEALS_TABLE) > alerted_version:
            deals = batch_warehouse.read_since(_DEALS_TABLE, alerted_version)
            batch_warehouse.note(_ALERTED_VERSION, str(batch_warehouse.version))
        else:
            deals = batch_df.filter("is_commit IS NULL")
            if batch_warehouse.has_written(_DEALS_TABLE) or deals.isEmpty():
                return
        large_deals = filter_large_capital_deals(
            lookback.now().recent(deals), batch_warehouse.keywords, min_cost
        )
        append_new_alerts(batch_warehouse, large_deals, focus_stir)

    deal_stream = filter_large_capital_deals(
        read_landing_stream(warehouse, _DEALS_TABLE, trigger),
        warehouse.keywords,
        min_cost,
    )
    event_stream = deal_stream.unionByName(
        read_commit_stream(warehouse), allowMissingColumns=True
    )
    return start(
        warehouse, "stored_tender_alerts", event_stream, process_batch, trigger
    )
