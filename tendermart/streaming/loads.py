"""Streaming versions of the deal, listing and rating sheet loads.

They reuse the batch merge logic, which compares feed positions and is therefore independent of
arrival order. Responses stored by an earlier micro-batch are skipped, so a duplicate delivery is
also counted only once in the run log.
"""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from tendermart.plans.ingest.deals import load_deal_pages
from tendermart.plans.ingest.ledger import has_loaded
from tendermart.plans.ingest.listing import load_listing_pages
from tendermart.plans.ingest.sheets import load_rating_sheets
from tendermart.sources.warehouse import Warehouse
from tendermart.streaming.runner import (
    CATCH_UP,
    BatchJob,
    TriggerConfig,
    read_landing_stream,
    run_job,
    start,
)


def _start_load(
    warehouse: Warehouse, feed: str, load_job: BatchJob, trigger: TriggerConfig
) -> StreamingQuery:
    return start(
        warehouse,
        feed,
        read_landing_stream(warehouse, feed, trigger),
        load_job,
        trigger,
    )


def start_deal_load(
    warehouse: Warehouse, trigger: TriggerConfig = CATCH_UP
) -> StreamingQuery:
    """Start a stream that updates deals, winners, the quarantine table and the run log."""
    return _start_load(warehouse, "deal_pages", load_deal_pages, trigger)


def start_listing_load(
    warehouse: Warehouse, trigger: TriggerConfig = CATCH_UP
) -> StreamingQuery:
    """Start a stream that updates company names, regions and ratings."""
    return _start_load(warehouse, "listing_pages", load_listing_pages, trigger)


def start_sheet_load(
    warehouse: Warehouse, trigger: TriggerConfig = CATCH_UP
) -> StreamingQuery:
    """Start a stream that updates ratings, criteria, snapshots and headcounts.

    Pending sheets whose company now exists are loaded at startup and with every micro-batch.
    """
    if has_loaded(warehouse):
        run_job(warehouse, load_rating_sheets, warehouse.no_rows("rating_details"))
    return _start_load(warehouse, "rating_details", load_rating_sheets, trigger)
