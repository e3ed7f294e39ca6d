"""Load the three source feeds in dependency order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.plans.enrich.regions import make_region_filler
from tendermart.plans.ingest import deals, sheets
from tendermart.plans.ingest.ledger import unloaded_responses
from tendermart.plans.ingest.listing import merge_listing_pages
from tendermart.plans.ingest.queue import fetch_queue, queued_responses
from tendermart.plans.ingest.run_log import one_load
from tendermart.scope import LAST_YEAR, Lookback
from tendermart.sources.responses import DEAL_RUN, LISTING_RUN, SHEET_RUN
from tendermart.sources.warehouse import Warehouse

SOURCES = ("deals", "ratings", "all")


@dataclass(frozen=True)
class ResponseFilter:
    """Filter on the landed responses to load. Selects all responses by default."""

    source: str = "all"
    # Limit rating sheets to the first N companies in the fetch queue.
    queue_length: int | None = None
    # Limit rating sheets to the companies with these tax IDs.
    stirs: Sequence[str] | None = None

    def __post_init__(self) -> None:
        if self.source not in SOURCES:
            raise ValueError(f"source must be one of {SOURCES}, not {self.source!r}")


ALL_RESPONSES = ResponseFilter()


def stage_fetch_queue(
    warehouse: Warehouse, lookback: Lookback, length: int
) -> DataFrame:
    """Materialize a snapshot of the fetch queue so that subsequent writes can't change it."""
    ratings = warehouse.read("company_ratings")
    return warehouse.stage(
        fetch_queue(warehouse.companies, ratings, warehouse.deals, lookback, length)
    )


def _unloaded_feeds(
    warehouse: Warehouse,
    response_filter: ResponseFilter,
    landed: Callable[[str], DataFrame],
) -> dict[str, DataFrame]:
    feeds = {}
    if response_filter.source != "ratings":
        feeds[DEAL_RUN] = unloaded_responses(warehouse, landed("deal_pages"), DEAL_RUN)
    if response_filter.source != "deals":
        feeds[LISTING_RUN] = unloaded_responses(
            warehouse, landed("listing_pages"), LISTING_RUN
        )
        sheet_responses = landed("rating_details")
        if response_filter.stirs is not None:
            sheet_responses = sheet_responses.filter(
                F.col("stir").isin(*response_filter.stirs)
            )
        feeds[SHEET_RUN] = unloaded_responses(warehouse, sheet_responses, SHEET_RUN)
    return feeds


def load_sources(
    warehouse: Warehouse,
    response_filter: ResponseFilter = ALL_RESPONSES,
    lookback: Lookback = LAST_YEAR,
    *,
    landed: Callable[[str], DataFrame] | None = None,
    fill: bool = False,
) -> DataFrame:
    """Load new deals, listing pages and rating sheets in one commit; return the merged deals.

    Feeds are applied to the companies table in that order, so the companies each feed depends on
    already exist. ``landed`` reads a feed by table name and defaults to the warehouse's input.
    With ``fill``, deal regions are filled before the write, which avoids a rewrite during
    enrichment. The returned deals do not include the filled regions.
    """
    pending_feeds = _unloaded_feeds(
        warehouse, response_filter, landed or warehouse.read
    )
    sheet_responses = pending_feeds.get(SHEET_RUN)
    merged_deals = warehouse.deals
    if sheet_responses is not None:
        pending_feeds[SHEET_RUN] = sheets.sheets_to_load(warehouse, sheet_responses)
    with one_load(warehouse, pending_feeds) as feeds:
        if DEAL_RUN in feeds:
            entries, changes = deals.stage_deal_pages(warehouse, feeds[DEAL_RUN])
            merged_deals = deals.upsert_deals(merged_deals, changes)
            if not fill:
                deals.merge_deals(warehouse, changes)
            deals.write_load_metadata(warehouse, entries, changes)
        if LISTING_RUN in feeds:
            merge_listing_pages(warehouse, feeds[LISTING_RUN])
        if DEAL_RUN in feeds and fill:
            deals.merge_deals(warehouse, changes, make_region_filler(warehouse))
        # The deal or listing feed may have added the missing company for a pending sheet.
        if feeds and sheet_responses is not None:
            if response_filter.queue_length is not None:
                queue = stage_fetch_queue(
                    warehouse, lookback, response_filter.queue_length
                )
                sheet_responses = queued_responses(sheet_responses, queue)
            sheets.merge_rating_sheets(warehouse, sheet_responses)
    return merged_deals
