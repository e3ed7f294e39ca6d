"""Load landed pages of the rating listing feed into the companies table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.plans.ingest.companies import merge_listed
from tendermart.plans.ingest.ledger import log_loaded, unloaded_responses
from tendermart.plans.ingest.run_log import log_completed, one_load
from tendermart.sources.listing_feed import explode_listing_entries
from tendermart.sources.responses import LISTING_RUN, count_entries_per_page
from tendermart.sources.warehouse import Warehouse


def _page_metrics(entries: DataFrame) -> DataFrame:
    return count_entries_per_page(
        entries,
        "readable",
        records="is_record",
        kept="outcome = 'ok'",
        ignored="outcome = 'ignored'",
        failed="outcome = 'failed' OR bad_page",
    )


def run_counters(entries: DataFrame) -> DataFrame:
    """Count record outcomes per run. Ignored foreign companies count as inserted, not failed."""
    return (
        _page_metrics(entries)
        .groupBy(F.expr(f"'{LISTING_RUN}' AS source"), "run_id")
        .agg(
            F.expr("min(fetched_at) AS started_at"),
            F.expr("sum(records) AS records_found"),
            F.expr("sum(kept + ignored) AS records_inserted"),
            F.expr("sum(failed) AS records_failed"),
        )
    )


def merge_listing_pages(warehouse: Warehouse, pages: DataFrame) -> None:
    """Start writing the companies, the run log and the ledger for new listing pages."""
    entries = warehouse.stage(explode_listing_entries(pages))
    merge_listed(warehouse, entries)
    log_completed(warehouse, run_counters(entries))
    log_loaded(warehouse, _page_metrics(entries), LISTING_RUN)


def load_listing_pages(warehouse: Warehouse, pages: DataFrame) -> None:
    """Load unprocessed listing pages in a single commit."""
    with one_load(
        warehouse, {LISTING_RUN: unloaded_responses(warehouse, pages, LISTING_RUN)}
    ) as feeds:
        if feeds:
            merge_listing_pages(warehouse, feeds[LISTING_RUN])
