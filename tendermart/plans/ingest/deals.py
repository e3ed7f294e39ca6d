"""Load landed deal pages, updating deals, their winners, the quarantine and the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.operators.joins import prefilter_by_keys, split_by_keys, union_all
from tendermart.operators.upsert import first_wins, last_wins, upsert
from tendermart.plans.enrich.regions import make_region_filler
from tendermart.plans.ingest.companies import merge_winners
from tendermart.plans.ingest.high_water import get_candidate_stored_deals
from tendermart.plans.ingest.ledger import log_loaded, unloaded_responses
from tendermart.plans.ingest.run_log import CounterMode, log_completed, one_load
from tendermart.sources.deal_feed import IS_VALID_SQL, prepare_entries_for_load
from tendermart.sources.responses import DEAL_RUN, count_entries_per_page
from tendermart.sources.warehouse import PostMergeStep, Warehouse

DEAL_KEY = ["deal_id"]
# Columns that a later record can update. The winner's tax ID is excluded.
CORRECTABLE = (
    "start_cost",
    "deal_cost",
    "customer_name",
    "provider_name",
    "deal_date",
    "deal_description",
    "participants_count",
    "region",
)


def _with_stored_state(
    changes: DataFrame, entries: DataFrame, stored: DataFrame
) -> DataFrame:
    candidates = prefilter_by_keys(stored, entries.select(DEAL_KEY))
    state_expr = "struct(deal_date, first_position, last_position) AS stored"
    stored_state = candidates.selectExpr("deal_id", state_expr, "false AS is_new")
    return changes.join(stored_state, DEAL_KEY, "left").withColumn(
        "is_new", F.isnull("is_new")
    )


def deal_changes(entries: DataFrame, stored: DataFrame) -> DataFrame:
    """Aggregate valid records to one row per deal, with the latest values and the first winner."""
    latest_fields = ", ".join(
        [*CORRECTABLE, "raw_text AS raw_record", "run_id", "page_no"]
    )
    changes = (
        entries.filter(IS_VALID_SQL)
        .groupBy("deal_id")
        .agg(
            F.expr("min(struct(position, provider_stir, run_id)) AS earliest"),
            F.expr(
                f"max(struct(position AS last_position, {latest_fields})) AS latest"
            ),
        )
        .selectExpr(
            "deal_id",
            "latest.*",
            "earliest.provider_stir",
            "earliest.position AS first_position",
            "earliest.position.fetched_at AS scraped_at",
            "earliest.run_id AS first_run_id",
            "CAST(NULL AS string) AS filled_by",
        )
    )
    return _with_stored_state(changes, entries, stored)


def first_deal_occurrences(entries: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each deal's first run, the subset of ``deal_changes`` needed for run counters.

    Deals inserted by a load still count as new, so counts are the same before and after loading.
    """
    first_run = F.expr("min_by(run_id, position) AS first_run_id")
    occurrences = entries.filter(IS_VALID_SQL).groupBy("deal_id").agg(first_run)
    return _with_stored_state(
        occurrences, entries, stored.filter("first_position IS NULL")
    )


def _page_metrics(entries: DataFrame) -> DataFrame:
    conditions = {
        "records": "is_record",
        "accepted": "accepted",
        "rejected": "accepted AND problem != 'no_id'",
        "kept": IS_VALID_SQL,
    }
    pages = count_entries_per_page(entries, "page_no", "bad_page", **conditions)
    return pages.withColumn("readable", F.expr("NOT bad_page"))


def run_counters(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Count inserted, updated, skipped and failed records per run.

    Only the first record of a new deal counts as an insert. A record without an ID is a no-op
    rather than a failure, so it counts as an update.
    """
    inserts = (
        changes.filter("is_new")
        .groupBy(F.expr("first_run_id AS run_id"))
        .agg(F.expr("count(*) AS inserts"))
    )
    totals = (
        _page_metrics(entries)
        .groupBy("run_id")
        .agg(
            F.expr("min(fetched_at) AS started_at"),
            F.expr("sum(records) AS records_found"),
            F.expr("sum(accepted) AS accepted"),
            F.expr("sum(rejected) AS rejected"),
            F.expr("count_if(bad_page) AS bad_pages"),
            F.expr("max(page_no) AS last_page_scraped"),
        )
    )
    return totals.join(inserts, "run_id", "left").selectExpr(
        f"'{DEAL_RUN}' AS source",
        "started_at",
        "run_id",
        "records_found",
        "coalesce(inserts, 0) AS records_inserted",
        "accepted - rejected - coalesce(inserts, 0) AS records_updated",
        "records_found - accepted AS records_skipped",
        "rejected + bad_pages AS records_failed",
        "bad_pages",
        "last_page_scraped",
    )


def quarantine(warehouse: Warehouse, entries: DataFrame) -> None:
    """Quarantine unreadable pages and invalid construction deals, skipping existing entries."""
    key = ["page_id", "record_no"]
    rejected = entries.filter(
        "bad_page OR (accepted AND problem IS NOT NULL)"
    ).selectExpr(
        *key,
        "run_id",
        "page_no",
        "IF(bad_page, 'bad_page', problem) AS reason",
        "raw_text",
    )
    quarantined = warehouse.read_keys("deal_quarantine", rejected)
    warehouse.append(
        "deal_quarantine", rejected.distinct().join(quarantined, key, "left_anti")
    )


def _apply_changes(affected: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply updates and inserts separately, so only updates are joined to the stored deals."""
    assignments = {
        **last_wins("last_position", *CORRECTABLE, "filled_by", "raw_record"),
        **first_wins("first_position", "provider_stir", "scraped_at"),
    }
    return union_all(
        upsert(stored, changes.filter(condition), DEAL_KEY, assignments, narrowed=True)
        for condition, stored in {
            "NOT is_new": affected,
            "is_new": affected.filter("false"),
        }.items()
    )


def upsert_deals(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the stored deals with the output of ``deal_changes`` applied."""
    affected, unaffected = split_by_keys(
        stored, changes.filter("NOT is_new").select(DEAL_KEY)
    )
    return union_all([_apply_changes(affected, changes), unaffected])


def merge_deals(
    warehouse: Warehouse, changes: DataFrame, post_merge: PostMergeStep | None = None
) -> None:
    """Append new deals and rewrite partitions with updated deals, applying ``post_merge``.

    An updated deal that moves to another month is appended to that month like a new deal.
    """
    locations = changes.selectExpr(
        "deal_id", "IF(is_new, deal_date, stored.deal_date) AS deal_date"
    )
    warehouse.merge(
        "tender_results",
        locations,
        DEAL_KEY,
        lambda stored: _apply_changes(stored, changes),
        post_merge,
    )


def stage_deal_pages(
    warehouse: Warehouse, pages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Parse new pages and start merging their winners; return the staged entries and changes.

    Late-arriving records superseded by stored data are dropped, so they trigger no rewrite.
    """
    entries = warehouse.stage(
        prepare_entries_for_load(pages, warehouse.keywords, warehouse.regions)
    )
    merge_winners(warehouse, entries)
    stored = get_candidate_stored_deals(warehouse, entries.filter(IS_VALID_SQL))
    is_stale = "last_position <= stored.last_position"
    should_apply = f"({is_stale}) IS NOT TRUE OR first_position < stored.first_position"
    return entries, warehouse.stage(deal_changes(entries, stored).filter(should_apply))


def write_load_metadata(
    warehouse: Warehouse,
    entries: DataFrame,
    changes: DataFrame,
    counting: CounterMode = CounterMode.AFTER_EARLIER_LOADS,
) -> None:
    """Start writing the quarantine, the run log and the ledger for staged pages."""
    quarantine(warehouse, entries)
    log_completed(warehouse, run_counters(entries, changes), counting)
    log_loaded(warehouse, _page_metrics(entries), DEAL_RUN)


def load_deal_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    counting: CounterMode = CounterMode.AFTER_EARLIER_LOADS,
    *,
    fill: bool = False,
) -> DataFrame | None:
    """Load unprocessed deal pages in a single commit.

    The atomic commit ensures that no deal references a missing company and no page is checkpointed
    without being stored. With ``fill``, deal regions are filled before the write, and all deals
    are returned as they were before the fill.
    """
    unfilled = warehouse.deals if fill else None
    with one_load(
        warehouse, {DEAL_RUN: unloaded_responses(warehouse, pages, DEAL_RUN)}
    ) as feeds:
        if feeds:
            entries, changes = stage_deal_pages(warehouse, feeds[DEAL_RUN])
            if fill:
                unfilled = upsert_deals(unfilled, changes)
            merge_deals(
                warehouse, changes, make_region_filler(warehouse) if fill else None
            )
            write_load_metadata(warehouse, entries, changes, counting)
    return unfilled
