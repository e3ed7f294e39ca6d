"""Run the full enrichment as a single warehouse commit."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.plans.enrich.classify import (
    classify,
    service_firm_winners,
    type_distribution,
)
from tendermart.plans.enrich.regions import (
    coverage,
    deals_to_fill,
    fill_regions,
    needs_normalization,
    standard_region,
)
from tendermart.plans.enrich.stats import (
    has_current_stats,
    record_stats_version,
    with_stats_and_regions,
)
from tendermart.scope import Lookback
from tendermart.session import limit_scan_partition_size
from tendermart.sources.warehouse import Warehouse

_SEEN_IN_BOTH_FEEDS = (
    "total_wins > 0 AND rating_fetched_at IS NOT NULL AND source != 'both'"
)
_SPELLINGS_DIGEST_KEY = "spellings that the deals were filled with"


def _spellings_digest(warehouse: Warehouse) -> str:
    spellings = [
        sorted(warehouse.regions.standard_names.items()),
        list(warehouse.regions.places),
    ]
    return hashlib.sha256(json.dumps(spellings).encode()).hexdigest()


def _has_new_spellings(warehouse: Warehouse) -> bool:
    return warehouse.noted(_SPELLINGS_DIGEST_KEY) != _spellings_digest(warehouse)


def _invalidate_spellings_digest(warehouse: Warehouse) -> None:
    """Clear the digest before partially applying edited spellings, in case they are reverted."""
    if _has_new_spellings(warehouse):
        warehouse.note(_SPELLINGS_DIGEST_KEY, "")


def store_standard_regions(warehouse: Warehouse) -> None:
    """Rewrite the deal and company partitions that contain non-standard region names."""
    _invalidate_spellings_digest(warehouse)
    normalized = standard_region(warehouse.regions)
    needs_update = needs_normalization(warehouse.regions)
    for table in ("tender_results", "companies"):
        affected_rows = warehouse.read(table).filter(needs_update)
        warehouse.update(
            table, affected_rows, lambda df: df.withColumn("region", normalized)
        )


def store_filled_deals(warehouse: Warehouse) -> None:
    """Fill deal regions, rewriting only the affected partitions.

    A partition is affected if it has deals that are newly loaded, use an outdated spelling, or lack
    a region that can now be resolved. Text in other partitions is rescanned only if the spellings
    have changed.
    """
    lookups = {"companies": warehouse.companies, "regions": warehouse.regions}
    fill = partial(fill_regions, **lookups)
    if warehouse.has_written("tender_results"):
        pending = deals_to_fill(
            warehouse.deals, **lookups, new_spellings=_has_new_spellings(warehouse)
        )
        warehouse.merge("tender_results", warehouse.stage(pending), ["deal_id"], fill)
    else:
        warehouse.replace("tender_results", fill(warehouse.deals))
    warehouse.note(_SPELLINGS_DIGEST_KEY, _spellings_digest(warehouse))


def enriched_companies(
    warehouse: Warehouse, filled_deals: DataFrame, lookback: Lookback
) -> DataFrame:
    """Return companies with normalized regions and updated types, statistics and source."""
    classified = classify(warehouse.companies, warehouse.keywords)
    return with_stats_and_regions(classified, filled_deals, lookback).withColumns(
        {
            "region": standard_region(warehouse.regions),
            "source_marked": F.expr(_SEEN_IN_BOTH_FEEDS),
            "source": F.expr(f"IF({_SEEN_IN_BOTH_FEEDS}, 'both', source)"),
        }
    )


def change_counts(enriched: DataFrame, region_coverage: DataFrame) -> DataFrame:
    """Return a single row with the number of rows updated by each enrichment step."""
    step_counts = enriched.selectExpr(
        "coalesce(sum(type_changes), 0) AS classified",
        "count_if(total_wins > 0) AS tender_stats",
        "count_if(has_deals) AS active_regions",
        "count_if(source_marked) AS source_marked",
    )
    regions_filled = (
        region_coverage.select("total_changed").scalar().alias("regions_filled")
    )
    return step_counts.select("classified", regions_filled, *step_counts.columns[1:])


def enrich(
    warehouse: Warehouse,
    lookback: Lookback,
    load_and_fill: Callable[[], DataFrame] | None = None,
    *,
    only_if_stale: bool = False,
) -> None:
    """Write the region-filled deals, the enriched companies and four report tables for the run:
    enrichment_changes, region_coverage, type_distribution and service_firm_winners.

    If given, ``load_and_fill`` runs first. It must fill the regions of the deals it writes and
    return all deals as they were before filling, so the reports include its changes. With
    ``only_if_stale``, the remaining steps are skipped if the stored statistics are still current.
    """
    start_version = warehouse.version
    _invalidate_spellings_digest(warehouse)
    before = load_and_fill() if load_and_fill else warehouse.deals
    if only_if_stale and has_current_stats(warehouse, lookback):
        return
    with limit_scan_partition_size(warehouse.spark):
        if load_and_fill and warehouse.is_all_written_after(
            "tender_results", start_version
        ):
            warehouse.note(_SPELLINGS_DIGEST_KEY, _spellings_digest(warehouse))
        else:
            store_filled_deals(warehouse)
        warehouse.report(
            "region_coverage", coverage(before, warehouse.deals, warehouse.regions)
        )
        enriched = warehouse.stage(
            enriched_companies(warehouse, warehouse.deals, lookback)
        )
        warehouse.replace("companies", enriched)
        record_stats_version(warehouse, lookback)
        warehouse.report("service_firm_winners", service_firm_winners(enriched))
        warehouse.report("type_distribution", type_distribution(enriched))
        warehouse.report(
            "enrichment_changes",
            change_counts(enriched, warehouse.read("region_coverage")),
        )
        warehouse.commit()
