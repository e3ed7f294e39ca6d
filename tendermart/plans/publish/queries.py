"""Entry points for the report export, the full refresh and reports served from the warehouse.

Directories that the caller doesn't specify are created under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tendermart.plans.enrich.job import enrich
from tendermart.plans.ingest.all_sources import (
    ALL_RESPONSES,
    ResponseFilter,
    load_sources,
)
from tendermart.plans.ingest.deals import load_deal_pages
from tendermart.plans.ingest.discovery import update_profile
from tendermart.plans.publish import export, serving
from tendermart.scope import FOCUS_STIR, LAST_YEAR, Lookback
from tendermart.sources.scratch import new_scratch_path
from tendermart.sources.warehouse import Warehouse


def _publish_report(
    warehouse: Warehouse,
    output_dir: str | None,
    focus: str,
    peers: Sequence[str] | None,
    lookback: Lookback,
) -> export.Report:
    output_dir = output_dir or new_scratch_path(warehouse.spark, "report")
    return export.StrategyReport(warehouse, focus, peers, lookback).write(output_dir)


def export_report_marts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    focus: str = FOCUS_STIR,
    peers: Sequence[str] | None = None,
    lookback: Lookback = LAST_YEAR,
) -> DataFrame:
    """Write each strategy report section as a dataset and return row counts and volume totals."""
    report = _publish_report(
        Warehouse(spark, data_dir), output_dir, focus, peers, lookback
    )
    return export.section_totals(report)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
    selection: ResponseFilter = ALL_RESPONSES,
    focus: str = FOCUS_STIR,
    peers: Sequence[str] | None = None,
    lookback: Lookback = LAST_YEAR,
) -> DataFrame:
    """Run the pipeline from landed responses to the exported report and return its main rankings.

    The feeds are profiled into the feed_profile table, then loaded, enriched and exported. Each
    stage commits independently and is idempotent, so an interrupted job can simply be rerun.
    Responses processed by an earlier refresh are not parsed again.
    """
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    update_profile(warehouse)
    enrich(
        warehouse,
        lookback,
        lambda: load_sources(warehouse, selection, lookback, fill=True),
    )
    return export.main_rankings(
        _publish_report(warehouse, output_dir, focus, peers, lookback)
    )


def serve_enriched_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    lookback: Lookback = LAST_YEAR,
) -> DataFrame:
    """Serve rankings and searches from precomputed statistics, before and after loading new deals.

    Each result is materialized in full as a table, e.g. before_top_contractors.
    """
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    before_df = serving.materialize_reports(warehouse, "before", lookback)
    load_fn = partial(
        load_deal_pages, warehouse, warehouse.read("deal_pages"), fill=True
    )
    return before_df.unionByName(
        serving.materialize_reports(warehouse, "after", lookback, load_fn)
    )
