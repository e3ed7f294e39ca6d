"""Track the record counts, progress and final status of collection runs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.functions.dates import format_month, to_utc_date
from tendermart.operators.joins import lookup_join, union_all
from tendermart.operators.upsert import on_insert, upsert
from tendermart.plans.ingest.ledger import has_loaded, unloaded_responses
from tendermart.session import limit_scan_partition_size
from tendermart.sources.datasets import ConcurrentCommitError
from tendermart.sources.responses import DEAL_RUN
from tendermart.sources.warehouse import Warehouse


class CounterMode(Enum):
    """SQL predicate for when a load increments the logged counters instead of overwriting them."""

    AFRESH = "false"
    AFTER_EARLIER_LOADS = "old.loaded_at IS NOT NULL"
    AFTER_SAVED_PROGRESS = "old.loaded_at IS NOT NULL OR old.last_page_scraped > 0"


def _upsert_run_log(
    warehouse: Warehouse, runs: DataFrame, assignments: dict[str, str]
) -> None:
    insert_defaults = on_insert(
        source="new.source", started_at="new.started_at", status="'running'"
    )
    runs, key = warehouse.stage(runs), ["run_id"]
    warehouse.merge(
        "scrape_logs",
        runs,
        key,
        lambda log: upsert(log, runs, key, insert_defaults | assignments),
    )


def _final_status_assignments(status: str, error_message: str) -> dict[str, str]:
    return {
        "status": f"'{status}'",
        "finished_at": "current_timestamp()",
        "error_message": error_message,
    }


def _counter_assignments(
    counters: DataFrame, counter_mode: CounterMode
) -> dict[str, str]:
    return {
        name: f"IF({counter_mode.value}, coalesce(old.{name}, 0), 0) + new.{name}"
        for name in counters.columns
        if name.startswith("records_")
    }


def log_counters(warehouse: Warehouse, counters: DataFrame) -> None:
    """Overwrite run counters. Status and progress are unchanged because no pages are loaded."""
    _upsert_run_log(
        warehouse, counters, _counter_assignments(counters, CounterMode.AFRESH)
    )


def log_completed(
    warehouse: Warehouse,
    counters: DataFrame,
    counter_mode: CounterMode = CounterMode.AFTER_EARLIER_LOADS,
) -> None:
    """Mark the runs in ``counters`` as completed and update their counters and progress."""
    assignments = _counter_assignments(
        counters, counter_mode
    ) | _final_status_assignments("completed", "NULL")
    assignments["loaded_at"] = "current_timestamp()"
    if "last_page_scraped" in counters.columns:
        saved_page_sql = f"IF({counter_mode.value}, old.last_page_scraped, NULL)"
        assignments["last_page_scraped"] = (
            f"greatest({saved_page_sql}, new.last_page_scraped)"
        )
    _upsert_run_log(warehouse, counters, assignments)


def _log_failed(
    warehouse: Warehouse, feeds: Mapping[str, DataFrame], error: Exception
) -> None:
    runs = (
        union_all(
            responses.selectExpr("run_id", "fetched_at", f"'{source}' AS source")
            for source, responses in feeds.items()
        )
        .groupBy("run_id")
        .agg(F.expr("min(fetched_at) AS started_at"), F.expr("min(source) AS source"))
        .withColumn("error_message", F.lit(f"{type(error).__name__}: {error}"))
    )
    _upsert_run_log(
        warehouse, runs, _final_status_assignments("failed", "new.error_message")
    )
    warehouse.commit()


@contextmanager
def one_load(
    warehouse: Warehouse, due: Mapping[str, DataFrame]
) -> Iterator[dict[str, DataFrame]]:
    """Commit the block's writes atomically, or roll them back and log its runs as failed.

    ``due`` maps each run source to its unloaded responses; other runs are unaffected. Yields the
    non-empty feeds, except on a warehouse's first load, which yields every feed so that their
    tables are created.
    """
    is_first_load = not has_loaded(warehouse)
    feeds = {
        source: df for source, df in due.items() if is_first_load or not df.isEmpty()
    }
    if not feeds:
        yield feeds
        return
    try:
        with limit_scan_partition_size(warehouse.spark):
            yield feeds
            warehouse.commit()
    except ConcurrentCommitError:
        raise
    except Exception as error:
        warehouse.roll_back()
        try:
            _log_failed(warehouse, feeds, error)
        except Exception as log_error:
            error.add_note(
                f"The failure could not be written to the run log: {log_error}"
            )
        raise


def _incomplete_runs(log: DataFrame) -> DataFrame:
    return log.filter(f"source = '{DEAL_RUN}' AND status != 'completed'")


def pending_pages(pages: DataFrame, log: DataFrame) -> DataFrame:
    """Return the pages after the last saved page of each incomplete deal run."""
    progress = _incomplete_runs(log).selectExpr(
        "run_id", "coalesce(last_page_scraped, 0) AS saved_page"
    )
    with_progress = lookup_join(
        pages, progress, "run_id", spread_by="page_id", how="inner"
    )
    return with_progress.filter("page_no > saved_page").drop("saved_page")


def complete_stored_runs(warehouse: Warehouse, pages: DataFrame) -> None:
    """Mark incomplete runs that have landed pages but none pending as completed, and commit."""
    log = warehouse.read("scrape_logs")
    pending = pending_pages(pages, log).select("page_id", "run_id")
    finished_runs = warehouse.stage(
        _incomplete_runs(log)
        .join(pages.select("run_id").distinct(), "run_id", "left_semi")
        .join(unloaded_responses(warehouse, pending, DEAL_RUN), "run_id", "left_anti")
    )
    if not finished_runs.isEmpty():
        _upsert_run_log(
            warehouse, finished_runs, _final_status_assignments("completed", "NULL")
        )
        warehouse.commit()


def run_health(log: DataFrame, report_day: date) -> DataFrame:
    """Summarize run statuses, record counts and average duration per source and month.

    A crashed run stays 'running' in the log, so one started before the report day is stalled.
    """
    return (
        log.withColumn("day", to_utc_date("started_at"))
        .groupBy("source", format_month("day").alias("run_month"))
        .agg(
            F.expr("count(*) AS runs"),
            F.expr("count_if(status = 'completed') AS completed"),
            F.expr("count_if(status = 'failed') AS failed"),
            F.expr(
                f"count_if(status = 'running' AND day < DATE '{report_day}') AS stalled"
            ),
            F.expr("coalesce(sum(records_found), 0) AS records_found"),
            F.expr("coalesce(sum(records_failed), 0) AS records_failed"),
            F.expr(
                "avg(unix_seconds(finished_at) - unix_seconds(started_at)) / 60 AS avg_minutes"
            ),
        )
    )
