"""Load raw rating sheets into snapshots, criteria, ratings and headcounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.operators.joins import lookup_join, prefilter_by_keys, union_all
from tendermart.operators.upsert import (
    first_wins,
    last_wins,
    on_insert,
    upsert,
    with_new_ids,
)
from tendermart.plans.ingest import parking
from tendermart.plans.ingest.companies import merge_headcounts
from tendermart.plans.ingest.ledger import log_loaded, unloaded_responses
from tendermart.plans.ingest.run_log import log_completed, one_load
from tendermart.sources.responses import SHEET_RUN
from tendermart.sources.sheet_feed import parse_rating_sheets, explode_sheet_indicators
from tendermart.sources.warehouse import Warehouse

SNAPSHOT_KEY = ["company_stir", "rating_date"]
RATING_KEY = ["company_stir", "criterion_id", "rating_date"]

RATING_VALUES = ("raw_value", "earned_points", "max_points")


def validate_sheets(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Parse responses into sheets, flagged ``loadable`` if usable and their company exists.

    Payloads are joined only to unmatched keys, a small set even if the companies table is large.
    """
    response_keys = responses.select("stir")
    company_keys = prefilter_by_keys(
        warehouse.read_keys("companies", response_keys).select("stir"), response_keys
    )
    unmatched_keys = warehouse.stage(
        response_keys.distinct().join(company_keys, "stir", "left_anti")
    )
    flagged = lookup_join(
        responses,
        unmatched_keys.withColumn("unknown", F.lit(True)),
        "stir",
        "response_id",
    )
    return parse_rating_sheets(flagged).selectExpr(
        "* EXCEPT (unknown)",
        "usable AND unknown IS NULL AS loadable",
        "false AS waited",
    )


def _sheet_metrics(sheets: DataFrame) -> DataFrame:
    record_count_sql = "bigint(zeroifnull(array_size(indicators)))"
    return sheets.groupBy(
        "response_id", "run_id", "fetched_at", "loadable", "waited"
    ).agg(
        F.expr("bool_or(readable) AS readable"),
        F.expr(f"max({record_count_sql}) AS records"),
        F.expr(f"max(IF(loadable, {record_count_sql}, 0)) AS kept"),
    )


def run_counters(sheets: DataFrame) -> DataFrame:
    """Count the responses found, inserted and failed per run.

    A previously pending response (``waited``) was already counted as both found and failed.
    """
    return (
        _sheet_metrics(sheets)
        .groupBy(F.expr(f"'{SHEET_RUN}' AS source"), "run_id")
        .agg(
            F.expr("min(fetched_at) AS started_at"),
            F.expr("count_if(NOT waited) AS records_found"),
            F.expr("count_if(loadable) AS records_inserted"),
            F.expr("count_if(NOT loadable) - count_if(waited) AS records_failed"),
        )
    )


def assign_surrogate_ids(
    warehouse: Warehouse, changes: DataFrame, key: list[str], table: str, id_column: str
) -> DataFrame:
    """Assign unused surrogate IDs to the changes and stage them.

    The table is scanned for its maximum ID only once; a warehouse note tracks it after that.
    """
    note_key = f"highest {id_column}"

    def get_max_id(df: DataFrame) -> int | None:
        return df.agg(F.max(id_column)).first()[0]

    max_id = int(
        warehouse.noted(note_key) or max(get_max_id(warehouse.read(table)) or 0, 0)
    )
    with_ids = warehouse.stage(with_new_ids(changes, key, max_id, id_column))
    warehouse.note(note_key, str(get_max_id(with_ids) or max_id))
    return with_ids


def snapshot_changes(sheets: DataFrame) -> DataFrame:
    """Return the latest loadable sheet per company and day."""
    fields_sql = "position AS last_position, fetched_at AS scraped_at, categories_json, indicators_json"
    return (
        sheets.filter("loadable")
        .groupBy(F.expr("stir AS company_stir"), "rating_date")
        .agg(F.expr(f"max(struct({fields_sql})) AS latest"))
        .select(*SNAPSHOT_KEY, "latest.*")
    )


def merge_snapshots(warehouse: Warehouse, sheets: DataFrame) -> None:
    """Upsert snapshots, appending new ones and rewriting the parts that contain refetched days."""
    changes = assign_surrogate_ids(
        warehouse,
        snapshot_changes(sheets),
        SNAPSHOT_KEY,
        "rating_snapshots",
        "snapshot_id",
    )
    assignments = {
        **on_insert(snapshot_id="new.snapshot_id"),
        **last_wins(
            "last_position", "scraped_at", "categories_json", "indicators_json"
        ),
    }
    warehouse.merge(
        "rating_snapshots",
        changes,
        SNAPSHOT_KEY,
        lambda existing: upsert(
            existing, changes, SNAPSHOT_KEY, assignments, narrowed=True
        ),
    )


def merge_criteria(warehouse: Warehouse, indicators: DataFrame) -> None:
    """Insert a criterion for each new indicator code, using the values of its first occurrence."""
    existing = warehouse.read("rating_criteria")
    fields_sql = "position AS first_position, agency_key, indicator_name, source_agency, max_points"
    first_occurrences = (
        indicators.groupBy("code")
        .agg(F.expr(f"min(struct({fields_sql})) AS earliest"))
        .select("code", "earliest.*")
        .selectExpr("*", "indicator_name AS name_uz", "indicator_name AS name_ru")
        .withColumn("category_id", warehouse.categories.id_for("agency_key"))
    )
    assignments = {
        **on_insert(criterion_id="new.criterion_id"),
        **first_wins(
            "first_position",
            "category_id",
            "name_uz",
            "name_ru",
            "source_agency",
            "max_points",
        ),
    }
    max_id = existing.selectExpr("coalesce(max(criterion_id), 0)").scalar()
    with_ids = with_new_ids(first_occurrences, ["code"], max_id, "criterion_id")
    warehouse.replace(
        "rating_criteria", upsert(existing, with_ids, ["code"], assignments)
    )


def join_criteria(ratings: DataFrame, criteria: DataFrame) -> DataFrame:
    """Inner join ratings to their criteria, adding ``code`` and ``category_id``."""
    codes = criteria.select("criterion_id", "code", "category_id")
    return lookup_join(
        ratings, codes, "criterion_id", spread_by="rating_id", how="inner"
    )


def rating_changes(warehouse: Warehouse, sheets: DataFrame) -> DataFrame:
    """Return the latest indicator per company, code and day, with an ID to use on insert."""
    fields_sql = f"position AS last_position, fetched_at AS scraped_at, {', '.join(RATING_VALUES)}"
    key = ["company_stir", "code", "rating_date"]
    latest = (
        explode_sheet_indicators(sheets.filter("loadable"))
        .groupBy(F.expr("stir AS company_stir"), "code", "rating_date")
        .agg(F.expr(f"max(struct({fields_sql})) AS latest"))
        .select(*key, "latest.*")
    )
    return assign_surrogate_ids(warehouse, latest, key, "company_ratings", "rating_id")


def with_criterion_id(ratings: DataFrame, criteria: DataFrame) -> DataFrame:
    """Look up each rating's ``criterion_id`` by code, using the lowest ID if several match."""
    criterion_ids = criteria.groupBy("code").agg(
        F.expr("min(criterion_id) AS criterion_id")
    )
    return lookup_join(ratings, criterion_ids, "code", spread_by="rating_id")


def merge_ratings(warehouse: Warehouse, changes: DataFrame) -> None:
    """Upsert ratings, appending new ones and rewriting the parts that contain matching keys."""
    keyed_changes = with_criterion_id(changes, warehouse.read("rating_criteria"))
    assignments = {
        **on_insert(rating_id="new.rating_id", added_by_load="true"),
        **last_wins("last_position", "scraped_at", *RATING_VALUES),
    }
    warehouse.merge(
        "company_ratings",
        keyed_changes,
        RATING_KEY,
        lambda existing: upsert(
            existing, keyed_changes, RATING_KEY, assignments, narrowed=True
        ),
    )


def sheets_to_load(warehouse: Warehouse, new_responses: DataFrame) -> DataFrame:
    """Return the run ID and fetch time of each new response and resolved pending sheet."""
    inputs = (new_responses, parking.get_resolved_sheets(warehouse))
    return union_all(df.select("run_id", "fetched_at") for df in inputs)


def merge_rating_sheets(warehouse: Warehouse, new_responses: DataFrame) -> None:
    """Start all writes for new responses and for pending sheets whose company now exists."""
    validated = warehouse.stage(validate_sheets(warehouse, new_responses))
    resolved = parking.get_resolved_sheets(warehouse)
    resolved_flags = dict.fromkeys(("readable", "loadable", "waited"), F.lit(True))
    sheets = union_all([validated, resolved.withColumns(resolved_flags)])
    merge_criteria(warehouse, explode_sheet_indicators(sheets.filter("loadable")))
    merge_headcounts(warehouse, sheets.filter("loadable"))
    merge_ratings(warehouse, rating_changes(warehouse, sheets))
    merge_snapshots(warehouse, sheets)
    parking.update_pending_sheets(
        warehouse, resolved, validated.filter("usable AND NOT loadable")
    )
    log_completed(warehouse, run_counters(sheets))
    log_loaded(warehouse, _sheet_metrics(sheets), SHEET_RUN)


def load_rating_sheets(warehouse: Warehouse, responses: DataFrame) -> None:
    """Load the responses that have not been ingested yet, in a single commit.

    A sheet for an unknown company counts as failed and is kept as pending. Once the company
    exists, the next sheet load picks it up, regardless of which responses that load is given.
    """
    new_responses = unloaded_responses(warehouse, responses, SHEET_RUN)
    with one_load(
        warehouse, {SHEET_RUN: sheets_to_load(warehouse, new_responses)}
    ) as feeds:
        if feeds:
            merge_rating_sheets(warehouse, new_responses)
