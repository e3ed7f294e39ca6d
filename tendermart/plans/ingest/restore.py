"""Restore the ratings table from the raw sheets in the snapshot history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.functions.payloads import (
    is_object,
    parse_payload,
    extract_field,
    with_parsed_document,
)
from tendermart.operators.joins import lookup_join
from tendermart.operators.upsert import upsert
from tendermart.plans.ingest import sheets
from tendermart.plans.ingest.sheets import RATING_KEY, RATING_VALUES
from tendermart.sources.sheet_feed import parse_rating_sheets, explode_sheet_indicators
from tendermart.sources.warehouse import Warehouse

_RESTORE_KEY = ["company_stir", "code", "rating_date"]
_VALUES = f"struct({', '.join(RATING_VALUES)})"


def _parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Rebuild a response payload from each snapshot and parse it as a rating sheet."""
    has_categories = is_object(extract_field("document", "", "variant"))
    has_nested_agencies = is_object(
        extract_field(parse_payload("indicators_json"), ".ballar", "variant")
    )
    nested_agencies = F.get_json_object("indicators_json", "$.ballar")
    agencies = F.when(has_categories, F.col("categories_json")).when(
        has_nested_agencies, nested_agencies
    )
    payload = F.concat(
        F.lit('{"success":true,"data":{"ballar":'), agencies, F.lit("}}")
    )
    responses = with_parsed_document(snapshots, "categories_json").select(
        F.col("snapshot_id").alias("response_id"),
        F.col("company_stir").alias("stir"),
        F.expr("timestamp_seconds(unix_date(rating_date) * 86400L) AS fetched_at"),
        payload.alias("payload"),
    )
    return parse_rating_sheets(responses).drop("categories_json", "indicators_json")


def _diff_ratings(indicators: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each rating's reconciled values, its ``outcome`` and its ``rating_id``, if any."""
    backup = (
        indicators.withColumnRenamed("stir", "company_stir")
        .groupBy(_RESTORE_KEY)
        .agg(F.expr(f"max_by({_VALUES}, position) AS backup"))
    )
    current = existing.groupBy(_RESTORE_KEY).agg(
        F.expr("max(rating_id) AS rating_id"),
        F.expr(f"max_by({_VALUES}, rating_id) AS stored"),
    )
    outcome_sql = """CASE
        WHEN stored IS NULL THEN 'restored'
        WHEN backup IS NULL THEN 'no_backup'
        WHEN backup <=> stored THEN 'confirmed'
        ELSE 'corrected'
    END"""
    return current.join(backup, _RESTORE_KEY, "full").selectExpr(
        *_RESTORE_KEY,
        *(f"coalesce(backup, stored).{column} AS {column}" for column in RATING_VALUES),
        "stored.earned_points AS previous_points",
        f"{outcome_sql} AS outcome",
        "rating_id",
    )


def restore_ratings(warehouse: Warehouse) -> DataFrame:
    """Restore and commit known companies' ratings from snapshots, rewriting only affected parts."""
    company_keys = warehouse.companies.selectExpr("stir AS company_stir")
    snapshots = warehouse.read("rating_snapshots")
    parsed_snapshots = warehouse.stage(
        _parse_snapshots(
            lookup_join(
                snapshots, company_keys, "company_stir", "snapshot_id", "left_semi"
            )
        )
    )
    health = parsed_snapshots.selectExpr(
        "count(*) AS snapshots", "count_if(NOT usable) AS unreadable"
    )
    warehouse.report("snapshot_health", health)

    ratings = warehouse.read("company_ratings")
    criteria = warehouse.read("rating_criteria")
    indicators = explode_sheet_indicators(parsed_snapshots)
    codes = criteria.selectExpr("code", "true AS listed").distinct()
    new_indicators = lookup_join(
        indicators, codes, "code", spread_by="response_id"
    ).filter("listed IS NULL")
    sheets.merge_criteria(warehouse, new_indicators)

    diff = warehouse.stage(
        _diff_ratings(indicators, sheets.join_criteria(ratings, criteria))
    )
    restored = sheets.assign_surrogate_ids(
        warehouse,
        diff.filter("outcome = 'restored'"),
        _RESTORE_KEY,
        "company_ratings",
        "rating_id",
    )
    changes = warehouse.stage(
        sheets.with_criterion_id(
            diff.filter("outcome = 'corrected'").unionByName(restored),
            warehouse.read("rating_criteria"),
        )
    )
    assignments = {
        **{column: f"coalesce(old.{column}, new.{column})" for column in RATING_KEY},
        **{value_column: f"new.{value_column}" for value_column in RATING_VALUES},
    }
    warehouse.merge(
        "company_ratings",
        changes,
        ["rating_id"],
        lambda existing: upsert(existing, changes, ["rating_id"], assignments),
    )
    warehouse.commit()
    return diff.drop("rating_id")
