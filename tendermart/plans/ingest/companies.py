"""Merge each of the three feeds into the companies table.

Records are aggregated by company and name variant first, then by company. Both steps use partial
aggregation before the shuffle, so a company that wins most deals does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermart.functions.text import clean_company_name
from tendermart.operators.joins import prefilter_by_keys, union_all
from tendermart.operators.upsert import (
    IS_INSERT,
    first_wins,
    is_earlier,
    last_wins,
    on_insert,
    update_if,
    upsert,
)
from tendermart.sources.schemas import MAX_NAME_LENGTH, POSITION_TYPE, TABLES
from tendermart.sources.warehouse import Warehouse

# Maps each headcount column to its source indicator key.
HEADCOUNT_KEYS = {
    "employee_count": "mehnat_total_workers",
    "specialist_count": "mehnat_engineers",
}

# In raw_names, name variants from the deal feed sort before those from the listing feed.
_DEAL_FEED, _LISTING_FEED = 1, 2
_LISTED_VALUES = ("region", "rating_letter", "rating_score")
_NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# Upper-casing turns one character into at most three, so names up to this length always fit.
_SAFE_NAME_LENGTH = MAX_NAME_LENGTH // 3


def _spellings(feed: int) -> Column:
    name_variant = (
        f"struct(raw_name AS name, {feed} AS feed, first_position AS position)"
    )
    return F.expr(f"collect_list({name_variant}) AS added_names")


def _upsert_companies(
    companies: DataFrame, changes: DataFrame, assignments: dict[str, str]
) -> DataFrame:
    """Upsert companies and append new name variants to ``raw_names`` in feed order.

    ``added_names`` tracks the first occurrence of each appended name. The appended names are
    removed and rebuilt from it, so names from late-arriving pages are still ordered correctly.
    """
    base_names = """IF(size(added_names) > 0,
        slice(raw_names, 1, size(raw_names) - size(added_names)), raw_names)"""
    all_occurrences = (
        "sort_array(concat(coalesce(old.added_names, array()), new.added_names))"
    )
    # A stored name has a null feed, so it sorts before all other occurrences of that name.
    stored_names = f"""transform(coalesce(raw_names, array()),
        name -> struct(name, int(NULL) AS feed, CAST(NULL AS {POSITION_TYPE}) AS position))"""
    deduplicated_new_names = f"""IF(size(added_names) > 0,
        flatten(transform(array(sort_array(concat({stored_names}, added_names))), names ->
            filter(names, (seen, i) -> seen.feed IS NOT NULL AND raw_names IS NOT NULL
                AND get(names, i - 1).name IS DISTINCT FROM seen.name))),
        added_names)"""
    appended_names = "sort_array(transform(added_names, a -> struct(a.feed, a.position, a.name))).name"
    assignments = {
        **assignments,
        **on_insert(raw_names="array()"),
        "added_names": all_occurrences,
    }
    return (
        upsert(
            companies.withColumn("raw_names", F.expr(base_names)),
            changes,
            ["stir"],
            assignments,
        )
        .withColumn("added_names", F.expr(deduplicated_new_names))
        .withColumns(
            {
                "raw_names": F.expr(
                    f"concat(raw_names, coalesce({appended_names}, array()))"
                ),
                "added_names": F.expr("IF(size(added_names) > 0, added_names, NULL)"),
            }
        )
    )


def _write_changed_companies(
    warehouse: Warehouse, changes: DataFrame, assignments: dict[str, str]
) -> None:
    """Write only new or modified companies, skipping no-op updates."""
    if not warehouse.has_written("companies"):
        warehouse.replace(
            "companies", _upsert_companies(warehouse.companies, changes, assignments)
        )
        return
    changes = warehouse.stage(changes)
    candidates = prefilter_by_keys(
        warehouse.read_keys("companies", changes), changes.select("stir")
    )
    stored = warehouse.stage(
        candidates.join(changes, "stir", "left_semi").select(
            *TABLES["companies"].columns
        )
    )
    modified = warehouse.stage(
        _upsert_companies(stored, changes, assignments).exceptAll(stored)
    )
    warehouse.merge(
        "companies",
        modified,
        ["stir"],
        lambda companies: union_all(
            [companies.join(modified, "stir", "left_anti"), modified]
        ),
    )


def merge_winners(warehouse: Warehouse, entries: DataFrame) -> None:
    """Upsert the winners of accepted deal records into the companies table.

    A new company takes its name from its first record. An existing company only gains name
    variants, and a region if it had none. Winners are included even if the deal is rejected for
    invalid numeric values. Most winners already exist under the same name and need no write.
    """
    name_fits = F.expr(f"length(provider_name) <= {_SAFE_NAME_LENGTH}") | (
        F.length(clean_company_name("provider_name")) <= MAX_NAME_LENGTH
    )
    winners = (
        entries.filter(
            "accepted AND provider_stir IS NOT NULL AND problem IS DISTINCT FROM 'no_id'"
        )
        .filter(name_fits)
        .groupBy(F.expr("provider_stir AS stir"), F.expr("provider_name AS raw_name"))
        .agg(
            F.expr("min(position) AS first_position"),
            F.expr(
                "min(IF(region IS NULL, NULL, struct(position, region))) AS located"
            ),
        )
        .groupBy("stir")
        .agg(
            F.expr("min(struct(first_position, raw_name)) AS earliest"),
            F.expr("min(located) AS located"),
            _spellings(_DEAL_FEED),
        )
        .withColumn("canonical_name", clean_company_name("earliest.raw_name"))
        .selectExpr(
            "stir",
            "canonical_name",
            "added_names",
            "earliest.first_position AS first_win_position",
            "earliest.first_position.fetched_at AS first_seen_at",
            "located.position AS win_region_position",
            "located.region",
        )
    )
    # A late-arriving record may override values from a later deal record, but never listing values.
    overrides_name = (
        f"{is_earlier('first_win_position')} AND old.canonical_name_position IS NULL"
    )
    overrides_region = (
        f"{is_earlier('win_region_position')} AND old.region_position IS NULL"
    )
    assignments = {
        **on_insert(source="'tender'", company_type="'unknown'"),
        **first_wins("first_win_position", "first_seen_at"),
        **update_if(f"{IS_INSERT} OR ({overrides_name})", "canonical_name"),
        **update_if(
            f"old.region IS NULL OR ({overrides_region})",
            "region",
            "win_region_position",
        ),
    }
    _write_changed_companies(warehouse, winners, assignments)


def merge_listed(warehouse: Warehouse, entries: DataFrame) -> None:
    """Upsert valid listing records into the companies table.

    Region, rating letter and score each take the latest non-null value. The longest name is used
    because it is the most informative, with ties broken by earliest position.
    """
    latest_aggs = [
        F.expr(
            f"max(IF({column} IS NULL, NULL, struct(position, {column} AS value))) AS {column}"
        )
        for column in _LISTED_VALUES
    ]
    changes = (
        entries.filter("outcome = 'ok'")
        .groupBy("stir", "raw_name", "canonical_name")
        .agg(
            F.expr("min(position) AS first_position"),
            F.expr("max(position) AS last_position"),
            *latest_aggs,
        )
        .groupBy("stir")
        .agg(
            F.expr("min(first_position) AS first_listed_position"),
            F.expr("max(last_position) AS listed_position"),
            F.expr(
                "min(struct(-length(canonical_name), first_position, canonical_name)) AS longest"
            ),
            _spellings(_LISTING_FEED),
            *[F.expr(f"max({column}) AS {column}") for column in _LISTED_VALUES],
        )
        .selectExpr(
            "stir",
            "added_names",
            "first_listed_position",
            "first_listed_position.fetched_at AS first_seen_at",
            "listed_position",
            "listed_position.fetched_at AS rating_fetched_at",
            "longest.canonical_name",
            "longest.first_position AS canonical_name_position",
            *[f"{column}.value AS {column}" for column in _LISTED_VALUES],
            *[f"{column}.position AS {column}_position" for column in _LISTED_VALUES],
        )
    )
    overrides_name = f"""{IS_INSERT}
        OR length(new.canonical_name) > length(old.canonical_name)
        OR (length(new.canonical_name) = length(old.canonical_name)
            AND {is_earlier('canonical_name_position')})"""
    assignments = {
        "source": "IF(old.source = 'tender', 'both', coalesce(old.source, 'rating'))",
        **on_insert(company_type="'unknown'"),
        **first_wins("first_listed_position", "first_seen_at"),
        **last_wins("listed_position", "rating_fetched_at"),
        **update_if(overrides_name, "canonical_name", "canonical_name_position"),
    }
    for column in _LISTED_VALUES:
        assignments |= last_wins(f"{column}_position", column)
    warehouse.update(
        "companies",
        changes,
        lambda stored: _upsert_companies(stored, changes, assignments),
    )


def merge_headcounts(warehouse: Warehouse, sheets: DataFrame) -> None:
    """Update each headcount from the company's latest sheet with a positive value for it."""
    count_exprs, latest_aggs, output_exprs, assignments = [], [], [], {}
    for column, key in HEADCOUNT_KEYS.items():
        matches = f"filter(indicators, i -> i.key = '{key}' AND i.raw_value RLIKE r'{_NUMBER_PATTERN}')"
        last_value = (
            f"try_cast(try_element_at({matches}, -1).raw_value AS decimal(38,24))"
        )
        count_exprs.append(f"try_cast(floor({last_value}) AS int) AS {column}")
        latest_aggs.append(
            F.expr(
                f"max(IF({column} > 0, struct(position, {column} AS n), NULL)) AS {column}"
            )
        )
        output_exprs += [
            f"{column}.n AS {column}",
            f"{column}.position AS {column}_position",
        ]
        assignments |= last_wins(f"{column}_position", column)
    per_sheet = sheets.selectExpr("stir", "position", *count_exprs)
    changes = (
        per_sheet.groupBy("stir").agg(*latest_aggs).selectExpr("stir", *output_exprs)
    )
    warehouse.update(
        "companies",
        sheets.select("stir"),
        lambda companies: upsert(
            companies, changes, ["stir"], assignments, insert=False
        ),
    )
