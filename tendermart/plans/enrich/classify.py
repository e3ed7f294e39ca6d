"""Classify companies as contractors or as service firms, which also win construction tenders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermart.functions.text import build_search_text
from tendermart.operators.ranking import with_global_row_number, top_n, with_rank
from tendermart.operators.sizes import repartition_small_input
from tendermart.sources.settings import Keywords

# These company types do no construction work, so they are excluded from contractor rankings.
SERVICE_TYPES = ("consultant", "laboratory", "assessor", "other")
IS_SERVICE_FIRM = f"company_type IN {SERVICE_TYPES}"
# True for 'unknown' too, but not for a null type.
IS_CONTRACTOR = f"company_type NOT IN {SERVICE_TYPES}"

AUDIT_COLUMNS = (
    "stir",
    "canonical_name",
    "company_type",
    "total_wins",
    "total_contract_value",
)
AUDIT_TOP_N = 10
HIGH_IMPACT_WINS = 50

# Keyword lists that override the existing type, from lowest to highest priority.
_KEYWORD_LIST_PRIORITY = ("laboratory", "assessor", "consultant")


def concat_company_names() -> Column:
    """Concatenate a company's canonical and raw names into one searchable string."""
    return build_search_text("canonical_name", "raw_names")


def classify(companies: DataFrame, keywords: Keywords) -> DataFrame:
    """Recompute ``company_type``, and add ``previous_type`` and ``type_changes``.

    Rules apply in order: the highest-priority keyword list matching any of the company's names,
    an existing service type, the 'other' list, then 'contractor' if it has a rating score. A null
    type stays null. ``type_changes`` counts the transitions from the existing type, through each
    matching priority list, to the final type.
    """
    matches = [
        F.when(keywords.hit(name, "_names"), name) for name in _KEYWORD_LIST_PRIORITY
    ]
    new_type = f"""CASE
        WHEN company_type IS NULL THEN NULL
        WHEN size(_matched) > 0 THEN element_at(_matched, -1)
        WHEN {IS_SERVICE_FIRM} THEN company_type
        WHEN _other THEN 'other'
        WHEN rating_score IS NOT NULL THEN 'contractor'
        ELSE company_type
    END"""
    type_changes = """CASE
        WHEN previous_type IS NULL THEN 0
        WHEN size(_matched) > 0 THEN size(_matched) - int(_matched[0] = previous_type)
        ELSE int(company_type != previous_type)
    END"""
    return (
        repartition_small_input(companies, "stir")
        .withColumn("_names", concat_company_names())
        .withColumns(
            {
                "previous_type": F.expr("company_type"),
                "_matched": F.array_compact(F.array(*matches)),
                "_other": keywords.hit("other", "_names"),
            }
        )
        .withColumn("company_type", F.expr(new_type))
        .withColumn("type_changes", F.expr(type_changes))
        .drop("_names", "_matched", "_other")
    )


def type_distribution(company_stats: DataFrame) -> DataFrame:
    """Count companies, recent winners and reclassified companies per type."""
    counts = company_stats.groupBy("company_type").agg(
        F.expr("count(*) AS company_count"),
        F.expr("count_if(total_wins > 0) AS with_wins"),
        F.expr("count_if(company_type != previous_type) AS reclassified"),
    )
    return with_global_row_number(
        counts, [F.desc("company_count"), F.asc_nulls_last("company_type")]
    )


def service_firm_winners(company_stats: DataFrame) -> DataFrame:
    """Return the service firms whose exclusion affects rankings most, for manual review.

    Includes the top ten by wins and all with over fifty wins. Because the result is unbounded,
    ``place`` is computed from the rank by wins and the row number within ties. ``company_stats``
    is read several times, so it should be staged.
    """
    winners = company_stats.filter(f"{IS_SERVICE_FIRM} AND total_wins > 0").select(
        *AUDIT_COLUMNS
    )
    is_high_impact = f"total_wins > {HIGH_IMPACT_WINS}"
    top_winners = top_n(winners, [F.desc("total_wins"), "stir"], AUDIT_TOP_N).filter(
        f"NOT {is_high_impact}"
    )
    tie_breaker = "row_number() OVER (PARTITION BY total_wins ORDER BY stir)"
    ranked = with_rank(
        winners.filter(is_high_impact), "total_wins", "tied_at"
    ).selectExpr(f"int(tied_at + {tie_breaker} - 1) AS place", *winners.columns)
    return ranked.unionByName(top_winners).selectExpr(
        "*", f"place <= {AUDIT_TOP_N} AS in_top_ten", f"{is_high_impact} AS high_impact"
    )
