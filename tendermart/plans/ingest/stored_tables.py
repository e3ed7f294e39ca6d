"""Initialize the warehouse from the input tables and audit their data quality."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.functions.measures import MONEY_TOTAL_TYPE
from tendermart.operators.joins import union_all
from tendermart.sources.schemas import TABLES, WAREHOUSE_TABLES
from tendermart.sources.warehouse import Warehouse

# The six rating categories: ID, code, Uzbek and Russian name, display order and source agency.
STANDARD_CATEGORIES = (
    (
        1,
        "qualified_specialists",
        "Malakali mutaxassislar",
        "Квалифицированные специалисты",
        1,
        "mehnat",
    ),
    (
        2,
        "financial_performance",
        "Moliyaviy ko'rsatkichlar",
        "Финансовые показатели",
        2,
        "soliq",
    ),
    (
        3,
        "quality_of_work",
        "Bajarilgan ishlar sifati",
        "Качество выполненных работ",
        3,
        "inspeksiya",
    ),
    (4, "work_experience", "Ish tajribasi", "Опыт работы", 4, "tajriba"),
    (5, "technical_base", "Texnik imkoniyatlar/baza", "Техническая база", 5, "texnika"),
    (6, "competitiveness", "Raqobatbardoshlik", "Конкурентоспособность", 6, "raqobat"),
)

_CATEGORIES_TABLE = "rating_categories"
_DEALS_TABLE = "tender_results"


def _with_standard_categories(existing: DataFrame) -> DataFrame:
    category_structs = F.array(
        *(F.struct(*map(F.lit, category)) for category in STANDARD_CATEGORIES)
    )
    standard = (
        existing.sparkSession.range(0, 1, 1, 1)
        .select(F.inline(category_structs))
        .toDF(*existing.columns)
    )
    max_id = existing.selectExpr("coalesce(max(category_id), 0)").scalar()
    missing = standard.join(existing, "code", "left_anti")
    return existing.unionByName(
        missing.withColumn("category_id", F.col("category_id") + max_id)
    )


def initialize_warehouse(warehouse: Warehouse) -> None:
    """Create any missing warehouse tables, preserving data merged by earlier loads.

    A table that is also missing from the input starts empty. Each of the six standard categories
    is inserted with an unused ID if its code is absent.
    """
    if not any(map(warehouse.has_input, TABLES)):
        raise ValueError(f"there are no input tables in {warehouse.input_dir}")
    for name in WAREHOUSE_TABLES:
        if name == _CATEGORIES_TABLE:
            warehouse.replace(
                name, _with_standard_categories(warehouse.read(name, optional=True))
            )
        elif not warehouse.has_written(name):
            warehouse.replace(name, warehouse.read(name, optional=True))
    warehouse.commit()


def table_stats(warehouse: Warehouse) -> DataFrame:
    """Return row counts per table, with deals grouped by month and their discounts summed."""
    deal_stats = warehouse.deals.groupBy(
        F.expr(f"'{_DEALS_TABLE}' AS table_name"), "deal_month"
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"CAST(sum(discount_pct) AS {MONEY_TOTAL_TYPE}) AS discount_sum"),
    )
    other_stats = [
        warehouse.read(name).selectExpr(
            f"'{name}' AS table_name", "'all' AS deal_month", "count(*) AS row_count"
        )
        for name in WAREHOUSE_TABLES
        if name != _DEALS_TABLE
    ]
    return union_all([deal_stats, *other_stats])


def _audit_rules(table_name: str, df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    results_sql = ", ".join(
        f"struct('{rule}' AS rule_name, count_if({violation_sql}) AS violations)"
        for rule, violation_sql in rules.items()
    )
    return df.selectExpr(
        "count(*) AS rows_checked", f"array({results_sql}) AS results"
    ).selectExpr(f"'{table_name}' AS table_name", "rows_checked", "inline(results)")


def _audit_foreign_key(
    table_name: str, rule: str, foreign_keys: DataFrame, parent_keys: DataFrame
) -> DataFrame:
    """Count orphaned non-null foreign keys. Keys are pre-aggregated before the join."""
    return (
        foreign_keys.toDF("key")
        .groupBy("key")
        .count()
        .join(parent_keys.toDF("target"), F.expr("key = target"), "left")
        .selectExpr(
            f"'{table_name}' AS table_name",
            "coalesce(sum(count), 0) AS rows_checked",
            f"'{rule}' AS rule_name",
            "coalesce(sum(IF(key <=> target, 0, count)), 0) AS violations",
        )
    )


def quality_audit(
    deals: DataFrame,
    companies: DataFrame,
    ratings: DataFrame,
    criteria: DataFrame,
    report_day: date,
) -> DataFrame:
    """Return the number of rows checked and violations found for each data quality rule."""
    deal_rules = {
        "no_provider": "provider_stir IS NULL",
        "no_date": "deal_date IS NULL",
        "future_date": f"deal_date > DATE '{report_day}'",
        "no_start_cost": "coalesce(start_cost, 0) <= 0",
        "cost_above_start": "start_cost > 0 AND deal_cost > start_cost",
    }
    company_rules = {
        "odd_stir": r"stir NOT RLIKE r'\A[0-9]{9}\z'",
        "empty_name": "canonical_name = ''",
        "letter_without_score": "rating_letter != '' AND rating_score IS NULL",
    }
    stirs = companies.select("stir")
    criterion_ids = criteria.select("criterion_id")
    audit_results = [
        _audit_rules(_DEALS_TABLE, deals, deal_rules),
        _audit_foreign_key(
            _DEALS_TABLE, "unknown_provider", deals.select("provider_stir"), stirs
        ),
        _audit_rules("companies", companies, company_rules),
        _audit_rules(
            "company_ratings", ratings, {"no_maximum": "coalesce(max_points, 0) <= 0"}
        ),
        _audit_foreign_key(
            "company_ratings", "unknown_company", ratings.select("company_stir"), stirs
        ),
        _audit_foreign_key(
            "company_ratings",
            "unknown_criterion",
            ratings.select("criterion_id"),
            criterion_ids,
        ),
    ]
    return union_all(audit_results).select(
        "rule_name", "table_name", "rows_checked", "violations"
    )
