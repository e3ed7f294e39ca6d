"""Entry points for the name matching jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tendermart.operators.joins import union_all
from tendermart.plans.matching import companies, customers
from tendermart.sources.settings import NameNormalizationRules
from tendermart.sources.warehouse import Warehouse


def clean_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize provider names, stripping quotes, legal forms and extra whitespace."""
    return companies.standard_names(Warehouse(spark, data_dir).deals)


def match_unidentified_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match deals with no provider tax ID to known companies by normalized provider name."""
    warehouse = Warehouse(spark, data_dir)
    return companies.identify_winners(warehouse.deals, warehouse.companies)


def company_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies that share a current or former name, directly or transitively."""
    return companies.alias_groups(Warehouse(spark, data_dir).companies)


def similar_company_names(
    spark: SparkSession,
    data_dir: str,
    *,
    min_similarity: float = companies.MIN_SIMILARITY,
) -> DataFrame:
    """Find near-duplicate company names, such as misspellings or duplicate registrations."""
    return companies.similar_names(Warehouse(spark, data_dir).companies, min_similarity)


def resolve_customer_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve names that differ in case, script or abbreviations to a single buyer.

    Uses the deals table plus archived deals, if present. To deduplicate buyers, join the result to
    deals on ``customer_name`` and group by ``buyer_key``.
    """
    warehouse = Warehouse(spark, data_dir)
    deals = union_all(
        [warehouse.deals, warehouse.read("archived_deals", optional=True)]
    )
    rules = NameNormalizationRules.from_tables(
        *map(warehouse.read, ("letter_spellings", "name_abbreviations"))
    )
    return customers.resolve_customers(deals, rules, warehouse.regions)
