"""Name-based company matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.functions.text import clean_company_name
from tendermart.operators.components import connected_components
from tendermart.operators.joins import lookup_join
from tendermart.operators.similarity import similar_pairs
from tendermart.operators.sizes import repartition_small_input
from tendermart.sources.scratch import stage

MIN_SIMILARITY = 0.8


def standard_names(deals: DataFrame) -> DataFrame:
    """Map raw provider names to canonical names, normalizing each distinct name only once."""
    name_counts = (
        deals.filter("provider_name IS NOT NULL").groupBy("provider_name").count()
    )
    return name_counts.select(
        F.expr("provider_name AS raw_name"),
        clean_company_name("provider_name").alias("canonical_name"),
        F.expr("count AS deals"),
    )


def with_aliases(companies: DataFrame) -> DataFrame:
    """Return each company's distinct, non-empty normalized names as ``aliases``."""
    names = F.expr("array_prepend(coalesce(raw_names, array()), canonical_name)")
    cleaned_names = F.transform(names, clean_company_name)
    return repartition_small_input(companies, "stir").select(
        "stir",
        F.array_except(cleaned_names, F.expr("array('', NULL)")).alias("aliases"),
    )


def _alias_stats(company_aliases: DataFrame) -> DataFrame:
    """Return the company count and minimum tax ID for each alias."""
    return (
        company_aliases.selectExpr("stir", "explode_outer(aliases) AS alias")
        .filter("alias IS NOT NULL")
        .groupBy("alias")
        .agg(F.expr("count(*) AS bearers"), F.expr("min(stir) AS first_stir"))
    )


def identify_winners(deals: DataFrame, companies: DataFrame) -> DataFrame:
    """Match deals with no provider tax ID to companies by normalized provider name."""
    unidentified = deals.filter("provider_stir IS NULL").select(
        "deal_id",
        clean_company_name(F.expr("coalesce(provider_name, '')")).alias("alias"),
    )
    matched = lookup_join(
        stage(unidentified),
        _alias_stats(with_aliases(companies)),
        "alias",
        spread_by="deal_id",
    )
    return matched.selectExpr(
        "deal_id",
        "alias AS cleaned_name",
        "coalesce(bearers, 0) AS candidates",
        "nvl2(bearers, IF(bearers = 1, 'matched', 'ambiguous'), 'unmatched') AS outcome",
        "IF(bearers = 1, first_stir, NULL) AS matched_stir",
    )


def alias_groups(companies: DataFrame) -> DataFrame:
    """Group companies into connected components based on shared aliases.

    Companies that share an alias are linked to the one with the lowest tax ID rather than
    pairwise, so the edge count per alias is linear instead of quadratic.
    """
    company_aliases = stage(with_aliases(companies))
    shared_aliases = _alias_stats(company_aliases).filter("bearers > 1")
    exploded = company_aliases.selectExpr("stir", "explode(aliases) AS alias")
    edges = lookup_join(
        exploded, shared_aliases, "alias", spread_by="stir", how="inner"
    )
    components = connected_components(edges.selectExpr("stir AS a", "first_stir AS b"))
    group_stats = components.groupBy("component").agg(
        F.expr("min(node) AS group_stir"), F.expr("count(*) AS group_size")
    )
    memberships = lookup_join(components, group_stats, "component", spread_by="node")
    return company_aliases.join(memberships, F.expr("stir = node"), "left").selectExpr(
        "stir",
        "coalesce(group_stir, stir) AS group_stir",
        "coalesce(group_size, 1) AS group_size",
        "size(aliases) AS aliases",
    )


def similar_names(
    companies: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Return all pairs of canonical names whose trigram similarity meets ``min_similarity``."""
    eligible = companies.filter("length(canonical_name) >= 3")
    names = (
        repartition_small_input(eligible, "canonical_name")
        .groupBy("canonical_name")
        .count()
    )
    trigrams = (
        r"array_distinct(regexp_extract_all(canonical_name, r'(?s)(?=(...)).', 1))"
    )
    token_sets = names.selectExpr(
        "struct(canonical_name AS name, count) AS id", f"{trigrams} AS tokens"
    )
    return similar_pairs(token_sets, min_similarity).selectExpr(
        "id_a.name AS name_a",
        "id_b.name AS name_b",
        "similarity",
        "id_a.count AS companies_a",
        "id_b.count AS companies_b",
    )
