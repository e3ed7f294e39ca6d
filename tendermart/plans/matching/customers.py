"""Name-based entity resolution for buyers, which have no ID in the source data.

Each name variant is normalized to a key, and names with the same key resolve to one buyer. Fuzzy
matching is deliberately avoided: 'School 12' and 'School 13' are different buyers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermart.functions.measures import or_zero
from tendermart.functions.text import lookup_value
from tendermart.operators.joins import lookup_join
from tendermart.operators.ranking import with_amount_rank
from tendermart.sources.scratch import stage
from tendermart.sources.settings import NameNormalizationRules, Regions


def _replace_tokens(tokens: Column, replacements: Mapping[str, str]) -> Column:
    return F.transform(
        tokens, lambda token: F.coalesce(lookup_value(token, replacements), token)
    )


def name_key(name: Column | str, rules: NameNormalizationRules) -> Column:
    """Build a match key by normalizing a name's case, script, punctuation and abbreviations."""
    transliterated = F.array_join(
        _replace_tokens(F.split(F.lower(name), ""), rules.letters), ""
    )
    words = F.regexp_extract_all(transliterated, F.lit(r"[\p{L}0-9]+"), 0)
    return F.array_join(F.array_remove(_replace_tokens(words, rules.words), ""), " ")


def _most_frequent_per_buyer(name_stats: DataFrame, column: str) -> DataFrame:
    """Return each buyer's mode of ``column`` and its totals over deals where it is non-null."""
    totals = [
        F.expr("sum(tenders) AS tenders"),
        or_zero(F.sum("volume")).alias("volume"),
    ]
    return (
        name_stats.dropna(subset=["buyer_key", column])
        .groupBy("buyer_key", column)
        .agg(*totals)
        .groupBy("buyer_key")
        .agg(F.expr(f"min(struct(-tenders, {column})).{column} AS {column}"), *totals)
    )


def resolve_customers(
    deals: DataFrame, rules: NameNormalizationRules, regions: Regions
) -> DataFrame:
    """Map each name variant to a buyer and its most frequent name and region, totals and rank.

    Ties between names or regions are broken by sort order, and only region-level names count as
    regions. Names that normalize to an empty key, such as a bare legal form, map to no buyer.
    """
    name_stats = stage(
        deals.filter("customer_name IS NOT NULL")
        .groupBy("customer_name", "region")
        .agg(F.expr("count(*) AS tenders"), F.expr("sum(deal_cost) AS volume"))
        .withColumn("buyer_key", name_key("customer_name", rules))
        .withColumns(
            {
                "buyer_key": F.expr("nullif(buyer_key, '')"),
                "region": lookup_value("region", regions.standard_names),
            }
        )
    )
    top_names = _most_frequent_per_buyer(name_stats, "customer_name").withColumnRenamed(
        "customer_name", "buyer_name"
    )
    top_regions = _most_frequent_per_buyer(name_stats, "region").select(
        "buyer_key", "region"
    )
    buyers = stage(top_names.join(top_regions, "buyer_key", "left"))
    ranked = with_amount_rank(buyers, "volume", "volume_rank", identity="buyer_key")
    name_variants = name_stats.select("customer_name", "buyer_key").distinct()
    resolved = lookup_join(
        name_variants, ranked, "buyer_key", spread_by="customer_name", sized_like=buyers
    )
    return resolved.select(
        "customer_name",
        "buyer_key",
        "buyer_name",
        "region",
        "tenders",
        "volume",
        "volume_rank",
    )
