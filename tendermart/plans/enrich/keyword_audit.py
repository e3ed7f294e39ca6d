"""Measure each keyword's impact: the deals or companies it matches and the outcomes it decides.

Removing a record's only matching keyword from a list has the same effect on it as emptying the
list. The deal filter and company classifier are therefore rerun once per list, not per keyword.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermart.functions.text import (
    find_matching_keywords,
    lookup_value,
    build_search_text,
)
from tendermart.operators.joins import union_all
from tendermart.plans.enrich.classify import (
    SERVICE_TYPES,
    concat_company_names,
    classify,
)
from tendermart.sources.deal_feed import (
    explode_deal_entries,
    concat_party_names,
    with_verdict,
)
from tendermart.sources.responses import parse_and_deduplicate
from tendermart.sources.settings import Keywords
from tendermart.sources.warehouse import Warehouse

_AUDITED_LISTS = ("construction", "non_construction", *SERVICE_TYPES)

# Adds an ``outcome`` column and preserves its inputs, so it can be reapplied to its own output.
Classifier = Callable[[DataFrame, Keywords], DataFrame]


def _with_acceptance_outcome(records: DataFrame, keywords: Keywords) -> DataFrame:
    return (
        with_verdict(records, keywords)
        .withColumn("outcome", F.col("accepted"))
        .drop("accepted")
    )


def _with_company_type_outcome(companies: DataFrame, keywords: Keywords) -> DataFrame:
    output_columns = {
        "outcome": F.col("company_type"),
        "company_type": F.col("previous_type"),
    }
    return classify(companies, keywords).withColumns(output_columns)


def _with_keyword_matches(
    df: DataFrame,
    classifier: Classifier,
    keywords: Keywords,
    text_by_list: Mapping[str, Column],
) -> DataFrame:
    """Add ``findings``: each list's matched keywords and whether the list affects the outcome."""
    df = classifier(df, keywords).withColumn("actual", F.col("outcome"))
    for name, text in text_by_list.items():
        finding = F.struct(
            F.lit(name).alias("list_name"),
            find_matching_keywords(text, keywords.lists.get(name, ())).alias("found"),
            F.expr("outcome IS DISTINCT FROM actual AS matters"),
        )
        df = classifier(df, keywords.without(name)).withColumn(f"in_{name}", finding)
    return df.withColumn("findings", F.array(*(f"in_{name}" for name in text_by_list)))


def keyword_effects(warehouse: Warehouse) -> DataFrame:
    """Count ``hits``, ``sole_hits`` and ``decisive`` hits per list and keyword.

    Keywords in a list that differ only in case match the same records, so neither has a sole hit.
    """
    keywords = warehouse.keywords

    def match_deal_keywords(pages: DataFrame) -> DataFrame:
        deal_texts = {
            "construction": build_search_text("deal_description", concat_party_names()),
            "non_construction": build_search_text("deal_description"),
        }
        records = explode_deal_entries(pages).filter("is_record")
        return _with_keyword_matches(
            records, _with_acceptance_outcome, keywords, deal_texts
        ).select("position", "findings")

    company_texts = dict.fromkeys(SERVICE_TYPES, concat_company_names())
    deals = parse_and_deduplicate(
        warehouse.read("deal_pages"), "page_id", match_deal_keywords
    )
    companies = _with_keyword_matches(
        warehouse.companies, _with_company_type_outcome, keywords, company_texts
    )
    counts = (
        union_all(df.selectExpr("inline_outer(findings)") for df in (deals, companies))
        .selectExpr(
            "list_name",
            "matters",
            "size(found) = 1 AS sole",
            "explode(found) AS lowered",
        )
        .groupBy("list_name", "lowered")
        .agg(
            F.expr("count(*) AS hits"),
            F.expr("count_if(sole) AS sole_hits"),
            F.expr("count_if(sole AND matters) AS decisive"),
        )
    )
    lowercase_map = {
        keyword: keyword.lower()
        for terms in keywords.lists.values()
        for keyword in terms
    }
    is_unique = "count(*) OVER (PARTITION BY list_name, lowered) = 1"
    return (
        warehouse.read("keyword_lists")
        .filter(F.col("list_name").isin(*_AUDITED_LISTS))
        .distinct()
        .withColumn("lowered", lookup_value("keyword", lowercase_map))
        .join(counts, ["list_name", "lowered"], "left")
        .fillna(0)
        .selectExpr(
            "list_name",
            "keyword",
            "hits",
            *(
                f"IF({is_unique}, {metric}, 0) AS {metric}"
                for metric in ("sole_hits", "decisive")
            ),
        )
    )
