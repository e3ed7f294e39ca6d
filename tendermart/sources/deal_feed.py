"""Parse landed pages of the deal feed into typed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermart.functions.dates import parse_iso_date
from tendermart.functions.payloads import (
    variant_to_string,
    is_object,
    is_valid_json,
    extract_field,
    with_parsed_document,
    with_element_json,
)
from tendermart.functions.text import lookup_first_match, build_search_text, strip
from tendermart.operators.sizes import repartition_small_input
from tendermart.sources.schemas import (
    MAX_NAME_LENGTH,
    MAX_STIR_LENGTH,
    MONEY_TYPE,
    build_feed_position,
)
from tendermart.sources.settings import Keywords, Regions

PAGE_SIZE = 20
PAGE_COLUMNS = ("page_id", "run_id", "page_no", "fetched_at")
IS_VALID_SQL = "accepted AND problem IS NULL"

# Fields whose exact representation matters stay variants until ``variant_to_string`` converts them.
_RECORD_SCHEMA = """struct<
    deal_id: variant, start_cost: string, deal_cost: string, customer_name: string,
    provider_inn: variant, provider_name: string, deal_date: string, category_name: string,
    participants_count: variant>"""

# The discount rounds to 1000.00 percent or more once the price change is this multiple of start_cost.
_PRICE_CHANGE_OVERFLOW_THRESHOLD = "9.99995"
_REJECT_REASON_SQL = f"""CASE
    WHEN NOT is_record THEN NULL
    WHEN id_text IS NULL THEN 'no_id'
    WHEN deal_id IS NULL OR participants_count IS NULL OR start_cost IS NULL OR deal_cost IS NULL
        THEN 'bad_number'
    WHEN length(customer_name) > {MAX_NAME_LENGTH} OR length(provider_name) > {MAX_NAME_LENGTH} THEN 'too_long'
    WHEN start_cost > 0 AND abs(start_cost - deal_cost) >= {_PRICE_CHANGE_OVERFLOW_THRESHOLD} * start_cost
        THEN 'bad_discount'
END"""


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``bad_page`` (the payload is invalid JSON) and ``elements`` (its top-level array)."""
    return (
        with_parsed_document(pages)
        .withColumns(
            {
                "bad_page": ~is_valid_json("document"),
                "elements": extract_field("document", "", "array<variant>"),
            }
        )
        .drop("document")
    )


def announced_total(element: Column | str) -> Column:
    """Extract the source-reported total record count from a page element, as a string."""
    return variant_to_string(F.try_variant_get(element, "$.total_count", "variant"))


def explode_deal_entries(pages: DataFrame, *, keep_raw: bool = False) -> DataFrame:
    """Explode pages into one row per element, keeping duplicates and pages without elements.

    ``is_record`` flags JSON objects. These rows hold the typed deal fields and the rejection
    reason, if any, in ``problem``. The other rows allow malformed and empty pages to be counted
    in the same pass. ``keep_raw`` adds ``raw_text``: the record's JSON, or a bad page's payload.
    """
    parsed = parse_pages(repartition_small_input(pages, "page_id"))
    raw_json_sql = "texts" if keep_raw else "CAST(array() AS array<string>)"
    elements = (
        (with_element_json(parsed) if keep_raw else parsed)
        .selectExpr(
            *PAGE_COLUMNS,
            "bad_page",
            "IF(bad_page, payload, NULL) AS bad_payload",
            "elements AS element",
            f"{raw_json_sql} AS text",
        )
        .selectExpr(
            "* EXCEPT (element, text)",
            "posexplode_outer(arrays_zip(element, text)) AS (index, entry)",
        )
    )
    raw_entries = elements.withColumns(
        {
            "record_no": F.expr("coalesce(index + 1, 0)"),
            "is_record": is_object("entry.element"),
            "sent": F.try_variant_get("entry.element", "$", _RECORD_SCHEMA),
        }
    ).withColumns(
        {
            "position": build_feed_position("page_id", "record_no"),
            "id_text": variant_to_string("sent.deal_id"),
            "stir_text": strip(variant_to_string("sent.provider_inn")),
            "bidders_text": variant_to_string("sent.participants_count"),
            "deal_date": parse_iso_date("sent.deal_date"),
        }
    )
    typed_entries = raw_entries.selectExpr(
        *PAGE_COLUMNS,
        "bad_page",
        "record_no",
        "is_record",
        "position",
        "id_text",
        "try_cast(id_text AS bigint) AS deal_id",
        f"try_cast(coalesce(sent.start_cost, '0') AS {MONEY_TYPE}) AS start_cost",
        f"try_cast(coalesce(sent.deal_cost, '0') AS {MONEY_TYPE}) AS deal_cost",
        "coalesce(sent.customer_name, '') AS customer_name",
        f"IF(length(stir_text) BETWEEN 1 AND {MAX_STIR_LENGTH}, stir_text, NULL) AS provider_stir",
        "coalesce(sent.provider_name, '') AS provider_name",
        "deal_date",
        "coalesce(sent.category_name, '') AS deal_description",
        "try_cast(coalesce(bidders_text, '0') AS int) AS participants_count",
        *(["coalesce(entry.text, bad_payload) AS raw_text"] if keep_raw else []),
    )
    return typed_entries.withColumn("problem", F.expr(_REJECT_REASON_SQL)).drop(
        "id_text"
    )


def concat_party_names() -> Column:
    return F.concat_ws(" ", "customer_name", "provider_name")


def with_verdict(entries: DataFrame, keywords: Keywords) -> DataFrame:
    """Flag construction deals as ``accepted`` and record the matching rule in ``verdict``.

    Keywords in the description take precedence, whether they include or exclude the deal. The
    customer and provider names are checked only if the description has no match.
    """
    description = build_search_text("deal_description")
    parties = build_search_text(concat_party_names())
    classification = (
        F.when(keywords.hit("non_construction", "_description"), "excluded")
        .when(keywords.hit("construction", "_description"), "by_category")
        .when(keywords.hit("construction", parties), "by_party")
        .otherwise("no_match")
    )
    return (
        entries.withColumn("_description", description)
        .withColumn("verdict", classification)
        .selectExpr(
            "* EXCEPT (_description)",
            "is_record AND verdict IN ('by_category', 'by_party') AS accepted",
        )
    )


def _extract_region(text_column: str, regions: Regions) -> Column:
    return lookup_first_match(
        build_search_text(text_column), [(name, name) for name in regions.names]
    )


def with_region(entries: DataFrame, regions: Regions) -> DataFrame:
    """Add ``region`` from the customer name, else the description, and its source as ``found_in``."""
    return (
        entries.withColumn("_own", _extract_region("customer_name", regions))
        .withColumn(
            "region", F.coalesce("_own", _extract_region("deal_description", regions))
        )
        .selectExpr(
            "* EXCEPT (_own)",
            "nvl2(_own, 'customer', nvl2(region, 'category', NULL)) AS found_in",
        )
    )


def prepare_entries_for_load(
    pages: DataFrame, keywords: Keywords, regions: Regions
) -> DataFrame:
    """Parse and classify entries for loading; only accepted records get a region and raw text."""
    region = F.coalesce(
        _extract_region("customer_name", regions),
        _extract_region("deal_description", regions),
    )
    return with_verdict(
        explode_deal_entries(pages, keep_raw=True), keywords
    ).withColumns(
        {
            "region": F.when(F.col("accepted"), region),
            "raw_text": F.expr("IF(accepted OR bad_page, raw_text, NULL)"),
        }
    )
