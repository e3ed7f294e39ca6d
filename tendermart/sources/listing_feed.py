"""Parse landed pages of the company rating listing into typed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.functions.payloads import (
    variant_to_string,
    variant_to_string_or_empty,
    is_object,
    is_valid_json,
    extract_field,
    with_parsed_document,
)
from tendermart.functions.text import clean_company_name, strip
from tendermart.operators.sizes import repartition_small_input
from tendermart.sources.schemas import (
    MAX_RATING_LETTER_LENGTH,
    MAX_NAME_LENGTH,
    MAX_REGION_LENGTH,
    MAX_STIR_LENGTH,
    POINTS_TYPE,
    build_feed_position,
)

# Variant fields distinguish a missing value from JSON null.
_RECORD_SCHEMA = "struct<inn: variant, name: variant, rating: variant, sumbal: string, viloyat_name: variant>"

_OUTCOME_SQL = f"""CASE
    WHEN NOT is_record THEN NULL
    WHEN stir IS NULL THEN 'failed'
    WHEN stir = '' OR length(stir) > {MAX_STIR_LENGTH} THEN 'ignored'
    WHEN raw_name IS NULL
        OR (sent.sumbal IS NOT NULL AND rating_score IS NULL)
        OR length(canonical_name) > {MAX_NAME_LENGTH}
        OR length(region) > {MAX_REGION_LENGTH}
        OR length(rating_letter) > {MAX_RATING_LETTER_LENGTH} THEN 'failed'
    ELSE 'ok'
END"""


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``elements`` (null if the page has no array) and the source-reported ``announced_total``.

    ``readable`` indicates whether the payload is valid JSON.
    """
    total = variant_to_string(extract_field("document", ".data.total", "variant"))
    return (
        with_parsed_document(pages)
        .withColumns(
            {
                "elements": extract_field("document", ".data.data", "array<variant>"),
                "announced_total": total.try_cast("bigint"),
                "readable": is_valid_json("document"),
            }
        )
        .drop("document")
    )


def explode_listing_entries(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per element, keeping duplicates and pages without elements.

    ``is_record`` flags JSON objects. These rows hold the typed company fields and an ``outcome``:
    'ok', 'ignored' (no domestic tax ID) or 'failed' (failed validation). ``bad_page`` flags the
    single row emitted for a page with no array.
    """
    page_columns = ("page_id", "run_id", "fetched_at", "readable", "bad_page")
    elements = (
        parse_pages(repartition_small_input(pages, "page_id"))
        .withColumn("bad_page", F.isnull("elements"))
        .selectExpr(*page_columns, "posexplode_outer(elements) AS (index, element)")
    )
    raw_entries = elements.withColumns(
        {
            "record_no": F.expr("coalesce(index + 1, 0)"),
            "is_record": is_object("element"),
            "sent": F.try_variant_get("element", "$", _RECORD_SCHEMA),
        }
    )
    typed_entries = raw_entries.withColumns(
        {
            "position": build_feed_position("page_id", "record_no"),
            "stir": strip(variant_to_string("sent.inn")),
            "raw_name": variant_to_string_or_empty("sent.name"),
            "rating_letter": variant_to_string_or_empty("sent.rating"),
            "rating_score": F.expr(f"try_cast(sent.sumbal AS {POINTS_TYPE})"),
            "region": variant_to_string_or_empty("sent.viloyat_name"),
        }
    )
    return (
        typed_entries.withColumn("canonical_name", clean_company_name("raw_name"))
        .withColumn("outcome", F.expr(_OUTCOME_SQL))
        .drop("index", "element", "sent")
    )
