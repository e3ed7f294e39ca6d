"""Parse raw rating sheets, nested by agency, into typed sheet and indicator rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendermart.functions.dates import to_utc_date
from tendermart.functions.payloads import (
    variant_to_string_or_empty,
    to_lossless_json,
    has_long_number,
    is_valid_json,
    extract_field,
    with_parsed_document,
)
from tendermart.functions.text import strip
from tendermart.operators.sizes import repartition_small_input
from tendermart.sources.schemas import MAX_CODE_LENGTH, POINTS_TYPE, build_feed_position

_AGENCIES_SCHEMA = """map<string, struct<data: array<struct<
    key: string, nomi_ru: string, nomi_uz: string, nomi: string,
    ball: string, max_ball: string, qiymat: variant, masul_ru: variant>>>>"""


def _build_indicator_struct(agency: Column, raw_indicator: Column) -> Column:
    names = [
        F.nullif(raw_indicator[field], F.lit(""))
        for field in ("nomi_ru", "nomi_uz", "nomi")
    ]
    return F.struct(
        agency.alias("agency_key"),
        raw_indicator["key"].alias("key"),
        F.coalesce(*names).alias("indicator_name"),
        variant_to_string_or_empty(raw_indicator["masul_ru"]).alias("source_agency"),
        variant_to_string_or_empty(raw_indicator["qiymat"]).alias("raw_value"),
        raw_indicator["ball"].try_cast(POINTS_TYPE).alias("earned_points"),
        raw_indicator["max_ball"].try_cast(POINTS_TYPE).alias("max_points"),
    )


def _extract_named_indicators(agency: Column) -> Column:
    raw_indicators = F.coalesce(F.try_element_at("agencies", agency)["data"], F.array())
    indicators = F.transform(
        raw_indicators, lambda x: _build_indicator_struct(agency, x)
    )
    return F.filter(indicators, lambda x: F.isnotnull(x["indicator_name"]))


def parse_rating_sheets(responses: DataFrame) -> DataFrame:
    """Parse each response into one row, without deduplicating.

    A response is ``readable`` if it is valid JSON, and ``usable`` if it reports success and has
    data. ``indicators`` holds the named indicators in document order, skipping malformed entries.
    ``indicators_json`` and ``categories_json`` hold the full sheet and its agencies as JSON for
    the rating history.
    """
    is_success = F.to_json(extract_field("document", ".success", "variant")) == "true"
    has_data = F.size(extract_field("document", ".data", "map<string, boolean>")) > 0
    # VARIANT sorts object keys, so read the agency order from the raw payload.
    agencies_json = F.nvl2(
        "agencies",
        F.get_json_object("payload", "$.data.ballar"),
        F.coalesce(
            F.to_json(extract_field("document", ".data.ballar", "variant")), F.lit("{}")
        ),
    )
    ordered_indicators = F.transform(
        F.json_object_keys("categories_json"), _extract_named_indicators
    )
    may_lose_precision = F.col("usable") & F.col("long_numbers")
    json_columns = {
        name: to_lossless_json(
            F.col(name), extract_field("document", path, "variant"), may_lose_precision
        )
        for name, path in {
            "categories_json": ".data.ballar",
            "indicators_json": ".data",
        }.items()
    }
    return (
        with_parsed_document(repartition_small_input(responses, "response_id"))
        .withColumns(
            {
                "long_numbers": has_long_number("payload"),
                "rating_date": to_utc_date("fetched_at"),
                "position": build_feed_position("response_id"),
                "readable": is_valid_json("document"),
                "usable": F.coalesce(is_success & has_data, F.lit(False)),
                "agencies": extract_field("document", ".data.ballar", _AGENCIES_SCHEMA),
            }
        )
        .withColumns(
            {
                "categories_json": F.when(F.col("usable"), agencies_json),
                "indicators_json": F.expr(
                    "IF(usable, get_json_object(payload, '$.data'), NULL)"
                ),
            }
        )
        .withColumns({"indicators": F.flatten(ordered_indicators), **json_columns})
        .drop("payload", "document", "agencies", "long_numbers")
    )


def explode_sheet_indicators(sheets: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode sheets into one row per indicator, numbered within each sheet.

    An indicator without a key uses a slug of its name as its ``code``.
    """
    slug = F.substring(
        F.translate(strip(F.lower("indicator_name")), " ", "_"), 1, MAX_CODE_LENGTH
    )
    sheet_columns = ("response_id", "stir", "fetched_at", "rating_date", *extra_columns)
    # An inner explode would make Spark evaluate each array twice, once just to check its size.
    return (
        sheets.selectExpr(
            *sheet_columns, "posexplode_outer(indicators) AS (index, indicator)"
        )
        .filter("index IS NOT NULL")
        .selectExpr(*sheet_columns, "index + 1 AS indicator_no", "indicator.*")
        .withColumns(
            {
                "code": F.coalesce(F.expr("nullif(key, '')"), slug),
                "position": build_feed_position("response_id", "indicator_no"),
            }
        )
    )
