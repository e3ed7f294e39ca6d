"""Profile the fields of landed feeds and detect missing pages before loading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.functions.payloads import is_object
from tendermart.operators.joins import lookup_join, union_all
from tendermart.operators.series import explode_range
from tendermart.operators.sizes import repartition_small_input
from tendermart.plans.ingest.ledger import Ledger
from tendermart.sources import deal_feed, listing_feed
from tendermart.sources.responses import DEAL_RUN, LISTING_RUN
from tendermart.sources.scratch import stage
from tendermart.sources.warehouse import Warehouse

_FIELD_COUNTS_TABLE = "feed_fields"
_PROFILED_FEEDS = {DEAL_RUN: "deal_pages", LISTING_RUN: "listing_pages"}
# The parser converts integers with more than 38 digits to doubles.
_TOTAL_IS_INTEGER = r"total RLIKE r'^\s*[+-]?\d+\s*$' OR total RLIKE r'^-?\d\.\d+E(3[89]|[4-9]\d|\d{3})$'"


def _explode_deal_pages(pages: DataFrame) -> DataFrame:
    return (
        deal_feed.parse_pages(repartition_small_input(pages, "page_id"))
        .selectExpr(
            *deal_feed.PAGE_COLUMNS, "posexplode_outer(elements) AS (index, element)"
        )
        .withColumn("total", deal_feed.announced_total("element"))
    )


def _sum_field_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("feed", "field_name").agg(
        F.expr("sum(present) AS present"),
        F.expr("sum(non_null) AS non_null"),
        F.expr("max(announced_total) AS announced_total"),
    )


def field_counts(deal_pages: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Count occurrences per feed and field. The row with a null field name counts whole records.

    Counts are additive across pages. Within a page, records are counted with a bitmap (one bit per
    record), so duplicate pages are not double-counted.
    """
    deals = _explode_deal_pages(deal_pages).selectExpr(
        "*", "'deals' AS feed", "try_cast(total AS bigint) AS announced_total"
    )
    listing = listing_feed.parse_pages(
        repartition_small_input(listing_pages, "page_id")
    ).selectExpr(
        "*", "'listing' AS feed", "posexplode_outer(elements) AS (index, element)"
    )
    record_and_fields = "array_prepend(coalesce(map_entries(fields), array()), NULL)"

    def count_records_where(condition: str) -> str:
        return (
            f"bigint(bit_count(bit_or(IF({condition}, shiftleft(1L, index % 64), 0L))))"
        )

    return _sum_field_counts(
        union_all([deals, listing])
        .withColumn("fields", F.try_variant_get("element", "$", "map<string, string>"))
        .withColumn("is_record", F.isnotnull("fields"))
        .selectExpr("*", f"inline_outer({record_and_fields}) AS (field_name, value)")
        .groupBy("feed", "page_id", F.expr("index div 64"), "field_name")
        .agg(
            F.expr(f"{count_records_where('is_record')} AS present"),
            F.expr(f"{count_records_where('value IS NOT NULL')} AS non_null"),
            F.expr("max(announced_total) AS announced_total"),
        )
    )


def feed_profile(counts: DataFrame) -> DataFrame:
    """Join each field in ``field_counts`` to its feed's record count and reported total."""
    feed_totals = counts.filter("field_name IS NULL").selectExpr(
        "feed", "present AS records", "announced_total"
    )
    fields = counts.filter("field_name IS NOT NULL").drop("announced_total")
    return fields.join(feed_totals, "feed")


def update_profile(warehouse: Warehouse) -> None:
    """Incrementally update and commit the feed_profile table, parsing only unprofiled pages."""
    ledgers = [
        Ledger(warehouse, "profiled_pages", source) for source in _PROFILED_FEEDS
    ]
    new_pages = [
        ledger.unseen(warehouse.read(_PROFILED_FEEDS[ledger.source]))
        for ledger in ledgers
    ]
    if warehouse.has_written(_FIELD_COUNTS_TABLE) and all(
        pages.isEmpty() for pages in new_pages
    ):
        return
    warehouse.replace(
        _FIELD_COUNTS_TABLE,
        _sum_field_counts(
            union_all([warehouse.read(_FIELD_COUNTS_TABLE), field_counts(*new_pages)])
        ),
    )
    for ledger, pages in zip(ledgers, new_pages):
        ledger.record(pages.select("page_id").distinct())
    warehouse.report("feed_profile", feed_profile(warehouse.read(_FIELD_COUNTS_TABLE)))
    warehouse.commit()


def missing_pages(deal_pages: DataFrame) -> DataFrame:
    """Return the pages in each run's expected range that are absent or contain no records.

    A reported total that overflows the page number type is not used for the range. Its page is
    flagged as 'oversized_total' instead, so the run never appears complete.
    """
    page_count = (
        f"try_cast(ceil(try_cast(total AS bigint) / {deal_feed.PAGE_SIZE}) AS int)"
    )
    fetched = (
        _explode_deal_pages(deal_pages)
        .withColumn("pages", F.expr(page_count))
        .groupBy("run_id", "page_no")
        .agg(
            F.bool_or(is_object("element")).alias("good"),
            F.expr("max(pages) AS announced_pages"),
            F.expr(f"bool_or(pages IS NULL AND ({_TOTAL_IS_INTEGER})) AS oversized"),
        )
    )
    return _find_page_gaps(stage(fetched))


def _find_page_gaps(fetched: DataFrame) -> DataFrame:
    runs = fetched.groupBy("run_id").agg(
        F.expr("coalesce(max(announced_pages), max(page_no)) AS expected_pages")
    )
    missing = (
        explode_range(
            runs.filter("expected_pages > 0"), "expected_pages", "page_no", key="run_id"
        )
        .join(fetched, ["run_id", "page_no"], "left")
        .filter("good IS NOT TRUE")
        .withColumn("reason", F.expr("IF(good IS NULL, 'absent', 'unusable')"))
    )
    oversized = lookup_join(
        fetched.filter("oversized"), runs, "run_id", spread_by="page_no"
    )
    gaps = union_all(
        [missing, oversized.withColumn("reason", F.lit("oversized_total"))]
    )
    return gaps.select("run_id", "page_no", "expected_pages", "reason")
