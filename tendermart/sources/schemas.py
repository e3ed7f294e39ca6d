"""Schemas for all tables, and partitioning for the large ones.

Input tables only need their source data columns. Columns added by jobs (statistics, feed
positions) read as null until a job has populated them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tendermart.functions.measures import DISCOUNT_TYPE, MONEY_TOTAL_TYPE

MONEY_TYPE = "decimal(18,2)"
POINTS_TYPE = "decimal(6,2)"
# A record's position in its feed. Rows store the positions that set their values, so merges can
# distinguish late or duplicate records from new ones. Null means the value predates all loads.
POSITION_TYPE = "struct<fetched_at: timestamp, response_id: bigint, record_no: int>"

# Maximum string lengths accepted by the warehouse.
MAX_STIR_LENGTH = 9
MAX_NAME_LENGTH = 500
MAX_REGION_LENGTH = 100
MAX_RATING_LETTER_LENGTH = 5
MAX_CODE_LENGTH = 100


def build_feed_position(response_id: str, record_no: str = "0") -> Column:
    """Build a ``POSITION_TYPE`` struct from ``fetched_at`` and the given columns; it sorts in feed order."""
    return F.expr(
        f"struct(fetched_at, {response_id} AS response_id, {record_no} AS record_no)"
    )


@dataclass(frozen=True)
class Table:
    columns: Mapping[str, str]
    # The date column and its derived partition column, for tables partitioned by month.
    split_by: tuple[str, str] | None = None
    # The key used to hash-partition a table, or each monthly partition, once it is large.
    hashed_by: str | None = None
    # An ID that increases over time. Files are sorted by it to enable data skipping in lookups.
    sorted_by: str | None = None
    # Tables created by the jobs themselves may be missing from the input.
    starts_empty: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


DEAL_COLUMNS = {
    "deal_id": "bigint",
    "start_cost": MONEY_TYPE,
    "deal_cost": MONEY_TYPE,
    "customer_name": "string",
    "provider_stir": "string",
    "provider_name": "string",
    "deal_date": "date",
    "deal_description": "string",
    "participants_count": "int",
    "region": "string",
    "scraped_at": "timestamp",
}

LANDED_TABLES = {
    "deal_pages": Table(
        {
            "page_id": "bigint",
            "run_id": "bigint",
            "page_no": "int",
            "fetched_at": "timestamp",
            "payload": "string",
        }
    ),
    "listing_pages": Table(
        {
            "page_id": "bigint",
            "run_id": "bigint",
            "list_type": "int",
            "page_no": "int",
            "fetched_at": "timestamp",
            "payload": "string",
        }
    ),
    "rating_details": Table(
        {
            "response_id": "bigint",
            "run_id": "bigint",
            "stir": "string",
            "fetched_at": "timestamp",
            "payload": "string",
        }
    ),
}

SETTINGS_TABLES = {
    "keyword_lists": Table({"keyword": "string", "list_name": "string"}),
    "region_spellings": Table(
        {
            "spelling": "string",
            "canonical": "string",
            "kind": "string",
            "priority": "bigint",
        }
    ),
    "letter_spellings": Table({"letter": "string", "latin": "string"}),
    "name_abbreviations": Table({"short_form": "string", "full_form": "string"}),
}

# Manually entered historical deals. They are not part of the warehouse.
ARCHIVE_TABLES = {
    "archived_deals": Table(
        {
            "archive_id": "bigint",
            "customer_name": "string",
            "deal_date": "date",
            "deal_cost": MONEY_TYPE,
            "region": "string",
        }
    ),
}

WAREHOUSE_TABLES = {
    "tender_results": Table(
        {
            **DEAL_COLUMNS,
            "discount_pct": DISCOUNT_TYPE,
            "filled_by": "string",
            "raw_record": "string",
            "first_position": POSITION_TYPE,
            "last_position": POSITION_TYPE,
        },
        split_by=("deal_date", "deal_month"),
        hashed_by="deal_id",
        sorted_by="deal_id",
    ),
    "companies": Table(
        {
            "stir": "string",
            "canonical_name": "string",
            "raw_names": "array<string>",
            "region": "string",
            "rating_letter": "string",
            "rating_score": POINTS_TYPE,
            "employee_count": "int",
            "specialist_count": "int",
            "company_type": "string",
            "first_seen_at": "timestamp",
            "rating_fetched_at": "timestamp",
            "source": "string",
            # Set by the enrichment.
            "total_wins": "bigint",
            "total_contract_value": MONEY_TOTAL_TYPE,
            "avg_discount_pct": "double",
            "first_tender_date": "date",
            "last_tender_date": "date",
            "active_regions": "array<string>",
            # Set by the deal load and the listing load: the names that they appended to raw_names.
            "added_names": f"array<struct<name: string, feed: int, position: {POSITION_TYPE}>>",
            # Set by the deal load.
            "first_win_position": POSITION_TYPE,
            "win_region_position": POSITION_TYPE,
            # Set by the listing load.
            "listed_position": POSITION_TYPE,
            "first_listed_position": POSITION_TYPE,
            "canonical_name_position": POSITION_TYPE,
            "region_position": POSITION_TYPE,
            "rating_letter_position": POSITION_TYPE,
            "rating_score_position": POSITION_TYPE,
            # Set by the rating sheet load.
            "employee_count_position": POSITION_TYPE,
            "specialist_count_position": POSITION_TYPE,
        },
        hashed_by="stir",
    ),
    "company_ratings": Table(
        {
            "rating_id": "bigint",
            "company_stir": "string",
            "criterion_id": "bigint",
            "raw_value": "string",
            "earned_points": POINTS_TYPE,
            "max_points": POINTS_TYPE,
            "rating_date": "date",
            "scraped_at": "timestamp",
            "last_position": POSITION_TYPE,
            "added_by_load": "boolean",
        },
        split_by=("rating_date", "rating_month"),
        hashed_by="company_stir",
    ),
    "rating_snapshots": Table(
        {
            "snapshot_id": "bigint",
            "company_stir": "string",
            "rating_date": "date",
            "categories_json": "string",
            "indicators_json": "string",
            "scraped_at": "timestamp",
            "last_position": POSITION_TYPE,
        },
        split_by=("rating_date", "rating_month"),
        hashed_by="company_stir",
    ),
    "rating_criteria": Table(
        {
            "criterion_id": "bigint",
            "category_id": "bigint",
            "code": "string",
            "name_uz": "string",
            "name_ru": "string",
            "source_agency": "string",
            "max_points": POINTS_TYPE,
            "first_position": POSITION_TYPE,
        }
    ),
    "rating_categories": Table(
        {
            "category_id": "bigint",
            "code": "string",
            "name_uz": "string",
            "name_ru": "string",
            "display_order": "int",
            "agency_key": "string",
        }
    ),
    "scrape_logs": Table(
        {
            "run_id": "bigint",
            "source": "string",
            "started_at": "timestamp",
            "finished_at": "timestamp",
            "status": "string",
            "records_found": "bigint",
            "records_inserted": "bigint",
            "records_updated": "bigint",
            "records_skipped": "bigint",
            "records_failed": "bigint",
            "last_page_scraped": "int",
            "error_message": "string",
            "loaded_at": "timestamp",
        },
        hashed_by="run_id",
        starts_empty=True,
    ),
}

# Per-deal state that a stream needs to retract the deal's contribution to its aggregates.
_LIVE_DEALS_TABLE = Table(
    {
        "deal_id": "bigint",
        "provider_stir": "string",
        "deal_date": "date",
        "start_cost": MONEY_TYPE,
        "deal_cost": MONEY_TYPE,
        "first_position": POSITION_TYPE,
        "last_position": POSITION_TYPE,
    },
    hashed_by="deal_id",
    sorted_by="deal_id",
    starts_empty=True,
)

_INDICATOR_TYPE = f"""struct<agency_key: string, key: string, indicator_name: string,
    source_agency: string, raw_value: string, earned_points: {POINTS_TYPE}, max_points: {POINTS_TYPE}>"""

JOB_TABLES = {
    "deal_quarantine": Table(
        {
            "page_id": "bigint",
            "record_no": "int",
            "run_id": "bigint",
            "page_no": "int",
            "reason": "string",
            "raw_text": "string",
        },
        sorted_by="page_id",
        starts_empty=True,
    ),
    "loaded_responses": Table(
        {
            "source": "string",
            "response_id": "bigint",
            "run_id": "bigint",
            "readable": "boolean",
            "records": "bigint",
            "kept": "bigint",
        },
        sorted_by="response_id",
        starts_empty=True,
    ),
    "profiled_pages": Table(
        {"source": "string", "response_id": "bigint"},
        sorted_by="response_id",
        starts_empty=True,
    ),
    "feed_fields": Table(
        {
            "feed": "string",
            "field_name": "string",
            "present": "bigint",
            "non_null": "bigint",
            "announced_total": "bigint",
        },
        starts_empty=True,
    ),
    "parked_sheets": Table(
        {
            "response_id": "bigint",
            "run_id": "bigint",
            "stir": "string",
            "fetched_at": "timestamp",
            "rating_date": "date",
            "position": POSITION_TYPE,
            "indicators": f"array<{_INDICATOR_TYPE}>",
            "categories_json": "string",
            "indicators_json": "string",
        },
        hashed_by="stir",
        sorted_by="response_id",
        starts_empty=True,
    ),
    "response_ledger": Table(
        {
            "feed": "string",
            "response_id": "bigint",
            "run_id": "bigint",
            "readable": "boolean",
            "records": "bigint",
            "kept": "bigint",
            "latest": "bigint",
        },
        starts_empty=True,
    ),
    "trend_contributions": _LIVE_DEALS_TABLE,
    "stats_contributions": _LIVE_DEALS_TABLE,
    "live_winner_days": Table(
        {
            "stir": "string",
            "deal_date": "date",
            "deals": "bigint",
            "volume": MONEY_TOTAL_TYPE,
            "discounted": "bigint",
            "discount_sum": "decimal(38,13)",
        },
        hashed_by="stir",
        starts_empty=True,
    ),
    "live_company_stats": Table(
        {
            "stir": "string",
            "report_day": "date",
            "total_wins": "bigint",
            "total_contract_value": MONEY_TOTAL_TYPE,
            "avg_discount_pct": "double",
            "first_tender_date": "date",
            "last_tender_date": "date",
            "expired": "bigint",
        },
        hashed_by="stir",
        starts_empty=True,
    ),
    "live_monthly_trend": Table(
        {"deal_month": "string", "tenders": "bigint", "volume": MONEY_TOTAL_TYPE},
        starts_empty=True,
    ),
    "live_daily_totals": Table(
        {"deal_date": "date", "tenders": "bigint", "volume": MONEY_TOTAL_TYPE},
        starts_empty=True,
    ),
    "big_tender_alerts": Table(
        {
            "deal_id": "bigint",
            "deal_date": "date",
            "customer_name": "string",
            "deal_cost": MONEY_TYPE,
            "provider_stir": "string",
            "winner_rating": "string",
            "below_focus": "boolean",
        },
        starts_empty=True,
    ),
    "ingest_progress": Table(
        {
            "run_id": "bigint",
            "hour_start": "timestamp",
            "pages_fetched": "bigint",
            "bad_pages": "bigint",
            "records_found": "bigint",
            "last_page": "int",
        },
        hashed_by="run_id",
        starts_empty=True,
    ),
}

TABLES = {
    **LANDED_TABLES,
    **SETTINGS_TABLES,
    **ARCHIVE_TABLES,
    **WAREHOUSE_TABLES,
    **JOB_TABLES,
}
