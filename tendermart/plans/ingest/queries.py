"""Entry points for the ingestion jobs and their data quality checks.

Each job reads the tables in ``data_dir`` without modifying them. Jobs that write either update
``warehouse_dir`` incrementally or, if it is omitted, create a new directory under
``spark.checkpoint.dir``; their results are read back from the written tables. A warehouse records
its input directory, so it can be passed as ``data_dir`` in later runs. Loads skip responses that
were already ingested, and ``outcome`` is cumulative across all loads since the original input.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermart.operators.joins import union_all
from tendermart.operators.upsert import outcome, with_is_new
from tendermart.plans.ingest import (
    corrections,
    deals,
    discovery,
    history,
    ledger,
    listing,
    parking,
    queue,
    restore,
    run_log,
    sheets,
    stored_tables,
)
from tendermart.plans.ingest.all_sources import (
    ALL_RESPONSES,
    ResponseFilter,
    load_sources,
    stage_fetch_queue,
)
from tendermart.plans.ingest.companies import (
    HEADCOUNT_KEYS,
    merge_headcounts,
    merge_winners,
)
from tendermart.plans.ingest.run_log import CounterMode, log_counters, run_health
from tendermart.scope import LAST_YEAR, REPORT_DAY, Lookback
from tendermart.sources.deal_feed import (
    IS_VALID_SQL,
    explode_deal_entries,
    with_region,
    with_verdict,
)
from tendermart.sources.files import Folder
from tendermart.sources.listing_feed import explode_listing_entries
from tendermart.sources.responses import parse_and_deduplicate, read_saved_responses
from tendermart.sources.schemas import DEAL_COLUMNS, LANDED_TABLES
from tendermart.sources.sheet_feed import parse_rating_sheets, explode_sheet_indicators
from tendermart.sources.warehouse import Warehouse

LISTED_COMPANY_COLUMNS = (
    "stir",
    "canonical_name",
    "raw_names",
    "region",
    "rating_letter",
    "rating_score",
    "rating_fetched_at",
    "source",
)


def discover_sources(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Profile the fields, record counts and reported totals of the raw deal and listing feeds.

    No schema is assumed, so schema drift shows up here before it breaks a load. The counts are
    persisted in the warehouse, and each run adds only the pages landed since the previous one.
    """
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    discovery.update_profile(warehouse)
    return warehouse.read("feed_profile").select(
        "feed", "field_name", "present", "non_null", "records", "announced_total"
    )


def missing_deal_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pages each deal run must refetch to reach the total reported by the source."""
    return discovery.missing_pages(Warehouse(spark, data_dir).read("deal_pages"))


def write_warehouse(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Initialize the warehouse from the input tables and return the written row counts.

    Deals are partitioned by month and enriched with their discount.
    """
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    stored_tables.initialize_warehouse(warehouse)
    return stored_tables.table_stats(warehouse)


def warehouse_quality_audit(
    spark: SparkSession, data_dir: str, *, report_day: date = REPORT_DAY
) -> DataFrame:
    """Count the violations of each referential integrity and data quality rule."""
    warehouse = Warehouse(spark, data_dir)
    ratings = warehouse.read("company_ratings")
    criteria = warehouse.read("rating_criteria")
    return stored_tables.quality_audit(
        warehouse.deals, warehouse.companies, ratings, criteria, report_day
    )


def collection_run_health(
    spark: SparkSession, data_dir: str, *, report_day: date = REPORT_DAY
) -> DataFrame:
    """Count completed, failed and stalled collection runs per source and month."""
    return run_health(Warehouse(spark, data_dir).read("scrape_logs"), report_day)


def _deal_records(
    warehouse: Warehouse,
    *columns: str,
    add: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return deduplicated deal records, selecting ``columns`` after the ``add`` transform."""

    def parse_pages(pages: DataFrame) -> DataFrame:
        return add(explode_deal_entries(pages).filter("is_record")).select(
            "page_id", "record_no", *columns
        )

    return parse_and_deduplicate(warehouse.read("deal_pages"), "page_id", parse_pages)


def parse_deal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw deal record into typed columns, along with any validation error."""
    value_columns = [
        column for column in DEAL_COLUMNS if column not in ("region", "scraped_at")
    ]
    return _deal_records(Warehouse(spark, data_dir), *value_columns, "problem")


def filter_construction_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw deal as construction or non-construction, with the reason."""
    warehouse = Warehouse(spark, data_dir)
    classify = partial(with_verdict, keywords=warehouse.keywords)
    return _deal_records(warehouse, "verdict", "accepted", add=classify)


def extract_deal_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each raw deal's region from its customer, falling back to its description."""
    warehouse = Warehouse(spark, data_dir)
    extract_region = partial(with_region, regions=warehouse.regions)
    return _deal_records(warehouse, "region", "found_in", add=extract_region)


def quarantine_deal_records(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed pages and invalid construction deals, with the reason and raw text."""
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    entries = explode_deal_entries(warehouse.read("deal_pages"), keep_raw=True)
    classified = warehouse.stage(with_verdict(entries, warehouse.keywords))
    deals.quarantine(warehouse, classified)
    warehouse.commit()
    return warehouse.read("deal_quarantine")


def upsert_companies_from_deals(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the winners of raw construction deals and collect their name variants."""
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    existing = warehouse.companies
    classified = with_verdict(
        explode_deal_entries(warehouse.read("deal_pages")), warehouse.keywords
    )
    entries = with_region(classified, warehouse.regions).select(
        "position", "accepted", "problem", "provider_stir", "provider_name", "region"
    )
    merge_winners(warehouse, warehouse.stage(entries))
    warehouse.commit()
    return with_is_new(warehouse.companies, existing, ["stir"]).select(
        "stir",
        "canonical_name",
        "raw_names",
        "region",
        "company_type",
        "source",
        "is_new",
    )


def deal_run_metrics(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Count and log the records found, inserted, updated, skipped and failed per deal run."""
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    classified = with_verdict(
        explode_deal_entries(warehouse.read("deal_pages")), warehouse.keywords
    )
    entries = warehouse.stage(classified.drop(*deals.CORRECTABLE))
    first_occurrences = deals.first_deal_occurrences(entries, warehouse.deals)
    counters = warehouse.stage(deals.run_counters(entries, first_occurrences))
    log_counters(warehouse, counters)
    warehouse.commit()
    return counters.drop("source", "started_at")


def ingest_deals(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the raw construction deals and return the merged table with each deal's outcome.

    The latest record sets a deal's values; its winner and ``scraped_at`` are set only on insert.
    """
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    deals.load_deal_pages(warehouse, warehouse.read("deal_pages"))
    return warehouse.deals.select(
        *DEAL_COLUMNS,
        outcome("first_position IS NOT NULL", "last_position IS NOT NULL"),
    )


def deal_corrections(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build an audit trail of the values the deal load overwrites and winner changes it ignores.

    The input deals are the baseline, and the result is written to the deal_corrections table.
    """
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    baseline = warehouse.read_input("tender_results", optional=True)
    audit_trail = corrections.audit_trail(
        baseline, corrections.accepted_deal_records(warehouse)
    )
    warehouse.report("deal_corrections", audit_trail)
    warehouse.commit()
    return warehouse.read("deal_corrections")


def resume_deal_ingest(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Resume incomplete deal runs after their last saved page and return the affected deals."""
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    pages = warehouse.read("deal_pages")
    existing = warehouse.deals
    pending = run_log.pending_pages(pages, warehouse.read("scrape_logs"))
    deals.load_deal_pages(warehouse, pending, CounterMode.AFTER_SAVED_PROGRESS)
    run_log.complete_stored_runs(warehouse, pages)
    latest_records = (
        with_verdict(explode_deal_entries(pending), warehouse.keywords)
        .selectExpr(
            "deal_id",
            f"IF({IS_VALID_SQL}, struct(position, run_id, page_no), NULL) AS record",
        )
        .groupBy("deal_id")
        .agg(F.expr("max(record) AS last"))
        .filter("last IS NOT NULL")
    )
    affected_deals = warehouse.deals.join(
        with_is_new(latest_records, existing, deals.DEAL_KEY), deals.DEAL_KEY
    )
    return affected_deals.select(
        "deal_id",
        "provider_stir",
        "deal_cost",
        "deal_date",
        "last.run_id",
        "last.page_no",
        outcome("is_new", "true"),
    )


def _listing_records(warehouse: Warehouse, *columns: str) -> DataFrame:
    def parse_pages(pages: DataFrame) -> DataFrame:
        return (
            explode_listing_entries(pages)
            .filter("is_record")
            .select("page_id", "record_no", *columns)
        )

    return parse_and_deduplicate(
        warehouse.read("listing_pages"), "page_id", parse_pages
    )


def parse_listing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw rating listing record into typed columns, with its validation outcome."""
    return _listing_records(
        Warehouse(spark, data_dir),
        "stir",
        "raw_name",
        "canonical_name",
        "rating_letter",
        "rating_score",
        "region",
        "outcome",
    )


def ingest_company_listing(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the raw rating listing and return the merged companies with their outcomes."""
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    listing.load_listing_pages(warehouse, warehouse.read("listing_pages"))
    return warehouse.companies.select(
        *LISTED_COMPANY_COLUMNS,
        outcome("first_listed_position IS NOT NULL", "listed_position IS NOT NULL"),
    )


def company_rating_history(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of the rating letters and scores that loads overwrite.

    The input companies are the baseline, and the result is written to the rating_history table.
    """
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    baseline = warehouse.read_input("companies", optional=True)
    records = _listing_records(
        warehouse,
        "stir",
        "rating_letter",
        "rating_score",
        "position",
        "fetched_at",
        "outcome",
    )
    warehouse.report(
        "rating_history", history.rating_versions(baseline, warehouse.stage(records))
    )
    warehouse.commit()
    return warehouse.read("rating_history")


def flatten_rating_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw rating sheets into one typed row per indicator."""
    warehouse = Warehouse(spark, data_dir)
    category = warehouse.categories.code_of(warehouse.categories.id_for("agency_key"))

    def parse_responses(responses: DataFrame) -> DataFrame:
        return explode_sheet_indicators(parse_rating_sheets(responses)).select(
            "response_id",
            "indicator_no",
            "stir",
            "rating_date",
            category.alias("category_code"),
            "code",
            "indicator_name",
            "source_agency",
            "raw_value",
            "earned_points",
            "max_points",
        )

    return parse_and_deduplicate(
        warehouse.read("rating_details"), "response_id", parse_responses
    )


def _landed_sheets(warehouse: Warehouse) -> DataFrame:
    return sheets.validate_sheets(warehouse, warehouse.read("rating_details"))


def _with_category_code(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    return df.withColumn(
        "category_code", warehouse.categories.code_of(F.col("category_id"))
    )


def register_rating_criteria(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Add previously unseen indicators from the raw sheets to the rating criteria table."""
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    existing = warehouse.read("rating_criteria")
    parsed_sheets = warehouse.stage(
        _landed_sheets(warehouse).drop("categories_json", "indicators_json")
    )
    sheets.merge_criteria(
        warehouse, explode_sheet_indicators(parsed_sheets.filter("loadable"))
    )
    warehouse.commit()
    criteria = with_is_new(
        warehouse.read("rating_criteria"), existing, ["criterion_id"]
    )
    return _with_category_code(criteria, warehouse).select(
        "code",
        "criterion_id",
        "category_code",
        "name_uz",
        "name_ru",
        "source_agency",
        "max_points",
        "is_new",
    )


def upsert_rating_snapshots(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest raw sheet per company and day, so ratings can be traced to their source."""
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    existing = warehouse.read("rating_snapshots")
    parsed_sheets = warehouse.stage(_landed_sheets(warehouse).drop("indicators"))
    sheets.merge_snapshots(warehouse, parsed_sheets)
    warehouse.commit()
    return with_is_new(
        warehouse.read("rating_snapshots"), existing, sheets.SNAPSHOT_KEY
    ).select(
        *sheets.SNAPSHOT_KEY,
        "last_position.response_id",
        "categories_json",
        "indicators_json",
        "scraped_at",
        outcome("is_new", "last_position IS NOT NULL"),
    )


def update_headcounts(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Update companies' employee and specialist counts from the raw rating sheets."""
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    existing = warehouse.companies
    parsed_sheets = parse_rating_sheets(warehouse.read("rating_details"))
    merge_headcounts(warehouse, parsed_sheets)
    warehouse.commit()
    headcounts_sql = f"array({', '.join(HEADCOUNT_KEYS)})"
    joined = warehouse.companies.join(
        existing.selectExpr("stir", f"{headcounts_sql} AS stored"), "stir"
    )
    return joined.selectExpr(
        "stir", *HEADCOUNT_KEYS, f"{headcounts_sql} IS DISTINCT FROM stored AS changed"
    )


def ingest_rating_details(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the raw rating sheets and return the merged ratings with their outcomes.

    Snapshots, new criteria and headcounts are written along with the ratings.
    """
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    sheets.load_rating_sheets(warehouse, warehouse.read("rating_details"))
    merged = sheets.join_criteria(
        warehouse.read("company_ratings"), warehouse.read("rating_criteria")
    )
    return _with_category_code(merged, warehouse).select(
        "company_stir",
        "code",
        "rating_date",
        "category_code",
        *sheets.RATING_VALUES,
        outcome("added_by_load", "last_position IS NOT NULL"),
    )


def waiting_rating_sheets(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the raw rating sheets and list the missing companies that pending sheets reference."""
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    sheets.load_rating_sheets(warehouse, warehouse.read("rating_details"))
    return parking.summarize_missing_companies(warehouse)


def restore_ratings_from_snapshots(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Restore ratings from the raw sheet snapshots and return each rating's outcome.

    The total and unreadable snapshot counts are written to the snapshot_health table.
    """
    return restore.restore_ratings(Warehouse.for_job(spark, data_dir, warehouse_dir))


def rating_run_metrics(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Count and log the records found, stored and failed per listing or sheet run."""
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    listing_runs = listing.run_counters(
        explode_listing_entries(warehouse.read("listing_pages"))
    )
    sheet_runs = sheets.run_counters(_landed_sheets(warehouse))
    counters = warehouse.stage(union_all([listing_runs, sheet_runs]))
    log_counters(warehouse, counters)
    warehouse.commit()
    return counters.drop("started_at")


def detail_fetch_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    queue_length: int = queue.QUEUE_LENGTH,
    lookback: Lookback = LAST_YEAR,
) -> DataFrame:
    """Build the rating sheet fetch queue: tender winners first, then the highest rated."""
    warehouse = Warehouse(spark, data_dir)
    ratings = warehouse.read("company_ratings")
    return queue.fetch_queue(
        warehouse.companies, ratings, warehouse.deals, lookback, queue_length
    )


def ingest_ratings_by_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    queue_length: int = queue.QUEUE_LENGTH,
    lookback: Lookback = LAST_YEAR,
) -> DataFrame:
    """Load the rating listing, then the queued companies' sheets; return each company's outcome."""
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    listing.load_listing_pages(warehouse, warehouse.read("listing_pages"))
    queued_companies = stage_fetch_queue(warehouse, lookback, queue_length)
    responses = queue.queued_responses(
        warehouse.read("rating_details"), queued_companies
    )
    sheets.load_rating_sheets(warehouse, responses)
    return queue.queue_results(
        queued_companies,
        parse_rating_sheets(responses),
        warehouse.read("company_ratings"),
    )


def load_saved_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    responses_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load all three feeds from saved JSON files and report what each response contributed.

    ``responses_dir`` (default: the input's ``responses`` subdirectory) holds one directory per
    feed, named after its table; ``ValueError`` is raised if none exist. The result covers every
    response the warehouse has loaded and is persisted in the response_ledger table.
    """
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    responses_dir = responses_dir or f"{warehouse.input_dir}/responses"
    if not any(map(Folder(spark, responses_dir).has, LANDED_TABLES)):
        raise ValueError(
            f"{responses_dir} has none of the folders {', '.join(LANDED_TABLES)}"
        )

    def read_feed(feed: str) -> DataFrame:
        return read_saved_responses(spark, f"{responses_dir}/{feed}", feed)

    load_sources(warehouse, landed=read_feed)
    warehouse.replace("response_ledger", ledger.response_contributions(warehouse))
    warehouse.commit()
    return warehouse.read("response_ledger")


def ingest_all_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    selection: ResponseFilter = ALL_RESPONSES,
    lookback: Lookback = LAST_YEAR,
) -> DataFrame:
    """Load deals, ratings or both, and return the companies with their deal and rating counts."""
    warehouse = Warehouse.for_job(spark, data_dir, warehouse_dir)
    load_sources(warehouse, selection, lookback)
    deal_counts = warehouse.deals.groupBy(F.expr("provider_stir AS stir")).agg(
        F.expr("count(*) AS deals")
    )
    rating_counts = (
        warehouse.read("company_ratings")
        .groupBy(F.expr("company_stir AS stir"))
        .agg(F.expr("count(*) AS ratings"))
    )
    companies = warehouse.companies.select(
        "stir",
        "canonical_name",
        "raw_names",
        "region",
        "rating_letter",
        "rating_score",
        "employee_count",
        "specialist_count",
        "source",
    )
    with_counts = companies.join(deal_counts, "stir", "left").join(
        rating_counts, "stir", "left"
    )
    return with_counts.fillna(0, ["deals", "ratings"])
