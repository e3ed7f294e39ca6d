"""Hourly progress metrics for deal collection runs.

Pages are reduced to a few metrics before the shuffle. Spark's state store holds one id per page
for deduplication, and one row per run and hour. There is no watermark, so state grows without
bound; it is stored in RocksDB, on disk and off-heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tendermart.functions.dates import truncate_to_utc_hour
from tendermart.functions.payloads import is_object
from tendermart.operators.upsert import upsert
from tendermart.session import setting_default
from tendermart.sources.deal_feed import parse_pages
from tendermart.sources.warehouse import Warehouse
from tendermart.streaming.runner import (
    CATCH_UP,
    TriggerConfig,
    read_landing_stream,
    start,
)

_HOUR_KEY = ["run_id", "hour_start"]
_ROCKSDB_STATE_STORE_CONF = (
    "spark.sql.streaming.stateStore.providerClass",
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
)


def aggregate_hourly_progress(pages: DataFrame) -> DataFrame:
    """Compute page, malformed page and record counts and the max page per run and UTC hour."""
    record_count = F.size(F.filter(F.coalesce("elements", F.array()), is_object))
    return (
        parse_pages(pages)
        .select(
            "page_id",
            "run_id",
            "page_no",
            "bad_page",
            truncate_to_utc_hour("fetched_at").alias("hour_start"),
            record_count.alias("records"),
        )
        .dropDuplicates(["page_id"])
        .groupBy(_HOUR_KEY)
        .agg(
            F.expr("count(*) AS pages_fetched"),
            F.expr("count_if(bad_page) AS bad_pages"),
            F.expr("sum(records) AS records_found"),
            F.expr("max(page_no) AS last_page"),
        )
    )


def store_hours(warehouse: Warehouse, hours: DataFrame) -> None:
    """Upsert the changed hourly counters into ``ingest_progress``."""
    merge_rules = {
        name: f"new.{name}" for name in hours.columns if name not in _HOUR_KEY
    }
    changes_df = warehouse.stage(hours)
    warehouse.update(
        "ingest_progress",
        changes_df.select("run_id"),
        lambda existing_df: upsert(existing_df, changes_df, _HOUR_KEY, merge_rules),
    )
    warehouse.commit()


def start_progress(
    warehouse: Warehouse, trigger: TriggerConfig = CATCH_UP
) -> StreamingQuery:
    """Start a stream that maintains ``ingest_progress``."""
    hourly_progress = aggregate_hourly_progress(
        read_landing_stream(warehouse, "deal_pages", trigger)
    )
    with setting_default(warehouse.spark, *_ROCKSDB_STATE_STORE_CONF):
        return start(
            warehouse,
            "ingest_progress",
            hourly_progress,
            store_hours,
            trigger,
            output_mode="update",
        )
