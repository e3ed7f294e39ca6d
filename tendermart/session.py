"""SparkSession setup with recommended settings. The jobs also work with any other session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Duplicate keys in a JSON object resolve to the last value; the feed readers also enforce this.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Capturing the Python call site of every column expression triples plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A load generates more classes than the default codegen cache holds; streams reuse them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
SMALL_SCAN_BYTES = 16 * 1024 * 1024


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession; if ``master`` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("tendermart")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def setting_default(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


def limit_scan_partition_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit scan partition size so tasks can sort rows from highly compressed files in memory."""
    return setting_default(
        spark, "spark.sql.files.maxPartitionBytes", str(SMALL_SCAN_BYTES)
    )
