"""Shared utilities for the three landed feeds.

Some responses land twice. Deduplicating before parsing would shuffle every payload to remove a few
rows, so rows are parsed in their input partitions. The loads merge with min and max, which are
unaffected by duplicates. Code that counts or lists records uses ``count_entries_per_page`` or
``parse_and_deduplicate``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tendermart.operators.sizes import fits_broadcast, has_enough_input_splits
from tendermart.sources.datasets import no_rows
from tendermart.sources.files import Folder
from tendermart.sources.schemas import LANDED_TABLES
from tendermart.sources.scratch import stage

# Each feed's source name in the run log, and the ID column of its responses.
DEAL_RUN = "tender"
LISTING_RUN = "rating_listing"
SHEET_RUN = "rating_detail"
ID_COLUMNS = {DEAL_RUN: "page_id", LISTING_RUN: "page_id", SHEET_RUN: "response_id"}

_JSON_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def parse_and_deduplicate(
    responses: DataFrame, id_column: str, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``parse`` to the responses and drop the rows produced by duplicate responses.

    Parsed rows must uniquely identify their response and record. For a large feed, duplicate IDs
    are first found by scanning only the ID column; if they pass the broadcast size check, only
    their rows are shuffled.
    """
    if has_enough_input_splits(responses):
        counts = responses.groupBy(id_column).count()
        duplicate_ids = stage(counts.filter("count > 1").select(id_column))
        if fits_broadcast(duplicate_ids):
            unique_df, duplicates_df = (
                parse(responses.join(F.broadcast(duplicate_ids), id_column, join_type))
                for join_type in ("left_anti", "left_semi")
            )
            return unique_df.unionByName(duplicates_df.distinct())
    return parse(responses).distinct()


def count_entries_per_page(
    entries: DataFrame, *page_columns: str, **conditions: str
) -> DataFrame:
    """Return one row per page with the number of entries matching each SQL condition.

    Each copy of a page has exactly one first entry, so dividing by their count corrects for duplicates.
    """
    counts = [
        F.expr(f"count_if({condition}) div count_if(record_no <= 1) AS {name}")
        for name, condition in conditions.items()
    ]
    return entries.groupBy("page_id", "run_id", "fetched_at", *page_columns).agg(
        *counts
    )


def write_response_lines(
    responses: DataFrame, folder: str, *, per_file: int | None = None
) -> None:
    """Write a landed table to a new directory as JSON Lines.

    ``per_file`` caps the number of responses in each output file without a shuffle.
    """
    limit_options = {"maxRecordsPerFile": per_file} if per_file else {}
    responses.write.options(**_JSON_TIMESTAMP_OPTIONS, **limit_options).json(folder)


def read_saved_responses(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read a landed table from a directory of JSON files; a missing directory yields no rows.

    Supports JSON Lines from ``write_response_lines`` and the file-per-response layout of
    ``read_response_files``. A malformed line raises an error rather than silently dropping a page.
    """
    names = Folder(spark, folder).list()
    if not names:
        return no_rows(spark, StructType.fromDDL(LANDED_TABLES[feed].ddl))
    if any("=" in name for name in names):
        return read_response_files(spark, folder, feed)
    return spark.read.json(folder, LANDED_TABLES[feed].ddl, mode="FAILFAST")


def read_response_files(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read a collector's output, one response per file, as a landed table.

    Files are partitioned by ``run_id=<n>``, and the rating listing also by ``list_type=<n>``. Pages
    are named ``<page number>.json`` and rating sheets ``<tax ID>.json``. The file modification time
    is used as the fetch time. The ID is a hash of the partition values, file name and content, so
    it stays stable when a file is touched or copied elsewhere.
    """
    columns = LANDED_TABLES[feed].columns
    file_name = "regexp_extract(path, '([^/]*)[.]json$')"
    partition_exprs = [
        f"bigint({name})" for name in ("run_id", "list_type") if name in columns
    ]
    file_id = f"xxhash64({', '.join(partition_exprs)}, {file_name}, content)"
    column_exprs = {
        "page_id": file_id,
        "response_id": file_id,
        "page_no": file_name,
        "stir": file_name,
        "fetched_at": "modificationTime",
        "payload": "make_valid_utf8(string(content))",
    }
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.json").load(folder)
    )
    return files.selectExpr(
        *[
            f"CAST({column_exprs.get(name, name)} AS {data_type}) AS {name}"
            for name, data_type in columns.items()
        ]
    )
