"""Use high-water marks to find a batch's stored deals without a full table scan.

A record does not identify its deal's month partition, since a correction may change the date.
However, IDs increase over time. Each load records an upper bound on the table's IDs as of its
commit, so a deal with a higher ID can only be in data written later. A batch of new deals and
recent corrections therefore skips listing older directories and reading older files. Out-of-order
IDs give the same result, but more of the table is scanned.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.sources.warehouse import Warehouse

_DEALS_TABLE = "tender_results"
_HIGH_WATER_MARKS_KEY = "highest deal_id by version"


def downsample_marks(marks: dict[int, int]) -> dict[int, int]:
    """Keep the oldest mark per power-of-two age bucket, about twenty for a million commits."""
    latest = max(marks)
    oldest_by_bucket = {
        (latest - version).bit_length(): version
        for version in sorted(marks, reverse=True)
    }
    return {version: marks[version] for version in sorted(oldest_by_bucket.values())}


def get_candidate_stored_deals(warehouse: Warehouse, incoming: DataFrame) -> DataFrame:
    """Return a superset of the stored deals whose IDs appear in the ``incoming`` batch.

    Also records this load's high-water mark, so the next commit must not add any other deals.
    """
    if not warehouse.has_written(_DEALS_TABLE):
        return warehouse.deals
    min_id, max_id = incoming.agg(F.min("deal_id"), F.max("deal_id")).first()
    if min_id is None:
        return warehouse.no_rows(_DEALS_TABLE)
    marks = dict(json.loads(warehouse.noted(_HIGH_WATER_MARKS_KEY) or "[]"))
    cutoff_version = max(
        (version for version, mark in marks.items() if mark < min_id), default=0
    )

    # Other jobs may have written deals since the last high-water mark.
    expected_max = max([max_id, *marks.values()])
    recent_deals = warehouse.read_since(_DEALS_TABLE, max(marks, default=0))
    (observed_max,) = (
        recent_deals.filter(F.col("deal_id") > expected_max)
        .agg(F.max("deal_id"))
        .first()
    )
    marks[warehouse.version + 1] = (
        expected_max if observed_max is None else observed_max
    )
    warehouse.note(
        _HIGH_WATER_MARKS_KEY, json.dumps(list(downsample_marks(marks).items()))
    )
    return warehouse.read_keys(_DEALS_TABLE, incoming, since=cutoff_version)
