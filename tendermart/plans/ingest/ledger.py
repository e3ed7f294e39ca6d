"""Track which landed responses have been processed and what each contributed to the warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendermart.operators.id_ranges import IdRanges
from tendermart.operators.joins import prefilter_by_keys, union_all
from tendermart.sources.responses import DEAL_RUN, ID_COLUMNS, LISTING_RUN, SHEET_RUN
from tendermart.sources.warehouse import Warehouse

_LOADED_TABLE = "loaded_responses"
# Maps each source to its feed name, its target table, and the column holding the position of the
# last record that updated each row.
_DESTINATIONS = {
    DEAL_RUN: ("deals", "tender_results", "last_position"),
    LISTING_RUN: ("listing", "companies", "listed_position"),
    SHEET_RUN: ("details", "company_ratings", "last_position"),
}


@dataclass(frozen=True)
class Ledger:
    """Tracks the responses a job has processed for one source. Committed with the job's output.

    The table has one row per response, and a metadata entry stores the longest contiguous ID
    ranges. Responses in those ranges are filtered out. For the rest, only the surrounding ID ranges
    are read from the table, so the cost of finding new responses does not grow with history.
    """

    warehouse: Warehouse
    table: str
    source: str

    @property
    def _topic(self) -> str:
        return f"{self.table} of {self.source}"

    @property
    def _gapless(self) -> IdRanges:
        return IdRanges.from_text(self.warehouse.noted(self._topic))

    def _with_is_new(self, ids: DataFrame) -> DataFrame:
        rows = self.warehouse.read(self.table).filter(F.col("source") == self.source)
        in_range = rows.filter(IdRanges.around(ids).hold("response_id")).select(
            "response_id"
        )
        processed = (
            prefilter_by_keys(in_range, ids)
            .distinct()
            .withColumn("is_new", F.lit(False))
        )
        return ids.join(processed, "response_id", "left").fillna(True)

    def unseen(self, responses: DataFrame) -> DataFrame:
        """Return the responses not yet in the ledger, without reading their payloads.

        A range filter is usually enough to select them. A join is needed only when new IDs are
        interleaved with processed ones.
        """
        if not self.warehouse.has_written(self.table):
            return responses
        id_column = ID_COLUMNS[self.source]
        stage = self.warehouse.stage
        candidates = responses.filter(~self._gapless.hold(id_column))
        candidate_ids = stage(
            candidates.selectExpr(f"{id_column} AS response_id").distinct()
        )
        flagged_ids = stage(self._with_is_new(candidate_ids))
        new_ids = flagged_ids.filter("is_new").selectExpr(f"response_id AS {id_column}")
        new_id_ranges = IdRanges.around(new_ids)
        in_range = candidates.filter(new_id_ranges.hold(id_column))
        if (
            flagged_ids.filter("NOT is_new")
            .filter(new_id_ranges.hold("response_id"))
            .isEmpty()
        ):
            return in_range
        return in_range.join(new_ids, id_column, "left_semi")

    def record(self, responses: DataFrame) -> None:
        """Start appending one ledger row per response and update the contiguous ID ranges."""
        rows = responses.withColumnRenamed(ID_COLUMNS[self.source], "response_id")
        self.warehouse.append(self.table, rows.withColumn("source", F.lit(self.source)))
        contiguous_ranges = self._gapless.extended_by(rows.select("response_id"))
        self.warehouse.note(self._topic, contiguous_ranges.to_text())


def has_loaded(warehouse: Warehouse) -> bool:
    return warehouse.has_written(_LOADED_TABLE)


def unloaded_responses(
    warehouse: Warehouse, responses: DataFrame, source: str
) -> DataFrame:
    """Return the responses from a source that have not been loaded yet."""
    return Ledger(warehouse, _LOADED_TABLE, source).unseen(responses)


def log_loaded(warehouse: Warehouse, responses: DataFrame, source: str) -> None:
    """Record responses with their run ID, ``readable`` flag, and ``records`` and ``kept`` counts."""
    Ledger(warehouse, _LOADED_TABLE, source).record(responses)


def _feed_contributions(warehouse: Warehouse, source: str) -> DataFrame:
    feed, table, position_column = _DESTINATIONS[source]
    latest_counts = (
        warehouse.read(table)
        .filter(f"{position_column} IS NOT NULL")
        .groupBy(f"{position_column}.response_id")
        .agg(F.expr(f"count(DISTINCT {position_column}.record_no) AS latest"))
    )
    # A sheet that was pending on a missing company gets another ledger row when it is loaded.
    return (
        warehouse.read(_LOADED_TABLE)
        .filter(F.col("source") == source)
        .groupBy(
            F.lit(feed).alias("feed"), "response_id", "run_id", "readable", "records"
        )
        .agg(F.expr("max(kept) AS kept"))
        .join(latest_counts, "response_id", "left")
        .fillna(0, ["latest"])
    )


def response_contributions(warehouse: Warehouse) -> DataFrame:
    """Return the ``records``, ``kept`` and ``latest`` counts for each loaded response.

    A kept record is the latest if no later record in its feed has the same deal, company or rating.
    The counts come from the ledger and the stored rows, so no payloads are read.
    """
    return union_all(_feed_contributions(warehouse, source) for source in _DESTINATIONS)
