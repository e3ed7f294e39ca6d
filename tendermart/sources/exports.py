"""Export plain Parquet datasets to ``<group>/<name>`` for other tools, replacing them as a unit.

All datasets are staged first. A write-ahead journal then records the renames that swap the two
exports, and the previous export remains current while the journal exists. If a rename fails, all
are rolled back. If the job crashes, ``get_exported_paths`` still resolves the full previous export,
and ``roll_back`` or the next export restores it. Only one export may use a directory at a time.

Only directories with an export marker file are replaced, and they are archived under ``_earlier``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tendermart.sources.files import Folder

_EXPORT_MARKER_FILE = "_EXPORTED"
_JOURNAL_FILE = "_PUBLISHING.json"
_PARALLEL_WRITES = 8


def _get_staging_path(export_id: str, name: str = "") -> str:
    return f"_draft-{export_id}/{name}"


class _PublishJournal(NamedTuple):
    """Write-ahead record of an export whose ``new`` datasets replace the ``earlier`` ones."""

    export_id: str
    earlier: list[str]
    new: list[str]

    @classmethod
    def unfinished_in(cls, folder: Folder) -> _PublishJournal | None:
        return (
            cls(**json.loads(folder.read_text(_JOURNAL_FILE)))
            if folder.has(_JOURNAL_FILE)
            else None
        )

    def aside(self, name: str) -> str:
        return f"_earlier/{self.export_id}/{name}"

    def announce(self, folder: Folder) -> None:
        folder.create_text(
            _get_staging_path(self.export_id, _JOURNAL_FILE), json.dumps(self._asdict())
        )
        folder.move(_get_staging_path(self.export_id, _JOURNAL_FILE), _JOURNAL_FILE)

    def carry_out(self, folder: Folder) -> None:
        for name in self.earlier:
            folder.move(name, self.aside(name))
        for name in self.new:
            folder.move(_get_staging_path(self.export_id, name), name)
        folder.move(_JOURNAL_FILE, _get_staging_path(self.export_id, _JOURNAL_FILE))

    def undo(self, folder: Folder) -> None:
        """Roll back the renames. Each step checks the current state, so an interrupted call can be retried."""
        for name in self.new:
            marker_path = f"{name}/{_EXPORT_MARKER_FILE}"
            if (
                folder.has(marker_path)
                and folder.read_text(marker_path) == self.export_id
            ):
                folder.move(name, _get_staging_path(self.export_id, name))
        for name in self.earlier:
            if folder.has(self.aside(name)):
                folder.move(self.aside(name), name)
        folder.move(_JOURNAL_FILE, _get_staging_path(self.export_id, _JOURNAL_FILE))


def get_exported_paths(spark: SparkSession, root: str) -> dict[str, str]:
    """Return the path of each dataset in the last complete export under ``root``."""
    folder = Folder(spark, root)
    if journal := _PublishJournal.unfinished_in(folder):
        archived_paths = {
            name: journal.aside(name)
            for name in journal.earlier
            if folder.has(journal.aside(name))
        }
        return {
            name: f"{folder.path}/{archived_paths.get(name, name)}"
            for name in journal.earlier
        }
    markers = (
        folder.file_system.globStatus(folder.hadoop_path(f"*/*/{_EXPORT_MARKER_FILE}"))
        or []
    )
    names = [
        "/".join(marker.getPath().toString().split("/")[-3:-1]) for marker in markers
    ]
    return {name: f"{folder.path}/{name}" for name in names}


def roll_back(spark: SparkSession, root: str) -> None:
    """Restore the last complete export if a later publish was interrupted."""
    folder = Folder(spark, root)
    if journal := _PublishJournal.unfinished_in(folder):
        journal.undo(folder)


class Export:
    """Context manager for writing datasets in parallel and publishing them together."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, root)
        self._id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        self._writers = ThreadPoolExecutor(_PARALLEL_WRITES)
        self._writes: dict[str, Future[StructType]] = {}

    def __enter__(self) -> Export:
        roll_back(self._spark, self._folder.path)
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._writers.shutdown(cancel_futures=True)
        self._folder.file_system.delete(
            self._folder.hadoop_path(_get_staging_path(self._id)), True
        )

    def add(self, name: str, build_df: Callable[[], DataFrame]) -> None:
        """Build and write a dataset asynchronously in the caller's job group."""

        def write_dataset() -> StructType:
            df = build_df()
            df.write.parquet(f"{self._folder.path}/{_get_staging_path(self._id, name)}")
            self._folder.create_text(
                f"{_get_staging_path(self._id, name)}/{_EXPORT_MARKER_FILE}", self._id
            )
            return df.schema

        self._writes[name] = self._writers.submit(
            inheritable_thread_target(self._spark)(write_dataset)
        )

    def publish(self) -> dict[str, DataFrame]:
        """Replace the previous export and return DataFrames that read the published datasets."""
        schemas = {name: future.result() for name, future in self._writes.items()}
        journal = _PublishJournal(
            self._id,
            list(get_exported_paths(self._spark, self._folder.path)),
            list(schemas),
        )
        for name in journal.new:
            if name not in journal.earlier and self._folder.has(name):
                raise ValueError(
                    f"{self._folder.path}/{name} exists and is not from an export"
                )
        journal.announce(self._folder)
        try:
            journal.carry_out(self._folder)
        except BaseException as error:
            try:
                roll_back(self._spark, self._folder.path)
            except Exception as rollback_error:
                error.add_note(
                    f"The earlier export is not back in its place yet: {rollback_error}"
                )
            raise

        def read_dataset(name: str) -> DataFrame:
            return self._spark.read.schema(schemas[name]).parquet(
                f"{self._folder.path}/{name}"
            )

        return dict(zip(schemas, self._writers.map(read_dataset, schemas)))
