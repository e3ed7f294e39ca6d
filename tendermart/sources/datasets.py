"""Parquet datasets with atomic multi-table commits.

Plain Parquet supports neither overwriting a table while it is read nor updating several tables
atomically. Each write therefore goes to a new directory, and a small JSON manifest, written last,
lists the current directories. A job that fails midway leaves the committed state unchanged, and
commits never delete files.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tendermart.session import setting_default
from tendermart.sources.files import Folder

_log = logging.getLogger(__name__)

_MANIFESTS_DIR = "_manifests"
_PARALLEL_WRITES = 8
# Listing twenty years of monthly partitions is faster on the driver than in a Spark job.
_DRIVER_LISTING_CONF = ("spark.sql.sources.parallelPartitionDiscovery.threshold", "256")


class ConcurrentCommitError(RuntimeError):
    """Another job committed to the same store first; rerun against the latest version."""


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).filter("false")


def written_in(folder: str) -> int:
    """Return the commit version that added the given dataset directory."""
    return int(re.match(r"write=v(\d+)-", folder)[1])


class DatasetStore:
    """The datasets under a root directory, as of the last commit plus this instance's writes.

    Writes are asynchronous, so a job's tables are written concurrently. Reading a dataset blocks
    on its pending write and committing blocks on all of them; both propagate write errors.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        parquet_options: Mapping[str, str] | None = None,
    ) -> None:
        self._spark = spark
        self._parquet_options = parquet_options or {}
        self._folder = Folder(spark, root)
        self._writers = ThreadPoolExecutor(_PARALLEL_WRITES)
        self._writes: dict[str, Future[dict]] = {}
        self.own_folders: list[str] = []
        self._manifest = {"version": 0, "properties": {}, "datasets": {}}
        manifests = [
            name for name in self._folder.list(_MANIFESTS_DIR) if name.endswith(".json")
        ]
        if manifests:
            self._manifest = json.loads(
                self._folder.read_text(f"{_MANIFESTS_DIR}/{manifests[-1]}")
            )

    @property
    def root(self) -> str:
        return self._folder.path

    @property
    def properties(self) -> dict[str, str]:
        return self._manifest["properties"]

    @property
    def version(self) -> int:
        return self._manifest["version"]

    @property
    def manifest_pattern(self) -> str:
        """Glob pattern matching the manifest files, one per commit."""
        return f"{self.root}/{_MANIFESTS_DIR}/*.json"

    @property
    def names(self) -> list[str]:
        return list({**self._manifest["datasets"], **self._writes})

    def folders(self, name: str) -> list[str]:
        """Return a dataset's current directories, one per write or per partition of a write."""
        return self._entry(name)["folders"] if name in self.names else []

    def size(self, name: str) -> int:
        """Return a dataset's size in bytes. Each write records it to avoid directory listings."""
        entry = self._entry(name)
        return (
            entry["bytes"]
            if "bytes" in entry
            else self._bytes_in(name, entry["folders"])
        )

    def first_bytes(self, name: str) -> int:
        """Return a dataset's size in bytes as of its last full write."""
        return self._entry(name).get("first_bytes", 0) if name in self.names else 0

    def read(
        self, name: str, folder_filter: Callable[[str], bool] | None = None
    ) -> DataFrame:
        """Read a dataset, optionally pruned to the ``folders`` that match ``folder_filter``."""
        return self._scan(name, list(filter(folder_filter, self.folders(name)))).drop(
            "write"
        )

    def folders_with(
        self,
        name: str,
        candidates: Sequence[str],
        filter_rows: Callable[[DataFrame], DataFrame],
    ) -> set[str]:
        """Return the candidate ``folders`` with at least one row that passes ``filter_rows``."""
        if not candidates:
            return set()
        partition_columns = [part.split("=")[0] for part in candidates[0].split("/")]
        partitions = (
            filter_rows(self._scan(name, candidates))
            .select(partition_columns)
            .distinct()
            .collect()
        )
        return {
            "/".join(f"{column}={row[column]}" for column in partition_columns)
            for row in partitions
        }

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        replaces: Collection[str] | None = None,
    ) -> None:
        """Start an asynchronous write, visible to other readers only after ``commit``.

        Overwrites the whole dataset if ``replaces`` is None, otherwise only the listed
        ``folders``. An empty collection therefore appends.
        """
        retained_entry = self._without(name, replaces)
        # Inherit the caller's job group so that cancelling the group also cancels the write.
        write_in_job_group = inheritable_thread_target(self._spark)(self._write)
        self._writes[name] = self._writers.submit(
            write_in_job_group, name, df, partition_by, retained_entry
        )

    def commit(self, **properties: str) -> None:
        """Commit all pending writes atomically. Omitted properties keep their values."""
        version = self.version + 1
        manifest = {
            "version": version,
            "properties": self.properties | properties,
            "datasets": {name: self._entry(name) for name in self.names},
        }
        try:
            self._folder.create_text(
                f"{_MANIFESTS_DIR}/{version:010d}.json", json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.root} already has version {version}"
            ) from error
        _log.info(
            "Committed %s to %s as version %d",
            ", ".join(self._writes),
            self.root,
            version,
        )
        self._manifest, self._writes = manifest, {}

    def roll_back(self) -> None:
        """Discard all uncommitted writes."""
        wait([future for future in self._writes.values() if not future.cancel()])
        self._writes = {}

    def unused_folders(self) -> list[str]:
        """Return unreferenced write directories, for a retention policy to expire."""
        return [
            f"{self.root}/{name}/{write_dir}"
            for name in self.names
            for write_dir in self._folder.list(name)
            if not any(
                path.startswith(write_dir) for path in self._entry(name)["folders"]
            )
        ]

    def _scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._entry(name)["schema"])
        if not folders:
            return no_rows(self._spark, schema)
        reader = self._spark.read.schema(schema).option(
            "basePath", f"{self.root}/{name}"
        )
        with setting_default(self._spark, *_DRIVER_LISTING_CONF):
            return reader.parquet(
                *(f"{self.root}/{name}/{folder}" for folder in folders)
            )

    def _entry(self, name: str) -> dict:
        if name in self._writes:
            return self._writes[name].result()
        return self._manifest["datasets"][name]

    def _bytes_in(self, name: str, folders: Collection[str]) -> int:
        return sum(self._folder.size(f"{name}/{folder}") for folder in folders)

    def _without(self, name: str, replaced: Collection[str] | None) -> dict:
        """Return the part of a dataset's manifest entry that a write does not replace."""
        if replaced is None or name not in self.names:
            return {"folders": [], "bytes": 0, "first_bytes": 0}
        removed_folders = set(self.folders(name)).intersection(replaced)
        return {
            "folders": [
                folder for folder in self.folders(name) if folder not in removed_folders
            ],
            "bytes": self.size(name) - self._bytes_in(name, removed_folders),
            "first_bytes": self.first_bytes(name),
        }

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        retained_entry: dict,
    ) -> dict:
        folder = f"write=v{self.version + 1}-{uuid.uuid4().hex[:12]}"
        self.own_folders.append(f"{self.root}/{name}/{folder}")
        writer = df.write.options(**self._parquet_options)
        writer.parquet(f"{self.root}/{name}/{folder}", partitionBy=list(partition_by))
        added_folders = [folder]
        for column in partition_by:
            added_folders = [
                f"{parent}/{partition}"
                for parent in added_folders
                for partition in self._folder.list(f"{name}/{parent}")
                if partition.startswith(f"{column}=")
            ]
        bytes_written = self._bytes_in(name, [folder])
        return {
            "schema": df.schema.jsonValue(),
            "folders": retained_entry["folders"] + added_folders,
            "bytes": retained_entry["bytes"] + bytes_written,
            "first_bytes": retained_entry["first_bytes"] or bytes_written,
        }
