"""Read and write access to warehouse tables.

The input folder is read-only and holds one ``<table>.parquet`` file or directory per table.
Jobs write to a separate warehouse folder; reads fall back to the input for any table that has
not been written there yet.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tendermart.functions.dates import format_month
from tendermart.functions.measures import discount_pct
from tendermart.operators.id_ranges import IdRanges
from tendermart.operators.joins import split_by_keys, union_all
from tendermart.operators.sizes import input_bytes
from tendermart.session import SMALL_SCAN_BYTES
from tendermart.sources.datasets import DatasetStore, no_rows, written_in
from tendermart.sources.files import Folder
from tendermart.sources.schemas import TABLES, Table
from tendermart.sources.scratch import ScratchDir, new_scratch_path
from tendermart.sources.settings import Categories, Keywords, Regions

Transform = Callable[[DataFrame], DataFrame]

# Number of parts per partition (or per unpartitioned table) that triggers compaction.
MAX_APPENDED_PARTS = 32
BUCKET_BYTES = 256 * 1024 * 1024

# Bucket folders are named like bucket_of_64=17, so the bucket count can be read from the path.
_BUCKET_PREFIX = "bucket_of_"
# Number of months assumed when sizing buckets for a table partitioned by month.
_TYPICAL_MONTH_COUNT = 48
# Small-file compaction threshold: a fixed file count per part, plus one file per _BYTES_PER_FILE.
_FILES_PER_PART = 8
_BYTES_PER_FILE = 1024 * 1024
_RAW_JSON_COLUMNS = ("raw_record", "raw_text", "categories_json", "indicators_json")
_PARQUET_OPTIONS = {
    # As fast as the default codec on these tables, at half the size.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # A row group is the smallest unit a scan can assign to a task.
    "parquet.block.size": str(SMALL_SCAN_BYTES),
    # Raw JSON values are unique, so dictionary encoding only adds overhead.
    **{f"parquet.enable.dictionary#{column}": "false" for column in _RAW_JSON_COLUMNS},
}


class PostMergeStep(NamedTuple):
    """A final transform on a merge's output. It modifies only rows where ``is_due`` is true."""

    apply: Transform
    is_due: Column


def _get_partition_columns(table: Table, buckets: int) -> dict[str, Column]:
    """Return a table's partition expressions: month, hash bucket, both or neither."""
    columns = {}
    if table.split_by:
        date_column, month_column = table.split_by
        columns[month_column] = format_month(date_column)
    if buckets > 1:
        bucket_sql = f"string(pmod(xxhash64({table.hashed_by}), {buckets}))"
        columns[f"{_BUCKET_PREFIX}{buckets}"] = F.expr(bucket_sql)
    return columns


def _get_bucket_count(folders: list[str]) -> int:
    match = re.search(rf"/{_BUCKET_PREFIX}(\d+)=", folders[0]) if folders else None
    return int(match[1]) if match else 1


def _build_partition_filter(
    df: DataFrame, columns: dict[str, Column]
) -> Callable[[str], bool]:
    """Build a predicate matching folders whose trailing partition values occur in ``df``."""
    if not columns:
        return lambda _folder: True
    path_expr = F.concat_ws(
        "/", *(F.concat(F.lit(f"{name}="), value) for name, value in columns.items())
    )
    partition_paths = {path for (path,) in df.select(path_expr).distinct().collect()}
    return (
        lambda folder: "/".join(folder.split("/")[-len(columns) :]) in partition_paths
    )


def _build_key_range_filter(table: Table, keys_df: DataFrame) -> Column:
    """Build an id range filter for data skipping, if the keys include the table's sort column."""
    if table.sorted_by not in keys_df.columns:
        return F.lit(True)
    return IdRanges.around(keys_df.select(table.sorted_by)).hold(table.sorted_by)


def _needs_compaction(df: DataFrame, num_parts: int) -> bool:
    return (
        len(df.inputFiles())
        > _FILES_PER_PART * num_parts + input_bytes(df) // _BYTES_PER_FILE
    )


def _cast_to_table_schema(table: Table, df: DataFrame) -> DataFrame:
    if "discount_pct" in table.columns:
        df = df.withColumn("discount_pct", discount_pct())
    return df.selectExpr(
        *[f"CAST({c} AS {t}) AS {c}" for c, t in table.columns.items()]
    )


class Warehouse:
    """A job's view of the tables: the committed snapshot at job start plus its own writes."""

    def __init__(
        self, spark: SparkSession, folder: str, input_dir: str | None = None
    ) -> None:
        """Open a warehouse or a plain folder of input tables."""
        self.spark = spark
        self._datasets = DatasetStore(spark, folder, _PARQUET_OPTIONS)
        self.input_dir = str(
            input_dir or self._datasets.properties.get("input_dir", folder)
        )
        self._scans: dict[str, DataFrame] = {}
        self._notes: dict[str, str] = {}
        self._scratch: ScratchDir | None = None

    @classmethod
    def for_job(
        cls, spark: SparkSession, data_dir: str, warehouse_dir: str | None
    ) -> Warehouse:
        """Open the warehouse in either directory, or create one in the shared scratch folder."""
        source = cls(spark, data_dir)
        if not source.version:
            return cls(
                spark, warehouse_dir or new_scratch_path(spark, "warehouse"), data_dir
            )
        folders = {
            Folder(spark, path).absolute_path
            for path in (data_dir, warehouse_dir)
            if path
        }
        if len(folders) > 1:
            raise ValueError(
                f"{data_dir} is a warehouse itself and can't be the input of another"
            )
        return source

    @property
    def folder(self) -> str:
        return self._datasets.root

    @property
    def version(self) -> int:
        """The number of commits included in this snapshot."""
        return self._datasets.version

    @property
    def own_folders(self) -> list[str]:
        """The folders written by this instance, committed or not."""
        return self._datasets.own_folders

    @property
    def commit_pattern(self) -> str:
        """A glob matching one manifest file per commit, for streams to watch."""
        return self._datasets.manifest_pattern

    @property
    def deals(self) -> DataFrame:
        return self.read("tender_results")

    @property
    def companies(self) -> DataFrame:
        return self.read("companies")

    @cached_property
    def keywords(self) -> Keywords:
        return Keywords.from_table(self.read("keyword_lists"))

    @cached_property
    def regions(self) -> Regions:
        return Regions.from_table(self.read("region_spellings"))

    @cached_property
    def categories(self) -> Categories:
        return Categories.from_table(self.read("rating_categories"))

    def has_written(self, name: str) -> bool:
        return name in self._datasets.names

    def read(self, name: str, *, optional: bool = False) -> DataFrame:
        """Read a table's current snapshot. Later writes don't affect the returned DataFrame."""
        if name not in self._scans:
            if self.has_written(name):
                self._scans[name] = self._datasets.read(name)
            else:
                self._scans[name] = self.read_input(name, optional=optional)
        return self._scans[name]

    def read_keys(self, name: str, keys_df: DataFrame, *, since: int = 0) -> DataFrame:
        """Read a superset of the rows that match the keys and were written after version ``since``.

        Other buckets are pruned before file listing. If the table is sorted by id, ids outside
        the key ranges are skipped.
        """
        if not self.has_written(name):
            return self.read(name)
        table = TABLES[name]
        buckets = _get_bucket_count(self._datasets.folders(name))
        in_bucket = _build_partition_filter(
            keys_df, _get_partition_columns(replace(table, split_by=None), buckets)
        )
        df = self._datasets.read(
            name, lambda part: written_in(part) > since and in_bucket(part)
        )
        return df.filter(_build_key_range_filter(table, keys_df))

    def read_since(self, name: str, version: int) -> DataFrame:
        """Read a superset of a written table's rows inserted or updated after ``version``."""
        return self._datasets.read(name, lambda folder: written_in(folder) > version)

    def last_change(self, name: str) -> int:
        """Return the last version that wrote rows to a table, including this job's; 0 if none."""
        return max(map(written_in, self._datasets.folders(name)), default=0)

    def is_all_written_after(self, name: str, version: int) -> bool:
        return min(map(written_in, self._datasets.folders(name)), default=0) > version

    def noted(self, key: str) -> str | None:
        return self._notes.get(key, self._datasets.properties.get(key))

    def note(self, key: str, value: str) -> None:
        """Set a metadata property, persisted with the next commit and kept until overwritten."""
        self._notes[key] = value

    def has_input(self, name: str) -> bool:
        return Folder(self.spark, self.input_dir).has(f"{name}.parquet")

    def read_input(self, name: str, *, optional: bool = False) -> DataFrame:
        """Read a table from the input folder. A missing ``optional`` table is read as empty."""
        table = TABLES[name]
        if (optional or table.starts_empty) and not self.has_input(name):
            return self.no_rows(name)
        return self.spark.read.schema(table.ddl).parquet(
            f"{self.input_dir}/{name}.parquet"
        )

    def no_rows(self, name: str) -> DataFrame:
        return no_rows(self.spark, StructType.fromDDL(TABLES[name].ddl))

    def replace(self, name: str, df: DataFrame) -> None:
        """Start a full overwrite of a table. Its current size determines the bucket count."""
        self._write(name, df, self._buckets_for(name), replaces=None)

    def update(self, name: str, affected_df: DataFrame, transform: Transform) -> None:
        """Start rewriting only the month and bucket partitions affected by a change.

        ``affected_df`` holds the old and new values of the date and bucketing key for changed
        rows, where the table is partitioned by them. The whole table is rewritten if it isn't
        partitioned yet, or if it has doubled since its last full write and needs more buckets.
        """
        folders = self._datasets.folders(name)
        buckets = _get_bucket_count(folders)
        partition_columns = _get_partition_columns(TABLES[name], buckets)
        if not (partition_columns and folders) or self._has_outgrown(name, buckets):
            self.replace(name, transform(self.read(name)))
        elif not affected_df.select(*partition_columns.values()).isEmpty():
            is_affected = _build_partition_filter(affected_df, partition_columns)
            updated_df = transform(self._datasets.read(name, is_affected))
            self._write(
                name, updated_df, buckets, replaces=set(filter(is_affected, folders))
            )

    def merge(
        self,
        name: str,
        changes_df: DataFrame,
        key_columns: list[str],
        transform: Transform,
        post_merge: PostMergeStep | None = None,
    ) -> None:
        """Start a merge that rewrites only the parts containing a changed key and appends new rows.

        ``changes_df`` holds the ``key_columns`` and, as in ``update``, the columns the table is
        partitioned by, with their stored values for existing rows. ``transform`` receives a
        superset of the stored rows with those keys and returns their replacements plus the new
        rows. For large tables, the remaining rows in those parts are copied without a shuffle
        unless small files need compaction.
        """
        table = TABLES[name]
        folders = self._datasets.folders(name)
        buckets = _get_bucket_count(folders)
        keys_df = changes_df.select(key_columns)
        post_merge = post_merge or PostMergeStep(lambda df: df, F.lit(False))
        if not folders or self._has_outgrown(name, buckets):
            affected_df, unaffected_df = split_by_keys(self.read(name), keys_df)
            self.replace(
                name,
                post_merge.apply(union_all([transform(affected_df), unaffected_df])),
            )
        elif not changes_df.isEmpty():
            candidate_parts = list(
                filter(
                    _build_partition_filter(
                        changes_df, _get_partition_columns(table, buckets)
                    ),
                    folders,
                )
            )
            in_key_range = _build_key_range_filter(table, changes_df)
            parts = self._crowding(name) | self._datasets.folders_with(
                name,
                candidate_parts,
                lambda df: df.filter(in_key_range).join(
                    keys_df, key_columns, "left_semi"
                ),
            )
            existing_df = self._datasets.read(name, lambda part: part in parts)
            affected_df, unaffected_df = split_by_keys(existing_df, keys_df)
            needs_shuffle = post_merge.is_due.eqNullSafe(True) | F.lit(
                _needs_compaction(existing_df, len(parts))
            )
            merged_df = post_merge.apply(
                union_all([transform(affected_df), unaffected_df.filter(needs_shuffle)])
            )
            self._write(
                name,
                merged_df,
                buckets,
                replaces=parts,
                in_place=unaffected_df.filter(~needs_shuffle),
            )

    def append(self, name: str, df: DataFrame) -> None:
        """Start appending rows to an unpartitioned table.

        Once it has too many parts, the smaller half of them is compacted into the new part.
        """
        if parts_to_compact := self._crowding(name):
            small_parts_df = self._datasets.read(
                name, lambda part: part in parts_to_compact
            )
            df = small_parts_df.unionByName(df, allowMissingColumns=True)
        self._write(name, df, buckets=1, replaces=parts_to_compact)

    def report(self, name: str, df: DataFrame) -> None:
        """Start writing a job's run report as a table, overwriting the previous one."""
        self._datasets.write(name, df)
        self._scans.pop(name, None)

    def commit(self) -> None:
        """Wait for pending writes and publish them atomically."""
        input_dir = Folder(self.spark, self.input_dir).absolute_path
        self._datasets.commit(input_dir=input_dir, **self._notes)

    def roll_back(self) -> None:
        """Discard all uncommitted writes."""
        self._datasets.roll_back()
        self._scans.clear()
        self._notes.clear()

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame so that several steps of this job can reuse it."""
        self._scratch = self._scratch or ScratchDir(self.spark, _PARQUET_OPTIONS)
        return self._scratch.stage(df)

    def discard_staged(self) -> None:
        """Delete the data written by ``stage``; intended for applications that run many loads."""
        if self._scratch:
            self._scratch.discard()
            self._scratch = None

    def _crowding(self, name: str) -> set[str]:
        """Select parts to compact: the smaller half in each partition that has too many."""
        parts_by_partition = defaultdict(list)
        for part in self._datasets.folders(name):
            parts_by_partition[part.partition("/")[2]].append(part)
        get_size = Folder(self.spark, f"{self.folder}/{name}").size
        return {
            part
            for parts in parts_by_partition.values()
            if len(parts) >= MAX_APPENDED_PARTS
            for part in sorted(parts, key=get_size)[: len(parts) // 2 + 1]
        }

    def _size(self, name: str) -> int:
        if self.has_written(name):
            return self._datasets.size(name)
        return input_bytes(self.read(name, optional=True))

    def _has_outgrown(self, name: str, buckets: int) -> bool:
        has_doubled = self._size(name) >= 2 * self._datasets.first_bytes(name)
        return has_doubled and self._buckets_for(name) > buckets

    def _buckets_for(self, name: str) -> int:
        table = TABLES[name]
        size_bytes = self._size(name) if table.hashed_by else 0
        return (
            size_bytes
            // (BUCKET_BYTES * (_TYPICAL_MONTH_COUNT if table.split_by else 1))
            + 1
        )

    def _write(
        self,
        name: str,
        df: DataFrame,
        buckets: int,
        replaces: Collection[str] | None,
        in_place: DataFrame | None = None,
    ) -> None:
        """Start a write. ``in_place`` adds already partitioned rows, which skip the shuffle."""
        table = TABLES[name]
        df = _cast_to_table_schema(table, df)
        partition_columns = _get_partition_columns(table, buckets)
        if partition_columns:
            # Rebalancing coalesces a small partition into one file and splits a large one up.
            df = df.withColumns(partition_columns).hint("rebalance", *partition_columns)
        if in_place is not None:
            df = df.union(
                _cast_to_table_schema(table, in_place).withColumns(partition_columns)
            )
        if table.sorted_by:
            df = df.sortWithinPartitions(*partition_columns, table.sorted_by)
        self._datasets.write(name, df, list(partition_columns), replaces)
        self._scans.pop(name, None)
