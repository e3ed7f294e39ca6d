"""Helpers to inspect query plans and compare results across engines, ignoring row order."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from tendermart.sources.schemas import TABLES
from tendermart.sql_statements import load_duckdb_statements

STATEMENTS = load_duckdb_statements()
_SUBQUERIES = {
    name: f"({sql})"
    for name, sql in load_duckdb_statements(building_blocks=True).items()
}

# JSON columns are normalized before comparison, since formatting and key order may differ.
_JSON_COLUMNS = {"raw_text", "categories_json", "indicators_json"}


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _walk_plan(plan) -> Iterator:
    if plan.nodeName() == "AdaptiveSparkPlan":
        plan = plan.initialPlan()
    yield plan
    for child_index in range(plan.children().size()):
        yield from _walk_plan(plan.children().apply(child_index))


def _find_plan_nodes(dfs: Iterable[DataFrame], name_prefix: str) -> list:
    plans = (df._jdf.queryExecution().executedPlan() for df in dfs)
    return [
        node
        for plan in plans
        for node in _walk_plan(plan)
        if node.nodeName().startswith(name_prefix)
    ]


def get_shuffled_columns(dfs: Iterable[DataFrame]) -> set[str]:
    return {
        name
        for node in _find_plan_nodes(dfs, "Exchange")
        for name in node.schema().fieldNames()
    }


def get_max_rows_scanned(
    dfs: Iterable[DataFrame], path_substring: str, column: str | None = None
) -> int:
    """Return the maximum row count of any scan of matching files, after Parquet data skipping.

    If ``column`` is given, only scans that read it are considered.
    """
    row_counts = [0]
    matching_dfs = [
        df for df in dfs if any(path_substring in f for f in df.inputFiles())
    ]
    for scan in _find_plan_nodes(matching_dfs, "Scan parquet"):
        files = scan.relation().inputFiles()
        if any(path_substring in file for file in files) and column in (
            None,
            *scan.schema().names(),
        ):
            output_rows_metric = scan.metrics().apply("numOutputRows")
            output_rows_metric.reset()
            (
                scan.executeColumnar() if scan.supportsColumnar() else scan.execute()
            ).count()
            row_counts.append(output_rows_metric.value())
    return max(row_counts)


def collect_by_key(df: DataFrame, *key_columns: str) -> dict:
    """Collect rows into a dict by a unique key. A single-column key is not wrapped in a tuple."""
    rows = collect_rows(df)
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[k] for k in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_columns} is not unique"
    return rows_by_key


class DuckDBOracle:
    """Runs the library's SQL statements against the input tables in an in-memory DuckDB."""

    def __init__(self, data_dir: str | Path) -> None:
        self._connection = duckdb.connect()
        self._connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in TABLES:
                files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
                self.replace(table_path.stem, f"FROM read_parquet('{files}')")

    def replace(self, table: str, sql: str) -> None:
        """Create or replace a table from a query; ``{name}`` expands to the named statement."""
        self._connection.execute(
            f"CREATE OR REPLACE TABLE {table} AS {sql.format_map(_SUBQUERIES)}"
        )

    def rows(self, sql: str) -> list[dict]:
        result = self._connection.execute(sql.format_map(_SUBQUERIES))
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]

    def result_of(self, name: str) -> list[dict]:
        return self.rows(f"FROM {{{name}}}")


def _to_hashable(column: str, value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list):
        return tuple(_to_hashable(column, item) for item in value)
    if column in _JSON_COLUMNS and value is not None:
        try:
            return json.dumps(json.loads(value), sort_keys=True)
        except ValueError:
            return value
    return value


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows are equal in any order, with a small relative tolerance for floats."""
    if actual and expected:
        assert list(actual[0]) == list(expected[0])

    def split_floats(row: dict) -> tuple[tuple, tuple]:
        exact_values = tuple(
            float if isinstance(v, float) else _to_hashable(c, v)
            for c, v in row.items()
        )
        return exact_values, tuple(
            value for value in row.values() if isinstance(value, float)
        )

    actual_split = [split_floats(row) for row in actual]
    expected_split = [split_floats(row) for row in expected]
    actual_counts = Counter(e for e, _ in actual_split)
    expected_counts = Counter(e for e, _ in expected_split)
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} surplus rows, such as {sorted(unexpected, key=repr)[:2]};"
        f" {len(missing)} missing, such as {sorted(missing, key=repr)[:2]}"
    )
    sort_order = {exact_values: i for i, exact_values in enumerate(actual_counts)}
    pairs = zip(
        *(
            sorted(rows, key=lambda row: (sort_order[row[0]], row[1]))
            for rows in (actual_split, expected_split)
        )
    )
    for (exact_values, actual_floats), (_, expected_floats) in pairs:
        assert actual_floats == expected_floats or actual_floats == pytest.approx(
            expected_floats, rel=1e-11
        ), exact_values
