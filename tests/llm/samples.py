"""Small test datasets and helpers for the training-data operators. All text is synthetic."""

from __future__ import annotations

import os
import random
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendermart.llm.tasks import ddl_to_arrow_schema

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "key",
    "doc",
    "size",
    "count",
    "score",
    "start",
    "bucket",
    "digest",
    "ids",
    "slot",
)

SYLLABLES = {
    "en": "the ing tion sh wh ly ble and ou ea".split(),
    "de": "sch ung keit ein ver tz pf ü ä ich".split(),
    "fr": "eau oi è é ment que eux ç ier ai".split(),
}


def table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding dummy columns to expose column name collisions."""
    arrow_schema = ddl_to_arrow_schema(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = {
        name: F.lit("other")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in arrow_schema.names
    }
    return spark.createDataFrame(arrow_table).withColumns(extra_columns)


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(tuple(row) for row in df.collect())


def generate_text(rng: random.Random, words: int, language: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )


def get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def run_duckdb_query(sql: str, data_dir: str, *table_names: str) -> Counter:
    with duckdb.connect() as connection:
        for name in table_names:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return Counter(connection.sql(sql).fetchall())
