from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tendermart.session import build_session
from tests.tables import generate_messy_tables, write_tables


@pytest.fixture(scope="session")
def spark():
    spark_conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    (data_dir / "responses" / "deal_pages").mkdir(parents=True)
    return write_tables(data_dir)


@pytest.fixture
def warehouse_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def written_plans(monkeypatch) -> list[DataFrame]:
    """Record every DataFrame that is staged or written as Parquet during the test."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, *args, **kwargs) -> None:
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_dfs


@pytest.fixture
def run_plans(spark, written_plans, monkeypatch) -> list[DataFrame]:
    """Extend ``written_plans`` to also record DataFrames on ``collect`` and ``isEmpty`` calls."""
    dataframe_cls = type(spark.range(0))

    def make_spy(action):
        def action_spy(df: DataFrame):
            written_plans.append(df)
            return action(df)

        return action_spy

    for action_name in ("collect", "isEmpty"):
        monkeypatch.setattr(
            dataframe_cls, action_name, make_spy(getattr(dataframe_cls, action_name))
        )
    return written_plans


@pytest.fixture
def set_conf(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(set_conf):
    """Disable size-based broadcast joins to simulate large tables."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")
