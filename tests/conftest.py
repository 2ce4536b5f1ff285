"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from marketloom.models.staging import Staging
from marketloom.session import build_session
from tests.marketplace import generate_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with daylight saving time to expose results that depend on the session zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def own_database(request) -> None:
    """Use one database per test: publishing the same table name from two directories would fail."""
    if "spark" in request.fixturenames:
        session = request.getfixturevalue("spark")
        database = f"test_{uuid.uuid4().hex}"
        session.sql(f"CREATE DATABASE {database}")
        session.catalog.setCurrentDatabase(database)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Override a Spark config value for the duration of a test."""
    with ExitStack() as cleanup:

        def set_conf(key: str, value: object) -> None:
            previous_value = spark.conf.get(key, None)
            if previous_value is None:
                cleanup.callback(spark.conf.unset, key)
            else:
                cleanup.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, str(value))

        yield set_conf


@pytest.fixture
def scans_of(spark, monkeypatch) -> Callable[..., list[int]]:
    """Return a function that runs a job and counts the planned file scans of each given table."""
    scanned_paths: list[str] = []

    def patch_action(cls: type, method_name: str) -> None:
        action = getattr(cls, method_name)

        def record_scans(self, *args, **kwargs):
            df = self._df if cls is DataFrameWriter else self
            leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
            for leaf in map(leaves.apply, range(leaves.size())):
                if leaf.nodeName() == "LogicalRelation":
                    scanned_paths.append(
                        leaf.relation().location().rootPaths().head().toString()
                    )
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, record_scans)

    def count_scans(job: Callable[[], object], *tables: str) -> list[int]:
        scanned_paths.clear()
        job()
        path_parts = [
            path.removesuffix(".parquet").split("/") for path in scanned_paths
        ]
        return [sum(table in parts for parts in path_parts) for table in tables]

    patch_action(DataFrameWriter, "parquet")
    for method_name in ("checkpoint", "collect", "count", "isEmpty"):
        patch_action(type(spark.range(0)), method_name)
    return count_scans


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder_of(tmp_path_factory) -> Callable[..., str]:
    """Create a data directory from rows keyed by table name; all other tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture
def staging_of(spark, folder_of) -> Callable[..., Staging]:
    """Create a data directory with ``folder_of`` and open it as a ``Staging`` instance."""
    return lambda **tables: Staging.open(spark, folder_of(**tables))
