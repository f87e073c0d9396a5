from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from reelmood.runtime import run_concurrently
from tests import made_up

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        # Retry failed tasks once, to mimic task retries on a cluster.
        SparkSession.builder.master("local[*, 2]")
        .appName("reelmood-tests")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        # Use a non-UTC zone with DST transitions to catch time-zone-dependent results.
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _supplied_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _supplied_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _supplied_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Edge-case tables with nulls, duplicates, ties and corrupt files."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def tiny_dir(tmp_path_factory) -> str:
    """A five-film dataset, small enough to compute expected results by hand."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("tiny"), made_up.make_tiny_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """A dataset with a saved model and all other tables empty."""
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def on_all_tables(spark, small_dir, odd_dir, empty_dir):
    """Run a query on every `data_dir` concurrently, since tiny jobs spend most of their time waiting."""

    def run(query) -> dict[str, pa.Table]:
        def collect_result(input_dir: str) -> pa.Table:
            return query(spark, input_dir).toArrow()

        input_dirs = [small_dir, odd_dir, empty_dir]
        results = run_concurrently(
            spark, (partial(collect_result, input_dir) for input_dir in input_dirs)
        )
        return dict(zip(input_dirs, results, strict=True))

    return run


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    previous_values = []

    def set_conf(options: dict[str, str]) -> None:
        for name, value in options.items():
            previous_values.append((name, spark.conf.get(name)))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(previous_values):
        spark.conf.set(name, value)
