"""Shared fixtures, including the session-scoped SparkSession and input data folders."""

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import urlparse

import pyarrow.dataset as ds
import pytest
from pyspark.sql import DataFrameWriter

from allotra import session_builder, staging
from allotra.operators import admission, skew, turns
from tests.messy import generate_messy_tables
from tests.support import write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Disable the optimizing JIT compiler: its overhead outweighs the gain on tiny inputs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = (
        session_builder("tests").master("local[*]").config(map=settings).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def setting(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(monkeypatch, setting):
    """Force large-input code paths (many blocks, slices and shuffles) on a few hundred rows."""
    monkeypatch.setattr(admission, "LEAST_LOTS_PER_TASK", 20)
    monkeypatch.setattr(turns, "PARTIES_PER_BLOCK", 8)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 3)
    monkeypatch.setattr(staging, "BROADCAST_BYTES", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def rows_written(monkeypatch):
    """Record the row count of each Parquet table that Spark writes during the test."""
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path, **options):
        original_write(writer, path, **options)
        row_counts.append(ds.dataset(urlparse(path).path).count_rows())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    return row_counts


@pytest.fixture(scope="session")
def finished_cases():
    return {}


@pytest.fixture
def side_by_side(request, finished_cases):
    """Apply a function to this case's ``name``, running the test's selected cases concurrently.

    Queries on tiny tables are dominated by single-threaded planning, so several can run at once.
    """

    def run_case(func):
        if request.node not in finished_cases:
            with ThreadPoolExecutor(6) as pool:
                for case in request.session.items:
                    if case.function is request.function:
                        finished_cases[case] = pool.submit(
                            func, case.callspec.params["name"]
                        )
        return finished_cases[request.node].result()

    return run_case


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("messy"), generate_messy_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_folder(tmp_path_factory.mktemp("empty"), {})
