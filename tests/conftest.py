"""Shared fixtures for the Spark session and test datasets."""

import io
import os
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import redirect_stdout
from itertools import count

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from geotrail.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.rows import write_tables
from tests.sessions import LOW_THRESHOLDS, TEST_SETTINGS


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Collected timestamps are converted to the Python process's time zone.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session("geotrail tests", TEST_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_lake() -> str:
    """Return the path to a dataset of about 30,000 events."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium_lake() -> str:
    """Return the path to a dataset of about 300,000 events, enough to measure model and estimate accuracy."""
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_lake(spark, tmp_path_factory) -> str:
    """Write a few thousand rows with many ties, nulls, duplicates and extreme values, and return the dataset path."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def tables(spark, tmp_path) -> Callable[..., str]:
    """Return a factory that writes rows to a new directory of input tables and returns its path."""
    counter = count()
    return lambda *events, **other_tables: write_tables(
        tmp_path / f"input-{next(counter)}", geo_events=events, **other_tables
    )


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark settings for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def low_limits(configure) -> None:
    for key, value in LOW_THRESHOLDS.items():
        configure(key, value)


@pytest.fixture
def written_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []
    df_class = type(spark.range(0))
    stdout_lock = threading.Lock()
    original_write = df_class.write.fget

    def explain_and_write(df: DataFrame) -> DataFrameWriter:
        with stdout_lock, redirect_stdout(io.StringIO()) as buffer:
            df.explain()
        plans.append(buffer.getvalue())
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(explain_and_write))
    return plans


def _get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
