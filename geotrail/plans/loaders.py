"""Input loaders shared by the self-contained queries in every package."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from geotrail.operators.cities import Cities
from geotrail.operators.located import locate_messages
from geotrail.sources.inputs import CITIES, EVENTS
from geotrail.sources.scratch import stage

# Default reporting date for single-day queries.
DEFAULT_RUN_DATE = dt.date(2022, 2, 1)


def read_cities(spark: SparkSession, data_dir: str) -> Cities:
    """Read and validate the city dimension in ``data_dir``."""
    return Cities.read(spark, CITIES.path(data_dir))


def read_located_and_cities(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Cities]:
    """Return the located messages from the raw events in ``data_dir``, and the city dimension used to locate them."""
    cities = read_cities(spark, data_dir)
    return locate_messages(EVENTS.read(spark, data_dir), cities), cities


def read_located(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the located messages from the raw events in ``data_dir``."""
    return read_located_and_cities(spark, data_dir)[0]


def stage_located_and_cities(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Cities]:
    """Like ``read_located_and_cities``, but stage the messages for queries that read them several times."""
    located, cities = read_located_and_cities(spark, data_dir)
    return stage(located), cities
