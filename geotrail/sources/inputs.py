"""Definitions of the input tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from geotrail.sources import schemas
from geotrail.sources.files import read_table


@dataclass(frozen=True)
class InputTable:
    """A Parquet file or dataset stored as ``<name>.parquet`` in a data directory."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_table(spark, self.path(data_dir), self.schema)


EVENTS = InputTable("geo_events", schemas.EVENTS)
RESENT_EVENTS = InputTable("resent_events", schemas.RESENT_EVENTS)
FEED_LINES = InputTable("feed_lines", schemas.FEED_LINES)
CITIES = InputTable("cities", schemas.CITIES)
CITY_UPDATES = InputTable("city_updates", schemas.CITY_UPDATES)
DISTRICTS = InputTable("districts", schemas.DISTRICTS)
