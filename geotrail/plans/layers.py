"""Load the operational layer from raw events, and the located layer from the operational layer.

``erased_path`` points to a table of users who have been erased from the lake; if given, loads exclude them.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.operators.cities import Cities
from geotrail.operators.erased import exclude_erased_users
from geotrail.operators.located import to_layer_schema, locate_messages_with_distance
from geotrail.periods import Day, date_range, parse_date
from geotrail.session import NO_SHUFFLE_COPY_SETTINGS, with_settings
from geotrail.settings import ROWS_PER_FILE
from geotrail.sources import schemas
from geotrail.sources.files import Folder, read_table
from geotrail.sources.layers import event_layer, located_layer


def load_events_day(
    spark: SparkSession,
    date: Day,
    raw_path: str,
    events_path: str,
    erased_path: str | None = None,
) -> None:
    """Overwrite one day of the operational layer with its raw events, unchanged except for erased users."""
    write_events(spark, [parse_date(date)], raw_path, events_path, erased_path)


def locate_day(
    spark: SparkSession,
    date: Day,
    events_path: str,
    cities_path: str,
    located_path: str,
) -> None:
    """Assign the nearest city to each message of one loaded day, overwriting that day of the located layer."""
    dates = [parse_date(date)]
    cities = Cities.read(spark, cities_path)
    write_located(
        event_layer(spark, events_path).read(dates), cities, dates, located_path
    )


def catch_up_layers(
    spark: SparkSession,
    first_date: Day,
    last_date: Day,
    raw_path: str,
    events_path: str,
    cities_path: str,
    located_path: str,
    erased_path: str | None = None,
) -> None:
    """Backfill both layers for every pending day in a range. Safe to rerun after an interruption."""
    dates = date_range(first_date, last_date)
    complete_layers(
        spark,
        dates,
        raw_path,
        events_path,
        Cities.read(spark, cities_path),
        located_path,
        erased_path,
    )


def complete_layers(
    spark: SparkSession,
    dates: Sequence[dt.date],
    raw_path: str,
    events_path: str,
    cities: Cities,
    located_path: str,
    erased_path: str | None = None,
) -> None:
    """Bring both layers up to date for the given dates, batching all pending dates into one write per layer."""
    events = event_layer(spark, events_path)
    if dates_to_load := events.pending(dates):
        write_events(spark, dates_to_load, raw_path, events_path, erased_path)
    if dates_to_locate := located_layer(spark, located_path).pending(
        dates, events.finished()
    ):
        write_located(
            events.read(dates_to_locate), cities, dates_to_locate, located_path
        )


def write_events(
    spark: SparkSession,
    dates: Sequence[dt.date],
    raw_path: str,
    events_path: str,
    erased_path: str | None = None,
) -> None:
    """Overwrite the given date partitions of the operational layer with their raw rows.

    If the raw data is partitioned into ``date=D`` directories, only the requested ones are listed. Rows are
    shuffled only if keeping their existing partitioning would produce many small files.
    """
    partition_dirs = Folder(spark, raw_path).find("date=*")
    selected_dirs = (
        [name for date in dates if (name := f"date={date}") in partition_dirs]
        if partition_dirs
        else None
    )
    raw = read_table(
        with_settings(spark, NO_SHUFFLE_COPY_SETTINGS),
        raw_path,
        schemas.EVENTS,
        selected_dirs,
    )
    # Joining against a large table of erased users shuffles the rows, losing any existing clustering.
    is_clustered = erased_path is None and (
        bool(partition_dirs) or len(dates) == 1 or _is_clustered_by_date(raw, dates)
    )
    event_layer(spark, events_path).replace(
        exclude_erased_users(raw, erased_path), dates, is_clustered
    )


def write_located(
    events: DataFrame, cities: Cities, dates: Sequence[dt.date], located_path: str
) -> None:
    """Overwrite the given date partitions of the located layer with the located messages from ``events``."""
    located = locate_messages_with_distance(
        events.where(F.col("date").isin(list(dates))), cities
    )
    located_layer(events.sparkSession, located_path).replace(
        to_layer_schema(located, cities), dates
    )


def _is_clustered_by_date(raw: DataFrame, dates: Sequence[dt.date]) -> bool:
    """Return whether input partitions average enough rows per date to fill a file. Reads only the date column."""
    partition_counts = (
        raw.where(F.col("date").isin(list(dates)))
        .groupBy("date", F.spark_partition_id())
        .count()
    )
    return (partition_counts.agg(F.avg("count")).first()[0] or 0) >= ROWS_PER_FILE.of(
        raw.sparkSession
    )
