"""Data quality checks on raw events: row validation for the marts, and late-arrival profiling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotrail.functions.fields import (
    KNOWN_EVENT_TYPES,
    MESSAGE,
    SUBSCRIPTION,
    actor,
    event_time,
    is_event_type,
)
from geotrail.functions.geo import has_valid_coordinates
from geotrail.functions.times import utc_day
from geotrail.operators.events import flatten_event, nest_event
from geotrail.periods import collect_distinct_dates
from geotrail.sources import schemas
from geotrail.sources.files import read_table
from geotrail.sources.period_table import PeriodTable

_OK = "ok"


def verdict() -> Column:
    """Return the first validation failure that excludes a raw event from the marts, or 'ok'."""
    return (
        F.when(~is_event_type(*KNOWN_EVENT_TYPES), "unknown_type")
        .when(actor().isNull(), "no_actor")
        .when(event_time().isNull(), "no_time")
        .when(
            is_event_type(MESSAGE) & ~has_valid_coordinates().eqNullSafe(True),
            "no_position",
        )
        .when(
            is_event_type(SUBSCRIPTION) & F.col("event.subscription_channel").isNull(),
            "no_channel",
        )
        .otherwise(_OK)
    )


def validate_events(
    spark: SparkSession, raw_path: str, clean_path: str, quarantine_path: str
) -> DataFrame:
    """Write deduplicated valid rows, quarantine the rest as is, and count both per date, event type and verdict."""
    events = read_table(spark, raw_path, schemas.EVENTS)
    validated = events.withColumn("verdict", verdict())
    dates = collect_distinct_dates(events)
    # The clean table stores each row's occurrence count. Readers using the event schema do not see that column.
    clean = PeriodTable(spark, clean_path, f"{schemas.EVENTS}, copies bigint", "date")
    quarantine = PeriodTable(
        spark, quarantine_path, f"{schemas.EVENTS}, verdict string", "date"
    )
    clean.replace(
        _count_duplicates(validated.where(F.col("verdict") == _OK).drop("verdict")),
        dates,
    )
    quarantine.replace(validated.where(F.col("verdict") != _OK), dates)

    deduplicated = (
        clean.read(dates)
        .withColumn("verdict", F.lit(_OK))
        .unionByName(_count_duplicates(quarantine.read(dates)))
    )
    return deduplicated.groupBy("date", "event_type", "verdict").agg(
        F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows")
    )


def compute_arrival_lags(events: DataFrame) -> DataFrame:
    """Count rows per event type and arrival lag in days, with the cumulative share received by each lag."""
    lag_groups = events.groupBy(
        "event_type", F.datediff("date", utc_day(event_time())).alias("lag_days")
    )
    known_lag_count = F.sum(F.when(F.col("lag_days").isNotNull(), F.col("row_count")))
    type_window = Window.partitionBy("event_type")
    share = known_lag_count.over(
        type_window.orderBy(F.asc_nulls_first("lag_days"))
    ) / known_lag_count.over(type_window)
    return lag_groups.agg(F.count("*").alias("row_count")).withColumn(
        "cumulative_share", share
    )


def _count_duplicates(events: DataFrame) -> DataFrame:
    flattened = flatten_event(events)
    return nest_event(
        flattened.groupBy(flattened.columns).agg(F.count("*").alias("copies"))
    )
