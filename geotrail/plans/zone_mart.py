"""The zone mart: messages, reactions, subscriptions and new users per zone, by week and by month."""

import datetime as dt
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotrail.functions.fields import (
    MESSAGE,
    REACTION,
    SUBSCRIPTION,
    count_by_type,
    is_event_type,
)
from geotrail.functions.times import month_start, asc_nulls_first_key, week_start
from geotrail.operators.events import parse_events
from geotrail.periods import Day, group_by_month, parse_month
from geotrail.sources.layers import event_layer, located_layer, zone_mart_table

_MEASURES = (REACTION, SUBSCRIPTION, MESSAGE, "user")


def zone_mart(events: DataFrame, located: DataFrame) -> DataFrame:
    """Filter ``compute_weighted_totals`` to the weeks in which a zone has a reaction or a subscription."""
    return compute_weighted_totals(events, located).where(
        (F.col("week_reaction") > 0) | (F.col("week_subscription") > 0)
    )


def compute_weighted_totals(events: DataFrame, located: DataFrame) -> DataFrame:
    """Compute weighted totals for every zone, month and week in the input that has a message.

    A user's R reactions on a day contribute R * R * M to a zone where they sent M messages that day. Subscriptions
    are weighted the same way. A user counts as new in the zone and week of their first message of the month.
    """
    return _build_mart(events, located, lambda count: count * count * F.col("message"))


def exact_zone_mart(events: DataFrame, located: DataFrame) -> DataFrame:
    """Build the unweighted mart, including weeks that have only messages.

    Each reaction and subscription is counted once, in the zone of the user's last message that day.
    """
    return _build_mart(
        events, located, lambda count: F.when(F.col("ends_the_day"), count).otherwise(0)
    )


def build_zone_mart_month(
    spark: SparkSession, month: Day, events_path: str, located_path: str, mart_path: str
) -> None:
    """Build and overwrite one month of the weighted zone mart. ``month`` can be any date in that month."""
    write_zone_mart(spark, [parse_month(month)], events_path, located_path, mart_path)


def build_exact_zone_mart_month(
    spark: SparkSession, month: Day, events_path: str, located_path: str, mart_path: str
) -> None:
    """Build and overwrite one month of the unweighted zone mart, which counts each event once."""
    write_zone_mart(
        spark,
        [parse_month(month)],
        events_path,
        located_path,
        mart_path,
        exact_zone_mart,
    )


def complete_zone_mart(
    spark: SparkSession,
    months: Iterable[dt.date],
    events_path: str,
    located_path: str,
    mart_path: str,
) -> None:
    """Rebuild any of the given months that are incomplete or older than one of their located partitions."""
    finished_at = located_layer(spark, located_path).finished()
    updated_at = {
        month: max(finished_at[date] for date in dates)
        for month, dates in group_by_month(finished_at).items()
    }
    if pending := zone_mart_table(spark, mart_path).pending(months, updated_at):
        write_zone_mart(spark, pending, events_path, located_path, mart_path)


def write_zone_mart(
    spark: SparkSession,
    months: Sequence[dt.date],
    events_path: str,
    located_path: str,
    mart_path: str,
    build: Callable[[DataFrame, DataFrame], DataFrame] = zone_mart,
) -> None:
    """Overwrite the given months. Any of their dates present in either layer must be complete in both."""
    events = event_layer(spark, events_path)
    located = located_layer(spark, located_path)
    dates = [
        date
        for date in {*events.periods(), *located.periods()}
        if parse_month(date) in months
    ]
    zone_mart_table(spark, mart_path).replace(
        build(events.read(dates), located.read(dates)), months
    )


def _build_mart(
    events: DataFrame, located: DataFrame, attribution_fn: Callable[[Column], Column]
) -> DataFrame:
    """Roll up visits by week and month. ``attribution_fn`` maps a user's daily count to the amount for one visit."""
    weekly_totals = (
        _aggregate_visits(events, located)
        .withColumns(
            {
                event_type: attribution_fn(F.col(event_type))
                for event_type in (REACTION, SUBSCRIPTION)
            }
        )
        .groupBy(
            "zone_id",
            week_start("date").alias("week"),
            month_start("date").alias("month"),
        )
        .agg(*(F.sum(measure).alias(f"week_{measure}") for measure in _MEASURES))
    )
    month_window = Window.partitionBy("zone_id", "month")
    totals = []
    for measure in _MEASURES:
        totals += [
            F.sum(f"week_{measure}").over(month_window).alias(f"month_{measure}"),
            f"week_{measure}",
        ]
    return weekly_totals.select("zone_id", "week", "month", *totals)


def _aggregate_visits(events: DataFrame, located: DataFrame) -> DataFrame:
    """Count messages per user, date and zone, and add the user's daily reaction and subscription totals.

    ``user`` is 1 for a user's first visit of the month, and ``ends_the_day`` flags their last visit of the day.
    Reactions and subscriptions get a null zone, so both inputs share one aggregation and one window, whose
    partition size is bounded by the number of days in the month and the number of cities.
    """
    messages = located.select(
        "user_id", "date", F.lit(MESSAGE), "city_id", asc_nulls_first_key("message_ts")
    )
    other_events = parse_events(
        events.where(is_event_type(REACTION, SUBSCRIPTION))
    ).select("user_id", "date", "event_type")
    visits = (
        messages.toDF(*other_events.columns, "zone_id", "time")
        .unionByName(other_events, allowMissingColumns=True)
        .groupBy("user_id", "date", "zone_id")
        .agg(
            *count_by_type("{}"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
    base_window = Window.partitionBy("user_id", "month").orderBy("date")
    day_window = base_window.rangeBetween(Window.currentRow, Window.currentRow)
    month_window = base_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    visit_start = F.when(F.col("zone_id").isNotNull(), F.struct("first_time", "date"))
    window_columns = {
        event_type: F.sum(event_type).over(day_window)
        for event_type in (REACTION, SUBSCRIPTION)
    }
    window_columns["user"] = (
        visit_start == F.min(visit_start).over(month_window)
    ).cast("bigint")
    window_columns["ends_the_day"] = F.col("last_time") == F.max("last_time").over(
        day_window
    )
    return (
        visits.withColumn("month", month_start("date"))
        .withColumns(window_columns)
        .where(F.col("zone_id").isNotNull())
    )
