"""Users' last known locations and home cities."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrail.functions.fields import REACTION, SUBSCRIPTION, is_event_type
from geotrail.functions.times import local_time
from geotrail.operators.cities import Cities
from geotrail.operators.events import get_geotagged_messages, parse_events
from geotrail.operators.located import (
    HOME_DAYS,
    city_streaks,
    get_earliest_home_streaks,
    filter_home_streaks,
    with_last_seen,
    get_latest_home_streaks,
)
from geotrail.operators.ranking import first_per_key


def get_latest_daily_messages(located_df: DataFrame, cities: Cities) -> DataFrame:
    """Return the latest message per user and date, with its city and local time. Null timestamps rank last."""
    latest_df = first_per_key(
        located_df, ["user_id", "date"], [F.desc_nulls_last("message_ts")]
    )
    enriched_df = cities.attach(
        latest_df, F.col("city_name").alias("act_city"), "timezone"
    )
    return enriched_df.select(
        "user_id",
        "date",
        "message_ts",
        "city_id",
        "act_city",
        "timezone",
        local_time("message_ts").alias("local_time"),
    )


def get_current_homes(
    located_df: DataFrame, cities: Cities, home_days: int = HOME_DAYS
) -> DataFrame:
    """Return each user's latest streak of at least ``home_days`` days, with the city name."""
    return _with_home_city_name(
        get_latest_home_streaks(city_streaks(located_df), home_days), cities
    )


def get_first_homes(
    located_df: DataFrame, cities: Cities, home_days: int = HOME_DAYS
) -> DataFrame:
    """Return each user's earliest streak of at least ``home_days`` days. This is the home shown in the user mart."""
    return _with_home_city_name(
        get_earliest_home_streaks(city_streaks(located_df), home_days), cities
    )


def build_home_periods(
    located_df: DataFrame, cities: Cities, home_days: int = HOME_DAYS
) -> DataFrame:
    """Build each user's home history as validity periods. ``valid_to`` is exclusive, and null for the current home.

    A period starts on the day its streak reaches ``home_days``, so later dates never change an earlier start.
    """
    user_window = Window.partitionBy("user_id").orderBy("valid_from")
    periods_df = (
        filter_home_streaks(city_streaks(located_df), home_days)
        .groupBy("user_id", F.date_add("first_date", home_days - 1).alias("valid_from"))
        .agg(F.min("city_id").alias("city_id"))
        .withColumn("home_before", F.lag("city_id").over(user_window))
        .where(~F.col("city_id").eqNullSafe(F.col("home_before")))
        .withColumn("valid_to", F.lead("valid_from").over(user_window))
    )
    enriched_df = cities.attach(periods_df, F.col("city_name").alias("home_city"))
    return enriched_df.select(
        "user_id", "city_id", "home_city", "valid_from", "valid_to"
    )


def assign_events_to_last_zone(
    events_df: DataFrame, located_df: DataFrame
) -> DataFrame:
    """Enrich each reaction and subscription with the zone and time of its user's latest message as of the event."""
    parsed_df = parse_events(events_df.where(is_event_type(REACTION, SUBSCRIPTION)))
    valid_df = parsed_df.select("date", "event_type", "user_id", "event_ts").dropna()
    return with_last_seen(valid_df, "user_id", "event_ts", located_df).select(
        *valid_df.columns,
        F.col("last_seen.city_id").alias("zone_id"),
        "last_seen.message_ts"
    )


def count_messages_between_zones(
    events_df: DataFrame, located_df: DataFrame, cities: Cities
) -> DataFrame:
    """Count distinct personal messages by the sender's zone and the recipient's last known zone."""
    messages_df = (
        get_geotagged_messages(events_df)
        .where(
            F.col("message_ts").isNotNull()
            & (F.col("recipient_id") != F.col("user_id"))
        )
        .select("user_id", "recipient_id", "message_ts", "lat", "lon")
        .distinct()
    )
    from_zone = F.col("city_id").alias("from_zone_id")
    sent_df = cities.place(messages_df).select(
        "user_id", "recipient_id", "message_ts", from_zone
    )
    return (
        with_last_seen(sent_df, "recipient_id", "message_ts", located_df)
        .groupBy("from_zone_id", F.col("last_seen.city_id").alias("to_zone_id"))
        .agg(
            F.count("*").alias("message_count"),
            F.count_distinct("user_id", "recipient_id").alias("pair_count"),
        )
    )


def _with_home_city_name(homes_df: DataFrame, cities: Cities) -> DataFrame:
    enriched_df = cities.attach(homes_df, F.col("city_name").alias("home_city"))
    return enriched_df.select(
        "user_id", "city_id", "home_city", "first_date", "last_date", "days"
    )
