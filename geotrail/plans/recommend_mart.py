"""Recommendation marts: candidate pairs who sent messages near each other, with the zone and local time."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.functions.geo import position_point
from geotrail.functions.times import desc_nulls_last_key, local_time, utc_day
from geotrail.operators.cities import Cities
from geotrail.operators.events import USER_PAIR, get_geotagged_messages
from geotrail.operators.ranking import first_per_key
from geotrail.operators.sequences import SkewAwareWindow
from geotrail.periods import Day, date_range, parse_date
from geotrail.plans.candidates import (
    Relationships,
    get_channel_members,
    compare_candidates,
)
from geotrail.plans.partners import find_first_partners
from geotrail.sources.layers import event_layer, pair_mart_table, recommend_mart_table
from geotrail.sources.scratch import checkpoint


def build_recommend_mart_day(
    spark: SparkSession, date: Day, events_path: str, cities_path: str, mart_path: str
) -> None:
    """Build one day's friend recommendations, overwriting any earlier output for that day."""
    dates = [parse_date(date)]
    write_recommend_mart(
        spark, dates, events_path, Cities.read(spark, cities_path), mart_path
    )


def catch_up_recommend_mart(
    spark: SparkSession,
    first_date: Day,
    last_date: Day,
    events_path: str,
    cities_path: str,
    mart_path: str,
) -> None:
    """Backfill recommendations for every pending day in a range. Safe to rerun after an interruption."""
    dates = date_range(first_date, last_date)
    complete_recommend_mart(
        spark, dates, events_path, Cities.read(spark, cities_path), mart_path
    )


def complete_recommend_mart(
    spark: SparkSession,
    dates: Sequence[dt.date],
    events_path: str,
    cities: Cities,
    mart_path: str,
) -> None:
    """Bring the mart up to date for the given run dates, reading the history once for all of them."""
    if pending := recommend_mart_table(spark, mart_path).pending(
        dates, event_layer(spark, events_path).finished()
    ):
        write_recommend_mart(spark, pending, events_path, cities, mart_path)


def write_recommend_mart(
    spark: SparkSession,
    dates: Sequence[dt.date],
    events_path: str,
    cities: Cities,
    mart_path: str,
) -> None:
    """Rebuild and overwrite the mart partitions for the given run dates."""
    history = _read_event_history(spark, events_path, dates)
    recommendations = recommend_mart(
        history, Relationships.of(history, max(dates)), cities, dates
    )
    recommend_mart_table(spark, mart_path).replace(recommendations, dates)


def build_pair_mart_day(
    spark: SparkSession, date: Day, events_path: str, cities_path: str, mart_path: str
) -> None:
    """Build one day's recommendations with one row per nearby pair, overwriting that run date's partition."""
    run_date = parse_date(date)
    history = _read_event_history(spark, events_path, [run_date])
    recommendations = build_pair_mart(
        history,
        Relationships.of(history, run_date),
        Cities.read(spark, cities_path),
        run_date,
    )
    pair_mart_table(spark, mart_path).replace(recommendations, [run_date])


def recommend_mart(
    events: DataFrame,
    relationships: Relationships,
    cities: Cities,
    dates: Sequence[dt.date],
) -> DataFrame:
    """Return one recommendation per run date and message timestamp, for messages with a nearby candidate.

    Matches with the same timestamp are ranked by the message's distance to its city, then by lowest city id,
    ``user_left`` and ``user_right``. Each run date uses only its own messages and the relationships as of that date.
    """
    run_messages = get_geotagged_messages(events).where(F.col("date").isin(list(dates)))
    messages = checkpoint(
        run_messages.select("date", "user_id", "message_ts", "lat", "lon").distinct()
    )
    partners = find_first_partners(
        get_channel_members(messages, relationships, dates),
        messages.drop("message_ts").distinct(),
    )
    matches = messages.withColumnRenamed("user_id", "user_left").join(
        partners, ["date", "user_left", "lat", "lon"]
    )
    best_matches = first_per_key(
        cities.place(matches), ["date", "message_ts"], ["closeness", *USER_PAIR]
    )
    return _to_mart_rows(best_matches, cities)


def build_pair_mart(
    events: DataFrame, relationships: Relationships, cities: Cities, date: dt.date
) -> DataFrame:
    """Return one recommendation per candidate pair with nearby messages, with their minimum ``distance_km``.

    Each row uses the latest such message from ``user_left``; ties go to the message closest to its city.
    """
    messages = get_geotagged_messages(events).where(F.col("date") == date)
    latest = messages.groupBy("date", "user_id", "lat", "lon").agg(
        F.max("message_ts").alias("message_ts")
    )
    located = checkpoint(
        cities.place(latest)
        .drop("distance_km")
        .withColumn("age", desc_nulls_last_key("message_ts"))
    )
    # Rank each user's locations up front, so that choosing among the many location pairs is a hash aggregation.
    ranked = (
        SkewAwareWindow.of(located, ["user_id"], ["age", "closeness", "lat", "lon"])
        .numbered("rank")
        .rows
    )
    locations = checkpoint(
        ranked.withColumns({"point": position_point(), "weight": F.lit(1)})
    )
    nearby_pairs = compare_candidates(locations, relationships, date, only_near=True)
    best_matches = nearby_pairs.join(
        locations.withColumnRenamed("user_id", "user_left"), ["user_left", "rank"]
    )
    return _to_mart_rows(best_matches, cities, "distance_km")


def _to_mart_rows(matches: DataFrame, cities: Cities, *extra_cols: str) -> DataFrame:
    return cities.attach(matches, "timezone").select(
        F.col("date").alias("run_date"),
        *USER_PAIR,
        utc_day("message_ts").alias("processed_dttm"),
        F.col("city_id").alias("zone_id"),
        local_time("message_ts").alias("local_time"),
        *extra_cols,
    )


def _read_event_history(
    spark: SparkSession, events_path: str, dates: Sequence[dt.date]
) -> DataFrame:
    """Read the operational layer up to the latest of ``dates``, all of which must already be loaded."""
    events = event_layer(spark, events_path)
    return events.read(
        [*dates, *(date for date in events.periods() if date <= max(dates))]
    )
