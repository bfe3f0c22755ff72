"""Mobility reports as self-contained queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from geotrail.mobility import commuting, hops, travel, whereabouts
from geotrail.operators.events import get_message_points
from geotrail.plans.loaders import (
    read_cities,
    read_located,
    read_located_and_cities,
    stage_located_and_cities,
)
from geotrail.sources.inputs import DISTRICTS, EVENTS
from geotrail.sources.scratch import scratch_path, stage


def last_message_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and local time of each user's latest message per day."""
    return whereabouts.get_latest_daily_messages(
        *read_located_and_cities(spark, data_dir)
    )


def home_city_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's current home: the city of their most recent 27-day streak."""
    return whereabouts.get_current_homes(*read_located_and_cities(spark, data_dir))


def home_city_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first home city, as reported in the user mart, with its qualifying streak of days."""
    return whereabouts.get_first_homes(*read_located_and_cities(spark, data_dir))


def home_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's home cities as point-in-time validity periods, so later moves do not affect past dates."""
    return whereabouts.build_home_periods(*read_located_and_cities(spark, data_dir))


def event_zone_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reaction and subscription to the zone of the user's latest message as of that event."""
    return whereabouts.assign_events_to_last_zone(
        EVENTS.read(spark, data_dir), read_located(spark, data_dir)
    )


def intercity_messaging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages between zones, using each recipient's last known location."""
    return whereabouts.count_messages_between_zones(
        EVENTS.read(spark, data_dir), *read_located_and_cities(spark, data_dir)
    )


def travel_path_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence of cities each user visited over their full history."""
    return travel.build_travel_paths(*stage_located_and_cities(spark, data_dir))


def city_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's history into city stays, with arrival and departure times."""
    return travel.detect_stays(stage(read_located(spark, data_dir)))


def trips_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's trips away from their home city."""
    return travel.detect_trips(*stage_located_and_cities(spark, data_dir))


def city_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly origin-destination matrix of travel between cities."""
    return travel.aggregate_weekly_flows(stage(read_located(spark, data_dir)))


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes of three to five cities travelled by at least two users."""
    return travel.find_shared_routes(stage(read_located(spark, data_dir)))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hops between a user's consecutive messages that exceed both 100 km and 1,000 km/h."""
    return hops.find_impossible_hops(get_message_points(EVENTS.read(spark, data_dir)))


def user_mobility_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return travel distance and geographic spread metrics for each user."""
    return hops.build_mobility_profiles(
        get_message_points(EVENTS.read(spark, data_dir)), read_cities(spark, data_dir)
    )


def district_commuting(
    spark: SparkSession, data_dir: str, users_path: str | None = None
) -> DataFrame:
    """Return the district commuting matrix and write each user's home and work districts to ``users_path``."""
    districts = DISTRICTS.read(spark, data_dir)
    points = get_message_points(EVENTS.read(spark, data_dir))
    path = users_path or scratch_path(spark, "commuters")
    users = commuting.infer_home_and_work_districts(
        points, read_cities(spark, data_dir), districts
    )
    users.write.mode("overwrite").parquet(path)
    return commuting.build_commuting_matrix(spark.read.parquet(path), districts)
