"""The zone reports as self-contained queries over a directory of input tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.operators.events import get_geotagged_messages, subscriptions
from geotrail.periods import collect_distinct_dates
from geotrail.plans.loaders import read_cities, read_located, read_located_and_cities
from geotrail.sources.inputs import DISTRICTS, EVENTS
from geotrail.sources.scratch import scratch_path
from geotrail.zones import activity, audience, geography, release, sketches


def zone_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and distinct users by zone, month and week, with subtotals."""
    return activity.build_activity_rollup(
        EVENTS.read(spark, data_dir), read_cities(spark, data_dir)
    )


def zone_local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each zone's activity by local hour of the week."""
    return activity.build_local_hour_profile(*read_located_and_cities(spark, data_dir))


def zone_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day active users for every zone and date."""
    located_df, cities = read_located_and_cities(spark, data_dir)
    return activity.count_rolling_active_users(
        located_df,
        activity.build_zone_calendar(cities, *_get_date_bounds(spark, data_dir)),
    )


def zone_daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily traffic spikes per zone and report the top sender's contribution."""
    return activity.detect_daily_spikes(
        read_located(spark, data_dir), _get_date_bounds(spark, data_dir)[0]
    )


def zone_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations per zone and week, based on each user's first-ever message."""
    return audience.count_registrations(read_located(spark, data_dir))


def zone_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sender retention for each zone's weekly cohorts of new users."""
    return audience.build_retention_cohorts(read_located(spark, data_dir))


def zone_residents_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count residents and visitors per zone and month, with the most common visitor origin."""
    return audience.count_residents_and_visitors(read_located(spark, data_dir))


def zone_top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten channels in each zone by subscriber count."""
    return audience.find_top_channels(
        read_located(spark, data_dir), subscriptions(EVENTS.read(spark, data_dir))
    )


def message_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and users per grid cell at three zoom levels."""
    return geography.build_heatmap(_read_positioned_messages(spark, data_dir))


def location_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts for external release, generalizing location and date to at least five users per group."""
    path = scratch_path(spark, "release")
    release.release_locations(
        spark, EVENTS.path(data_dir), path, scratch_path(spark, "withheld")
    )
    return spark.read.parquet(path)


def message_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense message clusters of arbitrary shape as candidates for new zones."""
    return geography.find_hotspots(_read_positioned_messages(spark, data_dir))


def message_nearest_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each geotagged message to its nearest district."""
    return geography.assign_nearest_districts(
        _read_positioned_messages(spark, data_dir), DISTRICTS.read(spark, data_dir)
    )


def district_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and users within walking distance of each district's centre."""
    return geography.compute_district_catchments(
        _read_positioned_messages(spark, data_dir), DISTRICTS.read(spark, data_dir)
    )


def city_centres_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the zone centres to the observed message locations."""
    return geography.refit_centres(
        _read_positioned_messages(spark, data_dir), read_cities(spark, data_dir)
    )


def zone_distinct_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users per zone by day, week and month from stored daily HyperLogLog sketches."""
    path = scratch_path(spark, "sketches")
    sketches.write_daily_sketches(
        _read_zoned_messages(spark, data_dir),
        collect_distinct_dates(EVENTS.read(spark, data_dir)),
        path,
    )
    return sketches.estimate_active_users(spark, path)


def zone_distance_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of message distance from the zone centre, to identify oversized zones."""
    return sketches.estimate_distance_quantiles(_read_zoned_messages(spark, data_dir))


def heavy_senders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders with at least 1% of a zone's messages, using approximate counts."""
    return sketches.find_heavy_senders(_read_zoned_messages(spark, data_dir))


def zone_shared_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap between each pair of zones."""
    return sketches.estimate_shared_users(_read_zoned_messages(spark, data_dir))


def _read_positioned_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_geotagged_messages(EVENTS.read(spark, data_dir))


def _read_zoned_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.assign_message_zones(
        EVENTS.read(spark, data_dir), read_cities(spark, data_dir)
    )


def _get_date_bounds(
    spark: SparkSession, data_dir: str
) -> tuple[dt.date | None, dt.date | None]:
    return tuple(EVENTS.read(spark, data_dir).agg(F.min("date"), F.max("date")).first())
