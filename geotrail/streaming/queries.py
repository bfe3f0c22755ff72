"""Streaming jobs wrapped as self-contained queries over a directory of input tables.

Each function replays a stored table through its job in several batches, restarting between batches,
and returns the job's stored output.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.periods import collect_distinct_dates
from geotrail.sources.inputs import CITIES, EVENTS, FEED_LINES
from geotrail.sources.scratch import scratch_path
from geotrail.streaming.job import StreamJob, replay
from geotrail.streaming.layers import FeedToEvents, LocateMessages
from geotrail.streaming.nearby import NearbySubscribers
from geotrail.streaming.reactions import MessageReactions
from geotrail.streaming.users import CurrentCities, HomeStreaks, Sessions
from geotrail.streaming.zones import HourlyCounts, ZoneAlerts

_REPLAY_BATCHES = 3


def stream_feed_to_ods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON feed with exactly-once semantics and count the stored lines by status, date and type."""
    root = _new_stream_root(spark)
    return _replay_feed(
        FeedToEvents(spark, root, f"{root}/events", f"{root}/quarantine"), data_dir
    )


def stream_city_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the located layer by assigning a city to each incoming message."""
    root = _new_stream_root(spark)
    return _replay_events(
        LocateMessages(spark, root, CITIES.path(data_dir), f"{root}/located"), data_dir
    )


def stream_zone_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming messages, reactions and subscriptions per zone and hour."""
    return _replay_events(
        HourlyCounts(spark, _new_stream_root(spark), CITIES.path(data_dir)), data_dir
    )


def stream_zone_alerts(
    spark: SparkSession, data_dir: str, days_per_batch: int = 7
) -> DataFrame:
    """Alert on hourly traffic spikes per zone, relative to the preceding days. Alerts are never retracted."""
    job = ZoneAlerts(spark, _new_stream_root(spark), CITIES.path(data_dir))
    events = EVENTS.read(spark, data_dir)
    replay(job, events, F.floor(F.unix_date("date") / days_per_batch))
    job.close()
    return job.result()


def stream_user_current_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's last known city."""
    return _replay_events(
        CurrentCities(spark, _new_stream_root(spark), CITIES.path(data_dir)), data_dir
    )


def stream_home_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's activity streaks per city against the home city threshold."""
    return _replay_events(
        HomeStreaks(spark, _new_stream_root(spark), CITIES.path(data_dir)), data_dir
    )


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's incoming events."""
    return _replay_events(Sessions(spark, _new_stream_root(spark)), data_dir)


def stream_message_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each message to the reactions from its first hour and compute the distance to each reaction."""
    return _replay_events(MessageReactions(spark, _new_stream_root(spark)), data_dir)


def stream_nearby_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest friends: non-contacts who share a channel and post nearby at about the same time."""
    return _replay_feed(
        NearbySubscribers(spark, _new_stream_root(spark), EVENTS.path(data_dir)),
        data_dir,
    )


def _new_stream_root(spark: SparkSession) -> str:
    return scratch_path(spark, "stream")


def _replay_events(job: StreamJob, data_dir: str) -> DataFrame:
    return _replay_by_arrival(job, EVENTS.read(job.spark, data_dir), F.col("date"))


def _replay_feed(job: StreamJob, data_dir: str) -> DataFrame:
    return _replay_by_arrival(
        job, FEED_LINES.read(job.spark, data_dir), F.col("received_at").cast("date")
    )


def _replay_by_arrival(
    job: StreamJob, df: DataFrame, arrival_date: Column
) -> DataFrame:
    """Replay ``df`` in batches that each cover roughly the same number of consecutive arrival dates."""
    dates = collect_distinct_dates(df.select(arrival_date.alias("date")))
    batch_start_dates = dates[:: max(1, math.ceil(len(dates) / _REPLAY_BATCHES))]
    return replay(
        job,
        df,
        sum(
            ((arrival_date >= start).cast("int") for start in batch_start_dates),
            F.lit(0),
        ),
    )
