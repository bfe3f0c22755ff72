"""Streaming friend suggestions: non-contacts who share a channel and post close together in space and time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.functions.geo import position_point
from geotrail.functions.times import time_bucket
from geotrail.operators.events import (
    USER_PAIR,
    get_contact_pairs,
    get_geotagged_messages,
    subscriptions,
)
from geotrail.operators.pairs import checkpoint_memberships, build_blocking_keys
from geotrail.operators.proximity import spatiotemporal_join
from geotrail.plans.candidates import NEAR_KM, is_near_pair
from geotrail.plans.feed import parse_lines
from geotrail.sources import schemas
from geotrail.sources.files import read_table
from geotrail.sources.scratch import checkpoint, stage
from geotrail.sources.standing_table import StateTable
from geotrail.streaming.job import StreamJob, upsert
from geotrail.streaming.memory import StreamJoinBuffer

MATCH_WINDOW_SECONDS = 600

_BUFFER_SCHEMA = "user_id bigint, message_ts timestamp, lat double, lon double"
_PAIRS_SCHEMA = "user_left bigint, user_right bigint, first_match_ts timestamp, shared_channels bigint"


class NearbySubscribers(StreamJob):
    """Suggest friends from the JSON feed: non-contacts who share a channel and post nearby at about the same time.

    Subscriptions and contacts are loaded from the stored events only once, when the job is created.
    """

    source_schema = schemas.FEED_LINES

    def __init__(self, spark: SparkSession, root: str, events_path: str):
        super().__init__(spark, root)
        history = read_table(spark, events_path, schemas.EVENTS)
        blocking_keys = build_blocking_keys(
            checkpoint_memberships(subscriptions(history), "user_id", "channel_id")
        )
        self._venues = stage(blocking_keys.withColumnRenamed("member", "user_id"))
        self._contacts = stage(get_contact_pairs(history).select(USER_PAIR))
        self._seen = StreamJoinBuffer(
            spark, f"{root}/seen", _BUFFER_SCHEMA, "message_ts", MATCH_WINDOW_SECONDS
        )
        self._pairs = StateTable(
            spark, f"{root}/pairs", _PAIRS_SCHEMA, _aggregate_first_matches
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream.select("payload")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_messages = checkpoint(
            _select_window_endpoints(
                get_geotagged_messages(parse_lines(batch.distinct()))
            )
        )
        new_points = self._at_venues(new_messages)
        all_points = self._at_venues(self._seen.remember(new_messages)).union(
            new_points
        )
        suggestions = _find_matching_pairs(new_points, all_points).join(
            self._contacts, USER_PAIR, "left_anti"
        )
        upsert(self._pairs, batch_id, suggestions)

    def result(self) -> DataFrame:
        return self._pairs.read()

    def _at_venues(self, messages: DataFrame) -> DataFrame:
        points = messages.select(
            "user_id", "message_ts", position_point().alias("point")
        )
        return checkpoint(points.join(self._venues, "user_id"))


def _select_window_endpoints(messages: DataFrame) -> DataFrame:
    """Keep the first and last message per user, position and ten-minute bucket.

    Anything that matches an intermediate message also matches an endpoint, with the same or an earlier match time.
    """
    bucket = time_bucket("message_ts", MATCH_WINDOW_SECONDS)
    endpoints = F.array_distinct(F.array(F.min("message_ts"), F.max("message_ts")))
    buckets = (
        messages.dropna(subset=["message_ts"])
        .groupBy("user_id", "lat", "lon", bucket)
        .agg(endpoints.alias("ends"))
    )
    return buckets.select(
        "user_id", F.explode("ends").alias("message_ts"), "lat", "lon"
    )


def _find_matching_pairs(new_points: DataFrame, all_points: DataFrame) -> DataFrame:
    """Find user pairs by matching ``new_points`` against ``all_points``. Both must already have blocking keys."""
    role_flipped = all_points.withColumn("role", -F.col("role"))
    users_differ = F.col("user_left") != F.col("user_right")
    return (
        spatiotemporal_join(
            new_points,
            role_flipped,
            NEAR_KM,
            MATCH_WINDOW_SECONDS,
            users_differ,
            by=["venue", "role"],
        )
        .where(is_near_pair())
        .groupBy(
            F.least(*USER_PAIR).alias("user_left"),
            F.greatest(*USER_PAIR).alias("user_right"),
            "venue",
        )
        .agg(
            F.min(F.greatest("message_ts_left", "message_ts_right")).alias(
                "first_match_ts"
            ),
            F.max(F.col("weight_left") * F.col("weight_right")).alias("channels"),
        )
        .groupBy(*USER_PAIR)
        .agg(
            F.min("first_match_ts").alias("first_match_ts"),
            F.sum("channels").alias("shared_channels"),
        )
    )


def _aggregate_first_matches(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*USER_PAIR).agg(
        F.min("first_match_ts").alias("first_match_ts"),
        F.max("shared_channels").alias("shared_channels"),
    )
