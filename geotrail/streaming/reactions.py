"""Streaming join of reactions to messages, supporting out-of-order and arbitrarily late events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.functions.fields import MESSAGE, REACTION, is_event_type
from geotrail.functions.geo import distance_km, point_from_degrees
from geotrail.functions.times import MICROS_PER_SECOND, micros_between, time_bucket
from geotrail.operators.events import parse_events
from geotrail.operators.skew import salted_join
from geotrail.sources.scratch import checkpoint
from geotrail.sources.standing_table import StateTable
from geotrail.streaming.job import StreamJob, upsert
from geotrail.streaming.memory import StreamJoinBuffer

REACTION_WINDOW_SECONDS = 3600

_MATCH_KEY = ["message_id", "author_id", "message_ts", "reactor_id", "reaction_ts"]
_MATCHES_SCHEMA = (
    "message_id bigint, author_id bigint, message_ts timestamp, reactor_id bigint, reaction_ts timestamp, "
    "distance_km double"
)
_BUFFER_SCHEMA = "event_type string, message_id bigint, user_id bigint, event_ts timestamp, lat double, lon double"


class MessageReactions(StreamJob):
    """Join reactions to messages sent within the preceding hour and compute the distance between them."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._seen = StreamJoinBuffer(
            spark, f"{root}/seen", _BUFFER_SCHEMA, "event_ts", REACTION_WINDOW_SECONDS
        )
        self._matches = StateTable(
            spark, f"{root}/matches", _MATCHES_SCHEMA, _aggregate_min_distances
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        events = parse_events(stream.where(is_event_type(MESSAGE, REACTION)))
        return events.select(
            "event_type", "message_id", "user_id", "event_ts", "lat", "lon"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_events = checkpoint(
            batch.dropna(subset=["message_id", "user_id", "event_ts"]).distinct()
        )
        buffered = checkpoint(self._seen.remember(new_events))
        events = buffered.withColumn("is_new", F.lit(False)).union(
            new_events.withColumn("is_new", F.lit(True))
        )
        upsert(self._matches, batch_id, _join_reactions_to_messages(events))

    def result(self) -> DataFrame:
        return self._matches.read()


def _join_reactions_to_messages(events: DataFrame) -> DataFrame:
    """Join on message id and hour bucket, which limits join fan-out when an id is reused many times."""

    def select_side(event_type: str, user_col: str, time_col: str) -> DataFrame:
        df = events.where(is_event_type(event_type)).select(
            "message_id", "user_id", "event_ts", "lat", "lon", "is_new"
        )
        return df.toDF(
            "message_id",
            user_col,
            time_col,
            f"{event_type}_lat",
            f"{event_type}_lon",
            f"{event_type}_is_new",
        )

    message_hour, reaction_hour = (
        time_bucket(name, REACTION_WINDOW_SECONDS)
        for name in ("message_ts", "reaction_ts")
    )
    messages = select_side(MESSAGE, "author_id", "message_ts").withColumn(
        "hour", message_hour
    )
    candidate_hours = F.explode(F.array(reaction_hour - 1, reaction_hour))
    reactions = select_side(REACTION, "reactor_id", "reaction_ts").withColumn(
        "hour", candidate_hours
    )
    points = (
        point_from_degrees(f"{event_type}_lat", f"{event_type}_lon")
        for event_type in (MESSAGE, REACTION)
    )
    return (
        salted_join(reactions, messages, ["message_id", "hour"])
        .where(F.col("message_is_new") | F.col("reaction_is_new"))
        .where(
            micros_between("message_ts", "reaction_ts").between(
                0, REACTION_WINDOW_SECONDS * MICROS_PER_SECOND
            )
        )
        .select(*_MATCH_KEY, distance_km(*points).alias("distance_km"))
    )


def _aggregate_min_distances(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*_MATCH_KEY).agg(F.min("distance_km").alias("distance_km"))
