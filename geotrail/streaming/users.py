"""Streaming jobs that maintain per-user state: current city, home city streaks and sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.functions.fields import MESSAGE, is_event_type
from geotrail.functions.geo import millimetres
from geotrail.functions.times import (
    MICROS_PER_SECOND,
    desc_nulls_last_key,
    local_time,
    time_bucket,
)
from geotrail.operators.cities import Cities
from geotrail.operators.events import get_known_events, get_geotagged_messages
from geotrail.operators.located import HOME_DAYS
from geotrail.operators.runs import merge_intervals
from geotrail.plans.standing import STREAKS
from geotrail.sources.standing_table import StateTable
from geotrail.streaming.job import StreamJob, upsert

SESSION_GAP_SECONDS = 30 * 60

_SESSIONS_SCHEMA = "user_id bigint, session_start timestamp, session_end timestamp, event_count bigint, message_count bigint"


class CurrentCities(StreamJob):
    """Maintain each user's last known city. A late-arriving older message never overwrites a newer one."""

    def __init__(self, spark: SparkSession, root: str, cities_path: str):
        super().__init__(spark, root)
        self._cities = Cities.read(spark, cities_path)
        schema = (
            "user_id bigint, message_ts timestamp, distance_mm bigint, city_id bigint"
        )
        self._table = StateTable(spark, f"{root}/users", schema, _get_latest_locations)

    def transform(self, stream: DataFrame) -> DataFrame:
        located = self._cities.place(
            get_geotagged_messages(stream).where(F.col("message_ts").isNotNull())
        )
        return located.select(
            "user_id",
            "message_ts",
            millimetres(F.col("distance_km")).alias("distance_mm"),
            "city_id",
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        upsert(self._table, batch_id, batch)

    def result(self) -> DataFrame:
        enriched = self._cities.attach(
            self._table.read(), F.col("city_name").alias("act_city"), "timezone"
        )
        local_ts = local_time("message_ts").alias("local_time")
        return enriched.select("user_id", "message_ts", "city_id", "act_city", local_ts)


class HomeStreaks(StreamJob):
    """Maintain streaks of active days per user and city. A late-arriving date may merge two streaks."""

    def __init__(self, spark: SparkSession, root: str, cities_path: str):
        super().__init__(spark, root)
        self._cities = Cities.read(spark, cities_path)
        self._table = STREAKS.table(spark, f"{root}/streaks")

    def transform(self, stream: DataFrame) -> DataFrame:
        return self._cities.place(get_geotagged_messages(stream)).select(
            "user_id", "city_id", "date"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        upsert(self._table, batch_id, STREAKS.of_batch(batch))

    def result(self) -> DataFrame:
        return (
            self._table.read()
            .groupBy("user_id", "city_id")
            .agg(
                F.sum("days").cast("int").alias("active_days"),
                F.max("last_date").alias("last_date"),
                F.max_by("days", "last_date").alias("latest_streak"),
                F.max("days").alias("longest_streak"),
                (F.max("days") >= HOME_DAYS).alias("is_home"),
            )
        )


class Sessions(StreamJob):
    """Sessionize each user's events with a maximum gap of 30 minutes. A late event may extend or merge sessions."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._table = StateTable(
            spark, f"{root}/sessions", _SESSIONS_SCHEMA, _merge_sessions
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return get_known_events(stream).select("user_id", "event_type", "event_ts")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        upsert(self._table, batch_id, _build_partial_sessions(batch))

    def result(self) -> DataFrame:
        return self._table.read()


def _get_latest_locations(sightings: DataFrame) -> DataFrame:
    """Return each user's latest row (null timestamps last), breaking ties by smallest distance, then city id."""
    latest_row = F.min(
        F.struct(
            desc_nulls_last_key("message_ts").alias("age"),
            "distance_mm",
            "city_id",
            "message_ts",
        )
    )
    per_user = sightings.groupBy("user_id").agg(latest_row.alias("best"))
    return per_user.select(
        "user_id", "best.message_ts", "best.distance_mm", "best.city_id"
    )


def _build_partial_sessions(events: DataFrame) -> DataFrame:
    """Pre-aggregate per user and 30-minute bucket to limit skew. Events in a bucket always share a session."""
    return (
        events.dropna(subset=["user_id", "event_ts"])
        .groupBy(
            "user_id", time_bucket("event_ts", SESSION_GAP_SECONDS).alias("bucket")
        )
        .agg(
            F.min("event_ts").alias("session_start"),
            F.max("event_ts").alias("session_end"),
            F.count("*").alias("event_count"),
            F.count_if(is_event_type(MESSAGE)).alias("message_count"),
        )
        .drop("bucket")
    )


def _merge_sessions(pieces: DataFrame) -> DataFrame:
    aggregations = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"),
        F.sum("message_count").alias("message_count"),
    ]
    start = F.unix_micros("session_start")
    end = F.unix_micros("session_end")
    return merge_intervals(
        pieces,
        ["user_id"],
        start,
        end,
        SESSION_GAP_SECONDS * MICROS_PER_SECOND,
        aggregations,
    )
