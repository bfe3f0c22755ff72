"""Assign messages to their nearest city and derive user tracks, moves and home cities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.functions.fields import MESSAGE
from geotrail.operators.cities import CentreIndex, Cities
from geotrail.operators.events import get_geotagged_messages
from geotrail.operators.ranking import first_per_key
from geotrail.operators.runs import find_consecutive_runs
from geotrail.operators.sequences import SkewAwareWindow
from geotrail.sources.scratch import stage

MESSAGE_KEY = ["user_id", "date", "message_ts"]

# Minimum number of consecutive days in a city for it to count as a user's home.
HOME_DAYS = 27


def locate_messages(events_df: DataFrame, cities: CentreIndex) -> DataFrame:
    """Return messages that have a sender and valid coordinates, each with its nearest ``city_id``.

    Rows are deduplicated by ``user_id, date, message_ts``, treating null timestamps as equal. The row with
    the smallest distance is kept; ties go to the smallest city id.
    """
    return locate_messages_with_distance(events_df, cities).drop("distance_mm")


def locate_messages_with_distance(
    events_df: DataFrame, cities: CentreIndex
) -> DataFrame:
    """Like ``locate_messages``, but keep ``distance_mm`` for comparison with late-arriving duplicates."""
    with_city_df = cities.place(get_geotagged_messages(events_df))
    min_closeness = F.min("closeness")
    located_df = with_city_df.groupBy(*MESSAGE_KEY).agg(
        cities.city_of(min_closeness).alias("city_id"),
        cities.millimetres_of(min_closeness).alias("distance_mm"),
    )
    return located_df.where(F.col("city_id").isNotNull())


def to_layer_schema(located_df: DataFrame, cities: Cities) -> DataFrame:
    """Add the remaining columns of the stored layer's schema: city name, time zone and event type."""
    return cities.attach(located_df, "city_name", "timezone").withColumn(
        "event_type", F.lit(MESSAGE)
    )


def get_first_messages(located_df: DataFrame) -> DataFrame:
    """Return each user's first located message, ordered by date, then timestamp (nulls first)."""
    return first_per_key(
        located_df, ["user_id"], ["date", F.asc_nulls_first("message_ts")]
    )


def build_tracks(located_df: DataFrame) -> SkewAwareWindow:
    """Build a per-user window over stored located messages with a timestamp, ordered by timestamp, then date."""
    return SkewAwareWindow.of(
        located_df.where(F.col("message_ts").isNotNull()),
        ["user_id"],
        ["message_ts", "date"],
    )


def detect_moves(located_df: DataFrame) -> DataFrame:
    """Detect city changes between consecutive messages in ``build_tracks``. ``date`` comes from the later message."""
    tracks_df = (
        build_tracks(located_df.select(*MESSAGE_KEY, "city_id"))
        .with_neighbours("city_id", "message_ts")
        .rows
    )
    return tracks_df.where(F.col("previous.city_id") != F.col("city_id")).select(
        "user_id",
        "date",
        F.col("previous.message_ts").alias("left_ts"),
        F.col("message_ts").alias("arrived_ts"),
        F.col("previous.city_id").alias("from_city_id"),
        F.col("city_id").alias("to_city_id"),
    )


def with_last_seen(
    df: DataFrame, user_col: str, time_col: str, located_df: DataFrame
) -> DataFrame:
    """As-of join: add ``last_seen``, the ``city_id, message_ts`` of the user's last message at or before ``time_col``.

    Both sides are unioned, sorted per user and forward-filled, which avoids comparing each row with a whole track.
    """
    locations_df = located_df.where(F.col("message_ts").isNotNull()).select(
        F.col("user_id").alias("_user"),
        F.col("message_ts").alias("_time"),
        F.lit(False).alias("_asks"),
        F.unix_date("date").alias("_tie"),
        F.struct("city_id", "message_ts").alias("last_seen"),
    )
    # Add an arbitrary tiebreaker so that even many rows with the same user and time can be split into slices.
    probe_df = df.withColumns(
        {
            "_user": F.col(user_col),
            "_time": F.col(time_col),
            "_asks": F.lit(True),
            "_tie": F.monotonically_increasing_id(),
        }
    )
    combined_df = stage(probe_df.unionByName(locations_df, allowMissingColumns=True))
    filled_df = (
        SkewAwareWindow.of(combined_df, ["_user"], ["_time", "_asks", "_tie"])
        .fill_forward("last_seen")
        .rows
    )
    return filled_df.where("_asks").select(*df.columns, "last_seen")


def city_streaks(located_df: DataFrame) -> DataFrame:
    """Find runs of consecutive dates per user and city. Runs in different cities may overlap."""
    return find_consecutive_runs(located_df, ["user_id", "city_id"])


def filter_home_streaks(streaks_df: DataFrame, home_days: int = HOME_DAYS) -> DataFrame:
    """Keep the ``city_streaks`` that last at least ``home_days`` days."""
    return streaks_df.where(F.col("days") >= home_days)


def get_earliest_home_streaks(
    streaks_df: DataFrame, home_days: int = HOME_DAYS
) -> DataFrame:
    """Return each user's home streak with the smallest ``anchor``; ties go to the smallest city id."""
    return first_per_key(
        filter_home_streaks(streaks_df, home_days), ["user_id"], ["anchor", "city_id"]
    ).drop("anchor")


def get_latest_home_streaks(
    streaks_df: DataFrame, home_days: int = HOME_DAYS
) -> DataFrame:
    """Return each user's home streak with the latest end date; ties go to the longest, then the smallest city id."""
    latest_first = [F.desc("last_date"), F.desc("days"), "city_id"]
    return first_per_key(
        filter_home_streaks(streaks_df, home_days), ["user_id"], latest_first
    ).drop("anchor")


def get_main_cities(located_df: DataFrame) -> DataFrame:
    """Return the ``city_id`` with the most messages for each user; ties go to the smallest id."""
    counts_df = located_df.groupBy("user_id", "city_id").count()
    return first_per_key(counts_df, ["user_id"], [F.desc("count"), "city_id"]).drop(
        "count"
    )
