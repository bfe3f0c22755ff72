"""Base views over raw events, used as inputs by every job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.functions.fields import (
    KNOWN_EVENT_TYPES,
    MESSAGE,
    SUBSCRIPTION,
    actor,
    parse_id,
    count_by_type,
    event_time,
    is_event_type,
)
from geotrail.functions.geo import has_valid_coordinates
from geotrail.sources.schemas import EVENT_MEMBERS

USER_PAIR = ["user_left", "user_right"]


def flatten_event(events_df: DataFrame) -> DataFrame:
    """Flatten the ``event`` struct into top-level columns. A null struct yields null columns."""
    return events_df.select("*", "event.*").drop("event")


def nest_event(df: DataFrame) -> DataFrame:
    """Rebuild the ``event`` struct; the inverse of ``flatten_event``."""
    return df.withColumn("event", F.struct(*EVENT_MEMBERS)).drop(*EVENT_MEMBERS)


def parse_events(events_df: DataFrame) -> DataFrame:
    """Parse each event's actor, timestamp and coordinates. Missing or malformed values become null."""
    return events_df.select(
        "date",
        "event_type",
        actor().alias("user_id"),
        event_time().alias("event_ts"),
        F.when(has_valid_coordinates(), F.col("lat")).alias("lat"),
        F.when(has_valid_coordinates(), F.col("lon")).alias("lon"),
        "event.message_id",
    )


def get_known_events(events_df: DataFrame) -> DataFrame:
    """Filter to messages, reactions and subscriptions, then apply ``parse_events``."""
    return parse_events(events_df.where(is_event_type(*KNOWN_EVENT_TYPES)))


def aggregate_daily_activity(events_df: DataFrame) -> DataFrame:
    """Count events of each known type per date and actor. Events with no actor are grouped under a null ``user_id``."""
    return (
        get_known_events(events_df)
        .groupBy("date", "user_id")
        .agg(*count_by_type("day_user_{}"))
    )


def get_sent_messages(events_df: DataFrame) -> DataFrame:
    """Return messages with a sender (``user_id``), without deduplication or coordinate validation."""
    return events_df.where(
        is_event_type(MESSAGE) & F.col("event.message_from").isNotNull()
    ).select(
        "date",
        F.col("event.message_from").alias("user_id"),
        F.col("event.message_to").alias("recipient_id"),
        "event.channel_id",
        event_time().alias("message_ts"),
        "lat",
        "lon",
    )


def get_geotagged_messages(events_df: DataFrame) -> DataFrame:
    """Filter ``get_sent_messages`` to rows with valid coordinates."""
    return get_sent_messages(events_df).where(has_valid_coordinates())


def get_message_points(events_df: DataFrame) -> DataFrame:
    """Return distinct ``user_id, message_ts, lat, lon`` for messages that have all four."""
    timestamped_df = get_geotagged_messages(events_df).where(
        F.col("message_ts").isNotNull()
    )
    return timestamped_df.select("user_id", "message_ts", "lat", "lon").distinct()


def get_subscriptions(events_df: DataFrame) -> DataFrame:
    """Return ``date, channel_id, user_id`` for subscription events with both ids, including duplicates."""
    subscriptions_df = events_df.where(is_event_type(SUBSCRIPTION)).select(
        "date",
        F.col("event.subscription_channel").alias("channel_id"),
        parse_id(F.col("event.user")).alias("user_id"),
    )
    return subscriptions_df.where(
        F.col("channel_id").isNotNull() & F.col("user_id").isNotNull()
    )


def subscriptions(events_df: DataFrame) -> DataFrame:
    """Deduplicate subscriptions by ``channel_id, user_id``, keeping the earliest date as ``first_date``."""
    return (
        get_subscriptions(events_df)
        .groupBy("channel_id", "user_id")
        .agg(F.min("date").alias("first_date"))
    )


def get_personal_messages(events_df: DataFrame) -> DataFrame:
    """Return ``date, user_id, recipient_id`` for messages with a sender and a recipient, including duplicates."""
    return (
        get_sent_messages(events_df)
        .where(F.col("recipient_id").isNotNull())
        .select("date", "user_id", "recipient_id")
    )


def get_contact_pairs(events_df: DataFrame, with_self: bool = False) -> DataFrame:
    """Return one row per pair ``user_left < user_right`` with a message in either direction, and its ``first_date``.

    ``with_self`` also includes self-pairs for users who messaged themselves.
    """
    messages_df = get_personal_messages(events_df)
    if not with_self:
        messages_df = messages_df.where(F.col("user_id") != F.col("recipient_id"))
    return messages_df.groupBy(
        F.least("user_id", "recipient_id").alias("user_left"),
        F.greatest("user_id", "recipient_id").alias("user_right"),
    ).agg(F.min("date").alias("first_date"))


def symmetrize_pairs(pairs_df: DataFrame) -> DataFrame:
    """Expand ``user_left, user_right`` into ``user_id, contact_id`` in both directions. Self-pairs appear once."""
    directed_pairs = F.array(
        F.struct(
            F.col("user_left").alias("user_id"), F.col("user_right").alias("contact_id")
        ),
        F.struct(
            F.col("user_right").alias("user_id"), F.col("user_left").alias("contact_id")
        ),
    )
    return pairs_df.select(F.inline(F.array_distinct(directed_pairs)), "*").drop(
        *USER_PAIR
    )


def contacts(events_df: DataFrame, with_self: bool = False) -> DataFrame:
    """Return ``get_contact_pairs`` in both directions, as ``user_id, contact_id, first_date``."""
    return symmetrize_pairs(get_contact_pairs(events_df, with_self))
