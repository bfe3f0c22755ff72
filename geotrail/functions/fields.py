"""Column expressions for the actor, timestamp and type of a raw event."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from geotrail.functions.times import parse_utc

# Event types supported by the marts.
MESSAGE = "message"
REACTION = "reaction"
SUBSCRIPTION = "subscription"
KNOWN_EVENT_TYPES = (MESSAGE, REACTION, SUBSCRIPTION)


def is_event_type(*event_types: str) -> Column:
    """Check whether ``event_type`` exactly matches one of the given types."""
    return F.col("event_type").isin(*event_types)


def parse_id(text: Column) -> Column:
    """Parse a decimal 64-bit integer, ignoring surrounding spaces and leading zeros. Return null for invalid input."""
    return F.when(text.rlike(r"^ *[+-]?[0-9]+ *\z"), text.try_cast("bigint"))


def event_time() -> Column:
    """Parse the event timestamp from ``message_ts``, falling back to ``datetime`` only when that field is null."""
    return parse_utc(F.coalesce("event.message_ts", "event.datetime"))


def actor() -> Column:
    """Return the id of the user who sent the message, reacted or subscribed, or null for other event types."""
    parsed_user_id = F.coalesce(
        parse_id(F.col("event.user")), parse_id(F.col("event.reaction_from"))
    )
    return F.when(is_event_type(MESSAGE), F.col("event.message_from")).when(
        is_event_type(REACTION, SUBSCRIPTION), parsed_user_id
    )


def count_by_type(alias_template: str = "{}_count") -> list[Column]:
    """Return aggregate expressions that count the rows of each known event type."""
    return [
        F.count_if(is_event_type(event_type)).alias(alias_template.format(event_type))
        for event_type in KNOWN_EVENT_TYPES
    ]
