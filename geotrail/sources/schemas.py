"""Declared schemas of the inputs, the layers and the marts."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

# Fields of the ``event`` struct. Each event type populates its own subset.
EVENT_MEMBERS = {
    "message_from": "bigint",
    "message_to": "bigint",
    "message_ts": "string",
    "datetime": "string",
    "user": "string",
    "reaction_from": "string",
    "subscription_channel": "bigint",
    "message_id": "bigint",
    "channel_id": "bigint",
    "message": "string",
}
EVENT_STRUCT = (
    "struct<"
    + ", ".join(f"`{name}`: {data_type}" for name, data_type in EVENT_MEMBERS.items())
    + ">"
)

EVENTS = f"date date, event_type string, lat double, lon double, event {EVENT_STRUCT}"
# Operational layer files also store source feed line metadata and the original event type for hashed partitions.
EVENT_FILES = (
    f"{EVENTS}, line_id bigint, received_at timestamp_ntz, full_event_type string"
)
RESENT_EVENTS = f"{EVENTS}, delivery int"
FEED_LINES = "line_id bigint, received_at timestamp_ntz, payload string"
CITIES = "city_id bigint, city_name string, timezone string, rad_latitude double, rad_longitude double"
CITY_UPDATES = (
    "update_id bigint, city_id bigint, changed_at timestamp_ntz, change_type string, "
    "city_name string, timezone string, latitude string, longitude string"
)
DISTRICTS = "district_id bigint, district_name string, city_id bigint, rad_latitude double, rad_longitude double"

LOCATED = (
    "user_id bigint, message_ts timestamp, city_name string, timezone string, city_id bigint, "
    "date date, event_type string"
)
# Located layer files also store the distance to the city, so upserts can keep the closest duplicate of a message.
LOCATED_FILES = f"{LOCATED}, distance_mm bigint"
USER_MART = "user_id bigint, act_city string, travel_array array<string>, travel_count int, date date, home_city string"
ZONE_MART = (
    "zone_id bigint, week date, month date, month_reaction bigint, week_reaction bigint, "
    "month_subscription bigint, week_subscription bigint, month_message bigint, week_message bigint, "
    "month_user bigint, week_user bigint"
)
RECOMMEND_MART = "run_date date, user_left bigint, user_right bigint, processed_dttm date, zone_id bigint, local_time timestamp"
PAIR_MART = f"{RECOMMEND_MART}, distance_km double"
CHANNEL_MART = (
    "channel_id bigint, week date, new_subscribers bigint, total_subscribers bigint, post_count bigint, "
    "reaction_count bigint, reacting_users bigint, engaged_subscribers bigint, engagement double"
)


def require_schema(spark: SparkSession, path: str, schema: str) -> None:
    """Raise ``ValueError`` if a declared column or nested field is missing or has the wrong type at ``path``."""
    actual_types = _get_leaf_types(spark.read.parquet(path).schema)
    mismatches = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in _get_leaf_types(StructType.fromDDL(schema)).items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise ValueError(
            f"{path} does not have the expected schema: " + "; ".join(mismatches)
        )


def _get_leaf_types(struct: StructType, prefix: str = "") -> dict[str, str]:
    leaf_types = {}
    for field in struct:
        if isinstance(field.dataType, StructType):
            leaf_types |= _get_leaf_types(field.dataType, f"{prefix}{field.name}.")
        else:
            leaf_types[prefix + field.name] = field.dataType.simpleString()
    return leaf_types
