"""Detect users who were co-located or travelled the same route at the same time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.functions.geo import position_point
from geotrail.functions.times import utc_day
from geotrail.operators.events import USER_PAIR
from geotrail.operators.located import detect_moves
from geotrail.operators.pairs import (
    MEMBER_PAIR,
    checkpoint_memberships,
    find_common_groups,
)
from geotrail.operators.proximity import spatiotemporal_join
from geotrail.sources.scratch import stage


def find_close_pairs(
    points: DataFrame,
    contact_pairs: DataFrame,
    max_km: float = 0.1,
    max_seconds: int = 600,
) -> DataFrame:
    """Return the encounter count and the first and last encounter times for each user pair.

    An encounter is a pair of rows from ``get_message_points`` within ``max_km`` and ``max_seconds`` of each other.
    """
    points = stage(points).select(
        "user_id", "message_ts", position_point().alias("point")
    )
    encounter_ts = F.greatest("message_ts_left", "message_ts_right")
    return (
        spatiotemporal_join(
            points,
            points,
            max_km,
            max_seconds,
            F.col("user_left") < F.col("user_right"),
        )
        .groupBy(*USER_PAIR)
        .agg(
            F.count("*").alias("encounter_count"),
            F.min(encounter_ts).alias("first_ts"),
            F.max(encounter_ts).alias("last_ts"),
        )
        .join(
            contact_pairs.select(*USER_PAIR, F.lit(True).alias("are_contacts")),
            USER_PAIR,
            "left",
        )
        .fillna(False, ["are_contacts"])
    )


def find_travel_companions(located: DataFrame, contact_pairs: DataFrame) -> DataFrame:
    """Find contacts who moved between the same origin and destination cities on the same UTC day.

    The join starts from the contact pairs to avoid generating every user pair on a busy route.
    """
    journey = F.struct("from_city_id", "to_city_id", utc_day("arrived_ts").alias("day"))
    user_journeys = (
        detect_moves(located).select("user_id", journey.alias("journey")).distinct()
    )
    memberships = checkpoint_memberships(user_journeys, "user_id", "journey")
    return (
        find_common_groups(
            contact_pairs.select(USER_PAIR).toDF(*MEMBER_PAIR), memberships
        )
        .groupBy(*MEMBER_PAIR)
        .agg(F.count("*"), F.min("group.day"), F.max("group.day"))
        .toDF(*USER_PAIR, "shared_moves", "first_day", "last_day")
    )
