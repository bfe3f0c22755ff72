"""Measure movement between the coordinates of a user's consecutive messages."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotrail.functions.geo import distance_km, point_from_degrees, position_point
from geotrail.functions.times import MICROS_PER_HOUR, micros_between
from geotrail.operators.cities import Cities
from geotrail.operators.columns import with_column_evaluated_once
from geotrail.operators.sequences import SkewAwareWindow
from geotrail.operators.skew import HotKeys
from geotrail.sources.scratch import stage

# A hop that exceeds both the distance and the speed threshold is treated as impossible travel.
JUMP_THRESHOLD_KM = 100.0
MAX_SPEED_KMH = 1000.0


def with_hops(points: DataFrame) -> DataFrame:
    """Add ``from_ts``, ``hop_km`` and ``speed_kmh`` for the hop from the user's previous point.

    ``points`` is the staged output of ``get_message_points``, processed in order of time, then lat, then lon. All three
    columns are null for a user's first point, and the speed is also null for a zero-duration hop.
    """
    user_window = SkewAwareWindow.of(points, ["user_id"], ["message_ts", "lat", "lon"])
    points_with_neighbours = user_window.with_neighbours(
        "message_ts", "lat", "lon"
    ).rows
    previous_point = point_from_degrees("previous.lat", "previous.lon")
    hop_columns = {
        "from_ts": F.col("previous.message_ts"),
        "hop_km": distance_km(previous_point, position_point()),
    }
    hops = with_column_evaluated_once(
        points_with_neighbours.withColumns(hop_columns).drop("previous", "following"),
        "hop_km",
        F.col("hop_km"),
    )
    hours = micros_between("from_ts", "message_ts") / MICROS_PER_HOUR
    return hops.withColumn("speed_kmh", F.try_divide("hop_km", hours))


def is_impossible_hop() -> Column:
    """Return whether a hop is both too long and too fast to be real travel."""
    return (F.col("hop_km") > JUMP_THRESHOLD_KM) & (
        F.col("speed_kmh").isNull() | (F.col("speed_kmh") > MAX_SPEED_KMH)
    )


def find_impossible_hops(points: DataFrame) -> DataFrame:
    """Return hops flagged as impossible travel, which can indicate incorrect locations or a shared account."""
    hops = with_hops(stage(points)).where(is_impossible_hop())
    report = hops.select("user_id", "from_ts", "message_ts", "hop_km", "speed_kmh")
    return report.withColumnsRenamed({"message_ts": "to_ts", "hop_km": "distance_km"})


def build_mobility_profiles(points: DataFrame, cities: Cities) -> DataFrame:
    """Return each user's total distance, main city, RMS distance from its centre, and entropy over cities."""
    located_points = stage(cities.place(points).select(*points.columns, "city_id"))
    share = F.col("count") / F.sum("count").over(Window.partitionBy("user_id"))
    user_city_stats = stage(
        located_points.groupBy("user_id", "city_id")
        .count()
        .withColumn("share", share)
        .groupBy("user_id")
        .agg(
            F.count("*").cast("int").alias("city_count"),
            F.min_by("city_id", F.struct(-F.col("count"), "city_id")).alias(
                "main_city_id"
            ),
            F.sum(F.col("share") * F.log2(1 / F.col("share"))).alias("city_entropy"),
        )
    )
    centre_distance_km = distance_km(position_point(), F.col("centre"))
    hops = with_hops(located_points).select(
        "user_id", "message_ts", "lat", "lon", "hop_km"
    )
    return (
        cities.attach(
            HotKeys(located_points, ["user_id"]).join(hops, user_city_stats),
            "centre",
            on="main_city_id",
        )
        .groupBy(user_city_stats.columns)
        .agg(
            F.count("*").alias("point_count"),
            F.sum(F.coalesce("hop_km", F.lit(0.0))).alias("path_km"),
            F.sqrt(F.avg(centre_distance_km * centre_distance_km)).alias("radius_km"),
        )
        .select(
            "user_id",
            "point_count",
            "city_count",
            "path_km",
            "main_city_id",
            "radius_km",
            "city_entropy",
        )
    )
