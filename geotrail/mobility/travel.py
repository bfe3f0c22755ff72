"""Travel between cities: paths, stays, trips, flows and routes.

``located_df`` is scanned several times, so pass the stored layer or a staged copy.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.functions.geo import distance_km
from geotrail.functions.times import MICROS_PER_HOUR, micros_between, week_start
from geotrail.operators.cities import Cities
from geotrail.operators.located import (
    HOME_DAYS,
    MESSAGE_KEY,
    city_streaks,
    get_latest_home_streaks,
    detect_moves,
    build_tracks,
)
from geotrail.operators.sequences import SkewAwareWindow, exact_median
from geotrail.operators.skew import salted_join
from geotrail.sources.scratch import stage


def build_travel_paths(located_df: DataFrame, cities: Cities) -> DataFrame:
    """Build each user's full city sequence, collapsing consecutive duplicates: A A B B A becomes A, B, A."""
    paths_df = (
        SkewAwareWindow.of(
            located_df.select(*MESSAGE_KEY, "city_id"),
            ["user_id"],
            ["message_ts", "date"],
        )
        .change_points("city_id")
        .transform(lambda arrivals_df: cities.attach(arrivals_df, "city_name"))
        .to_arrays("path", F.struct("city_id", "city_name"))
    )
    return paths_df.select(
        "user_id",
        F.col("path.city_name").alias("travel_array"),
        F.array_size("path").alias("travel_count"),
        F.array_size(F.array_distinct("path.city_id")).alias("city_count"),
    )


def detect_stays(located_df: DataFrame) -> DataFrame:
    """Group each user's consecutive messages in one city into stays, with arrival, departure and previous city."""
    is_arrival = ~F.col("previous.city_id").eqNullSafe(F.col("city_id"))
    is_departure = F.col("following.city_id") != F.col("city_id")
    tracks = build_tracks(located_df.select(*MESSAGE_KEY, "city_id")).with_neighbours(
        "city_id", "message_ts"
    )
    numbered_df = tracks.with_running_total("stay_no", is_arrival.cast("int")).rows
    return numbered_df.groupBy(
        "user_id", F.col("stay_no").cast("int").alias("stay_no"), "city_id"
    ).agg(
        F.max(F.when(is_arrival, F.col("previous.city_id"))).alias("previous_city_id"),
        F.min("message_ts").alias("arrived_ts"),
        F.max("message_ts").alias("last_seen_ts"),
        F.max(F.when(is_departure, F.col("following.message_ts"))).alias("left_ts"),
        F.count("*").alias("message_count"),
    )


def detect_trips(
    located_df: DataFrame, cities: Cities, home_days: int = HOME_DAYS
) -> DataFrame:
    """Detect trips: runs of messages outside a user's current home city that directly follow a message from it."""
    homes_df = get_latest_home_streaks(city_streaks(located_df), home_days).select(
        "user_id", F.col("city_id").alias("home_city_id")
    )
    with_home_df = stage(
        salted_join(
            located_df.select(*MESSAGE_KEY, "city_id"), stage(homes_df), ["user_id"]
        )
    )
    home_id = F.col("home_city_id")
    is_trip_start = F.col("previous.city_id").eqNullSafe(home_id)
    is_trip_end = F.col("following.city_id") == home_id
    trip_keys = ["user_id", "trip_no", "home_city_id"]
    visits_df = (
        build_tracks(with_home_df)
        .with_neighbours("city_id", "message_ts")
        .where(F.col("city_id") != home_id)
        .with_running_total("trip_no", is_trip_start.cast("int"))
        .rows.where(F.col("trip_no") > 0)
        .groupBy(*trip_keys, "city_id")
        .agg(
            F.max(F.when(is_trip_start, F.col("previous.message_ts"))).alias("left_ts"),
            F.max(F.when(is_trip_end, F.col("following.message_ts"))).alias("back_ts"),
        )
    )
    with_centres_df = cities.attach(
        cities.attach(visits_df, "centre"),
        F.col("centre").alias("home"),
        on="home_city_id",
    )
    return (
        with_centres_df.groupBy(*trip_keys)
        .agg(
            F.max("left_ts").alias("left_ts"),
            F.max("back_ts").alias("back_ts"),
            F.count("*").cast("int").alias("city_count"),
            F.max(distance_km(F.col("home"), F.col("centre"))).alias("farthest_km"),
        )
        .withColumn("trip_no", F.col("trip_no").cast("int"))
    )


def aggregate_weekly_flows(located_df: DataFrame) -> DataFrame:
    """Aggregate moves by week and city pair: move count, distinct users, net flow and median duration."""
    flow_keys = ["week", "from_city_id", "to_city_id"]
    moves_df = detect_moves(located_df).withColumns(
        {"week": week_start("date"), "micros": micros_between("left_ts", "arrived_ts")}
    )
    moves_df = stage(moves_df.select(*flow_keys, "user_id", "micros"))
    counts_df = moves_df.groupBy(*flow_keys).agg(
        F.count("*").alias("move_count"),
        F.count_distinct("user_id").alias("user_count"),
    )
    reverse_counts_df = counts_df.drop("user_count").toDF(
        "week", "to_city_id", "from_city_id", "moves_back"
    )
    return (
        counts_df.join(reverse_counts_df, flow_keys, "left")
        .join(exact_median(moves_df, flow_keys, "micros"), flow_keys)
        .select(
            *counts_df.columns,
            (F.col("move_count") - F.coalesce("moves_back", F.lit(0))).alias(
                "net_moves"
            ),
            (F.col("median") / MICROS_PER_HOUR).alias("median_hours"),
        )
    )


def find_shared_routes(
    located_df: DataFrame, min_stops: int = 3, max_stops: int = 5, min_users: int = 2
) -> DataFrame:
    """Find subpaths travelled by at least ``min_users`` users, formatted as ``4>43>2``. Subpaths may overlap."""
    arrivals = build_tracks(located_df.select(*MESSAGE_KEY, "city_id")).change_points(
        "city_id"
    )
    route = F.array_join(
        F.slice("trail", -F.col("stops"), F.col("stops")).cast("array<string>"), ">"
    )
    return (
        arrivals.with_trail("trail", "city_id", max_stops)
        .rows.withColumn(
            "stops", F.explode(F.lit(list(range(min_stops, max_stops + 1))))
        )
        .where(F.array_size("trail") >= F.col("stops"))
        .groupBy(route.alias("route"), "stops")
        .agg(
            F.count_distinct("user_id").alias("user_count"),
            F.count("*").alias("occurrence_count"),
        )
        .where(F.col("user_count") >= min_users)
    )
