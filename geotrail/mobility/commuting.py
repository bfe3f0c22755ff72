"""Infer users' home and work districts from local message times and aggregate the commutes between them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrail.functions.geo import centre_point, distance_km
from geotrail.functions.times import local_time, time_bucket, utc_day
from geotrail.operators.cities import Cities
from geotrail.operators.nearest import with_nearest_site
from geotrail.operators.ranking import first_per_key

_COMMUTE_KEY = ["home_district_id", "work_district_id"]


def infer_home_and_work_districts(
    points: DataFrame, cities: Cities, districts: DataFrame
) -> DataFrame:
    """Return ``user_id, home_district_id, work_district_id`` from ``get_message_points`` output.

    Home is the district with messages between 20:00 and 08:00 on the most local days, and work is the one with
    messages between 09:00 and 17:00 on the most weekdays. Ties are broken by the highest count of such messages, then
    by the smallest id. Either district may be null.
    """
    local_ts = local_time("message_ts")
    hour = F.pmod(time_bucket(local_ts, 3600), F.lit(24))
    day = utc_day(local_ts)
    at_home = F.when(~hour.between(8, 19), True).when(
        hour.between(9, 16) & (F.weekday(day) < 5), False
    )
    with_timezone = cities.attach(cities.place(points), "timezone")
    classified_points = with_timezone.select(
        "user_id", "lat", "lon", day.alias("day"), at_home.alias("at_home")
    ).dropna()
    sites = districts.select(
        F.col("district_id").alias("site"), centre_point().alias("point")
    )
    grouped = with_nearest_site(classified_points, sites).groupBy(
        "user_id", "at_home", "site"
    )
    district_counts = grouped.agg(
        F.count_distinct("day").alias("days"), F.count("*").alias("points")
    )
    top_districts = first_per_key(
        district_counts,
        ["user_id", "at_home"],
        [F.desc("days"), F.desc("points"), "site"],
    )
    home, work = (
        F.max(F.when(F.col("at_home") == is_home, F.col("site")))
        for is_home in (True, False)
    )
    return (
        top_districts.groupBy("user_id").agg(home, work).toDF("user_id", *_COMMUTE_KEY)
    )


def build_commuting_matrix(users: DataFrame, districts: DataFrame) -> DataFrame:
    """Return the user count, share of the home district's commuters and distance for each home/work district pair."""
    centres = districts.select("district_id", centre_point())
    home_commuter_count = F.sum("user_count").over(
        Window.partitionBy("home_district_id")
    )
    return (
        users.dropna()
        .groupBy(_COMMUTE_KEY)
        .agg(F.count("*").alias("user_count"))
        .withColumn("home_share", F.col("user_count") / home_commuter_count)
        .join(centres.toDF("home_district_id", "home"), "home_district_id")
        .join(centres.toDF("work_district_id", "work"), "work_district_id")
        .select(
            *_COMMUTE_KEY,
            "user_count",
            "home_share",
            distance_km(F.col("home"), F.col("work")).alias("distance_km")
        )
    )
