"""Audience metrics per zone: registrations, retention, residents and visitors, and top channels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrail.functions.times import month_start, asc_nulls_first_key, week_start
from geotrail.operators.located import (
    HOME_DAYS,
    city_streaks,
    get_first_messages,
    get_latest_home_streaks,
    get_main_cities,
)
from geotrail.operators.ranking import top_n_per_key
from geotrail.sources.scratch import checkpoint


def count_registrations(located: DataFrame) -> DataFrame:
    """Count new users per zone and week, based on their first located message, with a running total per zone."""
    by_week = get_first_messages(located).groupBy(
        F.col("city_id").alias("zone_id"), week_start("date").alias("week")
    )
    running_total = F.sum("new_users").over(
        Window.partitionBy("zone_id").orderBy("week")
    )
    return by_week.agg(F.count("*").alias("new_users")).withColumn(
        "total_users", running_total
    )


def build_retention_cohorts(located: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts by registration zone and week. A message in any zone counts as activity."""
    daily = located.groupBy("user_id", "date", "city_id").agg(
        F.min(asc_nulls_first_key("message_ts")).alias("first_time")
    )
    user_window = Window.partitionBy("user_id").orderBy("date", "first_time")
    active_weeks = daily.select(
        "user_id",
        F.first("city_id").over(user_window).alias("zone_id"),
        week_start(F.first("date").over(user_window)).alias("cohort_week"),
        week_start("date").alias("week"),
    ).distinct()
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        active_weeks.groupBy("zone_id", "cohort_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("zone_id", "cohort_week")),
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
    )


def count_residents_and_visitors(
    located: DataFrame, home_days: int = HOME_DAYS
) -> DataFrame:
    """Count monthly senders per zone as resident, visitor or unknown by current home, with the top visitor origin."""
    activity = checkpoint(located.select("user_id", "city_id", "date").distinct())
    homes = get_latest_home_streaks(city_streaks(activity), home_days).select(
        "user_id", F.col("city_id").alias("home")
    )
    senders = activity.select(
        "user_id", F.col("city_id").alias("zone_id"), month_start("date").alias("month")
    ).distinct()
    home_city = F.col("home")
    user_count = F.col("count")
    is_resident = home_city == F.col("zone_id")
    segments = {
        "residents": is_resident,
        "visitors": ~is_resident,
        "unknown_users": home_city.isNull(),
    }
    return (
        senders.join(homes, "user_id", "left")
        .groupBy("zone_id", "month", "home")
        .count()
        .groupBy("zone_id", "month")
        .agg(
            *(
                F.sum(F.when(condition, user_count).otherwise(0)).alias(name)
                for name, condition in segments.items()
            ),
            F.min_by(
                home_city,
                F.when(segments["visitors"], F.struct(-user_count, home_city)),
            ).alias("top_origin_id"),
        )
    )


def find_top_channels(
    located: DataFrame, subscriptions: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each zone's top channels by subscriber count, assigning users to the zone where they post most."""
    user_zones = get_main_cities(located).withColumnRenamed("city_id", "zone_id")
    subscriber_counts = (
        subscriptions.join(user_zones, "user_id")
        .groupBy("channel_id", "zone_id")
        .agg(F.count("*").alias("subscribers"))
        .withColumn(
            "local_share",
            F.col("subscribers")
            / F.sum("subscribers").over(Window.partitionBy("channel_id")),
        )
    )
    ranked = top_n_per_key(
        subscriber_counts,
        ["zone_id"],
        [F.desc("subscribers"), "channel_id"],
        top_n,
        "channel_rank",
    )
    return ranked.select(
        "zone_id", "channel_rank", "channel_id", "subscribers", "local_share"
    )
