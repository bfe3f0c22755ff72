"""Activity metrics per zone over time."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrail.functions.fields import KNOWN_EVENT_TYPES, count_by_type
from geotrail.functions.times import (
    local_time,
    month_start,
    time_bucket,
    utc_day,
    week_start,
)
from geotrail.operators.cities import Cities
from geotrail.operators.events import get_known_events

_ROLLUP_LEVELS = {
    "zone_week": ["zone_id", "month", "week"],
    "zone_month": ["zone_id", "month"],
    "zone": ["zone_id"],
    "month": ["month"],
    "all": [],
}
_ROLLING_DAYS = (1, 7, 28)


def build_activity_rollup(events: DataFrame, cities: Cities) -> DataFrame:
    """Count events by type and distinct users per zone, month and week, with subtotals labelled in ``level``.

    Rows without coordinates are grouped under a null zone id. Events are pre-aggregated per user at the
    finest grain before the grouping sets expand them.
    """
    dimensions = _ROLLUP_LEVELS["zone_week"]
    per_user = (
        cities.place(get_known_events(events))
        .withColumns(
            {
                "zone_id": F.col("city_id"),
                "month": month_start("date"),
                "week": week_start("date"),
            }
        )
        .groupBy("user_id", *dimensions)
        .agg(*count_by_type())
    )
    level = F.lit(None)
    for name, columns in _ROLLUP_LEVELS.items():
        grouping_mask = int(
            "".join("0" if column in columns else "1" for column in dimensions), 2
        )
        level = F.when(F.grouping_id() == grouping_mask, name).otherwise(level)
    count_cols = [f"{event_type}_count" for event_type in KNOWN_EVENT_TYPES]
    return (
        per_user.groupingSets(list(_ROLLUP_LEVELS.values()), *dimensions)
        .agg(
            level.alias("level"),
            *(F.sum(name).alias(name) for name in count_cols),
            F.count_distinct("user_id").alias("user_count"),
        )
        .select("level", *dimensions, *count_cols, "user_count")
    )


def build_local_hour_profile(located: DataFrame, cities: Cities) -> DataFrame:
    """Count messages and senders per zone, local weekday (Monday is 1) and hour, with the share of zone messages."""
    timestamped = located.where(F.col("message_ts").isNotNull()).select(
        "user_id", "message_ts", "city_id"
    )
    return (
        cities.attach(timestamped, "timezone")
        .withColumn("clock", local_time("message_ts"))
        .groupBy(
            F.col("city_id").alias("zone_id"),
            (F.weekday(utc_day("clock")) + 1).alias("local_weekday"),
            F.pmod(time_bucket("clock", 3600), F.lit(24))
            .cast("int")
            .alias("local_hour"),
        )
        .agg(
            F.count("*").alias("message_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
        .withColumn(
            "zone_share",
            F.col("message_count")
            / F.sum("message_count").over(Window.partitionBy("zone_id")),
        )
    )


def build_zone_calendar(
    cities: Cities, first_date: dt.date | None, last_date: dt.date | None
) -> DataFrame:
    """Build a date spine of ``zone_id, date`` for every city and day in the range; empty if either bound is None."""
    dates = F.sequence(F.lit(first_date).cast("date"), F.lit(last_date).cast("date"))
    return cities.table.select(
        F.col("city_id").alias("zone_id"), F.explode(dates).alias("date")
    )


def count_rolling_active_users(located: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count exact distinct senders over the trailing 1, 7 and 28 days for each ``build_zone_calendar`` row.

    Each active day emits a +1 delta, and a -1 when the window expires or on the user's next active day,
    whichever is first. A running sum of the deltas gives the counts without exploding rows into 28 windows.
    """
    next_date = F.lead("date").over(
        Window.partitionBy("user_id", "zone_id").orderBy("date")
    )
    active_days = located.select(
        "user_id", F.col("city_id").alias("zone_id"), "date"
    ).distinct()
    deltas = [
        F.struct(
            date.alias("date"), F.lit(days).alias("days"), F.lit(delta).alias("change")
        )
        for days in _ROLLING_DAYS
        for date, delta in (
            (F.col("date"), 1),
            (F.least(F.date_add("date", days), "next_date"), -1),
        )
    ]
    window = Window.partitionBy("zone_id").orderBy("date")
    user_counts = [
        F.sum(F.sum(F.when(F.col("days") == days, F.col("change")).otherwise(0)))
        .over(window)
        .alias(f"users_{days}d")
        for days in _ROLLING_DAYS
    ]
    return (
        active_days.withColumn("next_date", next_date)
        .select("zone_id", F.inline(F.array(*deltas)))
        .unionByName(
            calendar.withColumn("is_wanted", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("zone_id", "date")
        .agg(*user_counts, F.bool_or("is_wanted").alias("is_wanted"))
        .where("is_wanted")
        .drop("is_wanted")
        .withColumn("stickiness", F.try_divide("users_1d", "users_28d"))
    )


def detect_daily_spikes(
    located: DataFrame,
    first_date: dt.date | None,
    baseline_days: int = 14,
    factor: float = 3,
    min_messages: int = 10,
) -> DataFrame:
    """Find days when a zone's message count exceeds ``factor`` times the trailing median (inactive days count as 0).

    A day is evaluated only if its whole baseline window falls on or after ``first_date``, the start of the data.
    """
    per_sender = located.groupBy(
        F.col("city_id").alias("zone_id"), "date", "user_id"
    ).count()
    daily_counts = per_sender.groupBy("zone_id", "date").agg(
        F.sum("count").alias("message_count"),
        (F.max("count") / F.sum("count")).alias("top_sender_share"),
    )
    baseline_window = (
        Window.partitionBy("zone_id")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-baseline_days, -1)
    )
    # Inactive days are missing from the array but would sort last (descending), so out-of-bounds reads default to 0.
    middle_values = [
        F.coalesce(F.get("earlier", i), F.lit(0))
        for i in ((baseline_days - 1) // 2, baseline_days // 2)
    ]
    return (
        daily_counts.withColumn(
            "earlier",
            F.sort_array(
                F.collect_list("message_count").over(baseline_window), asc=False
            ),
        )
        .withColumn("baseline", (middle_values[0] + middle_values[1]) / 2)
        .where(F.col("date") >= F.date_add(F.lit(first_date), baseline_days))
        .where(
            (F.col("message_count") >= min_messages)
            & (F.col("message_count") > factor * F.col("baseline"))
        )
        .select("zone_id", "date", "message_count", "baseline", "top_sender_share")
    )
