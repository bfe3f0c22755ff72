"""The user mart: for each user and day, the current city, the day's travel path and the home city."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotrail.operators.located import HOME_DAYS, get_earliest_home_streaks
from geotrail.operators.runs import find_runs_in_date_arrays
from geotrail.operators.sequences import SkewAwareWindow
from geotrail.periods import Day, date_range, parse_date
from geotrail.session import with_settings
from geotrail.settings import MAX_BROADCAST_ROWS
from geotrail.sources.layers import located_layer, user_mart_table
from geotrail.sources.scratch import stage

# Daily paths are collected from rows already sorted by a window. Object hash aggregation would add two more sorts.
ORDERED_COLLECT_SETTINGS = {"spark.sql.execution.useObjectHashAggregateExec": "false"}


def build_user_mart_day(
    spark: SparkSession, date: Day, located_path: str, mart_path: str
) -> None:
    """Build and overwrite one date partition of the user mart from the located layer.

    Home cities are derived from the full history, including dates after the given one.
    """
    _write_mart_partitions(spark, [parse_date(date)], located_path, mart_path)


def catch_up_user_mart(
    spark: SparkSession,
    first_date: Day,
    last_date: Day,
    located_path: str,
    mart_path: str,
) -> None:
    """Backfill the pending user mart partitions in a date range. Safe to rerun after an interruption."""
    complete_user_mart(
        spark, date_range(first_date, last_date), located_path, mart_path
    )


def complete_user_mart(
    spark: SparkSession, dates: Sequence[dt.date], located_path: str, mart_path: str
) -> None:
    """Bring the mart up to date for the given dates, reading the history once for all of them."""
    if pending := user_mart_table(spark, mart_path).pending(
        dates, located_layer(spark, located_path).finished()
    ):
        _write_mart_partitions(spark, pending, located_path, mart_path)


def user_mart(
    located: DataFrame, home_cities: DataFrame, join_keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Build one mart row per user and date from rows of the located layer.

    Travel paths reset each day. ``home_cities`` must have at most one ``city_name`` per join key.
    """
    return (
        build_daily_paths(located)
        .join(
            home_cities.select(*join_keys, F.col("city_name").alias("home_city")),
            list(join_keys),
            "left",
        )
        .withColumn("act_city", F.element_at("travel_array", -1))
        .select(
            "user_id", "act_city", "travel_array", "travel_count", "date", "home_city"
        )
    )


def build_daily_paths(located: DataFrame) -> DataFrame:
    """Collect the names of the cities visited per user and date, ordered by timestamp with nulls first."""
    arrivals = SkewAwareWindow.of(
        located, ["user_id", "date"], ["message_ts"]
    ).change_points("city_id")
    paths = arrivals.to_arrays("travel_array", F.col("city_name"))
    return paths.withColumn("travel_count", F.array_size("travel_array"))


def find_home_cities(history: DataFrame, home_days: int = HOME_DAYS) -> DataFrame:
    """Return each user's earliest home city in the located ``history``, with its most recent ``city_name``."""
    keys = ["user_id", "city_id"]
    latest_name = F.max_by("city_name", "date").alias("city_name")
    # Pack dates into 64-bit bitmaps and decode them only for the few user-city pairs with enough days.
    epoch_day = F.unix_date("date")
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(epoch_day, F.lit(64))
    )
    bitmaps = history.groupBy(
        *keys, "city_name", F.shiftright(epoch_day, 6).alias("word")
    ).agg(F.bit_or(mask).alias("bits"))
    visit_dates = (
        bitmaps.withColumn(
            "visits", F.sum(F.bit_count("bits")).over(Window.partitionBy(keys))
        )
        .where(F.col("visits") >= home_days)
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(63))))
        .where(F.getbit("bits", "bit") == 1)
        .withColumn("date", F.date_from_unix_date(F.col("word") * 64 + F.col("bit")))
        .groupBy(keys)
        .agg(F.collect_set("date").alias("dates"), latest_name)
    )
    return get_earliest_home_streaks(
        find_runs_in_date_arrays(
            visit_dates.where(F.size("dates") >= home_days), [*keys, "city_name"]
        ),
        home_days,
    )


def materialize_home_cities(history: DataFrame) -> DataFrame:
    """Materialize ``user_id, city_name`` from ``find_home_cities``. Broadcast if small to avoid shuffling the paths."""
    home_cities = stage(find_home_cities(history).select("user_id", "city_name"))
    return (
        F.broadcast(home_cities)
        if home_cities.count() <= MAX_BROADCAST_ROWS.of(history.sparkSession)
        else home_cities
    )


def _write_mart_partitions(
    spark: SparkSession, dates: Sequence[dt.date], located_path: str, mart_path: str
) -> None:
    located = located_layer(
        with_settings(spark, ORDERED_COLLECT_SETTINGS), located_path
    )
    user_mart_table(spark, mart_path).replace(
        user_mart(located.read(dates), materialize_home_cities(located.read())), dates
    )
