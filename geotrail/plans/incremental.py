"""Incremental daily lake update, whose cost does not grow with the number of historical events.

The user mart and the recommendations depend on the full history. Here that history comes from the state
tables, which merge each day once, so only the new partitions of the layers are read. Every state row records
its effective date, so a day's marts never include later dates, regardless of when they are built.

Users listed at ``erased_path`` are excluded from new days, so late-arriving events do not reintroduce them.
"""

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from geotrail.concurrency import run_concurrently
from geotrail.operators.cities import Cities
from geotrail.operators.located import HOME_DAYS, filter_home_streaks
from geotrail.operators.ranking import first_per_key
from geotrail.operators.runs import with_anchor
from geotrail.periods import Day, group_by_month, date_range
from geotrail.plans.candidates import Relationships
from geotrail.plans.lake import Lake
from geotrail.plans.layers import complete_layers
from geotrail.plans.recommend_mart import recommend_mart
from geotrail.plans.standing import CONTACTS, STREAKS, SUBSCRIPTIONS
from geotrail.plans.user_mart import user_mart
from geotrail.plans.zone_mart import complete_zone_mart
from geotrail.sources.layers import (
    event_layer,
    located_layer,
    recommend_mart_table,
    user_mart_table,
)


def advance_day(
    spark: SparkSession,
    date: Day,
    raw_path: str,
    cities_path: str,
    lake_root: str,
    erased_path: str | None = None,
) -> None:
    """Load one new day into both layers, the state tables and all three marts. Idempotent."""
    advance_lake(spark, date, date, raw_path, cities_path, lake_root, erased_path)


def advance_lake(
    spark: SparkSession,
    first_date: Day,
    last_date: Day,
    raw_path: str,
    cities_path: str,
    lake_root: str,
    erased_path: str | None = None,
) -> None:
    """Load new days into both layers, the state tables and all three marts. Safe to rerun after an interruption."""
    dates = date_range(first_date, last_date)
    lake = Lake(lake_root)
    cities = Cities.read(spark, cities_path)
    complete_layers(
        spark, dates, raw_path, lake.events, cities, lake.located, erased_path
    )
    mart_jobs = [
        partial(advance_user_mart, spark, dates, cities, lake),
        partial(
            complete_zone_mart,
            spark,
            group_by_month(dates),
            lake.events,
            lake.located,
            lake.zone_mart,
        ),
        partial(advance_recommend_mart, spark, dates, cities, lake),
    ]
    run_concurrently(spark, mart_jobs)


def update_state_tables(spark: SparkSession, last_date: dt.date, lake: Lake) -> None:
    """Merge the stored days up to ``last_date`` into the three state tables."""
    events = event_layer(spark, lake.events)
    located = located_layer(spark, lake.located)
    merge_jobs = [
        partial(SUBSCRIPTIONS.catch_up, events, last_date, lake.subscriptions),
        partial(CONTACTS.catch_up, events, last_date, lake.contacts),
        partial(STREAKS.catch_up, located, last_date, lake.streaks),
    ]
    run_concurrently(spark, merge_jobs)


def advance_user_mart(
    spark: SparkSession, dates: Sequence[dt.date], cities: Cities, lake: Lake
) -> None:
    """Build the user mart for the pending dates. A streak sets the home city from its 27th date onward."""
    located = located_layer(spark, lake.located)
    mart = user_mart_table(spark, lake.user_mart)
    streaks = STREAKS.catch_up(located, max(dates), lake.streaks)
    if pending := mart.pending(dates, located.finished()):
        home_streaks = filter_home_streaks(with_anchor(streaks, ["user_id", "city_id"]))
        streaks_as_of = home_streaks.withColumn("date", F.explode(F.lit(pending)))
        streaks_as_of = streaks_as_of.where(
            F.date_add("first_date", HOME_DAYS - 1) <= F.col("date")
        )
        home_cities = cities.attach(
            first_per_key(streaks_as_of, ["user_id", "date"], ["anchor", "city_id"]),
            "city_name",
        )
        mart.replace(
            user_mart(located.read(pending), home_cities, ["user_id", "date"]), pending
        )


def advance_recommend_mart(
    spark: SparkSession, dates: Sequence[dt.date], cities: Cities, lake: Lake
) -> None:
    """Build recommendations for the pending run dates from their messages and the relationship state tables."""
    events = event_layer(spark, lake.events)
    mart = recommend_mart_table(spark, lake.recommend_mart)
    relationships = Relationships(
        SUBSCRIPTIONS.catch_up(events, max(dates), lake.subscriptions),
        CONTACTS.catch_up(events, max(dates), lake.contacts),
    )
    if pending := mart.pending(dates, events.finished()):
        mart.replace(
            recommend_mart(events.read(pending), relationships, cities, pending),
            pending,
        )
