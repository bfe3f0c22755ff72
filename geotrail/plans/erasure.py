"""Erase user data from the lake, so that no history is retained for users who have left."""

import datetime as dt
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.concurrency import run_concurrently
from geotrail.operators.cities import Cities
from geotrail.operators.erased import ErasedUsers
from geotrail.operators.events import get_known_events
from geotrail.periods import collect_distinct_dates
from geotrail.plans.incremental import update_state_tables
from geotrail.plans.lake import Lake
from geotrail.plans.recommend_mart import write_recommend_mart
from geotrail.plans.standing import CONTACTS, STREAKS, SUBSCRIPTIONS
from geotrail.plans.zone_mart import complete_zone_mart
from geotrail.session import NO_SHUFFLE_COPY_SETTINGS, with_settings
from geotrail.sources import layers
from geotrail.sources.period_table import PeriodTable
from geotrail.sources.scratch import stage


def find_inactive_users(
    events: DataFrame, as_of_date: dt.date, inactive_days: int = 30
) -> DataFrame:
    """Return the ``user_id`` of users whose last activity was at least ``inactive_days`` days before ``as_of_date``."""
    last_seen = (
        get_known_events(events)
        .groupBy("user_id")
        .agg(F.max("date").alias("date"))
        .dropna()
    )
    return last_seen.where(
        F.datediff(F.lit(as_of_date), "date") >= inactive_days
    ).select("user_id")


def erase_users(
    spark: SparkSession, lake_root: str, cities_path: str, users_path: str
) -> DataFrame:
    """Erase the users listed in a Parquet table of ``user_id`` from both layers, the state tables and all marts.

    Their own events are deleted, and their ids in other events are set to null. Returns this run's ``removed_rows``
    and ``masked_rows`` per date. Each step derives its work from the stored data, so a rerun completes an interrupted
    erasure and is otherwise a no-op. The raw source is not modified: pass the table of all users erased so far as
    ``erased_path`` to later loads and audits, or they will restore those users.
    """
    cities = Cities.read(spark, cities_path)
    lake = Lake(lake_root)
    erased = ErasedUsers(spark, users_path)
    copy_session = with_settings(spark, NO_SHUFFLE_COPY_SETTINGS)
    removals = _plan_state_table_erasures(spark, lake, erased)

    report = stage(
        erased.changes_to(layers.event_files(spark, lake.events).read_so_far())
    )
    _erase_from_events(
        layers.event_files(copy_session, lake.events),
        collect_distinct_dates(report),
        erased,
    )
    # Each row in these two tables depends only on its own user, so deleting rows is enough.
    user_tables = (
        layers.located_files(copy_session, lake.located),
        layers.user_mart_table(copy_session, lake.user_mart),
    )
    run_concurrently(
        spark, [partial(_delete_user_rows, table, erased) for table in user_tables]
    )
    months = layers.zone_mart_table(spark, lake.zone_mart).periods()
    rebuilds = [
        partial(
            complete_zone_mart, spark, months, lake.events, lake.located, lake.zone_mart
        ),
        partial(_rebuild_recommendations, spark, cities, lake),
        partial(_rebuild_state_tables, spark, lake, removals),
    ]
    run_concurrently(spark, rebuilds)
    return report


def _erase_from_events(
    layer: PeriodTable, dates: Sequence[dt.date], erased: ErasedUsers
) -> None:
    if dates:
        layer.rewrite(
            erased.clean(layer.read_so_far(dates)), dates, clustered=erased.are_few
        )


def _delete_user_rows(table: PeriodTable, erased: ErasedUsers) -> None:
    if dates := collect_distinct_dates(
        table.read_so_far().join(erased.users, "user_id", "left_semi")
    ):
        remaining = table.read_so_far(dates).join(erased.users, "user_id", "left_anti")
        table.rewrite(remaining, dates, clustered=erased.are_few)


def _plan_state_table_erasures(
    spark: SparkSession, lake: Lake, erased: ErasedUsers
) -> list[Callable[[], None]]:
    """For each state table in sync with its layer before the erasure, return a removal step that keeps it in sync."""
    events = layers.event_files(spark, lake.events)
    located = layers.located_files(spark, lake.located)
    for layer in (events, located):
        layer.finish_rewrite()
    state_tables = (
        (SUBSCRIPTIONS, events, lake.subscriptions),
        (CONTACTS, events, lake.contacts),
        (STREAKS, located, lake.streaks),
    )
    return [
        partial(state_table.remove_users, layer, path, erased.users)
        for state_table, layer, path in state_tables
        if state_table.is_current(layer, path)
    ]


def _rebuild_recommendations(spark: SparkSession, cities: Cities, lake: Lake) -> None:
    """Rebuild stale recommendation runs. Each run depends on every date up to and including its run date."""
    mart = layers.recommend_mart_table(spark, lake.recommend_mart)
    loaded = layers.event_layer(spark, lake.events).finished()
    latest_load_by_run = {
        run: max((loaded[day] for day in loaded if day <= run), default=0)
        for run in mart.periods()
    }
    if stale_runs := mart.pending(latest_load_by_run, latest_load_by_run):
        write_recommend_mart(
            spark, stale_runs, lake.events, cities, lake.recommend_mart
        )


def _rebuild_state_tables(
    spark: SparkSession, lake: Lake, removals: Sequence[Callable[[], None]]
) -> None:
    """Apply the removals and refresh the other state tables, which detect rewritten dates. No new dates are merged."""
    run_concurrently(spark, removals)
    update_state_tables(spark, dt.date.min, lake)
    for table in lake.standing_tables(spark).values():
        table.forget_old_versions()
