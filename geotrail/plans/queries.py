"""The lake's jobs as self-contained queries over a directory of input tables.

Each function writes its job's prerequisites to a new lake under the shared scratch directory, runs the
job, and returns the job's stored output or report.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.functions.fields import actor, event_time
from geotrail.functions.times import local_time
from geotrail.operators.events import (
    aggregate_daily_activity,
    flatten_event,
    get_geotagged_messages,
    get_sent_messages,
    parse_events,
)
from geotrail.periods import (
    group_by_month,
    date_range,
    collect_distinct_dates,
    parse_month,
)
from geotrail.plans import (
    candidates,
    city_changes,
    erasure,
    feed,
    incremental,
    layers,
    quality,
    recommend_mart,
    redelivery,
    standing,
    user_mart,
    zone_mart,
)
from geotrail.plans.candidates import Relationships
from geotrail.plans.lake import Lake, build_lake, control_totals, lake_inventory
from geotrail.plans.loaders import DEFAULT_RUN_DATE, read_cities, read_located
from geotrail.sources import layers as stored
from geotrail.sources.inputs import (
    CITIES,
    CITY_UPDATES,
    EVENTS,
    FEED_LINES,
    RESENT_EVENTS,
)
from geotrail.sources.scratch import scratch_path, stage

_ONE_DAY = dt.timedelta(days=1)
_CATCH_UP_STOP = dt.date(2022, 2, 28)
_CATCH_UP_END = dt.date(2022, 3, 31)


def ods_events_day_load(
    spark: SparkSession, data_dir: str, date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Load one day of raw events into the operational layer and read it back with the event struct flattened."""
    lake = _create_scratch_lake(spark)
    layers.load_events_day(spark, date, EVENTS.path(data_dir), lake.events)
    return flatten_event(stored.event_layer(spark, lake.events).read([date]))


def city_events_day_load(
    spark: SparkSession, data_dir: str, date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Load one day, enrich each message with its nearest city and time zone, and return the located partition."""
    lake = _create_scratch_lake(spark)
    layers.load_events_day(spark, date, EVENTS.path(data_dir), lake.events)
    layers.locate_day(spark, date, lake.events, CITIES.path(data_dir), lake.located)
    return stored.located_layer(spark, lake.located).read([date])


def user_mart_day(
    spark: SparkSession, data_dir: str, date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build one day's user mart: each sender's current city, travel path and home city."""
    lake = _build_lake_with_located_history(spark, data_dir, [date])
    user_mart.build_user_mart_day(spark, date, lake.located, lake.user_mart)
    return stored.user_mart_table(spark, lake.user_mart).read([date])


def zone_mart_month(
    spark: SparkSession, data_dir: str, month: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build one month's zone mart: messages, weighted reactions and subscriptions, and new users, by week and month."""
    lake = _create_scratch_lake(spark)
    month_start = parse_month(month)
    dates = group_by_month(date_range(month_start, month_start + 30 * _ONE_DAY))[
        month_start
    ]
    layers.complete_layers(
        spark,
        dates,
        EVENTS.path(data_dir),
        lake.events,
        read_cities(spark, data_dir),
        lake.located,
    )
    zone_mart.build_zone_mart_month(
        spark, month, lake.events, lake.located, lake.zone_mart
    )
    return stored.zone_mart_table(spark, lake.zone_mart).read()


def recommend_mart_day(
    spark: SparkSession, data_dir: str, date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build one day's friend recommendations: nearby active users who share a channel, one pair per message time."""
    lake = _build_lake_with_events(spark, data_dir, [date])
    recommend_mart.build_recommend_mart_day(
        spark, date, lake.events, CITIES.path(data_dir), lake.recommend_mart
    )
    return (
        stored.recommend_mart_table(spark, lake.recommend_mart)
        .read([date])
        .drop("run_date")
    )


def ods_city_events_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the located layer after a two-month backfill interrupted between a day's two loads and restarted."""
    lake = _create_scratch_lake(spark)
    raw_path = EVENTS.path(data_dir)
    paths = (raw_path, lake.events, CITIES.path(data_dir), lake.located)
    layers.catch_up_layers(spark, DEFAULT_RUN_DATE, _CATCH_UP_STOP, *paths)
    layers.load_events_day(spark, _CATCH_UP_STOP + _ONE_DAY, raw_path, lake.events)
    layers.catch_up_layers(spark, DEFAULT_RUN_DATE, _CATCH_UP_END, *paths)
    return stored.located_layer(spark, lake.located).read()


def user_mart_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user mart after a two-month backfill interrupted after the first month and restarted."""
    lake = _build_lake_with_located_history(
        spark, data_dir, date_range(DEFAULT_RUN_DATE, _CATCH_UP_END)
    )
    for last_date in (_CATCH_UP_STOP, _CATCH_UP_END):
        user_mart.catch_up_user_mart(
            spark, DEFAULT_RUN_DATE, last_date, lake.located, lake.user_mart
        )
    return stored.user_mart_table(spark, lake.user_mart).read()


def recommend_mart_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommendation mart after backfilling three consecutive days and rerunning the middle one."""
    first_date, middle_date, last_date = dates = date_range(
        DEFAULT_RUN_DATE, DEFAULT_RUN_DATE + 2 * _ONE_DAY
    )
    lake = _build_lake_with_events(spark, data_dir, dates)
    paths = (lake.events, CITIES.path(data_dir), lake.recommend_mart)
    recommend_mart.catch_up_recommend_mart(spark, first_date, last_date, *paths)
    recommend_mart.build_recommend_mart_day(spark, middle_date, *paths)
    return stored.recommend_mart_table(spark, lake.recommend_mart).read()


def ods_days_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the redelivered days and summarize the operational layer per date and event type."""
    lake = _create_scratch_lake(spark)
    layers.write_events(
        spark,
        collect_distinct_dates(EVENTS.read(spark, data_dir)),
        EVENTS.path(data_dir),
        lake.events,
    )
    redelivery.apply_deliveries(spark, RESENT_EVENTS.path(data_dir), lake.events)
    return redelivery.build_delivery_report(spark, lake.events)


def lake_full_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both layers and all three marts, and count the rows stored per dataset and period."""
    lake = _create_scratch_lake(spark)
    build_lake(spark, EVENTS.path(data_dir), CITIES.path(data_dir), lake.root)
    return lake_inventory(spark, lake.root)


def lake_daily_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the latest day into a lake with all earlier days, and return row counts and control totals."""
    lake = _create_scratch_lake(spark)
    raw_path = EVENTS.path(data_dir)
    *earlier_dates, date = collect_distinct_dates(EVENTS.read(spark, data_dir)) or [
        DEFAULT_RUN_DATE
    ]
    layers.complete_layers(
        spark,
        earlier_dates,
        raw_path,
        lake.events,
        read_cities(spark, data_dir),
        lake.located,
    )
    incremental.update_state_tables(spark, date, lake)

    incremental.advance_day(spark, date, raw_path, CITIES.path(data_dir), lake.root)
    return control_totals(spark, lake.root, date)


def lake_user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase users inactive for the last 30 days from the whole lake, and return a before-and-after report."""
    lake = _create_scratch_lake(spark)
    events = EVENTS.read(spark, data_dir)
    users_path = scratch_path(spark, "users")
    date = max(collect_distinct_dates(events), default=DEFAULT_RUN_DATE)
    build_lake(spark, EVENTS.path(data_dir), CITIES.path(data_dir), lake.root)
    incremental.update_state_tables(spark, date, lake)
    join_keys = ["dataset", "period"]
    before = stage(
        control_totals(spark, lake.root, date).select(
            *join_keys, F.col("row_count").alias("rows_before")
        )
    )

    erasure.find_inactive_users(events, date).write.parquet(users_path)
    changes = erasure.erase_users(spark, lake.root, CITIES.path(data_dir), users_path)
    masked = changes.select(F.lit("ods_events"), "date", "masked_rows").toDF(
        *join_keys, "masked_rows"
    )
    report = (
        before.join(control_totals(spark, lake.root, date), join_keys, "full")
        .join(masked, join_keys, "left")
        .fillna(0)
    )
    return report.select(
        *join_keys, "rows_before", "row_count", "masked_rows", "control_total"
    )


def feed_lines_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON feed and return every line with its status and, for valid lines, the main event fields."""
    paths = (_create_scratch_lake(spark).events, scratch_path(spark, "quarantine"))
    feed.ingest_feed(spark, FEED_LINES.path(data_dir), *paths)
    event_cols = [
        "date",
        "event_type",
        "lat",
        "lon",
        actor().alias("user_id"),
        event_time().alias("event_ts"),
    ]
    return feed.read_stored_lines(spark, *paths).select(
        "line_id", "status", *event_cols
    )


def event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw events into clean and quarantined rows, and count them per date, event type and verdict."""
    return quality.validate_events(
        spark,
        EVENTS.path(data_dir),
        scratch_path(spark, "clean"),
        scratch_path(spark, "quarantine"),
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival lag in days per event type, to help choose the lookback window for reruns."""
    return quality.compute_arrival_lags(EVENTS.read(spark, data_dir))


def city_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the valid manual changes into the city dimension and return it with each city's change status."""
    return _upsert_cities(spark, data_dir, scratch_path(spark, "cities"))


def city_events_relocate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassign all messages using the updated city dimension, and count the moves between cities."""
    new_cities_path = scratch_path(spark, "cities")
    _upsert_cities(spark, data_dir, new_cities_path)
    return city_changes.relocate_history(
        spark,
        EVENTS.path(data_dir),
        CITIES.path(data_dir),
        new_cities_path,
        _create_scratch_lake(spark).located,
    )


def resent_days_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unchanged, removed and added rows of each redelivered day, per event type."""
    return redelivery.reconcile_deliveries(
        spark,
        EVENTS.path(data_dir),
        RESENT_EVENTS.path(data_dir),
        scratch_path(spark, "differences"),
    )


def zone_mart_restate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zone mart for all months after propagating the redelivered days, flagging restated months."""
    lake = _create_scratch_lake(spark)
    dates = collect_distinct_dates(EVENTS.read(spark, data_dir))
    layers.complete_layers(
        spark,
        dates,
        EVENTS.path(data_dir),
        lake.events,
        read_cities(spark, data_dir),
        lake.located,
    )
    zone_mart.complete_zone_mart(
        spark, group_by_month(dates), lake.events, lake.located, lake.zone_mart
    )
    months = redelivery.restate_zone_mart(
        spark,
        RESENT_EVENTS.path(data_dir),
        lake.events,
        CITIES.path(data_dir),
        lake.located,
        lake.zone_mart,
    )
    return (
        stored.zone_mart_table(spark, lake.zone_mart)
        .read()
        .withColumn("restated", F.col("month").isin(months))
    )


def zone_mart_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone mart for all months, counting every event once and keeping low-activity weeks."""
    events = EVENTS.read(spark, data_dir)
    mart = stored.zone_mart_table(spark, _create_scratch_lake(spark).zone_mart)
    mart.replace(
        zone_mart.exact_zone_mart(events, read_located(spark, data_dir)),
        group_by_month(collect_distinct_dates(events)),
    )
    return mart.read()


def zone_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the zone mart's weighted totals for all months, including weeks that have only messages."""
    return zone_mart.compute_weighted_totals(
        EVENTS.read(spark, data_dir), read_located(spark, data_dir)
    )


def subscriptions_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the subscriptions state table by merging monthly batches, replaying the latest batch once."""
    return _merge_monthly(standing.SUBSCRIPTIONS, EVENTS.read(spark, data_dir))


def contacts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contacts state table by merging monthly batches, replaying the latest batch once."""
    return _merge_monthly(standing.CONTACTS, EVENTS.read(spark, data_dir))


def city_streaks_merge(
    spark: SparkSession, data_dir: str, late_month: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build the streaks state table with one month arriving out of order, after all earlier and later dates."""
    located = read_located(spark, data_dir)
    path = scratch_path(spark, "streaks")
    dates = collect_distinct_dates(EVENTS.read(spark, data_dir))
    month = parse_month(late_month)
    dates_before = [date for date in dates if parse_month(date) < month]
    dates_after = [date for date in dates if parse_month(date) > month]
    late_dates = [date for date in dates if parse_month(date) == month]
    for batch in (dates_before, dates_after, late_dates):
        standing.STREAKS.merge_days(located, batch, path)
    return standing.STREAKS.table(spark, path).read()


def event_nearest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw event with its actor, timestamp, nearest city, distance to that city and local time."""
    cities = read_cities(spark, data_dir)
    located = cities.attach(
        cities.place(parse_events(EVENTS.read(spark, data_dir))), "timezone"
    )
    local_time_col = local_time("event_ts").alias("local_time")
    return located.select(
        "date",
        "event_type",
        "user_id",
        "event_ts",
        "city_id",
        "distance_km",
        local_time_col,
    )


def daily_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's messages, reactions and subscriptions per day."""
    return aggregate_daily_activity(EVENTS.read(spark, data_dir))


def candidate_pairs(
    spark: SparkSession, data_dir: str, date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Pair the day's senders who share a channel, where at least one has a contact other than the partner."""
    events = EVENTS.read(spark, data_dir)
    return candidates.find_candidate_pairs(
        get_sent_messages(events), Relationships.of(events, date), date
    )


def candidate_pairs_never_contacted(
    spark: SparkSession, data_dir: str, date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Pair the day's senders who share a channel but have never messaged each other."""
    events = EVENTS.read(spark, data_dir)
    return candidates.find_uncontacted_pairs(
        get_sent_messages(events), Relationships.of(events, date), date
    )


def candidate_pair_distances(
    spark: SparkSession, data_dir: str, date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute each candidate pair's minimum distance that day, to show which pairs the distance threshold excludes."""
    events = EVENTS.read(spark, data_dir)
    return candidates.compute_pair_distances(
        get_geotagged_messages(events), Relationships.of(events, date), date
    )


def recommend_mart_by_pair(
    spark: SparkSession, data_dir: str, date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build one day's friend recommendations with one row per nearby pair, so timestamp ties drop no pairs."""
    events = EVENTS.read(spark, data_dir)
    mart = stored.pair_mart_table(spark, _create_scratch_lake(spark).recommend_mart)
    mart.replace(
        recommend_mart.build_pair_mart(
            events, Relationships.of(events, date), read_cities(spark, data_dir), date
        ),
        [date],
    )
    return mart.read([date]).drop("run_date")


def user_mart_incremental(
    spark: SparkSession, data_dir: str, date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build one day's user mart incrementally from that day and the streaks state table, ignoring later dates."""
    lake = _create_scratch_lake(spark)
    events = EVENTS.read(spark, data_dir)
    cities = read_cities(spark, data_dir)
    layers.write_located(
        events,
        cities,
        collect_distinct_dates(events.where(F.col("date") < date)),
        lake.located,
    )
    standing.STREAKS.catch_up(
        stored.located_layer(spark, lake.located), date, lake.streaks
    )

    layers.write_located(events, cities, [date], lake.located)
    incremental.advance_user_mart(spark, [date], cities, lake)
    return stored.user_mart_table(spark, lake.user_mart).read()


def recommend_mart_incremental(
    spark: SparkSession, data_dir: str, date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build one day's recommendations incrementally from that day's messages and the relationship state tables."""
    lake = _build_lake_with_events(spark, data_dir, [date - _ONE_DAY])
    standing.SUBSCRIPTIONS.catch_up(
        stored.event_layer(spark, lake.events), date, lake.subscriptions
    )
    standing.CONTACTS.catch_up(
        stored.event_layer(spark, lake.events), date, lake.contacts
    )

    layers.load_events_day(spark, date, EVENTS.path(data_dir), lake.events)
    incremental.advance_recommend_mart(
        spark, [date], read_cities(spark, data_dir), lake
    )
    return (
        stored.recommend_mart_table(spark, lake.recommend_mart).read().drop("run_date")
    )


def _create_scratch_lake(spark: SparkSession) -> Lake:
    return Lake(scratch_path(spark, "lake"))


def _build_lake_with_events(
    spark: SparkSession, data_dir: str, run_dates: list[dt.date]
) -> Lake:
    lake = _create_scratch_lake(spark)
    history_dates = collect_distinct_dates(
        EVENTS.read(spark, data_dir).where(F.col("date") <= max(run_dates))
    )
    layers.write_events(
        spark, sorted({*history_dates, *run_dates}), EVENTS.path(data_dir), lake.events
    )
    return lake


def _build_lake_with_located_history(
    spark: SparkSession, data_dir: str, run_dates: list[dt.date]
) -> Lake:
    lake = _create_scratch_lake(spark)
    events = EVENTS.read(spark, data_dir)
    layers.write_located(
        events,
        read_cities(spark, data_dir),
        sorted({*collect_distinct_dates(events), *run_dates}),
        lake.located,
    )
    return lake


def _upsert_cities(spark: SparkSession, data_dir: str, merged_path: str) -> DataFrame:
    return city_changes.upsert_cities(
        spark,
        CITIES.path(data_dir),
        CITY_UPDATES.path(data_dir),
        merged_path,
        scratch_path(spark, "quarantine"),
    )


def _merge_monthly(
    aggregate: standing.IncrementalAggregate, events: DataFrame
) -> DataFrame:
    path = scratch_path(events.sparkSession, "standing")
    batches = list(group_by_month(collect_distinct_dates(events)).values())
    for dates in batches + batches[-1:]:
        aggregate.merge_days(events, dates, path)
    return aggregate.table(events.sparkSession, path).read()
