"""Streaming jobs produce the same final tables regardless of arrival order or restarts."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from geotrail.periods import date_range
from geotrail.plans.layers import write_located
from geotrail.plans.loaders import read_cities
from geotrail.sources.inputs import CITIES, EVENTS, FEED_LINES
from geotrail.streaming.job import replay
from geotrail.streaming.layers import FeedToEvents, LocateMessages
from geotrail.streaming.nearby import NearbySubscribers
from geotrail.streaming.queries import stream_zone_alerts
from geotrail.streaming.reactions import MessageReactions
from geotrail.streaming.users import CurrentCities, HomeStreaks, Sessions
from geotrail.streaming.zones import HourlyCounts, ZoneAlerts
from tests.compare import assert_matches_reference, get_parquet_mtimes, values
from tests.rows import ALPHA, BETA, DAY, offset_east, message, reaction

JOBS = {
    "stream_feed_to_ods": lambda spark, root, data_dir: FeedToEvents(
        spark, root, f"{root}/good", f"{root}/bad"
    ),
    "stream_city_events": lambda spark, root, data_dir: LocateMessages(
        spark, root, CITIES.path(data_dir), f"{root}/located"
    ),
    "stream_zone_hourly_counts": lambda spark, root, data_dir: HourlyCounts(
        spark, root, CITIES.path(data_dir)
    ),
    "stream_user_current_city": lambda spark, root, data_dir: CurrentCities(
        spark, root, CITIES.path(data_dir)
    ),
    "stream_home_streaks": lambda spark, root, data_dir: HomeStreaks(
        spark, root, CITIES.path(data_dir)
    ),
    "stream_user_sessions": lambda spark, root, data_dir: Sessions(spark, root),
    "stream_message_reactions": lambda spark, root, data_dir: MessageReactions(
        spark, root
    ),
    "stream_nearby_subscribers": lambda spark, root, data_dir: NearbySubscribers(
        spark, root, EVENTS.path(data_dir)
    ),
}


@pytest.fixture
def deliver(spark, tables, tmp_path):
    """Return a helper that appends events to the source directory and runs a job until they are processed."""
    source_dir = str(tmp_path / "inbox")

    def append_and_run(job, *events):
        EVENTS.read(spark, tables(*events)).write.mode("append").parquet(source_dir)
        job.start(source_dir).awaitTermination()

    return append_and_run


def fail_before_commit(job):
    """Patch the job to fail after processing a batch but before Spark commits it, so it is replayed on restart."""
    original_process = job.process

    def process_and_fail(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise RuntimeError("stopped")

    job.process = process_and_fail
    return job


def crowd(user_count, date, time_of_day, position=ALPHA, **event_fields):
    return [
        message(user, time_of_day, position, date, **event_fields)
        for user in range(user_count)
    ]


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_with_out_of_order_events_and_replayed_batch(
    spark, awkward_lake, tmp_path, name
):
    def create_job():
        return JOBS[name](spark, str(tmp_path / "job"), awkward_lake)

    source_dir = str(tmp_path / "inbox")
    table = FEED_LINES if create_job().source_schema == FEED_LINES.schema else EVENTS
    first_batch_df, second_batch_df = table.read(spark, awkward_lake).randomSplit(
        [1.0, 1.0], seed=1
    )
    first_batch_df.write.parquet(source_dir)
    create_job().start(source_dir).awaitTermination()

    second_batch_df.write.mode("append").parquet(source_dir)
    with pytest.raises(StreamingQueryException, match="stopped"):
        fail_before_commit(create_job()).start(source_dir).awaitTermination()
    create_job().start(source_dir).awaitTermination()

    assert (
        assert_matches_reference(
            create_job().result(), f"streaming.{name}", awkward_lake
        )
        > 0
    )


@pytest.mark.parametrize(
    "name", ["stream_city_events", "stream_user_sessions", "stream_message_reactions"]
)
def test_late_event_does_not_rewrite_existing_files(
    spark, tables, tmp_path, deliver, name
):
    job = JOBS[name](spark, str(tmp_path / "job"), tables())
    deliver(
        job,
        *crowd(20, DAY, "10:00:00", message_id=1),
        reaction(1, "10:10:00", message_id=1),
    )
    initial_mtimes = get_parquet_mtimes(job.root)
    initial_count = job.result().count()
    deliver(job, message(77, "10:05:00", message_id=1))
    assert (
        initial_mtimes.items() <= get_parquet_mtimes(job.root).items()
        and job.result().count() == initial_count + 1
    )


def test_duplicate_replaces_batch_record_only_if_closer_to_a_city(
    spark, tables, tmp_path, deliver
):
    data_dir = tables(*crowd(2, DAY, None, offset_east(ALPHA, 5)))
    located_dir = str(tmp_path / "located")
    write_located(
        EVENTS.read(spark, data_dir), read_cities(spark, data_dir), [DAY], located_dir
    )
    job = LocateMessages(
        spark, str(tmp_path / "job"), CITIES.path(data_dir), located_dir
    )
    deliver(
        job,
        message(0, None, offset_east(BETA, 4)),
        message(1, None, offset_east(BETA, 6)),
    )
    assert values(job.result(), "user_id", "city_name") == [(0, "Beta"), (1, "Alpha")]


def test_late_event_merges_sessions_across_week_boundary(spark, tmp_path, deliver):
    job = Sessions(spark, str(tmp_path / "job"))
    sunday, monday = "2022-02-06", "2022-02-07"
    deliver(
        job, message(1, "23:30:00", date=sunday), message(1, "00:30:00", date=monday)
    )
    assert values(job.result(), "event_count") == [1, 1]
    deliver(
        job,
        message(1, "00:00:00", date=monday),
        message(1, "01:00:00.000001", date=monday),
    )
    assert values(job.result(), "event_count") == [1, 3]


def test_multi_week_session_is_extended_across_batches(spark, tmp_path, deliver):
    job = Sessions(spark, str(tmp_path / "job"))
    timestamps = [
        dt.datetime(2022, 2, 1) + dt.timedelta(minutes=30 * step)
        for step in range(1000)
    ]
    events = [
        message(1, str(timestamp.time()), date=timestamp.date())
        for timestamp in timestamps
    ]
    for batch in (events[:10], events[10:-1], events[-1:]):
        deliver(job, *batch)
    assert job.result().collect() == [(1, timestamps[0], timestamps[-1], 1000, 1000)]


def test_alert_is_emitted_after_window_closes_and_never_updated(
    spark, tables, tmp_path, deliver
):
    job = ZoneAlerts(spark, str(tmp_path / "job"), CITIES.path(tables()))
    baseline_days = date_range("2022-02-01", "2022-02-04")
    day = "2022-02-05"
    baseline_events = [
        row
        for date in baseline_days
        for row in crowd(2, date, "10:30:00") + crowd(40, date, "10:30:00", BETA)
    ]
    deliver(job, *baseline_events)

    future_events = [
        message(1, "23:00:00", date=day),
        message(1, date=day, message_ts="2022-02-06 10:00:00"),
    ]
    deliver(
        job,
        *crowd(30, day, "10:05:00"),
        *crowd(45, day, "10:05:00", BETA),
        *future_events,
    )
    assert job.result().collect() == []

    deliver(
        job,
        *crowd(10, day, "10:55:00"),
        *crowd(7, day, "12:10:00"),
        *crowd(7, day, "12:10:00", BETA),
    )
    alert = (1, dt.datetime(2022, 2, 5, 10), 40, 2.0)
    assert job.result().collect() == [alert]

    deliver(job, *crowd(3, day, "10:59:00"), *crowd(500, day, "09:00:00", BETA))
    assert job.result().collect() == [alert]
    assert dict(job.set_aside().groupBy("reason").count().collect()) == {
        "future": 1,
        "late": 503,
    }


def test_single_user_clock_skew_does_not_advance_watermark(
    spark, tables, tmp_path, deliver
):
    job = ZoneAlerts(spark, str(tmp_path / "job"), CITIES.path(tables()))
    day = "2022-02-05"
    deliver(
        job,
        *(
            row
            for date in date_range("2022-02-01", "2022-02-04")
            for row in crowd(2, date, "10:30:00")
        ),
    )
    deliver(job, *[message(1, "23:00:00", date=day)] * 7)
    deliver(job, *crowd(500, day, "10:05:00"))
    deliver(job, *crowd(7, day, "12:00:00"))
    assert (
        job.result().collect() == [(1, dt.datetime(2022, 2, 5, 10), 500, 2.0)]
        and job.set_aside().isEmpty()
    )


def test_replay_detects_injected_spikes_including_final_hour(spark, tables):
    baseline_events = [
        row
        for date in date_range("2022-02-01", "2022-02-12")
        for row in crowd(6, date, "10:30:00")
    ]
    data_dir = tables(
        *baseline_events,
        *crowd(60, "2022-02-08", "10:00:00"),
        *crowd(30, "2022-02-12", "23:59:59", BETA),
    )
    alerts = values(
        stream_zone_alerts(spark, data_dir), "zone_id", "hour_start", "event_count"
    )
    assert alerts == [
        (1, dt.datetime(2022, 2, 8, 10), 66),
        (2, dt.datetime(2022, 2, 12, 23), 30),
    ]


def test_max_batch_bytes_limits_micro_batch_size(spark, tables, tmp_path):
    data_dir = tables(*crowd(6, "2022-02-01", "10:30:00"))
    source_dir = str(tmp_path / "inbox")
    EVENTS.read(spark, data_dir).repartition(2).write.parquet(source_dir)
    job = HourlyCounts(spark, str(tmp_path / "job"), CITIES.path(data_dir))
    query = job.start(source_dir, interval="1 second", max_batch_bytes=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert [progress.numInputRows for progress in query.recentProgress][:2] == [3, 3]
    assert values(job.result(), "zone_id", "message_count") == [(1, 6)]


def test_replay_emits_one_batch_per_key_in_order(spark, tables, tmp_path):
    events_df = EVENTS.read(spark, tables(*(message(user) for user in (2, 10, 10, -1))))
    job = Sessions(spark, str(tmp_path / "job"))
    batches = []
    job.process = lambda batch_df, batch_id: batches.append(values(batch_df, "user_id"))
    replay(job, events_df, F.col("event.message_from"))
    assert batches == [[-1], [2], [10, 10]]
