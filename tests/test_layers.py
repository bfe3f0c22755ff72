"""Tests for loading the event and located layers, backfills and redelivered partitions."""

import datetime as dt
from pathlib import Path

import pytest

from geotrail import settings
from geotrail.plans import feed, layers, redelivery
from geotrail.plans.lake import Lake, build_lake
from geotrail.sources.inputs import CITIES, EVENTS, FEED_LINES, RESENT_EVENTS
from geotrail.sources.layers import event_layer, located_layer, zone_mart_table
from geotrail.sources.period_table import IncompletePeriodError
from tests.compare import get_parquet_mtimes, values
from tests.rows import (
    ALPHA,
    BETA,
    DAY,
    event,
    feed_line,
    message,
    reaction,
    daily_messages,
)

NEXT_DAY = dt.date(2022, 2, 2)


@pytest.fixture
def lake(tmp_path):
    return Lake(str(tmp_path / "lake"))


def write_resent_events(tables, delivery_number, *rows):
    return RESENT_EVENTS.path(
        tables(resent_events=[row | {"delivery": delivery_number} for row in rows])
    )


def test_daily_load_preserves_rows_and_partitions_by_event_type(spark, tables, lake):
    data_dir = tables(
        message(1),
        message(1),
        event("ping", at=(200.0, 0.0)),
        message(2, date=NEXT_DAY),
    )
    for _ in range(2):
        layers.load_events_day(spark, "2022-02-01", EVENTS.path(data_dir), lake.events)
    partition_dirs = {
        str(Path(file_path).parent) for file_path in get_parquet_mtimes(lake.events)
    }
    assert partition_dirs == {
        "date=2022-02-01/event_type=message",
        "date=2022-02-01/event_type=ping",
    }
    stored_df = spark.read.parquet(lake.events).select("event.message_from", "lat")
    assert values(stored_df, "message_from", "lat") == [
        (None, 200.0),
        (1, 0.0),
        (1, 0.0),
    ]


def test_empty_partition_can_be_loaded_located_and_read(spark, tables, lake):
    data_dir = tables(message(1))
    layers.load_events_day(spark, NEXT_DAY, EVENTS.path(data_dir), lake.events)
    layers.locate_day(spark, NEXT_DAY, lake.events, CITIES.path(data_dir), lake.located)
    assert located_layer(spark, lake.located).read([NEXT_DAY]).collect() == []


def test_invalid_arguments_raise_before_writing(spark, tables, lake):
    data_dir = tables(message(1))
    with pytest.raises(ValueError, match="yyyy-MM-dd"):
        layers.load_events_day(spark, "1 February", EVENTS.path(data_dir), lake.events)
    with pytest.raises(ValueError, match="path"):
        layers.load_events_day(spark, DAY, EVENTS.path(data_dir), "")
    with pytest.raises(IncompletePeriodError):
        layers.locate_day(spark, DAY, lake.events, CITIES.path(data_dir), lake.located)
    assert not Path(lake.root).exists()


def test_loads_date_partitioned_raw_data(spark, tables, lake, tmp_path):
    raw_path = str(tmp_path / "raw")
    EVENTS.read(
        spark, tables(*daily_messages(1, ALPHA, "2022-01-30", 4))
    ).write.partitionBy("date").parquet(raw_path)
    layers.load_events_day(spark, DAY, raw_path, lake.events)
    layers.write_events(
        spark, [DAY, NEXT_DAY, dt.date(2022, 2, 3)], raw_path, lake.events
    )
    assert values(event_layer(spark, lake.events).read(), "date") == [DAY, NEXT_DAY]


def test_clustered_raw_data_is_copied_without_repartitioning(
    spark, tables, lake, tmp_path, configure
):
    raw_path = str(tmp_path / "raw")
    EVENTS.read(spark, tables(*daily_messages(1, ALPHA, DAY, 2) * 30)).repartition(
        3
    ).write.parquet(raw_path)
    configure("spark.sql.files.minPartitionNum", 3)
    for rows_per_file, files_per_day in ((10, 3), (11, 1)):
        configure(settings.ROWS_PER_FILE.key, rows_per_file)
        layers.write_events(spark, [DAY, NEXT_DAY], raw_path, lake.events)
        assert len(get_parquet_mtimes(lake.events)) == 2 * files_per_day
        assert event_layer(spark, lake.events).read().count() == 60


def test_backfill_rewrites_only_incomplete_partitions(spark, tables, lake):
    data_dir = tables(*daily_messages(1, ALPHA, DAY, 3))
    paths = (EVENTS.path(data_dir), lake.events, CITIES.path(data_dir), lake.located)
    layers.catch_up_layers(spark, DAY, DAY, *paths)
    completed_mtimes = get_parquet_mtimes(lake.root)

    # Simulate a load of the next day that writes incorrect rows and fails before writing its _SUCCESS marker.
    layers.load_events_day(
        spark, NEXT_DAY, EVENTS.path(tables(message(99, date=NEXT_DAY))), lake.events
    )
    Path(lake.events, f"date={NEXT_DAY}", "_SUCCESS").unlink()

    layers.catch_up_layers(spark, DAY, "2022-02-03", *paths)
    assert completed_mtimes.items() <= get_parquet_mtimes(lake.root).items()
    assert values(located_layer(spark, lake.located).read(), "user_id") == [1, 1, 1]


def test_feed_rows_do_not_prevent_loading_raw_partition(spark, tables, lake, tmp_path):
    lines = [feed_line(1, message(99)), feed_line(2, message(99, date=NEXT_DAY))]
    data_dir = tables(*(message(user) for user in range(50)), feed_lines=lines)
    feed.ingest_feed(
        spark, FEED_LINES.path(data_dir), lake.events, str(tmp_path / "quarantine")
    )
    build_lake(spark, EVENTS.path(data_dir), CITIES.path(data_dir), lake.root)
    assert values(located_layer(spark, lake.located).read(), "user_id") == list(
        range(50)
    )
    assert values(event_layer(spark, lake.events).read_so_far(), "date") == [
        DAY
    ] * 50 + [NEXT_DAY]


def test_arbitrary_event_types_round_trip(spark, tables, lake, tmp_path):
    event_types = sorted(
        [
            "x" * 300,
            "x" * 301,
            "%" * 64,
            "007",
            "__HIVE_DEFAULT_PARTITION__",
            "~a",
            "a\0b",
            "é/..",
        ]
    )
    lines = [
        feed_line(line_id, event(event_type, NEXT_DAY))
        for line_id, event_type in enumerate(event_types)
    ]
    data_dir = tables(*map(event, event_types), feed_lines=lines)
    output_paths = (lake.events, str(tmp_path / "quarantine"))
    layers.load_events_day(spark, DAY, EVENTS.path(data_dir), lake.events)
    for _ in range(2):
        feed.ingest_feed(spark, FEED_LINES.path(data_dir), *output_paths)
    assert values(event_layer(spark, lake.events).read(), "event_type") == event_types
    assert (
        values(feed.read_stored_lines(spark, *output_paths), "event_type")
        == event_types
    )


@pytest.mark.parametrize("order", [(2, 5, 5), (5, 2)])
def test_latest_delivery_is_kept_regardless_of_arrival_order(
    spark, tables, lake, order
):
    raw_path = EVENTS.path(tables(message(1), reaction(1), message(1, date=NEXT_DAY)))
    layers.write_events(spark, [DAY, NEXT_DAY], raw_path, lake.events)
    delivery_paths = {
        2: write_resent_events(tables, 2, event("ping")),
        5: write_resent_events(tables, 5, message(5), message(5)),
    }
    for delivery_number in order:
        redelivery.apply_deliveries(spark, delivery_paths[delivery_number], lake.events)
    report_rows = values(
        redelivery.build_delivery_report(spark, lake.events),
        "date",
        "event_type",
        "row_count",
        "delivery",
    )
    assert report_rows == [(DAY, "message", 2, 5), (NEXT_DAY, "message", 1, None)]


def test_reconciliation_writes_added_and_removed_rows(spark, tables, tmp_path):
    raw_path = EVENTS.path(tables(message(1), message(1), message(1), message(2)))
    resent_path = write_resent_events(tables, 1, message(1), message(2), message(3))
    diff_path = str(tmp_path / "differences")
    report_df = redelivery.reconcile_deliveries(spark, raw_path, resent_path, diff_path)
    assert values(
        report_df, "old_rows", "new_rows", "kept_rows", "removed_rows", "added_rows"
    ) == [(4, 3, 2, 2, 1)]
    diff_df = spark.read.parquet(diff_path).select(
        "event.message_from", "change", "copies"
    )
    assert values(diff_df, *diff_df.columns) == [(1, "removed", 2), (3, "added", 1)]


def test_restatement_rewrites_only_resent_dates_and_their_months(spark, tables, lake):
    dates = ["2022-01-31", DAY, NEXT_DAY]
    data_dir = tables(
        *(message(1, date=date) for date in dates),
        reaction(1, date=dates[0]),
        reaction(1),
    )
    build_lake(spark, EVENTS.path(data_dir), CITIES.path(data_dir), lake.root)
    mtimes_before = get_parquet_mtimes(lake.root)

    resent_path = write_resent_events(tables, 1, message(1, at=BETA), reaction(1))
    redelivery.restate_zone_mart(
        spark,
        resent_path,
        lake.events,
        CITIES.path(data_dir),
        lake.located,
        lake.zone_mart,
    )

    rewritten_partitions = {
        "/".join(file_path.split("/")[1:3])
        for file_path, _ in mtimes_before.items()
        - get_parquet_mtimes(lake.root).items()
    }
    assert rewritten_partitions == {
        f"events/date={DAY}",
        f"city_events/date={DAY}",
        f"zone/month={DAY}",
    }
    assert values(zone_mart_table(spark, lake.zone_mart).read([DAY]), "zone_id") == [2]
