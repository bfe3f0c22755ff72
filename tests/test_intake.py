"""Tests for ingesting feed lines, raw events and city changes. The invalid inputs are synthetic."""

import math

import pytest

from geotrail.plans import city_changes, feed, quality
from geotrail.sources.inputs import CITIES, CITY_UPDATES, EVENTS, FEED_LINES
from geotrail.sources.layers import event_layer, located_layer
from tests.compare import assert_same_rows, get_parquet_mtimes, values
from tests.rows import (
    BETA,
    NULL_POSITION,
    city_update,
    event,
    feed_line,
    message,
    reaction,
    subscription,
)


def payload(extra_fields=""):
    return '{"date": "2022-04-01", "event_type": "message"' + extra_fields + "}"


PAYLOADS_BY_STATUS = {
    "ok": [
        payload(),
        " \n" + payload() + "\t",
        payload(', "lat": 1, "lon": -2.5e1, "event": null'),
        payload(
            ', "LAT": "x", "unknown": [{"a": 1}], "event": {"message_id": -9223372036854775808, "extra": 1}'
        ),
    ],
    "empty": [None, "", "   "],
    "malformed": [
        payload()[:-1],
        payload() + " x",
        payload() + payload(),
        payload() + "," + payload(),
        payload() + "]}",
        f"[{payload()}]",
        payload(","),
        payload(', "lat": NaN'),
        payload(', "lat": "north", "lon": 01'),
        payload().replace('"', "'"),
        "null",
        "7",
        '"text"',
        "\t",
    ],
    "bad_type": [
        payload(', "lat": "1.5"'),
        payload(', "lat": "NaN"'),
        payload(', "lon": ""'),
        payload(', "lon": true'),
        payload(', "event": []'),
        payload(', "event": ""'),
        payload(', "event": {"message_from": "1"}'),
        payload(', "event": {"message_to": 1.5}'),
        payload(', "event": {"channel_id": 9223372036854775808}'),
        '{"lat": {}}',
    ],
    "bad_key": [
        "{}",
        payload().replace("04-01", "04-31"),
        payload().replace("04-01", "4-1"),
        payload().replace("04-01", "04-01 10:00:00"),
        payload().replace("date", "Date"),
        payload().replace("message", ""),
    ],
}


@pytest.mark.parametrize("status", PAYLOADS_BY_STATUS)
def test_parse_lines_assigns_expected_status(spark, tables, status):
    data_dir = tables(
        feed_lines=[
            feed_line(line_id, text)
            for line_id, text in enumerate(PAYLOADS_BY_STATUS[status])
        ]
    )
    parsed_df = feed.parse_lines(FEED_LINES.read(spark, data_dir))
    assert dict(parsed_df.select("payload", "status").collect()) == dict.fromkeys(
        PAYLOADS_BY_STATUS[status], status
    )


def test_feed_ingestion_deduplicates_lines_and_is_idempotent(spark, tables, tmp_path):
    long_message = message(1, message='a "long"\ntext é' * 3000)
    lines = [
        feed_line(1, long_message),
        feed_line(1, long_message),
        feed_line(2, long_message),
        feed_line(3, "{"),
        feed_line(3, "{"),
    ]
    data_dir = tables(long_message, long_message, feed_lines=lines)
    output_paths = (str(tmp_path / "events"), str(tmp_path / "quarantine"))
    feed.ingest_feed(spark, FEED_LINES.path(data_dir), *output_paths)
    mtimes_before = get_parquet_mtimes(tmp_path)
    feed.ingest_feed(spark, FEED_LINES.path(data_dir), *output_paths)

    assert get_parquet_mtimes(tmp_path) == mtimes_before
    assert_same_rows(
        event_layer(spark, output_paths[0]).read_so_far(), EVENTS.read(spark, data_dir)
    )
    assert values(
        spark.read.parquet(output_paths[1]), "line_id", "payload", "status"
    ) == [(3, "{", "malformed")]


def test_validation_deduplicates_valid_rows_and_quarantines_all_invalid_rows(
    spark, tables, tmp_path
):
    invalid_events = [
        event("ping"),
        event("ping"),
        reaction("x"),
        message(1, None),
        message(1, at=NULL_POSITION),
        subscription(1, None),
    ]
    clean_path = str(tmp_path / "clean")
    quarantine_path = str(tmp_path / "quarantine")
    quality.validate_events(
        spark,
        EVENTS.path(tables(message(1), message(1), reaction(1), *invalid_events)),
        clean_path,
        quarantine_path,
    )
    assert values(spark.read.parquet(clean_path), "event_type") == [
        "message",
        "reaction",
    ]
    expected_verdicts = [
        "no_actor",
        "no_channel",
        "no_position",
        "no_time",
        "unknown_type",
        "unknown_type",
    ]
    assert values(spark.read.parquet(quarantine_path), "verdict") == expected_verdicts


def test_city_upsert_quarantines_invalid_changes_and_applies_latest_valid_change(
    spark, tables, tmp_path
):
    valid_updates = [
        city_update(2, 1, city_name=" Renamed ", latitude=" -45,0 "),
        city_update(1, 1, change_type="delete"),
        city_update(3, 2, minute=1, change_type="delete", city_name=None),
        city_update(4, 2),
        city_update(5, 9),
    ]
    invalid_by_reason = {
        "no_city_id": city_update(10, None),
        "unknown_change_type": city_update(11, 1, change_type="DELETE"),
        "no_name": city_update(12, 1, city_name="  "),
        "unknown_timezone": city_update(13, 1, timezone="utc"),
        "bad_latitude": city_update(14, 1, latitude="NaN"),
        "bad_longitude": city_update(15, 1, longitude="180.5"),
    }
    data_dir = tables(city_updates=[*valid_updates, *invalid_by_reason.values()])
    merged_path = str(tmp_path / "merged")
    quarantine_path = str(tmp_path / "quarantine")

    first_run_df = city_changes.upsert_cities(
        spark,
        CITIES.path(data_dir),
        CITY_UPDATES.path(data_dir),
        merged_path,
        quarantine_path,
    )
    expected = [(1, "Renamed", "updated"), (3, "Gamma", "kept"), (9, "New", "inserted")]
    assert values(first_run_df, "city_id", "city_name", "status") == expected
    assert first_run_df.where("city_id = 1").first().rad_latitude == pytest.approx(
        -math.pi / 4
    )
    assert values(spark.read.parquet(quarantine_path), "update_id", "reason") == list(
        enumerate(invalid_by_reason, start=10)
    )

    city_changes.upsert_cities(
        spark, merged_path, CITY_UPDATES.path(data_dir), merged_path, quarantine_path
    )
    assert_same_rows(spark.read.parquet(merged_path), first_run_df.drop("status"))


def test_relocate_history_handles_empty_city_table(spark, tables, tmp_path):
    data_dir = tables(message(1), message(2, at=BETA))
    located_path = str(tmp_path / "located")
    empty_cities_path = CITIES.path(tables(cities=[]))
    relocated_df = city_changes.relocate_history(
        spark,
        EVENTS.path(data_dir),
        CITIES.path(data_dir),
        empty_cities_path,
        located_path,
    )
    assert values(relocated_df, "old_city_id", "new_city_id", "message_count") == [
        (1, None, 1),
        (2, None, 1),
    ]
    assert located_layer(spark, located_path).read().collect() == []
