"""Tests for column expressions and job argument parsing. The malformed values are synthetic test data."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from geotrail.functions import fields, geo, times
from geotrail.periods import group_by_month, date_range, parse_date, parse_month
from geotrail.sources.inputs import EVENTS
from tests.brute_force import great_circle_km
from tests.rows import event


def evaluate(spark, schema, inputs, expression):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def assert_evaluates_to(spark, schema, expression, cases):
    assert (
        dict(zip(cases, evaluate(spark, schema, cases, expression), strict=True))
        == cases
    )


def test_parse_id(spark):
    valid_cases = {
        "7": 7,
        "  007 ": 7,
        "-3": -3,
        "0" * 30 + "1": 1,
        "9223372036854775807": 2**63 - 1,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "1 2",
        "1.0",
        "1e3",
        "0x1F",
        "7\n",
        "\t7",
        "٧",
        "9223372036854775808",
    ]
    assert_evaluates_to(
        spark,
        "text string",
        fields.parse_id(F.col("text")),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_utc(spark):
    valid_cases = {
        "2022-02-01 03:04:05": dt.datetime(2022, 2, 1, 3, 4, 5),
        "2022-02-01T03:04:05.25Z": dt.datetime(2022, 2, 1, 3, 4, 5, 250_000),
        "1969-12-31 23:59:59.000001": dt.datetime(1969, 12, 31, 23, 59, 59, 1),
    }
    invalid_inputs = [
        None,
        "",
        "now",
        "2022",
        "12:00:00",
        "2022-02-30 00:00:00",
        "2022-02-01 24:00:01",
        "0000-00-00 00:00:00",
    ]
    assert_evaluates_to(
        spark,
        "text string",
        times.parse_utc(F.col("text")),
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_local_time_handles_dst_and_fractional_hour_offsets(spark):
    cases = {
        (dt.datetime(2022, 3, 27, 0, 59), "Europe/Berlin"): dt.datetime(
            2022, 3, 27, 1, 59
        ),
        (dt.datetime(2022, 3, 27, 1, 0), "Europe/Berlin"): dt.datetime(
            2022, 3, 27, 3, 0
        ),
        (dt.datetime(2022, 3, 27, 20, 0), "Asia/Kathmandu"): dt.datetime(
            2022, 3, 28, 1, 45
        ),
        (None, "Asia/Kathmandu"): None,
    }
    assert_evaluates_to(
        spark, "time timestamp, timezone string", times.local_time("time"), cases
    )


def test_time_zone_validation_requires_exact_iana_id(spark):
    cases = {"Asia/Tokyo": True, "UTC": True} | dict.fromkeys(
        ["asia/tokyo", "Asia/Tokyo ", "+09:00", "", None], False
    )
    assert_evaluates_to(
        spark, "name string", times.is_valid_time_zone(F.col("name")), cases
    )


def test_weeks_start_on_monday(spark):
    cases = {
        dt.date(2022, 2, 6): dt.date(2022, 1, 31),
        dt.date(2022, 2, 7): dt.date(2022, 2, 7),
    }
    assert_evaluates_to(spark, "date date", times.week_start("date"), cases)


def test_coordinate_bounds_are_inclusive(spark):
    cases = {
        (90.0, -180.0): True,
        (0.0, 0.0): True,
        (90.1, 0.0): False,
        (0.0, math.nan): False,
        (None, 0.0): None,
    }
    assert_evaluates_to(
        spark, "lat double, lon double", geo.has_valid_coordinates(), cases
    )


def test_distance_km_matches_great_circle_reference(spark):
    pairs = [
        (12.0, 34.0, 12.0, 34.0),
        (12.0, 34.0, 12.0, 34.0000001),
        (0.0, 179.9, 0.0, -179.9),
        (90.0, 0.0, 90.0, 120.0),
        (0.0, 0.0, 0.0, 180.0),
    ]
    endpoints = geo.point_from_degrees("a", "b"), geo.point_from_degrees("c", "d")
    actual = evaluate(
        spark,
        "a double, b double, c double, d double",
        pairs,
        geo.distance_km(*endpoints),
    )
    assert actual == pytest.approx(
        [great_circle_km(pair[:2], pair[2:]) for pair in pairs], abs=1e-9
    )
    assert actual[-1] == pytest.approx(20015.09, abs=0.01)


def test_actor_depends_on_event_type(spark, tables):
    data_dir = tables(
        event("message", message_from=1, user="2"),
        event("reaction", message_from=1, user="2", reaction_from="3"),
        event("subscription", user="two", reaction_from="3"),
        event("Message", message_from=1, user="2"),
        event("message"),
    )
    assert [
        row[0] for row in EVENTS.read(spark, data_dir).select(fields.actor()).collect()
    ] == [1, 2, 3, None, None]


def test_malformed_message_ts_does_not_fall_back_to_datetime(spark, tables):
    noon = "2022-02-01 12:00:00"
    data_dir = tables(
        event("message", datetime=noon),
        event("message", message_ts="soon", datetime=noon),
    )
    rows = EVENTS.read(spark, data_dir).select(fields.event_time()).collect()
    assert [row[0] for row in rows] == [dt.datetime.fromisoformat(noon), None]


@pytest.mark.parametrize(
    "text", ["", "2022-2-1", "20220201", "2022-02-30", "2022-02-01/..", None]
)
def test_parse_date_rejects_malformed_input(text):
    with pytest.raises(ValueError):
        parse_date(text)


def test_date_range_and_month_helpers():
    january = dt.date(2022, 1, 1)
    february = dt.date(2022, 2, 1)
    assert parse_month("2022-02-17") == february
    assert group_by_month(date_range("2022-01-31", february)) == {
        january: [dt.date(2022, 1, 31)],
        february: [february],
    }
    with pytest.raises(ValueError, match="after"):
        date_range(february, january)
