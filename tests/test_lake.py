"""Tests for full lake builds, daily incremental runs and the CLI."""

import datetime as dt
from pathlib import Path

import pytest

from geotrail import cli
from geotrail.plans import layers, recommend_mart, standing, zone_mart
from geotrail.plans.incremental import advance_day, advance_lake
from geotrail.plans.lake import Lake, build_lake
from geotrail.sources import layers as stored
from geotrail.sources.inputs import CITIES, EVENTS
from geotrail.sources.period_table import IncompletePeriodError
from tests.compare import assert_same_rows, get_parquet_mtimes, values
from tests.rows import (
    ALPHA,
    BETA,
    DAY,
    direct_message,
    message,
    reaction,
    daily_messages,
    subscription,
    write_tables,
)

PREVIOUS_DAY = dt.date(2022, 1, 31)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """Write events whose last date is user 1's 27th day in Alpha and includes a message arriving a day late."""
    events = [
        *daily_messages(1, ALPHA, "2022-01-06", 27),
        *daily_messages(2, BETA, PREVIOUS_DAY, 2),
        message(1, message_ts=f"{PREVIOUS_DAY} 23:00:00"),
        *(subscription(user, 7) for user in (1, 2)),
        direct_message(2, 3),
        reaction(1),
    ]
    return write_tables(tmp_path_factory.mktemp("data"), geo_events=events)


@pytest.fixture(scope="module")
def built(spark, data, tmp_path_factory):
    lake = Lake(str(tmp_path_factory.mktemp("built")))
    build_lake(spark, EVENTS.path(data), CITIES.path(data), lake.root)
    return lake


def test_second_build_does_not_rewrite_files(spark, data, built):
    mtimes_before = get_parquet_mtimes(built.root)
    build_lake(spark, EVENTS.path(data), CITIES.path(data), built.root)
    assert get_parquet_mtimes(built.root) == mtimes_before


def test_build_validates_input_schema_before_writing(spark, data, tmp_path):
    with pytest.raises(ValueError, match="event.message_from should be bigint"):
        build_lake(spark, CITIES.path(data), CITIES.path(data), str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_mart_build_rejects_incomplete_layer(spark, data, built, tmp_path):
    located_path = str(tmp_path / "located")
    layers.locate_day(
        spark, PREVIOUS_DAY, built.events, CITIES.path(data), located_path
    )
    with pytest.raises(IncompletePeriodError):
        zone_mart.build_zone_mart_month(
            spark, PREVIOUS_DAY, built.events, located_path, str(tmp_path / "mart")
        )


def test_monthly_mart_accepts_any_date_in_month(spark, built, tmp_path):
    zone_mart.build_exact_zone_mart_month(
        spark, "2022-02-17", built.events, built.located, str(tmp_path)
    )
    assert values(
        spark.read.parquet(str(tmp_path)), "month", "zone_id", "month_message"
    ) == [(DAY, 1, 2), (DAY, 2, 1)]


def test_runs_with_same_processed_date_do_not_overwrite_each_other(
    spark, data, built, tmp_path
):
    for date in (DAY, PREVIOUS_DAY):
        recommend_mart.build_recommend_mart_day(
            spark, date, built.events, CITIES.path(data), str(tmp_path)
        )
    runs = values(spark.read.parquet(str(tmp_path)), "run_date", "processed_dttm")
    assert runs == [(PREVIOUS_DAY, PREVIOUS_DAY), (DAY, PREVIOUS_DAY), (DAY, DAY)]


def test_pair_mart_is_partitioned_by_run_date(spark, data, built, tmp_path):
    recommend_mart.build_pair_mart_day(
        spark, DAY, built.events, CITIES.path(data), str(tmp_path)
    )
    assert values(
        spark.read.parquet(str(tmp_path)), "run_date", "user_left", "user_right"
    ) == [(DAY, 1, 2)]


def test_incremental_run_matches_full_build_without_reading_earlier_partitions(
    spark, data, built, tmp_path
):
    lake = Lake(str(tmp_path))
    advance_lake(
        spark,
        "2022-01-06",
        PREVIOUS_DAY,
        EVENTS.path(data),
        CITIES.path(data),
        lake.root,
    )
    for file in Path(lake.root, "ods").rglob("*.parquet"):
        # Deliberately corrupt the file so that any job that reads it fails.
        file.write_text("not Parquet")

    advance_lake(spark, DAY, DAY, EVENTS.path(data), CITIES.path(data), lake.root)

    for get_table, incremental_path, full_build_path in (
        (stored.user_mart_table, lake.user_mart, built.user_mart),
        (stored.zone_mart_table, lake.zone_mart, built.zone_mart),
        (stored.recommend_mart_table, lake.recommend_mart, built.recommend_mart),
    ):
        assert_same_rows(
            get_table(spark, incremental_path).read([DAY]),
            get_table(spark, full_build_path).read([DAY]),
        )
    home_cities_df = (
        stored.user_mart_table(spark, lake.user_mart)
        .read()
        .dropna(subset=["home_city"])
    )
    assert values(home_cities_df, "date", "user_id", "home_city") == [(DAY, 1, "Alpha")]


def test_range_run_daily_runs_and_rerun_produce_same_marts(spark, data, tmp_path):
    range_lake = Lake(str(tmp_path / "range"))
    daily_lake = Lake(str(tmp_path / "days"))
    source_paths = (EVENTS.path(data), CITIES.path(data))
    advance_lake(spark, "2022-01-06", DAY, *source_paths, range_lake.root)
    advance_lake(spark, "2022-01-06", "2022-01-30", *source_paths, daily_lake.root)
    for date in (PREVIOUS_DAY, DAY):
        advance_day(spark, date, *source_paths, daily_lake.root)
    mtimes_before = get_parquet_mtimes(daily_lake.root)
    advance_day(spark, DAY, *source_paths, daily_lake.root)
    assert get_parquet_mtimes(daily_lake.root) == mtimes_before

    Path(daily_lake.user_mart, f"date={PREVIOUS_DAY}", "_SUCCESS").unlink()
    advance_day(spark, PREVIOUS_DAY, *source_paths, daily_lake.root)
    for name, table in range_lake.period_tables(spark).items():
        assert_same_rows(table.read(), daily_lake.period_tables(spark)[name].read())
    assert values(
        stored.user_mart_table(spark, range_lake.user_mart).read().dropna(), "date"
    ) == [DAY]


def test_state_table_reflects_overwritten_partition_and_excludes_later_dates(
    spark, tables, tmp_path
):
    lake = Lake(str(tmp_path / "lake"))
    layers.load_events_day(
        spark, DAY, EVENTS.path(tables(subscription(1, 9, DAY))), lake.events
    )
    for channel in (7, 8):
        layers.load_events_day(
            spark,
            PREVIOUS_DAY,
            EVENTS.path(tables(subscription(1, channel, PREVIOUS_DAY))),
            lake.events,
        )
        subscriptions_df = standing.SUBSCRIPTIONS.catch_up(
            stored.event_layer(spark, lake.events), PREVIOUS_DAY, lake.subscriptions
        )
        assert values(subscriptions_df, "channel_id") == [channel]


def test_overlapping_merges_count_each_day_once(spark, built, tmp_path):
    for first_date, last_date in (
        ("2022-01-14", "2022-01-15"),
        ("2022-01-15", "2022-01-16"),
    ):
        standing.merge_contacts(
            spark, first_date, last_date, built.events, str(tmp_path)
        )
    contacts_df = standing.CONTACTS.table(spark, str(tmp_path)).read()
    assert values(
        contacts_df, "user_id", "contact_id", "sent_count", "received_count"
    ) == [(2, 3, 1, 0), (3, 2, 0, 1)]


def test_cli_runs_job(spark, built, tmp_path):
    options = [
        "--date",
        str(DAY),
        "--located-path",
        built.located,
        "--mart-path",
        str(tmp_path),
    ]
    cli.main(["build-user-mart-day", *options], spark)
    assert values(spark.read.parquet(str(tmp_path)), "user_id", "home_city") == [
        (1, "Alpha"),
        (2, None),
    ]


def test_cli_runs_query(spark, data, tmp_path):
    output_path = str(tmp_path / "pairs")
    cli.main(
        [
            "query",
            "candidate_pairs",
            "--data-dir",
            data,
            "--date",
            str(PREVIOUS_DAY),
            "--output-path",
            output_path,
        ],
        spark,
    )
    assert spark.read.parquet(output_path).collect() == [(7, 1, 2)]


def test_cli_runs_streaming_job(spark, data, tmp_path):
    source_path = str(tmp_path / "inbox")
    located_path = str(tmp_path / "located")
    EVENTS.read(spark, data).where(f"date = '{PREVIOUS_DAY}'").write.parquet(
        source_path
    )
    path_options = [
        "--source-path",
        source_path,
        "--cities-path",
        CITIES.path(data),
        "--located-path",
        located_path,
    ]
    cli.main(
        ["stream-locate", "--root", str(tmp_path / "stream"), *path_options], spark
    )
    assert values(
        stored.located_layer(spark, located_path).read(), "user_id", "city_name"
    ) == [(1, "Alpha"), (2, "Beta")]


@pytest.mark.parametrize(
    "options",
    [["--date", "2022-02-30", "--events-path", "b"], ["--date", "2022-02-01"]],
)
def test_cli_rejects_invalid_or_missing_arguments(options):
    with pytest.raises(SystemExit):
        cli.main(["load-events-day", "--raw-path", "a", *options])
