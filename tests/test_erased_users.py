"""Tests that erased users are excluded from the lake during daily loads, redeliveries and repairs."""

import datetime as dt

import pytest
from pyspark.errors import AnalysisException

from geotrail import cli
from geotrail.plans import layers
from geotrail.plans.audit import audit_lake
from geotrail.plans.incremental import advance_day
from geotrail.plans.lake import Lake, build_lake
from geotrail.plans.redelivery import apply_deliveries
from geotrail.settings import MAX_BROADCAST_ROWS
from geotrail.sources.inputs import CITIES, EVENTS, RESENT_EVENTS
from geotrail.sources.layers import event_layer
from tests.compare import assert_same_rows, values
from tests.rows import DAY, event, direct_message, message, reaction, subscription

ERASED_USER_ID = 987654321
NEXT_DAY = dt.date(2022, 2, 2)

UNAFFECTED_EVENTS = [
    message(1),
    message(1),
    message(2),
    subscription(1, 7, DAY),
    reaction(2),
    event("ping"),
]
RAW_EVENTS = [
    *UNAFFECTED_EVENTS,
    message(ERASED_USER_ID),
    subscription(f" 0{ERASED_USER_ID}", 7, DAY),
    reaction(ERASED_USER_ID),
    direct_message(1, ERASED_USER_ID, DAY),
]
CLEANED_EVENTS = [*UNAFFECTED_EVENTS, direct_message(1, None, DAY)]


@pytest.fixture
def erased(spark, tmp_path) -> str:
    path = str(tmp_path / "erased")
    spark.createDataFrame(
        [(ERASED_USER_ID,), (ERASED_USER_ID,), (None,), (-5,)], "user_id int"
    ).write.parquet(path)
    return path


@pytest.mark.parametrize("broadcast_rows", [1, 100])
def test_catch_up_excludes_erased_users(
    spark, tables, tmp_path, configure, erased, broadcast_rows
):
    configure(MAX_BROADCAST_ROWS.key, broadcast_rows)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    data_dir = tables(*RAW_EVENTS, message(ERASED_USER_ID, date=NEXT_DAY))
    lake = Lake(str(tmp_path / "lake"))
    paths = (EVENTS.path(data_dir), lake.events, CITIES.path(data_dir), lake.located)
    layers.catch_up_layers(spark, DAY, NEXT_DAY, *paths, erased)
    assert_same_rows(
        event_layer(spark, lake.events).read([DAY, NEXT_DAY]),
        EVENTS.read(spark, tables(*CLEANED_EVENTS)),
    )
    assert values(lake.period_tables(spark)["city_events"].read(), "user_id") == [1, 2]


def test_daily_run_excludes_erased_users_from_all_datasets(
    spark, tables, tmp_path, erased
):
    data_dir = tables(*RAW_EVENTS)
    lake = Lake(str(tmp_path / "lake"))
    advance_day(
        spark, DAY, EVENTS.path(data_dir), CITIES.path(data_dir), lake.root, erased
    )
    datasets = lake.period_tables(spark) | lake.standing_tables(spark)
    assert values(datasets["user_mart"].read(), "user_id") == [1, 2]
    assert not any(
        str(ERASED_USER_ID) in str(table.read().collect())
        for table in datasets.values()
    )


def test_redelivery_excludes_erased_users(spark, tables, tmp_path, erased):
    data_dir = tables(resent_events=[row | {"delivery": 1} for row in RAW_EVENTS])
    path = str(tmp_path / "events")
    apply_deliveries(spark, RESENT_EVENTS.path(data_dir), path, erased)
    assert_same_rows(
        event_layer(spark, path).read(), EVENTS.read(spark, tables(*CLEANED_EVENTS))
    )


def test_repair_does_not_restore_erased_users(spark, tables, tmp_path, erased):
    data_dir = tables(*RAW_EVENTS)
    lake = Lake(str(tmp_path / "lake"))
    paths = (EVENTS.path(data_dir), CITIES.path(data_dir), lake.root)
    build_lake(spark, *paths, erased)
    assert (
        audit_lake(spark, *paths, repair=True, erased_path=erased)
        .where("repaired")
        .isEmpty()
    )
    assert_same_rows(
        event_layer(spark, lake.events).read(),
        EVENTS.read(spark, tables(*CLEANED_EVENTS)),
    )


def test_repair_removes_reingested_erased_users(spark, tables, tmp_path, erased):
    data_dir = tables(*RAW_EVENTS)
    lake = Lake(str(tmp_path / "lake"))
    paths = (EVENTS.path(data_dir), CITIES.path(data_dir), lake.root)
    build_lake(spark, *paths)
    repaired_df = audit_lake(spark, *paths, repair=True, erased_path=erased).where(
        "repaired"
    )
    assert {"ods_events", "city_events", "user_mart", "zone_mart"} <= set(
        values(repaired_df, "dataset")
    )
    assert not any(
        str(ERASED_USER_ID) in str(table.read().collect())
        for table in lake.period_tables(spark).values()
    )


def test_load_fails_before_writing_when_erasure_table_lacks_user_id(
    spark, tables, tmp_path
):
    data_dir = tables(*RAW_EVENTS)
    path = tmp_path / "events"
    options = [
        "--date",
        str(DAY),
        "--raw-path",
        EVENTS.path(data_dir),
        "--events-path",
        str(path),
    ]
    with pytest.raises(AnalysisException, match="user_id"):
        cli.main(
            ["load-events-day", *options, "--erased-path", CITIES.path(data_dir)], spark
        )
    assert not path.exists()
