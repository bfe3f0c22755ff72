"""Tests for user erasure, lake audits and file compaction, including recovery from interrupted jobs."""

import datetime as dt
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from geotrail import settings
from geotrail.plans import feed, layers
from geotrail.plans.audit import audit_lake
from geotrail.plans.compaction import compact_events, event_inventory
from geotrail.plans.erasure import erase_users
from geotrail.plans.incremental import update_state_tables
from geotrail.plans.lake import Lake, build_lake
from geotrail.plans.queries import lake_user_erasure
from geotrail.sources.files import Folder
from geotrail.sources.inputs import CITIES, EVENTS, FEED_LINES
from geotrail.sources.layers import event_files, event_layer
from geotrail.sources.period_table import IncompletePeriodError
from tests.awkward import generate_edge_case_tables
from tests.compare import (
    assert_same_rows,
    query_reference_records,
    query_reference_rows,
    get_parquet_mtimes,
    values,
)
from tests.rows import (
    ALPHA,
    BETA,
    DAY,
    event,
    feed_line,
    direct_message,
    message,
    reaction,
    daily_messages,
    subscription,
    write_tables,
)

EVE = dt.date(2022, 1, 31)
NEXT_DAY = dt.date(2022, 2, 2)
ERASED_USER_ID = 987654321


def build_full_lake(spark, data_dir, root) -> Lake:
    build_lake(spark, EVENTS.path(data_dir), CITIES.path(data_dir), str(root))
    update_state_tables(spark, dt.date.max, Lake(str(root)))
    return Lake(str(root))


def get_changed_partitions(mtimes_before: dict, root: str) -> set[str]:
    return {
        "/".join(file_path.split("/")[1:3])
        for file_path, _ in mtimes_before.items() - get_parquet_mtimes(root).items()
    }


@pytest.fixture
def stop_once_staged(monkeypatch):
    """Make the next rewrite fail after publishing its plan and deleting the first file to be replaced."""
    original_publish = Folder.publish_text

    def publish_and_fail(folder, name, text):
        original_publish(folder, name, text)
        if name.startswith("_rewrite"):
            monkeypatch.undo()
            staged_partition = min(
                Path(folder.path, "_rewrite/rows").glob("*/*")
            ).relative_to(Path(folder.path, "_rewrite/rows"))
            min(Path(folder.path, staged_partition).glob("*.parquet")).unlink()
            raise RuntimeError("stopped")

    monkeypatch.setattr(Folder, "publish_text", publish_and_fail)


def test_resumed_erasure_matches_lake_built_without_user(
    spark, tables, tmp_path, stop_once_staged
):
    retained_events = [
        *daily_messages(1, ALPHA, EVE, 2),
        *daily_messages(2, BETA, EVE, 2),
        subscription(1, 7),
        subscription(2, 7),
        reaction(1),
    ]
    events_to_erase = [
        message(ERASED_USER_ID),
        subscription(f" 0{ERASED_USER_ID}", 7),
        reaction(ERASED_USER_ID),
        reaction(ERASED_USER_ID, date="2022-01-02"),
    ]
    events_to_mask = [
        direct_message(1, ERASED_USER_ID),
        event("ping", user=str(ERASED_USER_ID), reaction_from="2"),
    ]
    data_dir = tables(*retained_events, *events_to_erase, *events_to_mask)
    lake = build_full_lake(spark, data_dir, tmp_path / "lake")
    users_path = str(tmp_path / "users")
    spark.createDataFrame(
        [(ERASED_USER_ID,), (ERASED_USER_ID,), (None,)], "user_id bigint"
    ).write.parquet(users_path)
    mtimes_before = get_parquet_mtimes(lake.root)

    with pytest.raises(RuntimeError, match="stopped"):
        erase_users(spark, lake.root, CITIES.path(data_dir), users_path)
    erase_users(spark, lake.root, CITIES.path(data_dir), users_path)

    expected_lake = build_full_lake(
        spark,
        tables(
            *retained_events, direct_message(1, None), event("ping", reaction_from="2")
        ),
        tmp_path / "clean",
    )
    for get_tables in (Lake.period_tables, Lake.standing_tables):
        for name, table in get_tables(lake, spark).items():
            assert_same_rows(
                table.read(), get_tables(expected_lake, spark)[name].read()
            )
    for name in get_parquet_mtimes(lake.root):
        assert str(ERASED_USER_ID) not in str(
            pq.ParquetFile(Path(lake.root, name)).read().to_pylist()
        )
    assert not any(
        str(EVE) in partition
        for partition in get_changed_partitions(mtimes_before, lake.root)
    )

    mtimes_after = get_parquet_mtimes(lake.root)
    assert (
        erase_users(spark, lake.root, CITIES.path(data_dir), users_path).isEmpty()
        and get_parquet_mtimes(lake.root) == mtimes_after
    )


def test_erasure_does_not_shuffle_or_reaggregate_events(
    spark, tables, tmp_path, written_plans
):
    retained_events = [
        *daily_messages(1, ALPHA, EVE, 2),
        direct_message(1, 2),
        subscription(1, 7),
    ]
    erased_user_events = [
        message(ERASED_USER_ID),
        subscription(ERASED_USER_ID, 7),
        direct_message(ERASED_USER_ID, 2),
        direct_message(1, ERASED_USER_ID),
    ]
    data_dir = tables(*retained_events, *erased_user_events)
    users_path = str(tmp_path / "users")
    lake = Lake(str(tmp_path / "lake"))
    layers.catch_up_layers(
        spark,
        "2022-01-15",
        DAY,
        EVENTS.path(data_dir),
        lake.events,
        CITIES.path(data_dir),
        lake.located,
    )
    update_state_tables(spark, DAY, lake)
    spark.createDataFrame([(ERASED_USER_ID,)], "user_id bigint").write.parquet(
        users_path
    )
    written_plans.clear()

    erase_users(spark, lake.root, CITIES.path(data_dir), users_path)
    event_plans = [plan for plan in written_plans if "event:struct" in plan]
    assert event_plans and not any(
        "REBALANCE" in plan or "first_date" in plan for plan in event_plans
    )
    state_dfs = {
        name: table.read() for name, table in lake.standing_tables(spark).items()
    }
    assert values(
        state_dfs["subscriptions"], "channel_id", "user_id", "event_count"
    ) == [(7, 1, 1)]
    assert values(state_dfs["contacts"], "user_id", "contact_id", "sent_count") == [
        (1, 2, 1),
        (2, 1, 0),
    ]
    assert values(state_dfs["city_streaks"], "user_id", "first_date", "days") == [
        (1, EVE, 2)
    ]


def test_erasing_inactive_users_matches_build_from_cleaned_events(
    spark, tmp_path, low_limits
):
    rows_by_table = generate_edge_case_tables()
    for user in range(ERASED_USER_ID, ERASED_USER_ID + 40):
        early_events = [
            message(user, date="2022-01-01"),
            subscription(user, 1, "2021-12-31"),
        ]
        rows_by_table["geo_events"] += [*early_events, direct_message(user % 7, user)]
    data_dir = write_tables(tmp_path / "data", **rows_by_table)
    typed_events = query_reference_records("operators.typed", data_dir)
    last_date = max(row["date"] for row in typed_events)
    inactive_users = {row["actor"] for row in typed_events} - {
        row["actor"] for row in typed_events if (last_date - row["date"]).days < 30
    }
    inactive_users -= {None}
    id_column_by_field = {
        "message_from": "message_from",
        "message_to": "message_to",
        "user": "subscriber",
        "reaction_from": "reactor",
    }
    cleaned_events, masked_counts = [], Counter()
    for raw_event, row in zip(rows_by_table["geo_events"], typed_events, strict=True):
        if row["actor"] not in inactive_users:
            masked_fields = {
                field: None
                for field, column in id_column_by_field.items()
                if row[column] in inactive_users
            }
            cleaned_events.append(
                raw_event | {"event": raw_event["event"] | masked_fields}
                if masked_fields
                else raw_event
            )
            masked_counts["ods_events", row["date"]] += bool(masked_fields)
    clean_dir = write_tables(
        tmp_path / "clean", **rows_by_table | {"geo_events": cleaned_events}
    )
    totals_before, totals_after = (
        {
            row[:2]: row[2:]
            for row in query_reference_rows("plans.control_totals", input_dir)
        }
        for input_dir in (data_dir, clean_dir)
    )
    totals_by_partition = {
        key: (totals_before.get(key, (0, 0)), totals_after.get(key, (0, 0)))
        for key in totals_before | totals_after
    }
    expected = [
        (*key, old[0], new[0], masked_counts[key], new[1])
        for key, (old, new) in totals_by_partition.items()
    ]
    assert_same_rows(lake_user_erasure(spark, data_dir), expected)
    assert masked_counts.total() >= 40


def test_audit_detects_and_repairs_only_stale_partitions(spark, tables, tmp_path):
    common_events = [
        *daily_messages(1, ALPHA, EVE, 3),
        reaction(1, date=EVE),
        reaction(1),
        event("ping", at=(float("nan"), 0.0)),
    ]
    old_data_dir = tables(
        *common_events,
        message(2),
        message(2),
        message(3, message_to=5),
        reaction(9, date="2022-01-05"),
    )
    new_data_dir = tables(
        *common_events, message(2), message(3, channel_id=5), message(4, at=BETA)
    )
    root = str(tmp_path / "lake")
    build_lake(spark, EVENTS.path(old_data_dir), CITIES.path(old_data_dir), root)
    mtimes_before = get_parquet_mtimes(root)
    paths = (EVENTS.path(new_data_dir), CITIES.path(new_data_dir), root)

    mismatches_df = audit_lake(spark, *paths).where("missing_rows + surplus_rows > 0")
    assert values(mismatches_df, *mismatches_df.columns) == [
        ("city_events", DAY, 3, 4, 1, 0, False),
        ("ods_events", dt.date(2022, 1, 5), 1, 0, 0, 1, False),
        ("ods_events", DAY, 6, 6, 2, 2, False),
        ("user_mart", DAY, 3, 4, 1, 0, False),
    ]
    assert not get_changed_partitions(mtimes_before, root)

    assert audit_lake(spark, *paths, repair=True).where("repaired").count() == 4
    day_partitions = {
        f"{name}/date={DAY}" for name in ("events", "city_events", "user")
    }
    assert get_changed_partitions(mtimes_before, root) == {
        "events/date=2022-01-05",
        *day_partitions,
    }
    assert audit_lake(spark, *paths, repair=True).where("repaired").isEmpty()


def test_resumed_compaction_does_not_lose_or_duplicate_rows(
    spark, tables, tmp_path, stop_once_staged
):
    events_path = str(tmp_path / "events")
    quarantine_path = str(tmp_path / "quarantine")
    long_event_type = "x" * 300
    layers.write_events(
        spark,
        [EVE, DAY],
        EVENTS.path(tables(message(0, date=EVE), message(0), reaction(0))),
        events_path,
    )
    feed_paths = []
    for batch_id in range(4):
        events = [
            message(batch_id),
            message(batch_id, date=NEXT_DAY),
            event(long_event_type),
        ]
        lines = [
            feed_line(10 * batch_id + offset, payload)
            for offset, payload in enumerate(events)
        ]
        feed_paths.append(FEED_LINES.path(tables(feed_lines=lines)))
        feed.ingest_feed(spark, feed_paths[-1], events_path, quarantine_path)
    expected_rows = event_files(spark, events_path).read_so_far().collect()
    completed_partitions = event_layer(spark, events_path).finished()
    mtimes_before = get_parquet_mtimes(events_path)

    with pytest.raises(RuntimeError, match="stopped"):
        compact_events(spark, events_path, rows_per_file=4)
    with pytest.raises(IncompletePeriodError, match="run it again"):
        event_layer(spark, events_path).read()
    compact_events(spark, events_path, rows_per_file=4)

    mtimes_after = get_parquet_mtimes(events_path)
    compact_events(spark, events_path, rows_per_file=4)
    assert (
        get_parquet_mtimes(events_path) == mtimes_after
        and event_layer(spark, events_path).finished() == completed_partitions
    )
    unchanged_partitions = {
        str(Path(file_path).parent)
        for file_path, _ in mtimes_before.items() & mtimes_after.items()
    }
    assert unchanged_partitions == {
        f"date={EVE}/event_type=message",
        f"date={DAY}/event_type=reaction",
    }
    assert values(
        event_inventory(spark, events_path), "date", "event_type", "row_count", "files"
    ) == [
        (EVE, "message", 1, 1),
        (DAY, "message", 5, 2),
        (DAY, "reaction", 1, 1),
        (DAY, long_event_type, 4, 1),
        (NEXT_DAY, "message", 4, 1),
    ]
    feed.ingest_feed(spark, feed_paths[0], events_path, quarantine_path)
    assert_same_rows(event_files(spark, events_path).read_so_far(), expected_rows)


def test_large_partitions_are_compacted_without_shuffle(
    spark, tables, tmp_path, configure, written_plans
):
    configure(settings.ROWS_PER_FILE.key, 5)
    events_path = str(tmp_path / "events")
    special_char_type = "a {b}, *c%"
    for start_id in range(0, 12, 3):
        batch = [
            event(event_type, message_id=start_id + offset)
            for offset in range(3)
            for event_type in ("message", special_char_type)
        ]
        event_layer(spark, events_path).append(
            EVENTS.read(spark, tables(*batch)), [DAY]
        )
    expected_rows = event_files(spark, events_path).read_so_far().collect()
    written_plans.clear()

    compact_events(spark, events_path, rows_per_file=5)
    event_plans = [plan for plan in written_plans if "event:struct" in plan]
    assert event_plans and not any("Exchange" in plan for plan in event_plans)
    file_row_counts = [
        pq.read_metadata(Path(events_path, file_path)).num_rows
        for file_path in get_parquet_mtimes(events_path)
        if file_path.startswith("date=")
    ]
    assert sorted(file_row_counts) == [2, 2, 5, 5, 5, 5]
    assert_same_rows(event_files(spark, events_path).read_so_far(), expected_rows)
