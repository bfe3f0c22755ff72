"""Tests for home cities and travel paths in the persisted user mart."""

import datetime as dt

from geotrail.plans.layers import write_located
from geotrail.plans.loaders import read_cities
from geotrail.plans.user_mart import build_user_mart_day
from geotrail.sources.inputs import EVENTS
from geotrail.sources.layers import user_mart_table
from tests.compare import values
from tests.rows import ALPHA, BETA, message, daily_messages

# The first date in a 64-day bitmap word.
BOUNDARY_DATE = dt.date(2022, 1, 16)


def test_home_streak_spans_bitmap_words_and_paths_avoid_extra_sort(
    spark, tables, tmp_path, configure, written_plans
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    start_date = BOUNDARY_DATE - dt.timedelta(days=13)
    events = [
        *daily_messages(1, ALPHA, start_date, 27),
        *daily_messages(2, BETA, start_date, 26),
        message(1, "13:00:00", BETA, BOUNDARY_DATE),
    ]
    data_dir = tables(*events)
    located_path = str(tmp_path / "located")
    mart_path = str(tmp_path / "mart")
    write_located(
        EVENTS.read(spark, data_dir),
        read_cities(spark, data_dir),
        sorted({row["date"] for row in events}),
        located_path,
    )
    written_plans.clear()

    build_user_mart_day(spark, BOUNDARY_DATE, located_path, mart_path)
    assert written_plans and not any(
        "ObjectHashAggregate" in plan or "SortMergeJoin" in plan
        for plan in written_plans
    )
    rows = values(
        user_mart_table(spark, mart_path).read(), "user_id", "travel_array", "home_city"
    )
    assert rows == [(1, ["Alpha", "Beta"], "Alpha"), (2, ["Beta"], None)]
