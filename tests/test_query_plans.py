"""Physical plan properties that determine query cost on a large data lake."""

import re

import pytest
from pyspark.sql import functions as F

from geotrail.operators.events import get_geotagged_messages, subscriptions
from geotrail.operators.located import city_streaks, locate_messages
from geotrail.plans import layers, zone_mart
from geotrail.plans.loaders import read_cities, read_located
from geotrail.sources.inputs import EVENTS
from geotrail.sources.layers import event_layer
from geotrail.zones.queries import message_nearest_district
from tests.rows import DAY


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.maxMetadataStringLength", 2000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_city_assignment_uses_no_join_shuffle_or_python_udf(spark, small_lake, plan_of):
    plan = plan_of(
        read_cities(spark, small_lake).place(
            get_geotagged_messages(EVENTS.read(spark, small_lake))
        )
    )
    assert not re.search("Join|Exchange|Python", plan)


def test_read_located_uses_single_hash_aggregation_over_pruned_scan(
    spark, small_lake, plan_of
):
    plan = plan_of(read_located(spark, small_lake).where(F.col("date") == DAY))
    assert count_shuffles(plan) == 1 and "partial_min" in plan and "Sort" not in plan
    assert "EqualTo(date,2022-02-01)" in plan and "EqualTo(event_type,message)" in plan
    assert "event:struct<message_from:bigint,message_ts:string,datetime:string>" in plan


def test_event_layer_reads_prune_partitions_by_event_type(
    spark, small_lake, tmp_path, plan_of
):
    layers.load_events_day(spark, DAY, EVENTS.path(small_lake), str(tmp_path))
    events_df = event_layer(spark, str(tmp_path)).read()
    assert re.search(
        r"PartitionFilters: [^]]*= subscription", plan_of(subscriptions(events_df))
    )
    located_df = locate_messages(events_df, read_cities(spark, small_lake))
    assert re.search(r"PartitionFilters: [^]]*= message", plan_of(located_df))


def test_zone_mart_scans_each_input_once_and_prunes_message_text(
    spark, small_lake, plan_of
):
    plan = plan_of(
        zone_mart.zone_mart(
            EVENTS.read(spark, small_lake), read_located(spark, small_lake)
        )
    )
    assert plan.count("FileScan") == 2 and "message:string" not in plan
    assert count_shuffles(plan) == 5 and "Join" not in plan


def test_city_streaks_use_single_shuffle(spark, plan_of):
    located_df = spark.createDataFrame([], "user_id bigint, city_id bigint, date date")
    assert count_shuffles(plan_of(city_streaks(located_df))) == 1


def test_small_district_table_is_searched_once_without_extra_shuffle(
    spark, small_lake, plan_of
):
    plan = plan_of(message_nearest_district(spark, small_lake))
    assert count_shuffles(plan) == 1 and plan.count("ArrowEvalPython") == 1
