"""Tests for PeriodTable and StateTable: reruns, empty periods and interrupted writes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geotrail.sources.period_table import PeriodTable, IncompletePeriodError
from geotrail.sources.scratch import scratch_path, stage
from geotrail.sources.standing_table import MAX_SEGMENTS, StateTable
from tests.compare import get_parquet_mtimes, values

ONE, TWO, THREE, FOUR = (dt.date(2022, 2, day) for day in range(1, 5))
DAILY_SCHEMA = "date date, kind string, amount int"
TOTALS_SCHEMA = "key bigint, total bigint"


@pytest.fixture
def days(spark, tmp_path):
    table = PeriodTable(spark, str(tmp_path), DAILY_SCHEMA, "date", ["kind"])
    dates = [ONE, TWO, THREE]
    table.replace(
        spark.createDataFrame(
            [(date, kind, 0) for date in dates for kind in "ab"], DAILY_SCHEMA
        ),
        dates,
    )
    return table


@pytest.fixture
def open_totals(spark, tmp_path):
    return lambda: StateTable(spark, str(tmp_path), TOTALS_SCHEMA, add_up)


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("total").alias("total"))


def add_failing_column(rows, column):
    return rows.withColumn(
        column, F.raise_error("stopped").cast(rows.schema[column].dataType)
    )


@pytest.mark.parametrize("overwrite_mode", ["static", "dynamic"])
def test_replace_removes_stale_subpartitions(
    spark, days, tmp_path, configure, overwrite_mode
):
    configure("spark.sql.sources.partitionOverwriteMode", overwrite_mode)
    other_day_mtimes = get_parquet_mtimes(tmp_path / f"date={TWO}")
    days.replace(
        spark.createDataFrame([(ONE, "a", 1), (TWO, "a", 1)], DAILY_SCHEMA), [ONE]
    )
    assert values(days.read([ONE]), "kind", "amount") == [("a", 1)]
    assert not (tmp_path / f"date={ONE}" / "kind=b").exists()
    assert get_parquet_mtimes(tmp_path / f"date={TWO}") == other_day_mtimes


def test_replace_overwrites_truncates_and_adds_periods_in_one_call(spark, days):
    days.replace(
        spark.createDataFrame([(ONE, "b", 1), (FOUR, "c", 1)], DAILY_SCHEMA),
        [ONE, TWO, FOUR],
    )
    expected = [(ONE, "b", 1), (THREE, "a", 0), (THREE, "b", 0), (FOUR, "c", 1)]
    assert values(days.read(), "date", "kind", "amount") == expected
    assert days.read([TWO]).collect() == []


def test_failed_write_leaves_period_incomplete(spark, days):
    with pytest.raises(Exception, match="stopped"):
        days.replace(
            add_failing_column(
                spark.createDataFrame([(TWO, "a", 1)], DAILY_SCHEMA), "amount"
            ),
            [TWO],
        )
    assert days.pending([ONE, TWO, THREE, FOUR]) == [TWO, FOUR]
    with pytest.raises(IncompletePeriodError, match=str(TWO)):
        days.read()


def test_period_becomes_pending_when_input_is_newer(days):
    completion_times = days.finished()
    assert days.pending(
        [ONE, TWO], {ONE: completion_times[ONE] - 1, TWO: completion_times[TWO] + 1}
    ) == [TWO]


def test_append_does_not_mark_partial_or_new_periods_complete(spark, days, tmp_path):
    (tmp_path / f"date={TWO}" / "_SUCCESS").unlink()
    completion_times = days.finished()
    days.append(
        spark.createDataFrame(
            [(date, "a", 1) for date in (ONE, TWO, FOUR)], DAILY_SCHEMA
        ),
        [ONE, TWO, FOUR],
    )
    assert (
        days.pending([ONE, TWO, THREE, FOUR]) == [TWO, FOUR]
        and days.finished()[ONE] > completion_times[ONE]
    )
    assert days.periods() == [ONE, TWO, THREE] and days.read_so_far().count() == 9


def test_small_merges_do_not_rewrite_large_table(spark, open_totals, tmp_path):
    open_totals().merge(
        spark.range(200_000).select(F.col("id").alias("key"), F.lit(1).alias("total")),
        {},
    )
    initial_mtimes = get_parquet_mtimes(tmp_path)
    merge_count = MAX_SEGMENTS + 2
    for _ in range(merge_count):
        open_totals().merge(
            spark.range(100).select(F.col("id").alias("key"), F.lit(1).alias("total")),
            {},
        )
    assert initial_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    assert dict(open_totals().read().groupBy("total").count().collect()) == {
        1: 199_900,
        1 + merge_count: 100,
    }
    assert (
        len({file.rsplit("/", 1)[0] for file in open_totals().read().inputFiles()})
        <= MAX_SEGMENTS
    )


def test_failed_merge_preserves_last_committed_version(spark, open_totals):
    changes_df = spark.createDataFrame([(1, 1)], TOTALS_SCHEMA)
    open_totals().merge(changes_df, {"batch": 1})
    with pytest.raises(Exception, match="stopped"):
        open_totals().merge(add_failing_column(changes_df, "total"), {"batch": 2})
    assert (values(open_totals().read(), "total"), open_totals().progress) == (
        [1],
        {"batch": 1},
    )

    open_totals().merge(changes_df, {"batch": 2})
    assert values(open_totals().read(), "total") == [2]


def test_directory_reuse_keeps_previous_snapshot_readable(spark, open_totals, tmp_path):
    changes_df = spark.range(1, 2).select(
        F.col("id").alias("key"), F.col("id").alias("total")
    )
    for merge_count in range(2 * MAX_SEGMENTS):
        snapshot_df = open_totals().read()
        open_totals().merge(changes_df, {})
        assert sum(values(snapshot_df, "total")) == merge_count
    assert len(list(tmp_path.glob("data-*"))) <= MAX_SEGMENTS + 2


def test_scratch_paths_are_under_shared_checkpoint_dir(spark):
    path = scratch_path(spark, "test")
    staged_df = stage(spark.range(3))
    checkpoint_dir = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert (
        spark.conf.get("spark.checkpoint.dir", "").removeprefix("file:")
        in checkpoint_dir
    )
    assert all(checkpoint_dir in file for file in [path, *staged_df.inputFiles()])
