"""Runs of consecutive dates (gaps and islands) and merging of overlapping or adjacent intervals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def run_length_days() -> Column:
    """Return the number of days from ``first_date`` to ``last_date``, inclusive."""
    return F.datediff("last_date", "first_date") + 1


def find_consecutive_runs(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's maximal runs of consecutive dates: ``first_date``, ``last_date``, ``days`` and ``anchor``.

    The anchor is a run's first date minus the number of earlier dates for its key. Only each key's distinct
    dates are shuffled, so the shuffle is bounded by the date range regardless of the key's row count.
    """
    return find_runs_in_date_arrays(
        df.groupBy(*keys).agg(F.collect_set("date").alias("dates")), keys
    )


def find_runs_in_date_arrays(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find runs like ``find_consecutive_runs``, given one row per key with an array of distinct ``dates``."""
    return (
        df.select(
            *keys, F.posexplode(F.sort_array("dates")).alias("earlier_dates", "date")
        )
        .groupBy(*keys, F.date_sub("date", "earlier_dates").alias("anchor"))
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
        .withColumn("days", run_length_days())
    )


def with_anchor(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``anchor`` to stored runs, matching the value ``find_consecutive_runs`` computes."""
    earlier_date_count = F.sum("days").over(
        Window.partitionBy(*keys).orderBy("first_date")
    ) - F.col("days")
    return runs.withColumn(
        "anchor", F.date_sub("first_date", earlier_date_count.cast("int"))
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    max_gap: int,
    aggregations: Sequence[Column],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap`` apart into one row of ``aggregations``.

    ``start`` and ``end`` must be numeric. All of a key's intervals land in one window partition, so
    pre-aggregate raw rows to one interval per day or time bucket.
    """
    window = Window.partitionBy(*keys).orderBy("_start", "_end")
    previous_max_end = F.max("_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumns({"_start": start, "_end": end})
        .withColumn("_opens", F.col("_start") - previous_max_end > max_gap)
        .withColumn("_chain", F.count_if("_opens").over(window))
        .groupBy(*keys, "_chain")
        .agg(*aggregations)
        .drop("_chain")
    )


def merge_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent runs of dates. Duplicate runs count once."""
    date_bounds = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    merged = merge_intervals(
        runs, keys, F.unix_date("first_date"), F.unix_date("last_date"), 1, date_bounds
    )
    return merged.withColumn("days", run_length_days())
