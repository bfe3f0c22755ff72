"""Approximate per-zone metrics from bounded-size sketches. Raw user ids and distances are never shuffled.

``zoned_df`` always refers to the output of ``assign_message_zones``.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.functions.times import month_start, week_start
from geotrail.operators.cities import Cities
from geotrail.operators.events import get_geotagged_messages
from geotrail.operators.pairs import tiled_self_join
from geotrail.sources.period_table import PeriodTable
from geotrail.sources.scratch import checkpoint

# Sketches of 2^14 entries have a relative standard error of 0.8%.
_SKETCH_BITS = 14
# The relative rank error of a quantile is 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# Tracking this many senders keeps the count error below 0.05% of the zone's messages.
_TRACKED_SENDERS = 10_000


def assign_message_zones(events_df: DataFrame, cities: Cities) -> DataFrame:
    """Return geotagged messages with their ``zone_id`` and ``distance_km`` from its centre, keeping duplicates."""
    return cities.place(get_geotagged_messages(events_df)).withColumnRenamed(
        "city_id", "zone_id"
    )


def write_daily_sketches(
    zoned_df: DataFrame, dates: Sequence[dt.date], sketch_path: str
) -> None:
    """Overwrite the HyperLogLog sketches of each zone's senders for the given dates."""
    sketches_df = zoned_df.groupBy("zone_id", "date").agg(
        F.hll_sketch_agg("user_id", _SKETCH_BITS).alias("senders")
    )
    _sketch_table(zoned_df.sparkSession, sketch_path).replace(sketches_df, dates)


def estimate_active_users(spark: SparkSession, sketch_path: str) -> DataFrame:
    """Estimate distinct senders per zone by day, week and month, using only the stored daily sketches."""
    periods = F.stack(
        F.lit(3),
        F.lit("day"),
        "date",
        F.lit("week"),
        week_start("date"),
        F.lit("month"),
        month_start("date"),
    )
    return (
        _sketch_table(spark, sketch_path)
        .read()
        .select("zone_id", periods.alias("grain", "period_start"), "senders")
        .groupBy("zone_id", "grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("senders")).alias("users_estimate"))
    )


def estimate_distance_quantiles(
    zoned_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate quantiles and the exact maximum of message distance from each zone's centre."""
    quantiles = F.percentile_approx(
        "distance_km",
        [percentile / 100 for percentile in percentiles],
        _QUANTILE_ACCURACY,
    )
    return zoned_df.groupBy("zone_id").agg(
        F.count("*").alias("message_count"),
        *(
            quantiles[index].alias(f"p{percentile}_km")
            for index, percentile in enumerate(percentiles)
        ),
        F.max("distance_km").alias("max_km"),
    )


def find_heavy_senders(zoned_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all senders with at least ``min_share`` of a zone's messages; may include some down to 75% of that share."""
    report_threshold = 0.75 * min_share
    top_k = F.call_function(
        "approx_top_k",
        F.col("user_id"),
        F.lit(int(2 / min_share)),
        F.lit(_TRACKED_SENDERS),
    )
    return (
        zoned_df.groupBy("zone_id")
        .agg(top_k.alias("top"), F.count("*").alias("zone_messages"))
        .select(
            "zone_id",
            F.inline("top").alias("user_id", "messages_estimate"),
            "zone_messages",
        )
        .where(F.col("messages_estimate") >= report_threshold * F.col("zone_messages"))
    )


def estimate_shared_users(zoned_df: DataFrame) -> DataFrame:
    """Estimate sender intersection and union sizes for each pair of non-empty zones, using theta sketches."""
    sketches_df = zoned_df.groupBy("zone_id").agg(
        F.theta_sketch_agg("user_id", _SKETCH_BITS).alias("senders")
    )
    pairs_df = tiled_self_join(
        checkpoint(sketches_df.withColumn("world", F.lit(0))), ["world"], "zone_id"
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("senders_left", "senders_right", _SKETCH_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("senders_left", "senders_right")
    )
    estimates = {
        "shared_estimate": F.least(intersection_size, union_size),
        "union_estimate": union_size,
    }
    return pairs_df.withColumns(estimates).select("zone_left", "zone_right", *estimates)


def _sketch_table(spark: SparkSession, path: str) -> PeriodTable:
    return PeriodTable(spark, path, "zone_id bigint, date date, senders binary", "date")
