"""Forecast daily message counts per zone as a recent level multiplied by a weekday seasonality factor."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrail.operators.cities import Cities
from geotrail.sources.scratch import checkpoint
from geotrail.zones.activity import build_zone_calendar

_HALF_LIFE_DAYS = 14
# Counts more than this many Poisson standard deviations above 1.25 times a zone's median are clipped as spikes.
_SPIKE_DEVIATIONS = 4


def count_daily_messages(located_messages: DataFrame) -> DataFrame:
    """Return ``zone_id, date, messages`` for each zone and date with at least one message."""
    return located_messages.groupBy(F.col("city_id").alias("zone_id"), "date").agg(
        F.count("*").alias("messages")
    )


def forecast_messages(
    daily_counts: DataFrame, cities: Cities, last_date: dt.date, horizon_days: int = 7
) -> DataFrame:
    """Return ``zone_id, date, forecast`` per city and day after ``last_date``, using ``count_daily_messages`` up to it.

    Weekday factors are pooled across zones because per-zone estimates are too noisy. A zone's level is
    its deseasonalised, exponentially weighted mean. Spikes are clipped before either is estimated.
    """
    historical_counts = daily_counts.where(F.col("date") <= last_date)
    first_date = historical_counts.agg(F.min("date")).first()[0]
    zone_median = F.median("messages").over(Window.partitionBy("zone_id"))
    training_data = checkpoint(
        build_zone_calendar(cities, first_date, last_date)
        .join(historical_counts, ["zone_id", "date"], "left")
        .fillna(0)
        .withColumn(
            "messages",
            F.least(
                "messages",
                1.25 * zone_median + _SPIKE_DEVIATIONS * F.sqrt(zone_median + 1),
            ),
        )
        .withColumn("weekday", F.weekday("date"))
    )
    weekday_factors = F.broadcast(
        training_data.groupBy("weekday").agg(F.avg("messages").alias("factor"))
    )
    weight = F.pow(0.5, F.datediff(F.lit(last_date), "date") / _HALF_LIFE_DAYS)
    zone_levels = (
        training_data.join(weekday_factors, "weekday")
        .groupBy("zone_id")
        .agg(
            F.try_divide(
                F.sum(weight * F.col("messages")), F.sum(weight * F.col("factor"))
            ).alias("level"),
            F.avg("messages").alias("any_day"),
        )
    )
    return (
        build_zone_calendar(
            cities,
            last_date + dt.timedelta(days=1),
            last_date + dt.timedelta(days=horizon_days),
        )
        .withColumn("weekday", F.weekday("date"))
        .join(weekday_factors, "weekday", "left")
        .join(zone_levels, "zone_id", "left")
        .withColumn(
            "forecast",
            F.coalesce(F.col("level") * F.col("factor"), "any_day", F.lit(0.0)),
        )
        .select("zone_id", "date", "forecast")
    )
