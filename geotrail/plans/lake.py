"""Layout and full build of the lake: both layers, the three marts and the state tables under one root."""

import datetime as dt
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.concurrency import run_concurrently
from geotrail.functions.geo import has_valid_coordinates
from geotrail.operators.cities import Cities
from geotrail.operators.events import USER_PAIR
from geotrail.periods import group_by_month, collect_distinct_dates
from geotrail.plans.layers import complete_layers
from geotrail.plans.recommend_mart import complete_recommend_mart
from geotrail.plans.standing import CONTACTS, STREAKS, SUBSCRIPTIONS
from geotrail.plans.user_mart import complete_user_mart
from geotrail.plans.zone_mart import complete_zone_mart
from geotrail.sources import layers, schemas
from geotrail.sources.period_table import PeriodTable
from geotrail.sources.standing_table import StateTable


@dataclass(frozen=True)
class Lake:
    """Dataset paths under a lake root."""

    root: str

    def __post_init__(self) -> None:
        if not self.root:
            raise ValueError("the root of the lake is required")

    @property
    def events(self) -> str:
        return f"{self.root}/ods/events"

    @property
    def located(self) -> str:
        return f"{self.root}/ods/city_events"

    @property
    def user_mart(self) -> str:
        return f"{self.root}/marts/user"

    @property
    def zone_mart(self) -> str:
        return f"{self.root}/marts/zone"

    @property
    def recommend_mart(self) -> str:
        return f"{self.root}/marts/recommend"

    @property
    def subscriptions(self) -> str:
        return f"{self.root}/standing/subscriptions"

    @property
    def contacts(self) -> str:
        return f"{self.root}/standing/contacts"

    @property
    def streaks(self) -> str:
        return f"{self.root}/standing/streaks"

    def period_tables(self, spark: SparkSession) -> dict[str, PeriodTable]:
        """Return both layers and the three marts, keyed by the dataset name used in reports."""
        return {
            "ods_events": layers.event_layer(spark, self.events),
            "city_events": layers.located_layer(spark, self.located),
            "user_mart": layers.user_mart_table(spark, self.user_mart),
            "zone_mart": layers.zone_mart_table(spark, self.zone_mart),
            "recommend_mart": layers.recommend_mart_table(spark, self.recommend_mart),
        }

    def standing_tables(self, spark: SparkSession) -> dict[str, StateTable]:
        """Return the three state tables, keyed by the dataset name used in reports."""
        return {
            "subscriptions": SUBSCRIPTIONS.table(spark, self.subscriptions),
            "contacts": CONTACTS.table(spark, self.contacts),
            "city_streaks": STREAKS.table(spark, self.streaks),
        }


def build_lake(
    spark: SparkSession,
    raw_path: str,
    cities_path: str,
    lake_root: str,
    erased_path: str | None = None,
) -> None:
    """Build both layers and all three marts from the raw events. A restart skips completed partitions.

    Each job reads the stored output of its upstream jobs. Recommendations are built for the last date only.
    Users listed at ``erased_path`` are excluded.
    """
    schemas.require_schema(spark, raw_path, schemas.EVENTS)
    schemas.require_schema(spark, cities_path, schemas.CITIES)
    cities = Cities.read(spark, cities_path)
    lake = Lake(lake_root)
    dates = collect_distinct_dates(spark.read.schema(schemas.EVENTS).parquet(raw_path))

    complete_layers(
        spark, dates, raw_path, lake.events, cities, lake.located, erased_path
    )
    mart_jobs = [
        partial(complete_user_mart, spark, dates, lake.located, lake.user_mart),
        partial(
            complete_zone_mart,
            spark,
            group_by_month(dates),
            lake.events,
            lake.located,
            lake.zone_mart,
        ),
        partial(
            complete_recommend_mart,
            spark,
            dates[-1:],
            lake.events,
            cities,
            lake.recommend_mart,
        ),
    ]
    run_concurrently(spark, mart_jobs)


def lake_inventory(spark: SparkSession, lake_root: str) -> DataFrame:
    """Return ``dataset, period, row_count`` for every non-empty partition."""
    labelled_dfs = [
        table.read().select(
            F.lit(name).alias("dataset"), F.col(table.column).alias("period")
        )
        for name, table in Lake(lake_root).period_tables(spark).items()
    ]
    return (
        reduce(DataFrame.union, labelled_dfs)
        .groupBy("dataset", "period")
        .agg(F.count("*").alias("row_count"))
    )


def control_totals(spark: SparkSession, lake_root: str, date: dt.date) -> DataFrame:
    """Return the ``lake_inventory`` counts plus a ``control_total``, with the state tables listed under ``date``."""
    control_exprs = {
        "ods_events": F.count_if(has_valid_coordinates()),
        "city_events": F.count_distinct("user_id", "city_id"),
        "user_mart": F.count("home_city"),
        "zone_mart": F.sum("week_reaction"),
        "recommend_mart": F.count_distinct(*USER_PAIR),
        "subscriptions": F.sum("event_count"),
        "contacts": F.sum("sent_count"),
        "city_streaks": F.sum("days"),
    }
    lake = Lake(lake_root)
    datasets = [
        (name, table, F.col(table.column))
        for name, table in lake.period_tables(spark).items()
    ]
    datasets += [
        (name, table, F.lit(date))
        for name, table in lake.standing_tables(spark).items()
    ]
    totals = [
        table.read()
        .groupBy(F.lit(name).alias("dataset"), period.alias("period"))
        .agg(
            F.count("*").alias("row_count"), control_exprs[name].alias("control_total")
        )
        for name, table, period in datasets
    ]
    return reduce(DataFrame.union, totals)
