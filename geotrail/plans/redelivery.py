"""Handle redelivered source data. Each ``date, delivery`` batch fully overwrites its date partition."""

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.functions.geo import has_valid_coordinates
from geotrail.operators.cities import Cities
from geotrail.operators.erased import exclude_erased_users
from geotrail.operators.events import flatten_event, nest_event
from geotrail.periods import group_by_month, parse_date
from geotrail.plans.layers import write_located
from geotrail.plans.zone_mart import complete_zone_mart
from geotrail.sources import schemas
from geotrail.sources.files import read_table
from geotrail.sources.layers import event_layer, located_layer
from geotrail.sources.period_table import PeriodTable
from geotrail.sources.scratch import checkpoint

_DIFF_SCHEMA = f"{schemas.EVENTS}, change string, copies bigint"

# The started marker goes in the layer root before the write, so it survives an interruption and blocks older
# deliveries. The applied marker goes in the date partition after the write, so it is removed along with the data.
_STARTED_MARKER = "_deliveries/{date}/{delivery}"
_APPLIED_MARKER = "date={date}/_delivery-{delivery}"


def apply_deliveries(
    spark: SparkSession,
    resent_path: str,
    events_path: str,
    erased_path: str | None = None,
) -> list[dt.date]:
    """Overwrite each redelivered date in the operational layer with its latest delivery and return those dates.

    Deliveries that are already applied, or older than a previously started one, are skipped. Users listed at
    ``erased_path`` are excluded.
    """
    resent = read_table(spark, resent_path, schemas.RESENT_EVENTS)
    layer = event_layer(spark, events_path)
    latest = get_latest_deliveries(resent)
    applied = _get_applied_deliveries(layer)
    pending = {
        date: delivery
        for date, delivery in latest.items()
        if applied.get(date) != delivery
        and all(delivery >= other for other in _list_started_deliveries(layer, date))
    }
    for date, delivery in pending.items():
        layer.folder.write_text(_STARTED_MARKER.format(date=date, delivery=delivery))
    layer.replace(
        exclude_erased_users(select_delivery_rows(resent, pending), erased_path),
        pending,
    )
    for date, delivery in pending.items():
        layer.folder.write_text(_APPLIED_MARKER.format(date=date, delivery=delivery))
    return sorted(latest)


def restate_zone_mart(
    spark: SparkSession,
    resent_path: str,
    events_path: str,
    cities_path: str,
    located_path: str,
    mart_path: str,
    erased_path: str | None = None,
) -> list[dt.date]:
    """Propagate redelivered dates through both layers to the zone mart and return the affected months."""
    cities = Cities.read(spark, cities_path)
    dates = apply_deliveries(spark, resent_path, events_path, erased_path)
    events = event_layer(spark, events_path)
    if pending_dates := located_layer(spark, located_path).pending(
        dates, events.finished()
    ):
        write_located(events.read(pending_dates), cities, pending_dates, located_path)
    months = list(group_by_month(dates))
    complete_zone_mart(spark, months, events_path, located_path, mart_path)
    return months


def reconcile_deliveries(
    spark: SparkSession, events_path: str, resent_path: str, differences_path: str
) -> DataFrame:
    """Write the diff between stored events and the latest deliveries, and return counts per date and event type.

    Rows are compared as multisets. Each differing row is stored once, with its ``change`` ('added' or
    'removed') and the number of ``copies``.
    """
    resent = read_table(spark, resent_path, schemas.RESENT_EVENTS)
    deliveries = get_latest_deliveries(resent)
    old = flatten_event(
        read_table(spark, events_path, schemas.EVENTS).where(
            F.col("date").isin(list(deliveries))
        )
    )
    new = flatten_event(select_delivery_rows(resent, deliveries))
    combined = old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )
    row_counts = checkpoint(
        combined.groupBy(old.columns).agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
    )

    delta = F.col("new") - F.col("old")
    diff_columns = {
        "change": F.when(delta > 0, "added").otherwise("removed"),
        "copies": F.abs(delta),
    }
    differences = (
        nest_event(row_counts.where(delta != 0))
        .withColumns(diff_columns)
        .drop("old", "new")
    )
    PeriodTable(spark, differences_path, _DIFF_SCHEMA, "date").replace(
        differences, deliveries
    )

    unchanged_count = F.least("old", "new")
    return row_counts.groupBy("date", "event_type").agg(
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        F.sum(unchanged_count).alias("kept_rows"),
        F.sum(F.col("old") - unchanged_count).alias("removed_rows"),
        F.sum(F.col("new") - unchanged_count).alias("added_rows"),
    )


def build_delivery_report(spark: SparkSession, events_path: str) -> DataFrame:
    """Count operational layer rows per date and event type, with each date's applied ``delivery``, if any."""
    layer = event_layer(spark, events_path)
    entries = [
        F.lit(value)
        for entry in _get_applied_deliveries(layer).items()
        for value in entry
    ]
    delivery = F.try_element_at(F.create_map(*entries).cast("map<date, int>"), "date")
    counts = [
        F.count("*").alias("row_count"),
        F.count_if(has_valid_coordinates()).alias("positioned_rows"),
    ]
    return (
        layer.read()
        .groupBy("date", "event_type")
        .agg(*counts)
        .withColumn("delivery", delivery)
    )


def get_latest_deliveries(resent: DataFrame) -> dict[dt.date, int]:
    """Return the highest delivery number for each date. Only one row per date is collected to the driver."""
    return dict(resent.groupBy("date").agg(F.max("delivery")).collect())


def select_delivery_rows(
    resent: DataFrame, deliveries: dict[dt.date, int]
) -> DataFrame:
    """Filter events to the given delivery for each date."""
    predicates = [
        (F.col("delivery") == number)
        & F.col("date").isin(
            [date for date in deliveries if deliveries[date] == number]
        )
        for number in set(deliveries.values())
    ]
    return resent.where(reduce(or_, predicates, F.lit(False))).drop("delivery")


def _list_started_deliveries(layer: PeriodTable, date: dt.date) -> list[int]:
    return [
        int(name.split("/")[-1])
        for name in layer.folder.find(_STARTED_MARKER.format(date=date, delivery="*"))
    ]


def _get_applied_deliveries(layer: PeriodTable) -> dict[dt.date, int]:
    markers = layer.folder.find(_APPLIED_MARKER.format(date="*", delivery="*"))
    pairs = (name.removeprefix("date=").split("/_delivery-") for name in markers)
    return {parse_date(date): int(delivery) for date, delivery in pairs}
