"""Apply manually entered updates to the city dimension and propagate them to the located layer."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.functions.times import is_valid_time_zone
from geotrail.operators.cities import Cities
from geotrail.operators.events import get_geotagged_messages
from geotrail.operators.located import MESSAGE_KEY, to_layer_schema
from geotrail.operators.ranking import first_per_key
from geotrail.periods import collect_distinct_dates
from geotrail.sources import schemas
from geotrail.sources.files import read_table
from geotrail.sources.layers import located_layer
from geotrail.sources.scratch import checkpoint


def upsert_cities(
    spark: SparkSession,
    cities_path: str,
    updates_path: str,
    merged_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Merge valid updates into the city dimension and quarantine invalid ones with their rejection reason.

    ``merged_path`` may be the same as ``cities_path``. Returns the new dimension with each city's ``status``.
    """
    updates = read_table(spark, updates_path, schemas.CITY_UPDATES).withColumn(
        "reason", rejection_reason()
    )
    cities = read_table(spark, cities_path, schemas.CITIES)
    merged = checkpoint(merge_updates(cities, updates.where(F.col("reason").isNull())))
    updates.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
        quarantine_path
    )
    merged.drop("status").write.mode("overwrite").parquet(merged_path)
    return merged


def relocate_history(
    spark: SparkSession,
    events_path: str,
    old_cities_path: str,
    new_cities_path: str,
    located_path: str,
) -> DataFrame:
    """Fully rebuild the located layer for a new city dimension, and count messages and users per old and new city.

    Both dimensions are applied in a single pass over the messages, which avoids joining the two results.
    """
    old_cities = Cities.read(spark, old_cities_path)
    new_cities = Cities.read(spark, new_cities_path)
    events = read_table(spark, events_path, schemas.EVENTS)
    with_old_city = old_cities.place(get_geotagged_messages(events)).withColumnRenamed(
        "closeness", "old_closeness"
    )
    with_both_cities = new_cities.place(with_old_city.drop("city_id", "distance_km"))
    assignments = checkpoint(
        with_both_cities.groupBy(*MESSAGE_KEY).agg(
            old_cities.city_of(F.min("old_closeness")).alias("old_city_id"),
            new_cities.city_of(F.min("closeness")).alias("city_id"),
            new_cities.millimetres_of(F.min("closeness")).alias("distance_mm"),
        )
    )
    relocated = assignments.where(F.col("city_id").isNotNull()).drop("old_city_id")
    located_layer(spark, located_path).replace(
        to_layer_schema(relocated, new_cities), collect_distinct_dates(events)
    )
    return assignments.groupBy(
        "old_city_id", F.col("city_id").alias("new_city_id")
    ).agg(
        F.count("*").alias("message_count"),
        F.count_distinct("user_id").alias("user_count"),
    )


def rejection_reason() -> Column:
    """Return the reason an update fails validation, or null if it is valid."""
    change_type = F.col("change_type")
    return (
        F.when(F.col("city_id").isNull(), "no_city_id")
        .when(change_type == "delete", F.lit(None))
        .when(~change_type.eqNullSafe("upsert"), "unknown_change_type")
        .when(F.coalesce(F.trim("city_name"), F.lit("")) == "", "no_name")
        .when(~is_valid_time_zone(F.col("timezone")), "unknown_timezone")
        .when(_parse_degrees("latitude", 90).isNull(), "bad_latitude")
        .when(_parse_degrees("longitude", 180).isNull(), "bad_longitude")
    )


def merge_updates(cities: DataFrame, valid_updates: DataFrame) -> DataFrame:
    """Apply each city's latest update to the dimension, setting ``status`` to 'kept', 'updated' or 'inserted'."""
    latest_updates = first_per_key(
        valid_updates, ["city_id"], [F.desc("changed_at"), F.desc("update_id")]
    )
    unchanged = cities.join(latest_updates, "city_id", "left_anti").withColumn(
        "status", F.lit("kept")
    )
    existing = cities.select("city_id", F.lit("updated").alias("status"))
    upserts = latest_updates.where(F.col("change_type") == "upsert").join(
        existing, "city_id", "left"
    )
    return unchanged.unionByName(
        upserts.select(
            "city_id",
            F.trim("city_name").alias("city_name"),
            "timezone",
            F.radians(_parse_degrees("latitude", 90)).alias("rad_latitude"),
            F.radians(_parse_degrees("longitude", 180)).alias("rad_longitude"),
            F.coalesce("status", F.lit("inserted")).alias("status"),
        )
    )


def _parse_degrees(column: str, max_degrees: int) -> Column:
    """Parse plain decimal degrees with a point or comma separator. Return null if malformed or out of range."""
    text = F.translate(F.trim(column), ",", ".")
    value = F.when(
        text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"), text.try_cast("double")
    )
    return F.when(F.abs(value) <= max_degrees, value)
