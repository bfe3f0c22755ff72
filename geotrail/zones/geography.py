"""Geospatial analysis of messages: grid heatmaps, hotspots, districts and city centre refitting.

Every ``messages`` argument is the output of ``get_geotagged_messages``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.functions.geo import (
    AXES,
    centre_point,
    distance_km,
    position_point,
    squared_length,
)
from geotrail.operators.cities import CentreIndex, Cities
from geotrail.operators.graph import connected_components
from geotrail.operators.nearest import with_nearest_site
from geotrail.operators.proximity import join_within_radius
from geotrail.operators.skew import salted_join
from geotrail.sources.scratch import checkpoint, stage

# The cell itself and half of its neighbours; the other half are covered by symmetry.
_NEIGHBOUR_OFFSETS = [(0, 0), (0, 1), (1, -1), (1, 0), (1, 1)]

# A mean of unit vectors with a norm below this is treated as zero and has no defined direction.
_ZERO_VECTOR_TOLERANCE = 1e-14


def build_heatmap(
    messages: DataFrame, zoom_levels: Sequence[int] = (1, 16, 128)
) -> DataFrame:
    """Count messages and exact distinct senders per grid cell at each zoom level (in cells per degree)."""
    zoom = F.col("cells_per_degree")
    return (
        messages.withColumn("cells_per_degree", F.explode(F.lit(list(zoom_levels))))
        .groupBy(
            zoom,
            F.floor(F.col("lat") * zoom).cast("int").alias("cell_y"),
            F.floor(F.col("lon") * zoom).cast("int").alias("cell_x"),
        )
        .agg(
            F.count("*").alias("message_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )


def find_hotspots(
    messages: DataFrame, cells_per_degree: int = 128, min_senders: int = 3
) -> DataFrame:
    """Find connected components of dense grid cells (8-connectivity), each identified by its lowest-numbered cell."""
    y_offset = 90 * cells_per_degree
    x_offset = 180 * cells_per_degree
    grid_width = 360 * cells_per_degree
    # Cell ids are in row-major order from the south-west, and rows wrap around at the antimeridian.
    y = F.floor(F.col("lat") * cells_per_degree) + y_offset
    x = F.floor(F.col("lon") * cells_per_degree) + x_offset
    senders = checkpoint(
        messages.groupBy(
            (y * grid_width + x % grid_width).alias("vertex"), "user_id"
        ).count()
    )
    dense_cells = checkpoint(
        senders.groupBy("vertex")
        .count()
        .where(F.col("count") >= min_senders)
        .select("vertex")
    )

    cell_id = F.col("vertex")
    row_start = cell_id - cell_id % grid_width
    neighbours = [
        row_start + dy * grid_width + F.pmod(cell_id + dx, F.lit(grid_width))
        for dy, dx in _NEIGHBOUR_OFFSETS
    ]
    edges = dense_cells.select(
        cell_id.alias("source"), F.explode(F.array(*neighbours)).alias("target")
    )
    components = connected_components(
        edges.join(dense_cells.toDF("target"), "target", "left_semi")
    )

    component_id = F.col("component")
    return (
        salted_join(senders, components, ["vertex"])
        .groupBy(
            (F.floor(component_id / grid_width) - y_offset).cast("int").alias("cell_y"),
            (component_id % grid_width - x_offset).cast("int").alias("cell_x"),
        )
        .agg(
            F.count_distinct("vertex").alias("cell_count"),
            F.sum("count").alias("message_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )


def assign_nearest_districts(messages: DataFrame, districts: DataFrame) -> DataFrame:
    """Assign each distinct ``user_id, message_ts, lat, lon`` to the nearest district centre, with no distance limit."""
    distinct_messages = messages.select(
        "user_id", "message_ts", "lat", "lon"
    ).distinct()
    sites = districts.select(
        F.col("district_id").alias("site"), centre_point().alias("point")
    )
    return with_nearest_site(distinct_messages, sites).withColumnRenamed(
        "site", "district_id"
    )


def compute_district_catchments(
    messages: DataFrame, districts: DataFrame, radius_km: float = 0.5
) -> DataFrame:
    """Count messages, senders and active days within ``radius_km`` of each district centre. Catchments may overlap."""
    # Encode dates as a bitmap of 64-bit words, one bit per date, so only senders need a distinct count.
    epoch_day = F.unix_date("date")
    word = F.shiftright(epoch_day, 6)
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(epoch_day, F.lit(64))
    )
    word_indices = {
        f"dates_{i}": row[0]
        for i, row in enumerate(messages.select(word).distinct().collect())
    }
    date_bitmaps = [
        F.bit_or(F.when(word == index, bit).otherwise(0)).alias(name)
        for name, index in word_indices.items()
    ]
    user_positions = stage(
        messages.groupBy("lat", "lon", "user_id").agg(
            F.count("*").alias("count"), *date_bitmaps
        )
    )
    centres = districts.select("district_id", centre_point().alias("centre"))
    within_radius = join_within_radius(
        user_positions.withColumn("point", position_point()), centres, radius_km
    )
    totals = within_radius.groupBy("district_id").agg(
        F.sum("count").alias("message_count"),
        F.count_distinct("user_id").alias("user_count"),
        sum((F.bit_count(F.bit_or(name)) for name in word_indices), F.lit(0)).alias(
            "active_days"
        ),
    )
    return districts.select("district_id").join(totals, "district_id", "left").fillna(0)


def refit_centres(
    messages: DataFrame, cities: Cities, iterations: int = 10
) -> DataFrame:
    """Run spherical k-means over each sender's distinct positions, initialized with the current city centres."""
    points = stage(messages.select("user_id", "lat", "lon").distinct().drop("user_id"))
    centres = cities.table.select(
        "city_id",
        "centre",
        F.col("centre").alias("start"),
        F.lit(0).alias("point_count"),
    )
    for _ in range(iterations):
        centres = checkpoint(
            _update_centres(CentreIndex(centres.drop("point_count")), points)
        )
    x, y, z = (F.col("centre")[axis] for axis in AXES)
    return centres.select(
        "city_id",
        F.degrees(F.atan2(z, F.hypot(x, y))).alias("lat"),
        F.degrees(F.atan2(y, x)).alias("lon"),
        "point_count",
        distance_km(F.col("start"), F.col("centre")).alias("shift_km"),
    )


def _update_centres(centres: CentreIndex, points: DataFrame) -> DataFrame:
    """Move each centre to the normalized mean of its assigned points, or leave it unchanged if that is undefined."""
    means = [F.avg(position_point()[axis]).alias(axis) for axis in AXES]
    clusters = (
        centres.place(points)
        .groupBy("city_id")
        .agg(*means, F.count("*").alias("point_count"))
    )
    norm = F.sqrt(squared_length(*map(F.col, AXES)))
    centroid = F.struct(*((F.col(axis) / norm).alias(axis) for axis in AXES))
    return centres.table.join(clusters, "city_id", "left").select(
        "city_id",
        F.when(norm > _ZERO_VECTOR_TOLERANCE, centroid)
        .otherwise(F.col("centre"))
        .alias("centre"),
        "start",
        F.coalesce("point_count", F.lit(0)).alias("point_count"),
    )
