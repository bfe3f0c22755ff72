"""Exact nearest-site lookup that scales to any number of rows and sites.

If a count shows that the sites are few enough, they are broadcast and the rows are searched without a shuffle.
Otherwise, space is partitioned into cubic *regions*, each holding only the sites that can be nearest to some
point inside it. A region with too many candidates is subdivided, so regions are small in cities and large at
sea. Every row is then shuffled once, to its region. Neither strategy uses a search radius, so remote rows
need no second pass.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from geotrail.functions.geo import (
    AXES,
    distance_km,
    position_point,
    squared_chord,
    squared_length,
)
from geotrail.operators import site_search
from geotrail.operators.skew import salted_fan_out
from geotrail.settings import (
    MAX_BROADCAST_ROWS,
    HOT_KEY_THRESHOLD,
    REGION_SITES,
    SHUFFLE_PARTITIONS,
)
from geotrail.sources.scratch import stage

# Pickle by value so that executors need only numpy and pyarrow, not this package.
cloudpickle.register_pickle_by_value(site_search)

_NEAREST_SCHEMA = "struct<site: bigint, point: struct<x: double, y: double, z: double>>"
_CUBE_COLUMNS = {f"_cube_{axis}": axis for axis in AXES}
_REGION_KEY = ["_level", *_CUBE_COLUMNS]

# Pruning candidate sites costs about the same regardless of row count, so Arrow batches are combined.
_BATCHES_PER_SEARCH = 24

# Each task sorts its rows by region, so target about this many full salt buckets per task.
_PIECES_PER_TASK = 4

# The level 0 cube is slightly wider than the unit sphere. Each level splits a side into _SPLITS_PER_AXIS parts.
_ROOT_SIDE_LENGTH = 2.125
_SPLITS_PER_AXIS = 4
# Cubes at this level are under a metre wide and are never subdivided.
_MAX_LEVEL = 12


def with_nearest_site(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add the nearest ``site`` and its ``distance_km`` to rows with a valid ``lat, lon``.

    ``sites`` has columns ``site, point``. Ties go to the smallest site ID. Both new columns are null if ``sites`` is empty.
    """
    max_sites = REGION_SITES.of(df.sparkSession)
    unique_sites = (
        sites.groupBy("point").agg(F.min("site").alias("site")).select("site", "point")
    )
    collected_sites = unique_sites.limit(max_sites + 1).toArrow()
    matched = (
        _search_by_broadcast(df, collected_sites)
        if collected_sites.num_rows <= max_sites
        else _search_by_region(df, unique_sites)
    )
    distance = distance_km(position_point(), F.col("_nearest.point"))
    return matched.select(*df.columns, "_nearest.site", distance.alias("distance_km"))


def _search_by_broadcast(df: DataFrame, sites: pa.Table) -> DataFrame:
    broadcast_sites = df.sparkSession.sparkContext.broadcast(sites.sort_by("site"))

    @F.arrow_udf(_NEAREST_SCHEMA)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch_group in batched(batches, _BATCHES_PER_SEARCH):
            yield site_search.find_nearest_rows(
                pa.concat_arrays(batch_group), broadcast_sites.value
            )

    return df.withColumn("_nearest", search(position_point()))


def _search_by_region(df: DataFrame, sites: DataFrame) -> DataFrame:
    regions_by_level = _build_regions_by_level(sites)
    regions = reduce(DataFrame.unionByName, regions_by_level)
    assigned_rows = stage(
        _with_region(df, regions, len(regions_by_level)).withColumn(
            "_row", F.monotonically_increasing_id()
        )
    )

    # Salt hot regions: spread their rows over several tasks and replicate their sites to each.
    rows_per_bucket = HOT_KEY_THRESHOLD.of(df.sparkSession)
    num_buckets = F.ceil(F.count("*") / rows_per_bucket)
    bucket_counts = stage(
        assigned_rows.groupBy(_REGION_KEY).agg(num_buckets.alias("_pieces"))
    )
    salted_rows = assigned_rows.join(bucket_counts, _REGION_KEY).withColumn(
        "_piece", F.pmod(F.xxhash64("_row"), "_pieces")
    )
    replicated_sites = regions.join(bucket_counts, _REGION_KEY).withColumn(
        "_piece", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
    )

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        sorted_sites = candidates.select(["site", "point"]).sort_by("site")
        return queries.append_column(
            "_nearest",
            site_search.find_nearest_rows(
                queries["_point"].combine_chunks(), sorted_sites
            ),
        )

    cogroup_keys = [*_REGION_KEY, "_piece"]
    left = salted_rows.select(
        *cogroup_keys, *df.columns, position_point().alias("_point")
    )
    # Both sides derive from ``bucket_counts``; re-alias the keys to avoid ambiguous column references.
    right = replicated_sites.select(
        *(F.col(name).alias(name) for name in cogroup_keys), "site", "point"
    )
    schema = StructType(
        [*left.schema, StructField("_nearest", StructType.fromDDL(_NEAREST_SCHEMA))]
    )
    num_partitions = max(
        SHUFFLE_PARTITIONS.of(df.sparkSession),
        assigned_rows.count() // (rows_per_bucket * _PIECES_PER_TASK),
    )
    grouped_queries, grouped_sites = (
        side.repartition(num_partitions, *cogroup_keys).groupBy(cogroup_keys)
        for side in (left, right)
    )
    return grouped_queries.cogroup(grouped_sites).applyInArrow(search, schema)


def _build_regions_by_level(sites: DataFrame) -> list[DataFrame]:
    """Return one DataFrame per level, with a row per region and candidate site. Together the regions tile the sphere."""
    max_sites = REGION_SITES.of(sites.sparkSession)
    num_partitions = SHUFFLE_PARTITIONS.of(sites.sparkSession)
    # Sites are small but fan out as cubes are subdivided, so input size is no guide to the parallelism needed.
    indexed_sites = sites.repartition(num_partitions).withColumn(
        "_number", F.monotonically_increasing_id()
    )
    cubes = root = stage(
        indexed_sites.withColumns(
            {name: F.lit(0).cast("bigint") for name in _REGION_KEY}
        )
    )
    leaf_regions = []
    for level in range(_MAX_LEVEL):
        oversized_cubes = stage(
            cubes.groupBy(_REGION_KEY).count().where(F.col("count") > max_sites)
        )
        if oversized_cubes.isEmpty():
            break
        leaf_regions.append(cubes.join(oversized_cubes, _REGION_KEY, "left_anti"))
        cubes = stage(_subdivide_cubes(cubes, oversized_cubes, root, level + 1))
    return [*leaf_regions, cubes]


def _subdivide_cubes(
    cubes: DataFrame, oversized_cubes: DataFrame, sites: DataFrame, level: int
) -> DataFrame:
    """Split oversized cubes into the subcubes that intersect the sphere, each with its remaining candidate sites.

    Site-subcube pairs are streamed: a task holds one row per subcube and never sorts or buffers the pairs.
    """
    side_length = _ROOT_SIDE_LENGTH / _SPLITS_PER_AXIS**level
    parent_key = F.struct(*_CUBE_COLUMNS).alias("_whole")
    subcubes = oversized_cubes.select(
        parent_key, (F.col("_level") + 1).alias("_level"), *_CUBE_COLUMNS
    )
    for name in _CUBE_COLUMNS:
        subcubes = subcubes.withColumn(
            name,
            F.explode(
                F.sequence(
                    F.col(name) * _SPLITS_PER_AXIS,
                    (F.col(name) + 1) * _SPLITS_PER_AXIS - 1,
                )
            ),
        )
    centre = [
        ((F.col(name) + 0.5) * side_length - _ROOT_SIDE_LENGTH / 2).alias(axis)
        for name, axis in _CUBE_COLUMNS.items()
    ]
    subcubes = subcubes.where(
        F.abs(F.sqrt(squared_length(*centre)) - 1) <= side_length * 3**0.5 / 2
    )
    can_broadcast = oversized_cubes.count() * _SPLITS_PER_AXIS ** len(
        AXES
    ) <= MAX_BROADCAST_ROWS.of(cubes.sparkSession)

    def join_parent_sites(subcube_rows: DataFrame) -> DataFrame:
        parent_sites = cubes.select(parent_key, "_number", "site", "point")
        if can_broadcast:
            return parent_sites.join(F.broadcast(subcube_rows), "_whole")
        return salted_fan_out(parent_sites, subcube_rows, ["_whole"])

    def squared_distance_to_centre(point_column: str) -> Column:
        return squared_chord(F.struct(*centre), F.col(point_column))

    # Prune a site if, even at its most favourable corner, it is farther away than the site nearest the centre.
    nearest_to_centre = (
        join_parent_sites(subcubes)
        .groupBy(_REGION_KEY)
        .agg(
            F.min_by("_number", squared_distance_to_centre("point")).alias("_champion")
        )
    )
    site_points = sites.select("_number", "point").toDF("_champion", "_best")
    reference_sites = stage(
        stage(nearest_to_centre)
        .join(site_points, "_champion")
        .join(subcubes, _REGION_KEY)
    )
    corner_margin = side_length * sum(
        F.abs(F.col("point")[axis] - F.col("_best")[axis]) for axis in AXES
    )
    is_candidate = (
        squared_distance_to_centre("point") - squared_distance_to_centre("_best")
        <= corner_margin + 4 * site_search.TIE_TOLERANCE
    )
    return join_parent_sites(reference_sites).where(is_candidate).select(cubes.columns)


def _with_region(df: DataFrame, regions: DataFrame, num_levels: int) -> DataFrame:
    """Add each row's region key: the only leaf among the cubes, one per level, that contain the row."""
    point = position_point()
    side_length = _ROOT_SIDE_LENGTH / F.pow(F.lit(_SPLITS_PER_AXIS), "_level")
    return (
        df.withColumn(
            "_level", F.explode(F.lit(list(range(num_levels))).cast("array<bigint>"))
        )
        .withColumns(
            {
                name: F.floor((point[axis] + _ROOT_SIDE_LENGTH / 2) / side_length)
                for name, axis in _CUBE_COLUMNS.items()
            }
        )
        .join(stage(regions.select(_REGION_KEY).distinct()), _REGION_KEY, "left_semi")
    )
