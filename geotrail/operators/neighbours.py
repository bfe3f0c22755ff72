"""Exact k-nearest-neighbour search within large groups, without a cross join.

Sites are indexed in a hierarchy of cells, each storing the bounding box of its sites and one sample
site. Queries descend the hierarchy with one equi-join per level. At each level the samples give an upper
bound on the result distance, and cells whose bounding box lies beyond it are pruned. The work per
query grows with the depth of the index, not with the number of sites, however skewed their distribution.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geotrail.functions.geo import (
    AXES,
    bounding_box,
    distance_km,
    squared_chord,
    squared_chord_to_box,
)
from geotrail.settings import MAX_BROADCAST_ROWS, LEAF_SITES
from geotrail.sources.scratch import checkpoint

# Cells per sphere radius at each level: from 1,600 km wide down to under a metre.
_CELLS_PER_RADIUS = [4 * 8**level for level in range(8)]
# Sites that share even the smallest cell are bucketed further by a hash of their ID.
_HASH_BUCKETS = [64**level for level in range(1, 5)]
_ROOT_CELL = 0


def find_nearest_sites(
    queries: DataFrame,
    sites: DataFrame,
    count: int,
    by: Sequence[str],
    barred: DataFrame,
) -> DataFrame:
    """Find the ``count`` nearest sites for each query, with no distance limit. Ties go to the smallest site ID.

    ``queries`` has ``seeker, point`` and ``sites`` has ``site, point``, with one row per ID. Both also have
    the ``by`` columns, and a query only matches sites with the same values in them. ``barred`` lists
    distinct ``seeker, site`` pairs to exclude. Returns the ``by`` columns and ``seeker, site, distance_km``.
    """
    entries = checkpoint(_build_cell_entries(sites, by))
    level_sizes = dict(entries.groupBy("level").count().collect())
    query_keys = [*by, "seeker"]
    frontier = queries.select(*query_keys, "point").withColumns(
        {
            "cell": F.lit(_ROOT_CELL).cast("bigint"),
            "entry": F.lit(None).cast(entries.schema["entry"].dataType),
            "bound": F.lit(None).cast("double"),
        }
    )
    for level in range(max(level_sizes, default=0) + 1):
        children = entries.where(F.col("level") == level).drop("level")
        if level_sizes.get(level, 0) <= MAX_BROADCAST_ROWS.of(sites.sparkSession):
            children = F.broadcast(children)
        frontier = _prune_frontier(
            _descend(frontier, children, by), query_keys, count, barred
        )
    return frontier.where(F.col("is_barred").isNull()).select(
        *query_keys,
        "site",
        distance_km(F.col("point"), F.col("entry.sample")).alias("distance_km")
    )


def _build_cell_entries(sites: DataFrame, by: Sequence[str]) -> DataFrame:
    """Build the index entries: one per ``child`` of an oversized cell, and one per site of a leaf cell."""
    point = F.col("point")
    path = [F.lit(_ROOT_CELL).cast("bigint")]
    path += [
        F.xxhash64(*(F.floor(point[axis] * resolution) for axis in AXES))
        for resolution in _CELLS_PER_RADIUS
    ]
    path += [
        F.xxhash64(path[-1], F.pmod(F.xxhash64("site"), F.lit(num_buckets)))
        for num_buckets in _HASH_BUCKETS
    ]
    site_cells = (
        sites.withColumn("path", F.array(*path))
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(len(path) - 2))))
        .withColumns(
            {"cell": F.get("path", "level"), "child": F.get("path", F.col("level") + 1)}
        )
    )
    cell_keys = [*by, "level", "cell"]
    oversized_cells = checkpoint(
        site_cells.groupBy(*cell_keys)
        .count()
        .where(F.col("count") > LEAF_SITES.of(sites.sparkSession))
    )
    parent_sites = site_cells.join(oversized_cells, cell_keys, "left_semi").select(
        *cell_keys, "child", "site", "point"
    )
    child_sites = parent_sites.select(
        *by,
        (F.col("level") + 1).alias("level"),
        F.col("child").alias("cell"),
        "site",
        "point"
    )
    root_sites = sites.select(
        *by, F.lit(0).alias("level"), path[0].alias("cell"), "site", "point"
    )
    leaf_sites = child_sites.unionByName(root_sites).join(
        oversized_cells, cell_keys, "left_anti"
    )

    sample = F.struct(*(F.min_by(point[axis], "site").alias(axis) for axis in AXES))
    cell_entry = F.struct(
        F.min("site").alias("site"),
        sample.alias("sample"),
        bounding_box(point).alias("box"),
    )
    site_entry = F.struct(
        "site",
        point.alias("sample"),
        F.struct(point.alias("low"), point.alias("high")).alias("box"),
    )
    return (
        parent_sites.groupBy(*cell_keys, "child")
        .agg(cell_entry.alias("entry"))
        .unionByName(
            leaf_sites.select(*cell_keys, site_entry.alias("entry")),
            allowMissingColumns=True,
        )
    )


def _descend(frontier: DataFrame, children: DataFrame, by: Sequence[str]) -> DataFrame:
    """Expand each frontier cell into its entries. Rows that are already sites pass through."""
    # Site rows have a null cell. Give them a hashed join key that matches nothing, to avoid null-key skew.
    keyed_frontier = frontier.withColumns(
        {"is_site": F.isnull("cell"), "cell": F.coalesce("cell", F.xxhash64("seeker"))}
    )
    child_entries = children.select(
        *by,
        "cell",
        F.isnull("cell").alias("is_site"),
        "child",
        F.col("entry").alias("inner")
    )
    return (
        keyed_frontier.join(child_entries, [*by, "cell", "is_site"], "left")
        .withColumns({"cell": F.col("child"), "entry": F.coalesce("inner", "entry")})
        .select(*by, "seeker", "point", "cell", "entry", "entry.site", "bound")
        .withColumn(
            "at_least", squared_chord_to_box(F.col("point"), F.col("entry.box"))
        )
        .where(
            F.col("entry").isNotNull()
            & (F.col("bound").isNull() | (F.col("at_least") <= F.col("bound")))
        )
    )


def _prune_frontier(
    frontier: DataFrame, query_keys: Sequence[str], count: int, barred: DataFrame
) -> DataFrame:
    """Drop entries that cannot improve on the query's ``count`` nearest samples."""
    frontier = frontier.join(
        barred.withColumn("is_barred", F.lit(True)), ["seeker", "site"], "left"
    )
    distance_window = Window.partitionBy(*query_keys).orderBy("gap", "site")
    unbounded_window = distance_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    eligible_sample = F.when(F.col("is_barred").isNull(), F.struct("gap", "site"))
    # A cell's sample has its smallest site ID, so this pair is a lower bound for every site in the cell.
    lower_bound = F.struct(F.col("at_least").alias("gap"), "site")
    return (
        frontier.withColumn("gap", squared_chord(F.col("point"), F.col("entry.sample")))
        .withColumn(
            "to_beat",
            F.nth_value(eligible_sample, count, ignoreNulls=True).over(
                unbounded_window
            ),
        )
        .where(F.col("to_beat").isNull() | (lower_bound <= F.col("to_beat")))
        .withColumn("bound", F.col("to_beat.gap"))
    )
