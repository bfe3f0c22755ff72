"""Spatial searches and joins on the sphere, validated against brute-force results."""

import datetime as dt
import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from geotrail import settings
from geotrail.functions.geo import position_point
from geotrail.operators import site_search
from geotrail.operators.footprints import Footprints
from geotrail.operators.nearest import with_nearest_site
from geotrail.operators.neighbours import find_nearest_sites
from geotrail.operators.proximity import spatiotemporal_join, join_within_radius
from geotrail.operators.spot_trees import PointTrees
from geotrail.plans.loaders import read_cities, read_located
from geotrail.sources.scratch import checkpoint
from tests.brute_force import great_circle_km, find_nearest_site
from tests.compare import assert_same_rows, values
from tests.rows import ALPHA, BETA, NULL_POSITION, city, offset_east, message


def generate_positions(seed, count):
    """Return random positions by ID, spread globally with clusters at a pole, on the antimeridian and in one town."""
    rng, positions = random.Random(seed), {}
    for point_id in range(count):
        lat, lon = rng.choice([(89.99, 0.0), (-17.0, 180.0), (48.0, 11.0)])
        spread = rng.choice([0, 0.002, 0.01, 180])
        lat = math.degrees(
            math.asin(math.sin(math.radians(lat + rng.uniform(-spread, spread))))
        )
        positions[point_id] = (
            lat,
            (lon + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )
    return positions


def create_points_df(spark, positions, id_column):
    rows = [(point_id, *position) for point_id, position in positions.items()]
    return spark.createDataFrame(
        rows, f"{id_column} bigint, lat double, lon double"
    ).withColumn("point", position_point())


@pytest.mark.parametrize("region_sites", [1000, 60], ids=["broadcast", "regions"])
def test_nearest_site(spark, configure, low_limits, region_sites):
    configure(settings.REGION_SITES.key, region_sites)
    rows = generate_positions(1, 300)
    sites = generate_positions(2, 250)
    result_df = with_nearest_site(
        create_points_df(spark, rows, "row").drop("point"),
        create_points_df(spark, sites, "site"),
    )
    expected = [
        (
            row,
            site := find_nearest_site(position, sites),
            great_circle_km(position, sites[site]),
        )
        for row, position in rows.items()
    ]
    assert_same_rows(result_df.select("row", "site", "distance_km"), expected)


def test_region_partitioning_does_not_sort_sites(spark, configure, written_plans):
    configure(settings.REGION_SITES.key, 120)
    rows = generate_positions(1, 300)
    sites = generate_positions(2, 250)
    result_df = with_nearest_site(
        create_points_df(spark, rows, "row").drop("point"),
        create_points_df(spark, sites, "site"),
    )
    assert written_plans and not any("Sort" in plan for plan in written_plans)
    assert_same_rows(
        result_df.select("row", "site"),
        [(row, find_nearest_site(position, sites)) for row, position in rows.items()],
    )


def test_search_task_size_stays_bounded_for_large_input(spark, configure):
    configure(settings.REGION_SITES.key, 120)
    configure(settings.HOT_KEY_THRESHOLD.key, 5)
    rows = generate_positions(1, 600)
    sites = generate_positions(2, 250)
    result_df = with_nearest_site(
        create_points_df(spark, rows, "row").drop("point"),
        create_points_df(spark, sites, "site"),
    )
    results = result_df.select("row", "site", F.spark_partition_id()).collect()
    assert (
        max(Counter(partition_id for _, _, partition_id in results).values())
        < len(rows) / 8
    )
    assert_same_rows(
        [row[:2] for row in results],
        [(row, find_nearest_site(position, sites)) for row, position in rows.items()],
    )


def test_nearest_site_preserves_rows_when_sites_are_empty(spark):
    result_df = with_nearest_site(
        create_points_df(spark, {1: ALPHA}, "row").drop("point"),
        create_points_df(spark, {}, "site"),
    )
    assert values(result_df, "row", "site", "distance_km") == [(1, None, None)]


def test_in_memory_search_matches_brute_force_when_blocks_are_split():
    rng = np.random.default_rng(1)

    def generate_unit_vectors(count):
        vectors = [1, 0, 0] + rng.normal(size=(count, 3)) * rng.choice(
            [0, 1e-6, 1e-3, 10], size=(count, 1)
        )
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def to_struct_array(vectors):
        return pa.StructArray.from_arrays(list(vectors.T), ["x", "y", "z"])

    points = generate_unit_vectors(3000)
    centres = generate_unit_vectors(1500)
    sites = pa.table({"site": range(len(centres)), "point": to_struct_array(centres)})
    expected = np.linalg.norm(points[:, None] - centres, axis=2).argmin(axis=1)
    assert (
        site_search.find_nearest_rows(to_struct_array(points), sites)
        .field("site")
        .to_pylist()
        == expected.tolist()
    )


def test_k_nearest_sites_skip_excluded_pairs(spark, low_limits):
    positions = generate_positions(3, 90)
    excluded_pairs = {
        (a, b) for a, b in product(positions, positions) if (a + b) % 7 == 0 or a == b
    }
    result_df = find_nearest_sites(
        create_points_df(spark, positions, "seeker").withColumn(
            "group", F.col("seeker") % 2
        ),
        create_points_df(spark, positions, "site").withColumn(
            "group", F.col("site") % 2
        ),
        count=3,
        by=["group"],
        barred=spark.createDataFrame(
            sorted(excluded_pairs), "seeker bigint, site bigint"
        ),
    )
    expected = []
    for query_id, position in positions.items():
        candidates = {
            site: positions[site]
            for site in positions
            if site % 2 == query_id % 2 and (query_id, site) not in excluded_pairs
        }
        for _ in range(3):
            site = find_nearest_site(position, candidates)
            expected.append(
                (
                    query_id % 2,
                    query_id,
                    site,
                    great_circle_km(position, candidates.pop(site)),
                )
            )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("km", [0.5, 3000])
def test_radius_join_matches_brute_force(spark, km):
    rows = generate_positions(4, 200)
    sites = generate_positions(5, 60)
    centres_df = create_points_df(spark, sites, "site").select(
        "site", F.col("point").alias("centre")
    )
    expected = [
        (row, site)
        for row, site in product(rows, sites)
        if great_circle_km(rows[row], sites[site]) <= km
    ]
    assert_same_rows(
        join_within_radius(create_points_df(spark, rows, "row"), centres_df, km).select(
            "row", "site"
        ),
        expected,
    )


@pytest.mark.parametrize("cell_width", [1, 8])
def test_spatiotemporal_join_emits_each_match_once(
    spark, configure, low_limits, cell_width
):
    configure(settings.CELL_WIDTH.key, cell_width)
    positions = generate_positions(6, 200)
    timestamp = F.lit(dt.datetime(1969, 12, 31, 23, 50)) + F.make_dt_interval(
        mins=(F.col("row") % 7 * 5).cast("int")
    )
    points_df = create_points_df(spark, positions, "row").withColumns(
        {"user_id": F.col("row") % 5, "message_ts": timestamp}
    )
    result_df = spatiotemporal_join(
        points_df, points_df, 0.3, 600, F.col("user_left") < F.col("user_right")
    )
    expected = [
        (a, b)
        for a, b in product(positions, positions)
        if a % 5 < b % 5
        and abs(a % 7 - b % 7) <= 2
        and great_circle_km(positions[a], positions[b]) <= 0.3
    ]
    assert_same_rows(result_df.select("row_left", "row_right"), expected)


@pytest.mark.parametrize("km", [40, 300])
def test_footprints_match_brute_force(spark, low_limits, km):
    rng = random.Random(7)
    positions = {
        point_id: (rng.uniform(-3, 3), rng.uniform(-3, 3) % 360 - 180)
        for point_id in range(240)
    }
    member_by_point = {
        point_id: 0 if point_id < 150 else point_id % 30 for point_id in positions
    }
    candidate_pairs = [
        (a, b) for a, b in product(range(31), range(31)) if a != b and (a * b) % 4 == 0
    ]
    pairs_df = spark.createDataFrame(
        candidate_pairs, "member_left bigint, member_right bigint"
    )
    members_df = spark.createDataFrame(
        member_by_point.items(), "spot bigint, member bigint"
    )
    footprints = Footprints(
        create_points_df(spark, positions, "spot").join(members_df, "spot"), km
    )

    near_point_pairs = [
        (a, b)
        for a, b in product(positions, positions)
        if great_circle_km(positions[a], positions[b]) < km
    ]
    matches = sorted(
        (a, member_by_point[b])
        for a, b in near_point_pairs
        if (member_by_point[a], member_by_point[b]) in candidate_pairs
    )
    assert_same_rows(
        footprints.near_pairs(pairs_df),
        {(member_by_point[point_id], partner) for point_id, partner in matches},
    )
    first_partners_df = footprints.first_near_partners(
        pairs_df.withColumn("partner", F.col("member_right")), "partner"
    )
    assert_same_rows(
        first_partners_df.select("spot_left", "partner"),
        dict(reversed(matches)).items(),
    )


@pytest.mark.parametrize("degrees_apart", [0, 9], ids=["one_town", "at_the_limit"])
def test_point_trees_prune_most_comparisons_for_large_point_sets(spark, degrees_apart):
    rng, size = random.Random(0), 5000
    positions = {
        point_id: (rng.random(), rng.random() + point_id // size * degrees_apart)
        for point_id in range(2 * size)
    }
    points_df = create_points_df(spark, positions, "rank")
    member_points_df = checkpoint(
        points_df.selectExpr(f"rank div {size} member", "point", "2 weight", "rank")
    )
    trees = PointTrees(member_points_df, 1001)
    pairs_df = spark.range(1).selectExpr("id member_left", "id + 1 member_right")

    left, right = np.array(
        [row.point for row in member_points_df.orderBy("rank").collect()]
    ).reshape(2, size, 3)
    distances_km = np.array(
        [
            2 * 6371 * np.arcsin(np.linalg.norm(right - point, axis=1) / 2)
            for point in left
        ]
    )
    expected = (
        0,
        1,
        float(distances_km.min()),
        4 * int((distances_km < 1001).sum()),
        int((distances_km < 1001).any(axis=1).argmax()),
    )
    assert_same_rows(trees.compare(pairs_df), [expected])
    _, leaves_df = trees.descend(pairs_df, only_near=False)
    comparison_count = leaves_df.agg(
        F.sum(F.size("spots_left") * F.size("spots_right"))
    ).first()[0]
    assert comparison_count < size**2 / (3 if degrees_apart else 15)


def test_dense_cell_is_distributed_across_tasks(spark):
    points_df = create_points_df(
        spark,
        {point_id: offset_east(ALPHA, point_id * 1e-6) for point_id in range(3000)},
        "row",
    )
    centres_df = create_points_df(spark, {1: ALPHA}, "district").select(
        F.col("point").alias("centre")
    )
    partition_sizes_df = (
        join_within_radius(checkpoint(points_df.coalesce(1)), centres_df, 0.5)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert (
        sum(values(partition_sizes_df, "count")) == 3000
        and max(values(partition_sizes_df, "count")) < 1500
    )


def test_nearest_city_breaks_ties_by_smallest_id(spark, tables):
    cities = [
        city(8, "East", (0.0, 1.0)),
        city(5, "West", (0.0, -1.0)),
        city(6, "Also east", (0.0, 1.0)),
    ]
    data_dir = tables(
        message(1, at=(3.0, 0.0)), message(2, at=(0.0, 0.5)), cities=cities
    )
    assert values(read_located(spark, data_dir), "user_id", "city_id") == [
        (1, 5),
        (2, 6),
    ]


@pytest.mark.parametrize("inline_cities", [256, 2], ids=["compiled", "searched"])
def test_boundary_between_mirrored_cities_resolves_to_smaller_id(
    spark, tables, configure, inline_cities
):
    configure(settings.MAX_INLINE_CITIES.key, inline_cities)
    meridians = {index: 3.5 * index - 173 for index in range(100)}
    cities = [
        city(2 * index + (index + side) % 2, "Mirrored", (10.0, lon + 2 * side - 1))
        for index, lon in meridians.items()
        for side in (0, 1)
    ]
    data_dir = tables(
        *(message(index, at=(10.3, lon)) for index, lon in meridians.items()),
        cities=cities,
    )
    assert values(read_located(spark, data_dir), "user_id", "city_id") == [
        (index, 2 * index) for index in meridians
    ]


@pytest.mark.parametrize("eastward", [False, True])
def test_nearest_city_has_millimetre_precision(spark, tables, eastward):
    cities = [city(index, "Row", (20.0, 3.0 * index)) for index in range(51)]
    boundary_positions = [
        offset_east((20.0, 3.0 * index + 1.5), 0.5e-6 if eastward else -0.5e-6)
        for index in range(50)
    ]
    located_df = read_located(
        spark,
        tables(
            *(
                message(user, at=position)
                for user, position in enumerate(boundary_positions)
            ),
            cities=cities,
        ),
    )
    assert values(located_df, "user_id", "city_id") == [
        (index, index + eastward) for index in range(50)
    ]


def test_deduplication_keeps_message_closest_to_a_city(spark, tables):
    data_dir = tables(
        message(1, at=offset_east(ALPHA, 2)),
        message(1, at=offset_east(BETA, 1)),
        message(2, clock=None, at=BETA),
        message(2, clock=None, at=ALPHA),
        message(3, at=NULL_POSITION),
        message(None),
    )
    assert values(read_located(spark, data_dir), "user_id", "city_id") == [
        (1, 2),
        (2, 1),
    ]


@pytest.mark.parametrize(
    ("faulty", "complaint"),
    [
        (city(9, "Lost", ALPHA, "Mars/Olympus"), "unknown time zone"),
        (city(9, "Lost", (91.0, 0.0)), "no centre"),
        (city(9, None, ALPHA), "lacks"),
        (city(1, "Again", BETA), "more than once"),
    ],
)
def test_invalid_city_dimension_is_rejected(spark, tables, faulty, complaint):
    with pytest.raises(ValueError, match=complaint):
        read_cities(spark, tables(cities=[city(1, "Alpha", ALPHA), faulty]))
