"""Check hotspot detection and refitted city centres against pure Python reference implementations."""

import math
from collections import defaultdict
from itertools import product

import pytest

from geotrail.zones import queries
from tests import brute_force
from tests.awkward import CITY_SPECS
from tests.compare import assert_same_rows, query_reference_records
from tests.rows import city, message

LONGITUDE_CELL_COUNT = 360 * 128


def compute_expected_hotspots(data_dir):
    senders_by_cell = defaultdict(list)
    for row in query_reference_records("operators.positioned", data_dir):
        lon = -180 if row["lon"] == 180 else row["lon"]
        senders_by_cell[math.floor(row["lat"] * 128), math.floor(lon * 128)].append(
            row["user_id"]
        )
    dense_cells = [
        cell for cell, users in senders_by_cell.items() if len(set(users)) >= 3
    ]
    adjacent_pairs = [
        (a, b)
        for a, b in product(dense_cells, dense_cells)
        if abs(a[0] - b[0]) <= 1 and (a[1] - b[1] + 1) % LONGITUDE_CELL_COUNT <= 2
    ]
    hotspots = defaultdict(list)
    for cell, component_id in brute_force.find_connected_components(
        brute_force.build_adjacency(adjacent_pairs)
    ).items():
        hotspots[component_id].append(senders_by_cell[cell])
    return [
        (*component_id, len(cells), sum(map(len, cells)), len(set().union(*cells)))
        for component_id, cells in hotspots.items()
    ]


def test_hotspots_match_reference(spark, awkward_lake, low_limits):
    assert_same_rows(
        queries.message_hotspots(spark, awkward_lake),
        compute_expected_hotspots(awkward_lake),
    )


def test_hotspot_connects_cells_diagonally_and_across_antimeridian(spark, tables):
    adjacent_positions = [(-0.001, 179.999), (0.001, 180.0), (0.009, -179.99)]
    single_user_messages = [message(1, at=(0.017, -179.99))] * 5
    data_dir = tables(
        *(
            message(user, at=position)
            for position in adjacent_positions
            for user in range(3)
        ),
        *single_user_messages
    )
    assert queries.message_hotspots(spark, data_dir).collect() == [(-1, 23039, 3, 9, 3)]


def test_refitted_centres_match_reference(spark, awkward_lake):
    messages = query_reference_records("operators.positioned", awkward_lake)
    points = [
        point
        for _, point in {(row["user_id"], (row["lat"], row["lon"])) for row in messages}
    ]
    initial_centres = {
        city_id: centre for city_id, (_, _, centre) in CITY_SPECS.items()
    }
    centres = dict(initial_centres)
    for _ in range(10):
        clusters = defaultdict(list)
        for point in points:
            clusters[brute_force.find_nearest_site(point, centres)].append(point)
        centres |= {
            city_id: brute_force.spherical_centroid(cluster)
            for city_id, cluster in clusters.items()
        }

    actual_rows = queries.city_centres_refit(spark, awkward_lake).collect()
    assert {row.city_id: row.point_count for row in actual_rows} == {
        city_id: len(clusters[city_id]) for city_id in initial_centres
    }
    for row in actual_rows:
        centre = centres[row.city_id]
        assert brute_force.great_circle_km((row.lat, row.lon), centre) < 1e-6
        assert row.shift_km == pytest.approx(
            brute_force.great_circle_km(initial_centres[row.city_id], centre), abs=1e-6
        )


def test_centre_is_unchanged_for_empty_cluster_or_antipodal_points(spark, tables):
    cities = [city(1, "Chosen", (40.0, 50.0)), city(2, "Shadow", (40.0, 50.0))]
    data_dir = tables(
        message(1, at=(0.0, 0.0)), message(1, at=(0.0, 180.0)), cities=cities
    )
    assert_same_rows(
        queries.city_centres_refit(spark, data_dir),
        [(1, 40.0, 50.0, 2, 0.0), (2, 40.0, 50.0, 0, 0.0)],
    )
