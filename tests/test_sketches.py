"""Sketch estimates stay within their error bounds, even when a zone's user count exceeds sketch capacity."""

import datetime as dt
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from geotrail.zones import queries
from tests.compare import query_reference_records
from tests.rows import (
    ALPHA,
    BETA,
    GAMMA,
    NULL_POSITION,
    offset_east,
    message,
    write_tables,
)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    rng = random.Random(1)
    heavy_senders = [-1] * 20_000 + [-2] * 850 + [-3] * 380
    senders_by_centre = {
        ALPHA: [*range(60_000), *heavy_senders],
        BETA: range(40_000, 80_000),
        GAMMA: [-9],
    }
    messages = [
        message(
            user,
            at=offset_east(centre, rng.uniform(0, 3) ** 3),
            date=rng.choice(["2022-01-31", "2022-02-01"]),
        )
        for centre, users in senders_by_centre.items()
        for user in users
    ]
    rng.shuffle(messages)
    invalid_messages = [message(None), message(1, at=NULL_POSITION)]
    return write_tables(
        tmp_path_factory.mktemp("crowd"), geo_events=messages + invalid_messages
    )


@pytest.fixture(scope="module")
def by_zone(data):
    rows_by_zone = defaultdict(list)
    for row in query_reference_records("operators.placed_messages", data):
        rows_by_zone[row["city_id"]].append(row)
    return rows_by_zone


def test_distinct_users(spark, data, by_zone):
    users_by_zone_period = defaultdict(set)
    for zone, rows in by_zone.items():
        for row in rows:
            date = row["date"]
            periods = {
                "day": date,
                "week": date - dt.timedelta(date.weekday()),
                "month": date.replace(day=1),
            }
            for period in periods.items():
                users_by_zone_period[zone, *period].add(row["user_id"])
    estimates = {
        row[:3]: row.users_estimate
        for row in queries.zone_distinct_users_approx(spark, data).collect()
    }
    assert estimates == pytest.approx(
        {key: len(user_ids) for key, user_ids in users_by_zone_period.items()}, rel=0.05
    )


def test_distance_quantiles(spark, data, by_zone):
    results = queries.zone_distance_quantiles_approx(spark, data).collect()
    assert {row.zone_id: row.message_count for row in results} == {
        zone: len(by_zone[zone]) for zone in by_zone
    }
    for row in results:
        distances = sorted(record["km"] for record in by_zone[row.zone_id])
        assert (
            row.p50_km
            <= row.p90_km
            <= row.p99_km
            <= row.max_km
            == pytest.approx(distances[-1])
        )
        for quantile, km in ((0.5, row.p50_km), (0.9, row.p90_km), (0.99, row.p99_km)):
            assert bisect_left(distances, km - 1e-6) <= (quantile + 0.005) * len(
                distances
            )
            assert bisect_right(distances, km + 1e-6) >= (quantile - 0.005) * len(
                distances
            )


def test_heavy_senders(spark, data, by_zone):
    results = queries.heavy_senders_approx(spark, data).collect()
    assert sorted(row[:2] for row in results) == [(1, -2), (1, -1), (3, -9)]
    for row in results:
        counts = Counter(record["user_id"] for record in by_zone[row.zone_id])
        assert row.zone_messages == counts.total()
        assert row.messages_estimate == pytest.approx(
            counts[row.user_id], abs=0.005 * counts.total()
        )


def test_shared_users(spark, data, by_zone):
    users_by_zone = {
        zone: {row["user_id"] for row in rows} for zone, rows in by_zone.items()
    }
    results = queries.zone_shared_users_approx(spark, data).collect()
    assert sorted(row[:2] for row in results) == list(
        combinations(sorted(users_by_zone), 2)
    )
    for row in results:
        left = users_by_zone[row.zone_left]
        right = users_by_zone[row.zone_right]
        expected = pytest.approx(
            (len(left & right), len(left | right)), abs=0.05 * len(left | right)
        )
        assert (row.shared_estimate, row.union_estimate) == expected
        assert 0 <= row.shared_estimate <= row.union_estimate
