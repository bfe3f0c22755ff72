"""Business rules of the three marts, each tested on a minimal dataset."""

import datetime as dt

import pytest

from geotrail.operators.events import get_geotagged_messages
from geotrail.operators.located import (
    to_layer_schema,
    city_streaks,
    get_earliest_home_streaks,
    get_latest_home_streaks,
)
from geotrail.plans import queries, recommend_mart, user_mart, zone_mart
from geotrail.plans.candidates import Relationships, compute_pair_distances
from geotrail.plans.loaders import read_cities, read_located, read_located_and_cities
from geotrail.sources.inputs import EVENTS
from tests.compare import values
from tests.rows import (
    ALPHA,
    BETA,
    DAY,
    GAMMA,
    city,
    offset_east,
    direct_message,
    message,
    reaction,
    daily_messages,
    subscription,
)

USER_PAIR_COLUMNS = ("user_left", "user_right")


def build_user_mart(spark, data_dir):
    layer_df = to_layer_schema(*read_located_and_cities(spark, data_dir))
    return user_mart.user_mart(
        layer_df.where(layer_df.date == DAY), user_mart.find_home_cities(layer_df)
    )


def build_zone_marts(spark, data_dir):
    inputs = EVENTS.read(spark, data_dir), read_located(spark, data_dir)
    return zone_mart.zone_mart(*inputs), zone_mart.exact_zone_mart(*inputs)


def build_recommendations(spark, data_dir, dates=(DAY,)):
    events_df = EVENTS.read(spark, data_dir)
    return recommend_mart.recommend_mart(
        events_df,
        Relationships.of(events_df, max(dates)),
        read_cities(spark, data_dir),
        dates,
    )


def make_eligible_subscribers(channel, *users):
    """Build events that subscribe each user and satisfy the contact rule with a self-addressed message."""
    return [
        row
        for user in users
        for row in (subscription(user, channel), direct_message(user, user))
    ]


def test_travel_path_removes_consecutive_duplicates_within_each_day(spark, tables):
    day_messages = [
        message(1, f"0{hour}:00:00", position)
        for hour, position in enumerate([ALPHA, ALPHA, BETA, BETA, ALPHA])
    ]
    data_dir = tables(
        message(1, at=GAMMA, date="2022-01-31"),
        *day_messages,
        message(1, clock=None, at=GAMMA),
    )
    row = build_user_mart(spark, data_dir).first()
    assert (row.travel_array, row.travel_count, row.act_city) == (
        ["Gamma", "Alpha", "Beta", "Alpha"],
        4,
        "Alpha",
    )


def test_travel_path_distinguishes_cities_with_same_name(spark, tables):
    same_name_cities = [city(1, "Twin", ALPHA), city(2, "Twin", BETA)]
    data_dir = tables(
        message(1, "01:00:00", ALPHA),
        message(1, "02:00:00", BETA),
        cities=same_name_cities,
    )
    assert build_user_mart(spark, data_dir).first().travel_array == ["Twin", "Twin"]


def test_home_city_requires_27_consecutive_days_including_later_dates(spark, tables):
    interrupted_streak = daily_messages(3, ALPHA, DAY, 14) + daily_messages(
        3, ALPHA, "2022-02-16", 14
    )
    data_dir = tables(
        *daily_messages(1, ALPHA, DAY, 27),
        *daily_messages(2, ALPHA, DAY, 26),
        *interrupted_streak,
    )
    assert values(build_user_mart(spark, data_dir), "user_id", "home_city") == [
        (1, "Alpha"),
        (2, None),
        (3, None),
    ]


def test_home_streaks_rank_earliest_by_anchor_and_latest_by_last_date(spark, tables):
    sequential = daily_messages(1, BETA, "2022-01-01", 27) + daily_messages(
        1, ALPHA, "2022-03-01", 27
    )
    # Three earlier days in Beta shift its streak's anchor before Alpha's, even though Alpha's streak starts first.
    overlapping = daily_messages(
        2, ALPHA, "2022-01-10", 40, "01:00:00"
    ) + daily_messages(2, BETA, "2022-01-11", 27)
    streaks_df = city_streaks(
        read_located(
            spark,
            tables(
                *sequential, *overlapping, *daily_messages(2, BETA, "2022-01-01", 3)
            ),
        )
    )
    assert values(get_earliest_home_streaks(streaks_df), "user_id", "city_id") == [
        (1, 2),
        (2, 2),
    ]
    assert values(get_latest_home_streaks(streaks_df), "user_id", "city_id") == [
        (1, 1),
        (2, 1),
    ]


def test_reactions_are_weighted_in_zone_mart_and_counted_once_in_exact_mart(
    spark, tables
):
    messages = [
        message(1, "01:00:00", ALPHA),
        message(1, "02:00:00", ALPHA),
        message(1, "03:00:00", BETA),
    ]
    weighted_df, exact_df = build_zone_marts(
        spark, tables(*messages, *[reaction(" 01 ")] * 3, reaction(2))
    )
    columns = ("zone_id", "week_reaction", "week_message", "week_user")
    assert values(weighted_df, *columns) == [(1, 3 * 3 * 2, 2, 1), (2, 3 * 3 * 1, 1, 0)]
    assert values(exact_df, *columns) == [(1, 0, 2, 1), (2, 3, 1, 0)]


def test_monthly_totals_include_omitted_weeks_and_weeks_split_at_month_boundaries(
    spark, tables
):
    dates = ["2022-01-31", DAY, "2022-02-10"]
    weighted_df, exact_df = build_zone_marts(
        spark, tables(*(message(1, date=date) for date in dates), reaction(1))
    )
    columns = ("month", "week", "month_message", "week_message", "week_user")
    monday = dt.date(2022, 1, 31)
    assert values(weighted_df, *columns) == [(DAY, monday, 2, 1, 1)]
    assert values(exact_df, *columns) == [
        (dt.date(2022, 1, 1), monday, 1, 1, 1),
        (DAY, monday, 2, 1, 1),
        (DAY, dt.date(2022, 2, 7), 2, 1, 0),
    ]


def test_candidate_pairs_under_default_and_never_contacted_rules(spark, tables):
    subscriptions = [
        subscription(user, user // 10)
        for user in (10, 11, 20, 21, 30, 31, 40, 41, 50, 51)
    ]
    direct_messages = [
        direct_message(10, 11),
        direct_message(20, 21),
        direct_message(9, 21),
        direct_message(40, 40),
        direct_message(50, 51, "2022-02-02"),
    ]
    data_dir = tables(
        *subscriptions,
        *direct_messages,
        direct_message(None, 30),
        *(message(user) for user in range(60)),
    )
    assert values(queries.candidate_pairs(spark, data_dir), *USER_PAIR_COLUMNS) == [
        (20, 21),
        (40, 41),
    ]
    assert values(
        queries.candidate_pairs_never_contacted(spark, data_dir), *USER_PAIR_COLUMNS
    ) == [(30, 31), (40, 41), (50, 51)]


def test_near_pairs_require_distance_under_1001_km(spark, tables):
    boundary_messages = [
        message(2, at=offset_east(ALPHA, 1000.999)),
        message(3, at=offset_east(ALPHA, -1001.001)),
    ]
    events_df = EVENTS.read(
        spark,
        tables(*make_eligible_subscribers(1, 1, 2, 3), message(1), *boundary_messages),
    )
    distances_df = compute_pair_distances(
        get_geotagged_messages(events_df), Relationships.of(events_df, DAY), DAY
    )
    assert values(distances_df, *USER_PAIR_COLUMNS, "near_pairs") == [
        (1, 2, 1),
        (1, 3, 0),
        (2, 3, 0),
    ]


def test_pairs_are_deduplicated_by_timestamp_except_in_by_pair_mart(spark, tables):
    messages = [
        message(1, at=offset_east(ALPHA, 5)),
        message(2),
        message(3, at=offset_east(BETA, 1)),
        message(4),
    ]
    data_dir = tables(
        *make_eligible_subscribers(1, 1, 2),
        *make_eligible_subscribers(2, 3, 4),
        *messages,
    )
    columns = (*USER_PAIR_COLUMNS, "zone_id", "processed_dttm", "local_time")
    alpha_row = (1, 2, 1, DAY, dt.datetime(2022, 2, 1, 13))
    beta_row = (3, 4, 2, DAY, dt.datetime(2022, 2, 1, 17, 45))
    assert values(build_recommendations(spark, data_dir), *columns) == [beta_row]
    assert values(queries.recommend_mart_by_pair(spark, data_dir), *columns) == [
        alpha_row,
        beta_row,
    ]


def test_recommendations_ignore_subscriptions_after_run_date(spark, tables):
    next_day = dt.date(2022, 2, 2)
    data_dir = tables(
        *make_eligible_subscribers(1, 1),
        subscription(2, 1, next_day),
        *daily_messages(1, ALPHA, DAY, 2),
        *daily_messages(2, ALPHA, DAY, 2),
    )
    assert values(
        build_recommendations(spark, data_dir, [DAY, next_day]),
        "run_date",
        *USER_PAIR_COLUMNS,
    ) == [(next_day, 1, 2)]


@pytest.mark.parametrize("size", [31, 32, 271, 272])
def test_recommendations_pair_first_and_last_channel_subscribers(spark, tables, size):
    distant_messages = [message(user, at=GAMMA) for user in range(2, size)]
    data_dir = tables(
        *make_eligible_subscribers(1, *range(1, size + 1)),
        message(1, "01:00:00"),
        *distant_messages,
        message(size),
    )
    assert values(build_recommendations(spark, data_dir), *USER_PAIR_COLUMNS) == [
        (1, size),
        (2, 3),
    ]
