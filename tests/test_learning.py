"""Check that the models outperform simple baselines on held-out dates, without data leakage."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from geotrail.learning import queries
from geotrail.operators.located import detect_moves
from geotrail.periods import date_range
from geotrail.plans.loaders import read_located
from geotrail.plans.queries import zone_mart_exact
from geotrail.sources.inputs import EVENTS
from tests.awkward import generate_edge_case_tables
from tests.brute_force import commonest
from tests.compare import assert_same_rows, query_reference_records, values
from tests.rows import (
    ALPHA,
    BETA,
    GAMMA,
    direct_message,
    message,
    reaction,
    daily_messages,
    write_tables,
)

LAST_DATE = dt.date(2022, 2, 28)


def roc_auc(scores, labels):
    positive_count = labels.sum()
    negative_count = (~labels).sum()
    assert min(positive_count, negative_count) >= 30
    return (scores.rank()[labels].sum() - positive_count * (positive_count + 1) / 2) / (
        positive_count * negative_count
    )


def channels_by_user(data_dir, known):
    """Return the channels each user first subscribed to on or before ``LAST_DATE`` if ``known``, else after it."""
    channels = defaultdict(set)
    for row in query_reference_records("operators.subscribed", data_dir):
        if (row["first_date"] <= LAST_DATE) == known:
            channels[row["user_id"]].add(row["channel_id"])
    return channels


def test_link_prediction_outperforms_shared_channel_baseline(spark, medium_lake):
    pairs_pdf = queries.contact_link_prediction(spark, medium_lake).toPandas()
    assert pairs_pdf.score.between(0, 1).all()
    baseline_auc = roc_auc(pairs_pdf.shared_channels, pairs_pdf.became_contact)
    assert roc_auc(pairs_pdf.score, pairs_pdf.became_contact) >= baseline_auc + 0.05


def test_link_prediction_scores_all_non_contacts_sharing_at_least_two_channels(
    spark, awkward_lake, low_limits
):
    channels = channels_by_user(awkward_lake, known=True)
    contacts = query_reference_records("operators.contacts", awkward_lake)
    first_contact_dates = {
        (row["user_id"], row["contact_id"]): row["first_date"] for row in contacts
    }
    expected = [
        (a, b, len(channels[a] & channels[b]), (a, b) in first_contact_dates)
        for a in channels
        for b in channels
        if a < b
        and len(channels[a] & channels[b]) >= 2
        and first_contact_dates.get((a, b), dt.date.max) > LAST_DATE
    ]
    assert_same_rows(
        queries.contact_link_prediction(spark, awkward_lake).drop("score"), expected
    )


def test_forecast_and_churn_models_use_earliest_dates(spark, tables):
    later_events = [
        *daily_messages(1, ALPHA, "2022-02-01", 52),
        *daily_messages(2, ALPHA, "2022-02-01", 52),
        *daily_messages(3, ALPHA, "2022-02-01", 9),
    ]
    data_dir = tables(*later_events, *daily_messages(1, BETA, "2022-01-02", 4))
    assert (
        queries.zone_message_forecast(spark, data_dir)
        .where("zone_id = 2 AND forecast > 0")
        .count()
        == 7
    )
    assert (
        len(set(values(queries.user_churn_prediction(spark, data_dir), "score"))) == 2
    )


def test_churn_scores_rank_well_and_are_calibrated(spark, medium_lake):
    users_pdf = queries.user_churn_prediction(spark, medium_lake).toPandas()
    assert users_pdf.user_id.is_unique and users_pdf.score.between(0, 1).all()
    assert (
        roc_auc(users_pdf.score, users_pdf.churned)
        >= roc_auc(users_pdf.idle_days, users_pdf.churned) - 0.05
    )
    assert users_pdf.score.mean() == pytest.approx(users_pdf.churned.mean(), abs=0.1)


def test_churn_eligibility_and_labels(spark, tables):
    active_days_by_user = {
        1: ["02-14"],
        2: ["02-15", "03-14"],
        3: ["02-20", "02-28", "03-15"],
        "nobody": ["02-20"],
    }
    data_dir = tables(
        *(
            reaction(user, date=f"2022-{day}")
            for user, days in active_days_by_user.items()
            for day in days
        )
    )
    scored_df = queries.user_churn_prediction(spark, data_dir)
    assert values(scored_df, "user_id", "idle_days", "churned") == [
        (2, 13, False),
        (3, 0, True),
    ]


def test_next_city_prediction_outperforms_most_frequent_destination_baseline(
    spark, medium_lake
):
    training_moves_pdf = detect_moves(
        read_located(spark, medium_lake).where(F.col("date") <= LAST_DATE)
    ).toPandas()
    top_destinations = training_moves_pdf.groupby("from_city_id").to_city_id.agg(
        commonest
    )
    predictions_pdf = queries.next_city_prediction(spark, medium_lake).toPandas()
    assert (
        predictions_pdf.predicted_city_id.notna().all()
        and (predictions_pdf.predicted_city_id != predictions_pdf.from_city_id).all()
    )
    baseline_hits = (
        predictions_pdf.from_city_id.map(top_destinations) == predictions_pdf.to_city_id
    ).sum()
    assert (
        predictions_pdf.predicted_city_id == predictions_pdf.to_city_id
    ).sum() > baseline_hits


def test_cold_start_prediction_is_independent_of_actual_destination(spark, tables):
    predictions = set()
    for destination in (BETA, GAMMA):
        data_dir = tables(
            message(1, date="2022-03-01"), message(1, at=destination, date="2022-03-02")
        )
        predictions.add(
            queries.next_city_prediction(spark, data_dir).first().predicted_city_id
        )
    assert predictions in ({2}, {3})


def test_segments_form_compact_clusters(spark, small_lake):
    users_pdf = queries.user_segments(spark, small_lake).toPandas()
    log_features = np.log1p(
        users_pdf[["message_count", "active_days", "city_count"]].to_numpy(float)
    )
    scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0
    )
    segments = users_pdf.segment.to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array(
        [scaled_features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    assert (
        np.square(scaled_features[:, None] - centroids).sum(axis=2).argmin(axis=1)
        == segments
    ).mean() >= 0.9
    assert (
        np.square(scaled_features - centroids[segments]).sum()
        <= 0.35 * np.square(scaled_features).sum()
    )


def test_users_with_identical_features_share_segment(spark, tables):
    users_df = queries.user_segments(
        spark,
        tables(
            *daily_messages(1, ALPHA, "2022-02-01", 2),
            *daily_messages(2, BETA, "2022-02-05", 2),
        ),
    )
    assert users_df.drop("user_id").distinct().collect() == [(2, 2, 1, 0)]


def test_forecast_outperforms_previous_week_baseline(spark, medium_lake):
    forecast_pdf = queries.zone_message_forecast(spark, medium_lake).toPandas()
    assert (forecast_pdf.groupby("zone_id").size() == 7).all() and (
        forecast_pdf.forecast >= 0
    ).all()
    assert (forecast_pdf.forecast - forecast_pdf.actual).abs().sum() < (
        forecast_pdf.last_week - forecast_pdf.actual
    ).abs().sum()


def test_forecast_captures_weekly_seasonality_and_ignores_outlier(spark, tables):
    daily_counts = {
        date: 20 if date.weekday() < 5 else 10
        for date in date_range("2022-02-01", "2022-03-31")
    }
    daily_counts[dt.date(2022, 3, 22)] = 900
    data_dir = tables(
        *(
            message(user, date=date)
            for date, count in daily_counts.items()
            for user in range(count)
        )
    )
    forecast_pdf = queries.zone_message_forecast(spark, data_dir).toPandas()
    assert list(forecast_pdf.forecast) == pytest.approx(
        list(forecast_pdf.actual), rel=0.25
    )


@pytest.mark.parametrize(
    ("query", "outcome"),
    [
        (queries.contact_link_prediction, "became_contact"),
        (queries.user_churn_prediction, "churned"),
        (queries.zone_message_forecast, "actual"),
    ],
)
def test_predictions_do_not_depend_on_data_after_cutoff(
    spark, awkward_lake, tmp_path, query, outcome
):
    cutoff_date = dt.date(2022, 2, 5)
    rows_by_table = generate_edge_case_tables()
    rows_by_table["geo_events"] = [
        row for row in rows_by_table["geo_events"] if row["date"] <= cutoff_date
    ]
    truncated_dir = write_tables(tmp_path, **rows_by_table)
    assert_same_rows(
        query(spark, awkward_lake, cutoff_date).drop(outcome),
        query(spark, truncated_dir, cutoff_date).drop(outcome),
    )


def test_automated_accounts_are_flagged_and_excluded_from_mart(spark, tables):
    human_events = [
        row
        for user in range(40)
        for row in daily_messages(user, ALPHA, "2022-02-01", 1 + user % 4)
    ]
    human_events += [direct_message(user, user + 1) for user in range(30)] + [
        reaction(1),
        message(1, at=GAMMA, date="2022-02-09"),
    ]
    high_volume_events = [message(100, f"12:{minute:02d}:00") for minute in range(60)]
    impossible_travel_events = daily_messages(
        101, ALPHA, "2022-02-01", 8
    ) + daily_messages(101, GAMMA, "2022-02-01", 8, "12:01:00")
    spam_events = [
        direct_message(102, user, date)
        for user, date in enumerate(date_range("2022-01-01", "2022-02-09"))
    ]
    data_dir = tables(
        *human_events,
        *high_volume_events,
        *impossible_travel_events,
        *spam_events,
        reaction(100),
    )

    flagged_df = queries.automated_account_detection(spark, data_dir).where(
        "is_flagged"
    )
    expected_reasons = [
        (100, "log_daily_messages"),
        (101, "impossible_share"),
        (102, "log_recipients"),
    ]
    assert values(flagged_df, "user_id", "reason") == expected_reasons
    assert_same_rows(
        queries.zone_mart_without_automated(spark, data_dir),
        zone_mart_exact(spark, tables(*human_events)),
    )
