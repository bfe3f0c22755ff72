"""Standalone queries that train and apply the models on a directory of input tables.

Each function fits its model, saves it to ``model_path`` or scratch storage, and applies the saved model.
Predictions use only data up to ``last_date``; the actual outcomes are included for evaluation.
"""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.learning import automated, churn, forecast, links, next_city, segments
from geotrail.operators.events import USER_PAIR, get_contact_pairs, subscriptions
from geotrail.operators.located import locate_messages, detect_moves
from geotrail.plans.loaders import (
    read_cities,
    read_located,
    read_located_and_cities,
    stage_located_and_cities,
)
from geotrail.plans.zone_mart import exact_zone_mart
from geotrail.sources.inputs import EVENTS
from geotrail.sources.scratch import checkpoint, scratch_path

_HISTORY_END = dt.date(2022, 2, 28)
_FORECAST_HISTORY_END = dt.date(2022, 3, 24)


def contact_link_prediction(
    spark: SparkSession,
    data_dir: str,
    last_date: dt.date = _HISTORY_END,
    model_path: str | None = None,
) -> DataFrame:
    """Predict contact probability for unconnected users sharing multiple channels, with the actual 31-day outcome."""
    events = EVENTS.read(spark, data_dir)
    model_path = model_path or scratch_path(spark, "model")
    history = events.where(F.col("date") <= last_date)
    model_inputs = checkpoint(subscriptions(history)), checkpoint(
        get_contact_pairs(history)
    )
    links.fit_link_model(*model_inputs, last_date, model_path)
    future_contacts = get_contact_pairs(_filter_forecast_horizon(events, last_date, 31))
    return _with_outcome(
        links.score_links(*model_inputs, last_date, model_path),
        future_contacts,
        USER_PAIR,
        "became_contact",
    )


def user_churn_prediction(
    spark: SparkSession,
    data_dir: str,
    last_date: dt.date = _HISTORY_END,
    model_path: str | None = None,
) -> DataFrame:
    """Predict each recently active user's 14-day churn probability, with the actual outcome."""
    activity = checkpoint(churn.active_days(EVENTS.read(spark, data_dir)))
    model_path = model_path or scratch_path(spark, "model")
    churn.fit_churn_model(activity, last_date, model_path)
    retained_users = (
        _filter_forecast_horizon(activity, last_date, churn.CHURN_DAYS)
        .select("user_id")
        .distinct()
    )
    predictions = _with_outcome(
        churn.score_churn(activity, last_date, model_path),
        retained_users,
        ["user_id"],
        "returned",
    )
    return predictions.withColumn("churned", ~F.col("returned")).drop("returned")


def next_city_prediction(
    spark: SparkSession,
    data_dir: str,
    last_date: dt.date = _HISTORY_END,
    model_path: str | None = None,
) -> DataFrame:
    """Return each move between cities after ``last_date``, with its predicted destination."""
    located_messages, cities = stage_located_and_cities(spark, data_dir)
    model_path = model_path or scratch_path(spark, "model")
    next_city.fit_next_city_model(
        located_messages.where(F.col("date") <= last_date), cities, model_path
    )
    holdout_moves = (
        detect_moves(located_messages).where(F.col("date") > last_date).drop("left_ts")
    )
    return next_city.with_predicted_city(checkpoint(holdout_moves), model_path)


def user_segments(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Cluster users into five segments by messaging and travel activity."""
    user_features = checkpoint(
        segments.compute_user_features(read_located(spark, data_dir))
    )
    model_path = model_path or scratch_path(spark, "model")
    if not segments.has_distinct_feature_vectors(user_features):
        return user_features.withColumn("segment", F.lit(0))
    segments.fit_segments(user_features, model_path)
    return segments.with_segment(user_features, model_path)


def zone_message_forecast(
    spark: SparkSession, data_dir: str, last_date: dt.date = _FORECAST_HISTORY_END
) -> DataFrame:
    """Forecast each zone's daily messages for the next seven days, with the actual and previous week's counts."""
    located_messages, cities = read_located_and_cities(spark, data_dir)
    daily_counts = checkpoint(forecast.count_daily_messages(located_messages))
    join_keys = ["zone_id", "date"]
    return (
        forecast.forecast_messages(daily_counts, cities, last_date)
        .join(daily_counts.toDF(*join_keys, "actual"), join_keys, "left")
        .join(
            daily_counts.withColumn("date", F.date_add("date", 7)).toDF(
                *join_keys, "last_week"
            ),
            join_keys,
            "left",
        )
        .fillna(0)
        .select(*join_keys, "actual", "last_week", "forecast")
    )


def automated_account_detection(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each sender's automation and location-spoofing signals, with an anomaly score, flag and reason."""
    signals = checkpoint(
        automated.compute_account_signals(
            EVENTS.read(spark, data_dir), read_cities(spark, data_dir)
        )
    )
    model_path = model_path or scratch_path(spark, "model")
    automated.fit_account_model(signals, model_path)
    return automated.flag_accounts(signals, model_path)


def zone_mart_without_automated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exact zone mart, which counts each event once, excluding events from flagged accounts."""
    events = automated.exclude_flagged_accounts(
        EVENTS.read(spark, data_dir), automated_account_detection(spark, data_dir)
    )
    return exact_zone_mart(
        events, locate_messages(events, read_cities(spark, data_dir))
    )


def _filter_forecast_horizon(
    df: DataFrame, last_date: dt.date, horizon_days: int
) -> DataFrame:
    return df.where(
        (F.col("date") > last_date)
        & (F.col("date") <= last_date + dt.timedelta(days=horizon_days))
    )


def _with_outcome(
    predictions: DataFrame, outcomes: DataFrame, join_keys: list[str], label_column: str
) -> DataFrame:
    """Add a boolean label for whether each prediction has a match in ``outcomes``, which must be unique on ``join_keys``."""
    labelled = predictions.join(
        outcomes.select(*join_keys, F.lit(True).alias(label_column)), join_keys, "left"
    )
    return labelled.fillna(False, [label_column]).select(
        *predictions.columns, label_column
    )
