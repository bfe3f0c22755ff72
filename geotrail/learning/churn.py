"""Churn prediction for recently active users."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotrail.learning.classifier import fit_classifier, with_score
from geotrail.operators.events import get_known_events
from geotrail.periods import date_range

# Users active within this many days are scored. They churn if inactive for as many days after the snapshot.
CHURN_DAYS = 14

# Half-life of the exponential decay used to weight past active days.
_HALF_LIFE_DAYS = 14
# Pseudocount of inactive days that smooths the activity rate of users with a short history.
_PRIOR_INACTIVE_DAYS = 7
_FEATURES = ["idle_days", "log_active_days", "overdue"]


def active_days(events: DataFrame) -> DataFrame:
    """Return the distinct ``user_id, date`` pairs for which the user is the actor of an event."""
    return (
        get_known_events(events)
        .where(F.col("user_id").isNotNull())
        .select("user_id", "date")
        .distinct()
    )


def fit_churn_model(activity: DataFrame, last_date: dt.date, model_path: str) -> None:
    """Train on all weekly snapshots of ``active_days`` whose label window ends by ``last_date``."""
    latest_snapshot_date = last_date - dt.timedelta(days=CHURN_DAYS)
    first_date = activity.agg(
        F.least(F.min("date"), F.lit(latest_snapshot_date))
    ).first()[0]
    snapshot_dates = date_range(first_date, latest_snapshot_date)[::-7]
    fit_classifier(
        _build_feature_snapshots(
            activity.where(F.col("date") <= last_date), snapshot_dates
        ),
        _FEATURES,
        "churned",
        model_path,
    )


def score_churn(activity: DataFrame, last_date: dt.date, model_path: str) -> DataFrame:
    """Return ``user_id, idle_days, score`` for users who were recently active as of ``last_date``."""
    user_features = _build_feature_snapshots(
        activity.where(F.col("date") <= last_date), [last_date]
    )
    return with_score(user_features, _FEATURES, model_path).select(
        "user_id", "idle_days", "score"
    )


def _build_feature_snapshots(
    activity: DataFrame, snapshot_dates: Sequence[dt.date]
) -> DataFrame:
    """Build features and the churn label (no later ``activity`` in the window) per snapshot and recently active user."""
    age_days = F.datediff("snapshot", "date")
    activity_rate = F.col("active_days") / (
        F.col("known_days") - F.col("idle_days") + _PRIOR_INACTIVE_DAYS
    )
    return (
        activity.withColumn("snapshot", F.explode(F.lit(list(snapshot_dates))))
        .where(age_days >= -CHURN_DAYS)
        .groupBy("user_id", "snapshot")
        .agg(
            F.min(F.when(age_days >= 0, age_days)).alias("idle_days"),
            F.max(age_days).alias("known_days"),
            F.count_if(age_days >= 0).alias("active_days"),
            F.log(
                F.sum(F.when(age_days >= 0, F.pow(0.5, age_days / _HALF_LIFE_DAYS)))
            ).alias("log_active_days"),
            (F.count_if(age_days < 0) == 0).alias("churned"),
        )
        .where(F.col("idle_days") < CHURN_DAYS)
        # Expected number of active days during the idle period, given the user's activity rate.
        .withColumn("overdue", F.col("idle_days") * activity_rate)
    )
