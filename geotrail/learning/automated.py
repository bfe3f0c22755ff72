"""Detect automated and location-spoofing accounts so that they can be excluded from the marts.

Detection is unsupervised. The model estimates a baseline for each signal (its median and spread
across all senders) and flags accounts that are far above the baseline on any signal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrail.functions.fields import actor
from geotrail.functions.times import local_time, time_bucket
from geotrail.mobility.hops import is_impossible_hop, with_hops
from geotrail.operators.cities import Cities
from geotrail.operators.events import (
    get_message_points,
    get_personal_messages,
    get_sent_messages,
)
from geotrail.operators.skew import salted_join
from geotrail.sources.files import read_table
from geotrail.sources.scratch import stage

# Minimum spread per signal, so that small deviations in a low-variance population are not flagged.
SIGNALS = {
    "log_daily_messages": 0.25,
    "log_recipients": 0.4,
    "impossible_share": 0.05,
    "night_share": 0.1,
}

# Minimum robust z-score, (value - median) / spread, at which an account is flagged.
FLAG_THRESHOLD = 5.0

# Pseudocount of normal messages added per account to smooth ratios computed from small samples.
_PRIOR_MESSAGES = 10
# The quantile one standard deviation above the mean of a normal distribution.
_ONE_SIGMA_QUANTILE = 0.8413
_MODEL_SCHEMA = ", ".join(
    f"{signal} struct<median: double, spread: double>" for signal in SIGNALS
)


def compute_account_signals(events: DataFrame, cities: Cities) -> DataFrame:
    """Compute each sender's log message rate, log recipient count, and shares of impossible hops and night messages."""
    daily_counts = (
        get_sent_messages(events)
        .select("user_id", "date", "message_ts")
        .distinct()
        .groupBy("user_id", "date")
        .count()
    )
    message_rates = daily_counts.groupBy("user_id").agg(
        F.log(F.avg("count")).alias("log_daily_messages")
    )
    log_recipients = F.log1p(F.count_distinct("recipient_id")).alias("log_recipients")
    recipient_counts = (
        get_personal_messages(events).groupBy("user_id").agg(log_recipients)
    )

    points = get_message_points(events)
    hops = cities.attach(
        with_hops(stage(cities.place(points).select(*points.columns, "city_id"))),
        "timezone",
    )
    is_night = F.pmod(time_bucket(local_time("message_ts"), 3600), F.lit(24)).between(
        1, 5
    )
    shares = hops.groupBy("user_id").agg(
        (F.count_if(is_impossible_hop()) / (F.count("*") + _PRIOR_MESSAGES)).alias(
            "impossible_share"
        ),
        (F.count_if(is_night) / (F.count("*") + _PRIOR_MESSAGES)).alias("night_share"),
    )
    return (
        message_rates.join(recipient_counts, "user_id", "left")
        .join(shares, "user_id", "left")
        .fillna(0.0)
    )


def fit_account_model(signals: DataFrame, model_path: str) -> None:
    """Compute and save the median and spread of each signal. Both statistics are robust to outliers."""
    aggregations = []
    for signal, min_spread in SIGNALS.items():
        quantiles = F.percentile_approx(signal, [0.5, _ONE_SIGMA_QUANTILE])
        spread = F.greatest(quantiles[1] - quantiles[0], F.lit(min_spread))
        aggregations.append(
            F.struct(quantiles[0].alias("median"), spread.alias("spread")).alias(signal)
        )
    signals.agg(*aggregations).write.mode("overwrite").parquet(model_path)


def flag_accounts(signals: DataFrame, model_path: str) -> DataFrame:
    """Add each account's ``score`` (highest robust z-score), ``is_flagged`` and ``reason`` (the triggering signal)."""
    model = read_table(signals.sparkSession, model_path, _MODEL_SCHEMA).first()

    def score_signal(signal: str) -> Column:
        z_score = (F.col(signal) - (model[signal].median or 0.0)) / model[signal].spread
        return F.struct(z_score.alias("score"), F.lit(signal).alias("signal"))

    top_signal = F.greatest(*map(score_signal, SIGNALS))
    is_flagged = top_signal["score"] >= FLAG_THRESHOLD
    reason = F.when(is_flagged, top_signal["signal"])
    return signals.withColumns(
        {"score": top_signal["score"], "is_flagged": is_flagged, "reason": reason}
    )


def exclude_flagged_accounts(events: DataFrame, accounts: DataFrame) -> DataFrame:
    """Filter out events whose actor was flagged by ``flag_accounts``, preserving the raw schema for the marts."""
    # Wrap the join key in a struct so that the many null actors are salted like any other hot key.
    flagged_actors = stage(
        accounts.where("is_flagged").select(F.struct("user_id").alias("actor"))
    )
    events_with_actor = events.withColumn("actor", F.struct(actor().alias("user_id")))
    return salted_join(
        events_with_actor, flagged_actors, ["actor"], "left_anti"
    ).select(events.columns)
