"""The channel mart: weekly subscriber, post and reaction metrics for each channel."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotrail.functions.fields import MESSAGE, REACTION, is_event_type
from geotrail.functions.times import week_start
from geotrail.operators.events import get_subscriptions, parse_events
from geotrail.operators.skew import salted_fan_out
from geotrail.periods import collect_distinct_dates
from geotrail.sources import schemas
from geotrail.sources.files import read_table
from geotrail.sources.layers import channel_mart_table
from geotrail.sources.scratch import stage

_CHANNEL_WEEK_KEYS = ["channel_id", "week"]
_COUNT_COLUMNS = [
    "new_subscribers",
    "post_count",
    "reaction_count",
    "reacting_users",
    "engaged_subscribers",
]


def build_channel_mart(spark: SparkSession, events_path: str, mart_path: str) -> None:
    """Rebuild the weekly channel mart from all events, clearing partitions that no longer have any rows."""
    weekly_metrics = stage(
        aggregate_channel_weeks(read_table(spark, events_path, schemas.EVENTS))
    )
    mart = channel_mart_table(spark, mart_path)
    mart.replace(
        weekly_metrics,
        [*mart.periods(), *collect_distinct_dates(weekly_metrics, "week")],
    )


def aggregate_channel_weeks(events: DataFrame) -> DataFrame:
    """Return one row per channel and week with a new subscription, post or reaction.

    Reactions are deduplicated by user and post. Subscriptions, posts and reactions count in the week they were
    first seen. ``engagement`` is the fraction of cumulative subscribers who reacted that week.
    """
    subscriptions = stage(
        _get_first_weeks(get_subscriptions(events), "channel_id", "user_id")
    )
    messages = events.where(is_event_type(MESSAGE)).select(
        "date", "event.channel_id", "event.message_id"
    )
    posts = stage(_get_first_weeks(messages, "channel_id", "message_id"))
    reactions = stage(
        _get_first_weeks(
            parse_events(events.where(is_event_type(REACTION))), "message_id", "user_id"
        )
    )
    user_reactions = (
        salted_fan_out(reactions, posts.drop("week"), ["message_id"])
        .groupBy(*_CHANNEL_WEEK_KEYS, "user_id")
        .agg(F.count("*").alias("reaction_count"), F.lit(1).alias("reacting_users"))
        .join(
            subscriptions.withColumnRenamed("week", "since"),
            ["channel_id", "user_id"],
            "left",
        )
        .withColumn(
            "engaged_subscribers", (F.col("since") <= F.col("week")).cast("int")
        )
    )
    cumulative_window = Window.partitionBy("channel_id").orderBy("week")
    weekly_totals = (
        user_reactions.unionByName(
            subscriptions.withColumn("new_subscribers", F.lit(1)),
            allowMissingColumns=True,
        )
        .unionByName(posts.withColumn("post_count", F.lit(1)), allowMissingColumns=True)
        .groupBy(_CHANNEL_WEEK_KEYS)
        .agg(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS)
        )
        .withColumn(
            "total_subscribers", F.sum("new_subscribers").over(cumulative_window)
        )
    )
    engagement = F.try_divide("engaged_subscribers", "total_subscribers").alias(
        "engagement"
    )
    return weekly_totals.select(
        *_CHANNEL_WEEK_KEYS,
        _COUNT_COLUMNS[0],
        "total_subscribers",
        *_COUNT_COLUMNS[1:],
        engagement
    )


def _get_first_weeks(df: DataFrame, *keys: str) -> DataFrame:
    return (
        df.dropna(subset=keys)
        .groupBy(*keys)
        .agg(week_start(F.min("date")).alias("week"))
    )
