"""Contact and channel reports as self-contained queries over a directory of input tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.operators.events import (
    get_contact_pairs,
    contacts,
    get_message_points,
    get_personal_messages,
    get_geotagged_messages,
    subscriptions,
)
from geotrail.operators.located import city_streaks, get_latest_home_streaks
from geotrail.plans.loaders import DEFAULT_RUN_DATE, read_located
from geotrail.social import conversion, meetings, network, suggestions
from geotrail.social.channel_mart import build_channel_mart
from geotrail.sources.inputs import EVENTS
from geotrail.sources.layers import channel_mart_table
from geotrail.sources.scratch import scratch_path, stage


def channel_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's channel subscriptions and when they started, in a single scan of the events."""
    return subscriptions(EVENTS.read(spark, data_dir))


def channel_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the weekly channel mart: subscriber growth, posts, reactions and engagement rate."""
    path = scratch_path(spark, "channels")
    build_channel_mart(spark, EVENTS.path(data_dir), path)
    return channel_mart_table(spark, path).read()


def user_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contacts in both directions, including self-contacts, and when each pair first messaged."""
    return contacts(EVENTS.read(spark, data_dir), with_self=True)


def friend_suggestions_top(
    spark: SparkSession, data_dir: str, date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the top five nearby non-contacts for each sender on ``date``, ranked by shared channels and distance."""
    history = EVENTS.read(spark, data_dir).where(F.col("date") <= date)
    messages = get_geotagged_messages(history).where(F.col("date") == date)
    return suggestions.recommend_nearby_users(
        messages, subscriptions(history), contacts(history)
    )


def mutual_contact_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten non-contacts for each user, ranked by number of mutual contacts."""
    return suggestions.recommend_by_mutual_contacts(
        contacts(EVENTS.read(spark, data_dir))
    )


def channel_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar channels for each channel, ranked by audience overlap."""
    return suggestions.find_similar_channels(
        subscriptions(EVENTS.read(spark, data_dir))
    )


def similar_subscribers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user pairs with similar subscriptions as friend candidates. No qualifying pair is missed."""
    return suggestions.find_similar_subscribers(
        subscriptions(EVENTS.read(spark, data_dir))
    )


def recommend_conversion(
    spark: SparkSession, data_dir: str, date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return the rate at which candidate pairs from ``date`` later become contacts, by distance and shared channels."""
    return conversion.compute_conversion_rates(EVENTS.read(spark, data_dir), date)


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of users who sent messages within 100 metres and ten minutes of each other."""
    events = EVENTS.read(spark, data_dir)
    return meetings.find_close_pairs(
        get_message_points(events), get_contact_pairs(events)
    )


def travel_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contacts who travelled between the same cities on the same day."""
    return meetings.find_travel_companions(
        stage(read_located(spark, data_dir)),
        get_contact_pairs(EVENTS.read(spark, data_dir)),
    )


def contact_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's triangles in the contact graph to measure local clustering."""
    return network.count_triangles(get_contact_pairs(EVENTS.read(spark, data_dir)))


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into connected components of the personal message graph."""
    return network.find_connected_components(
        get_contact_pairs(EVENTS.read(spark, data_dir), with_self=True)
    )


def contact_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the contact graph."""
    return network.detect_communities(contacts(EVENTS.read(spark, data_dir)))


def contact_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank in the directed graph of personal messages."""
    return network.compute_pagerank(get_personal_messages(EVENTS.read(spark, data_dir)))


def channel_reach_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of hops in the contact graph between each user and the largest channel's subscribers."""
    events = EVENTS.read(spark, data_dir)
    return network.compute_hops_from_largest_channel(
        subscriptions(events), contacts(events)
    )


def home_city_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a home city from contacts' home cities for users with too few messages to determine their own."""
    homes = get_latest_home_streaks(city_streaks(read_located(spark, data_dir)))
    return network.infer_home_cities(homes, contacts(EVENTS.read(spark, data_dir)))
