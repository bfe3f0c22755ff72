"""Command-line interface with one subcommand per job. Options are derived from each job's signature.

python -m geotrail load-events-day --date 2022-02-01 --raw-path raw/ --events-path lake/ods/events
"""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from geotrail.catalog import get_all_queries
from geotrail.periods import Day, parse_date
from geotrail.plans import (
    audit,
    city_changes,
    compaction,
    erasure,
    feed,
    incremental,
    lake,
    layers,
    quality,
    recommend_mart,
    redelivery,
    standing,
    user_mart,
    zone_mart,
)
from geotrail.session import build_session
from geotrail.social.channel_mart import build_channel_mart
from geotrail.streaming.layers import FeedToEvents, LocateMessages
from geotrail.streaming.nearby import NearbySubscribers
from geotrail.streaming.reactions import MessageReactions
from geotrail.streaming.users import CurrentCities, HomeStreaks, Sessions
from geotrail.streaming.zones import HourlyCounts, ZoneAlerts
from geotrail.zones.release import release_locations

JOBS = (
    layers.load_events_day,
    layers.locate_day,
    layers.catch_up_layers,
    user_mart.build_user_mart_day,
    user_mart.catch_up_user_mart,
    zone_mart.build_zone_mart_month,
    zone_mart.build_exact_zone_mart_month,
    recommend_mart.build_recommend_mart_day,
    recommend_mart.catch_up_recommend_mart,
    recommend_mart.build_pair_mart_day,
    lake.build_lake,
    incremental.advance_day,
    incremental.advance_lake,
    lake.lake_inventory,
    lake.control_totals,
    audit.audit_lake,
    erasure.erase_users,
    compaction.compact_events,
    compaction.event_inventory,
    redelivery.apply_deliveries,
    redelivery.reconcile_deliveries,
    redelivery.restate_zone_mart,
    feed.ingest_feed,
    quality.validate_events,
    city_changes.upsert_cities,
    city_changes.relocate_history,
    standing.merge_subscriptions,
    standing.merge_contacts,
    standing.merge_streaks,
    build_channel_mart,
    release_locations,
)

STREAMS = {
    "stream-feed": FeedToEvents,
    "stream-locate": LocateMessages,
    "stream-hourly-counts": HourlyCounts,
    "stream-alerts": ZoneAlerts,
    "stream-current-cities": CurrentCities,
    "stream-home-streaks": HomeStreaks,
    "stream-sessions": Sessions,
    "stream-reactions": MessageReactions,
    "stream-nearby-subscribers": NearbySubscribers,
}

_MAX_DISPLAY_ROWS = 200


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command. Exit before starting Spark if arguments are missing or invalid."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    runner = options.pop("run")
    target = options.pop("target")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("geotrail").setLevel(logging.INFO)
    runner(target, spark or build_session(f"geotrail {command}"), **options)


def _run_job(job: Callable, spark: SparkSession, **options: object) -> None:
    report = job(spark, **options)
    if isinstance(report, DataFrame):
        report.orderBy(report.columns).show(_MAX_DISPLAY_ROWS)


def _run_stream(
    job: Callable,
    spark: SparkSession,
    source_path: str,
    interval: str | None,
    **options: object,
) -> None:
    job(spark, **options).start(source_path, interval).awaitTermination()


def _run_query(
    query: Callable, spark: SparkSession, output_path: str | None, **options: object
) -> None:
    result = query(spark, **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(_MAX_DISPLAY_ROWS)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="geotrail", description="Build, maintain and query the lake."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for job in JOBS:
        _add_command(
            subparsers.add_parser, job.__name__.replace("_", "-"), job, _run_job
        )
    for name, stream in STREAMS.items():
        command = _add_command(subparsers.add_parser, name, stream, _run_stream)
        command.add_argument(
            "--source-path",
            required=True,
            help="the folder in which Parquet files arrive",
        )
        command.add_argument(
            "--interval",
            help="such as '1 minute'; without it the stream stops when it has caught up",
        )

    query_parser = subparsers.add_parser(
        "query", help="Run a self-contained query on a folder of input tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="name")
    for name, query in get_all_queries().items():
        command = _add_command(query_subparsers.add_parser, name, query, _run_query)
        command.add_argument(
            "--output-path",
            help="a new folder for the result; without it the first rows are shown",
        )
    return parser


def _add_command(
    add_parser: Callable, name: str, target: Callable, runner: Callable
) -> argparse.ArgumentParser:
    """Add a subcommand. Parameters without defaults are required; date, path, int and bool ones with defaults are optional."""
    description = inspect.getdoc(target)
    command = add_parser(
        name, help=description.splitlines()[0], description=description
    )
    command.set_defaults(run=runner, target=target)
    for parameter in list(inspect.signature(target).parameters.values())[1:]:
        option = "--" + parameter.name.replace("_", "-")
        is_date = parameter.annotation in (Day, dt.date)
        if parameter.default is parameter.empty:
            command.add_argument(
                option, required=True, type=parse_date if is_date else str
            )
        elif is_date:
            command.add_argument(
                option,
                type=parse_date,
                default=parameter.default,
                help="default: %(default)s",
            )
        elif parameter.annotation is bool:
            command.add_argument(option, action="store_true")
        elif parameter.annotation is int:
            command.add_argument(
                option, type=int, default=parameter.default, help="default: %(default)s"
            )
        elif parameter.name.endswith("_path"):
            command.add_argument(option, default=parameter.default)
    return command
