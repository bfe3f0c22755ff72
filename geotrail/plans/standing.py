"""State tables that are updated incrementally, so jobs do not have to rescan the full history."""

import datetime as dt
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.operators.events import get_personal_messages, get_subscriptions
from geotrail.operators.located import city_streaks
from geotrail.operators.runs import merge_runs
from geotrail.periods import Day, date_range, parse_date
from geotrail.sources.layers import event_layer, located_layer
from geotrail.sources.period_table import PeriodTable
from geotrail.sources.standing_table import StateTable


@dataclass(frozen=True)
class IncrementalAggregate:
    """A state table definition: its schema, batch transform and function for combining rows by key.

    The table's progress maps each merged date to its completion time in the source layer, if known.
    """

    schema: str
    of_batch: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]

    def table(self, spark: SparkSession, path: str) -> StateTable:
        """Return the state table stored at ``path``."""
        return StateTable(spark, path, self.schema, self.combine)

    def merge_days(self, df: DataFrame, dates: Iterable[dt.date], path: str) -> None:
        """Merge the rows for the given dates. Idempotent: dates that were already merged are skipped."""
        table = self.table(df.sparkSession, path)
        if new_dates := [date for date in dates if str(date) not in table.progress]:
            batch = self.of_batch(df.where(F.col("date").isin(new_dates)))
            table.merge(batch, table.progress | dict.fromkeys(map(str, new_dates)))

    def catch_up(self, layer: PeriodTable, last_date: dt.date, path: str) -> DataFrame:
        """Incrementally merge the layer's new partitions up to ``last_date`` and return the table's rows.

        If a partition was overwritten after being merged, its old rows cannot be retracted, so the
        table is fully rebuilt from all of its dates.
        """
        table = self.table(layer.spark, path)
        finished = layer.finished()
        dates = [
            date
            for date in layer.periods()
            if date <= last_date or str(date) in table.progress
        ]
        finished_at = {str(date): finished.get(date) for date in dates}
        if not table.progress.items() <= finished_at.items():
            table.replace(self.of_batch(layer.read(dates)), finished_at)
        elif new_dates := [date for date in dates if str(date) not in table.progress]:
            table.merge(self.of_batch(layer.read(new_dates)), finished_at)
        return table.read()

    def is_current(self, layer: PeriodTable, path: str) -> bool:
        """Return whether every merged partition is unchanged in the source layer."""
        finished_at = {str(date): time for date, time in layer.finished().items()}
        return self.table(layer.spark, path).progress.items() <= finished_at.items()

    def remove_users(self, layer: PeriodTable, path: str, users: DataFrame) -> None:
        """Delete rows that reference users erased from the layer. The table must have been current before the erasure.

        No other rows depend on their events, so the layer does not need to be rescanned.
        """
        if self.is_current(layer, path):
            return
        table = self.table(layer.spark, path)
        finished = layer.finished()
        df = table.read()
        for column in sorted({"user_id", "contact_id"}.intersection(df.columns)):
            df = df.join(users.toDF(column), column, "left_anti")
        table.replace(
            df,
            {
                date: finished.get(parse_date(date), time)
                for date, time in table.progress.items()
            },
        )


def _combine(keys: list[str], *count_columns: str) -> Callable[[DataFrame], DataFrame]:
    """Return a function that aggregates rows by key into the overall date range and the sum of each count."""
    return lambda df: df.groupBy(*keys).agg(
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *(F.sum(column).alias(column) for column in count_columns),
    )


def _to_single_day_range(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"first_date": F.col("date"), "last_date": F.col("date")}
    ).drop("date")


def _build_subscription_batch(events: DataFrame) -> DataFrame:
    return _to_single_day_range(get_subscriptions(events)).withColumn(
        "event_count", F.lit(1)
    )


def _build_contact_batch(events: DataFrame) -> DataFrame:
    one, zero = F.lit(1), F.lit(0)
    directions = F.stack(
        F.lit(2),
        "user_id",
        "recipient_id",
        one,
        zero,
        "recipient_id",
        "user_id",
        zero,
        one,
    )
    df = get_personal_messages(events).select(
        "date",
        directions.alias("user_id", "contact_id", "sent_count", "received_count"),
    )
    return _to_single_day_range(df)


SUBSCRIPTIONS = IncrementalAggregate(
    "channel_id bigint, user_id bigint, first_date date, last_date date, event_count bigint",
    _build_subscription_batch,
    _combine(["channel_id", "user_id"], "event_count"),
)
CONTACTS = IncrementalAggregate(
    "user_id bigint, contact_id bigint, first_date date, last_date date, sent_count bigint, received_count bigint",
    _build_contact_batch,
    _combine(["user_id", "contact_id"], "sent_count", "received_count"),
)
STREAKS = IncrementalAggregate(
    "user_id bigint, city_id bigint, first_date date, last_date date, days int",
    lambda located: city_streaks(located).drop("anchor"),
    lambda runs: merge_runs(runs, ["user_id", "city_id"]),
)


def merge_subscriptions(
    spark: SparkSession,
    first_date: Day,
    last_date: Day,
    events_path: str,
    table_path: str,
) -> None:
    """Merge a range of loaded dates into the channel subscriptions table."""
    dates = date_range(first_date, last_date)
    SUBSCRIPTIONS.merge_days(
        event_layer(spark, events_path).read(dates), dates, table_path
    )


def merge_contacts(
    spark: SparkSession,
    first_date: Day,
    last_date: Day,
    events_path: str,
    table_path: str,
) -> None:
    """Merge the personal messages from a range of loaded dates into the contacts table."""
    dates = date_range(first_date, last_date)
    CONTACTS.merge_days(event_layer(spark, events_path).read(dates), dates, table_path)


def merge_streaks(
    spark: SparkSession,
    first_date: Day,
    last_date: Day,
    located_path: str,
    table_path: str,
) -> None:
    """Merge a range of located dates into the table of streaks per user and city. Ranges may arrive in any order."""
    dates = date_range(first_date, last_date)
    STREAKS.merge_days(
        located_layer(spark, located_path).read(dates), dates, table_path
    )
