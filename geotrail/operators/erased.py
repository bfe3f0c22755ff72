"""User erasure: drop erased users' own events and set their ids to null in all other events."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.functions.fields import actor, parse_id
from geotrail.settings import MAX_BROADCAST_ROWS
from geotrail.sources.schemas import EVENT_MEMBERS
from geotrail.sources.scratch import stage

_USER_ID_FIELDS = ("message_from", "message_to", "user", "reaction_from")


class ErasedUsers:
    """Erased users, read from a Parquet table of ``user_id`` of any size. Nulls and duplicates are ignored."""

    def __init__(self, spark: SparkSession, path: str):
        # Infer the schema: with an explicit one, a table missing ``user_id`` would silently erase no users.
        users_df = stage(
            spark.read.parquet(path)
            .select(F.col("user_id").cast("bigint"))
            .dropna()
            .distinct()
        )
        # Broadcast a small user table to avoid shuffling the rows joined to it.
        self.are_few = users_df.count() <= MAX_BROADCAST_ROWS.of(spark)
        self.users = F.broadcast(users_df) if self.are_few else users_df

    def changes_to(self, events_df: DataFrame) -> DataFrame:
        """Return ``date, removed_rows, masked_rows`` for each date with events that reference an erased user."""
        affected_df = self._mark(events_df).where(
            F.coalesce(*_USER_ID_FIELDS).isNotNull()
        )
        removed_count = F.count_if("is_removed")
        masked_count = F.count_if(~F.col("is_removed"))
        return affected_df.groupBy("date").agg(
            removed_count.alias("removed_rows"), masked_count.alias("masked_rows")
        )

    def clean(self, events_df: DataFrame) -> DataFrame:
        """Drop erased users' events and set their ids to null in the remaining events."""

        def mask_field(event: Column, field: str) -> Column:
            return event.withField(
                field, F.when(F.isnull(field), F.col("event")[field])
            )

        retained_df = self._mark(events_df).where(~F.col("is_removed"))
        return retained_df.withColumn(
            "event", reduce(mask_field, _USER_ID_FIELDS, F.col("event"))
        ).select(events_df.columns)

    def _mark(self, events_df: DataFrame) -> DataFrame:
        """Add an ``is_removed`` flag and one column per user id field, holding the matched erased user id or null."""
        for field in _USER_ID_FIELDS:
            raw_id = F.col("event")[field]
            user_id = parse_id(raw_id) if EVENT_MEMBERS[field] == "string" else raw_id
            # Salt null join keys with a row hash so that they are not all shuffled to one task.
            join_key = F.coalesce(
                user_id, F.xxhash64("date", "lat", "event.message_ts", "event.datetime")
            )
            condition = (
                user_id == F.col(field)
                if self.are_few
                else (join_key == F.col(field)) & user_id.isNotNull()
            )
            events_df = events_df.join(self.users.toDF(field), condition, "left")
        is_actor_erased = F.coalesce(*_USER_ID_FIELDS).isNotNull() & actor().isin(
            *map(F.col, _USER_ID_FIELDS)
        )
        return events_df.withColumn(
            "is_removed", F.coalesce(is_actor_erased, F.lit(False))
        )


def exclude_erased_users(events_df: DataFrame, erased_path: str | None) -> DataFrame:
    """Erase the users listed at ``erased_path`` from the events. Return the events unchanged if it is ``None``."""
    return (
        events_df
        if erased_path is None
        else ErasedUsers(events_df.sparkSession, erased_path).clean(events_df)
    )
