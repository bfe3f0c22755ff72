"""Streaming jobs for hourly traffic per zone: complete counts and low-latency spike alerts."""

from collections import Counter
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotrail.functions.fields import KNOWN_EVENT_TYPES, count_by_type
from geotrail.functions.times import time_bucket
from geotrail.operators.cities import Cities
from geotrail.operators.events import get_known_events
from geotrail.sources.files import Folder, read_table
from geotrail.sources.scratch import checkpoint
from geotrail.sources.standing_table import StateTable
from geotrail.streaming.job import StreamJob, is_new_batch, upsert

_COUNT_COLUMNS = [f"{event_type}_count" for event_type in KNOWN_EVENT_TYPES]
_ALERTS_SCHEMA = (
    "zone_id bigint, hour_start timestamp, event_count bigint, baseline double"
)
_QUARANTINE_SCHEMA = "date date, event_type string, user_id bigint, event_ts timestamp, zone_id bigint, reason string"


class HourlyCounts(StreamJob):
    """Count events by type per zone and UTC hour. Rows count towards their event-time hour, however late."""

    def __init__(self, spark: SparkSession, root: str, cities_path: str):
        super().__init__(spark, root)
        self._cities = Cities.read(spark, cities_path)
        schema = "zone_id bigint, hour_start timestamp, " + ", ".join(
            f"{name} bigint" for name in _COUNT_COLUMNS
        )
        self._table = StateTable(spark, f"{root}/counts", schema, _sum_counts)

    def transform(self, stream: DataFrame) -> DataFrame:
        hour_start = F.timestamp_seconds(time_bucket("event_ts", 3600) * 3600).alias(
            "hour_start"
        )
        return _assign_zones(stream, self._cities).select(
            "zone_id", hour_start, "event_type"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        upsert(
            self._table,
            batch_id,
            batch.groupBy("zone_id", "hour_start").agg(*count_by_type()),
        )

    def result(self) -> DataFrame:
        return self._table.read()


@dataclass(frozen=True)
class AlertRule:
    """Thresholds for detecting an hourly traffic spike, using the same hour on preceding days as the baseline."""

    grace_hours: int = 1
    baseline_days: int = 7
    min_baseline_days: int = 3
    factor: float = 3.0
    min_events: int = 8
    # Under Poisson noise, a count's standard deviation is the square root of its mean.
    deviations: float = 4.0
    # The stream clock advances to an hour once this many senders, and this share of recent daily senders, reach it.
    quorum_senders: int = 5
    quorum_share: float = 0.01

    def is_jump(self, count: Column, baseline: Column) -> Column:
        """Return whether a count reaches ``min_events`` and exceeds both ``factor * baseline`` and random noise."""
        is_significant = count > baseline + self.deviations * F.sqrt(baseline + 1)
        return (
            (count >= self.min_events)
            & (count > self.factor * baseline)
            & is_significant
        )


class ZoneAlerts(StreamJob):
    """Raise an alert when a zone's hourly traffic spikes. Each hour is evaluated once, shortly after it ends.

    In every batch, each sender casts one vote for their latest event hour. The stream clock is the latest hour
    reached by a quorum of votes. Spark's watermark tracks the maximum event time instead, so one device with
    clock skew could close hours that have not started, and it drops late rows silently. This job quarantines
    rows for a closed hour as 'late', and rows timestamped after their arrival date as 'future'. Hours are
    numbered from the Unix epoch, and state is retained only for hours still needed for a baseline.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        cities_path: str,
        rule: AlertRule | None = None,
    ):
        super().__init__(spark, root)
        self._cities = Cities.read(spark, cities_path)
        self._rule = rule or AlertRule()
        schema = "zone_id bigint, hour bigint, event_count bigint"
        self._counts = StateTable(spark, f"{root}/counts", schema, _sum_counts)

    def transform(self, stream: DataFrame) -> DataFrame:
        hour = time_bucket("event_ts", 3600).alias("hour")
        return _assign_zones(stream, self._cities).select(
            "date", "event_type", "user_id", "event_ts", "zone_id", hour
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if not is_new_batch(self._counts, batch_id):
            return
        progress = self._counts.progress | {"batch_id": batch_id}
        events = checkpoint(
            batch.withColumn(
                "reason", self._reason_to_set_aside(progress.get("first_open_hour"))
            )
        )
        self._write(
            events.where(F.col("reason").isNotNull()).drop("hour"),
            "set_aside",
            batch_id,
        )

        valid_events = events.where(F.col("reason").isNull())
        senders = valid_events.groupBy("user_id").agg(
            F.min("hour").alias("first"), F.max("hour").alias("last")
        )
        batch_votes = (
            senders.groupBy("last")
            .agg(F.count("*").alias("senders"), F.min("first").alias("first"))
            .collect()
        )
        if batch_votes:
            progress.setdefault("first_hour", min(row.first for row in batch_votes))
        votes = Counter(dict(progress.get("votes", []))) + Counter(
            {row.last: row.senders for row in batch_votes}
        )
        counts = self._counts.read().unionByName(
            valid_events.select("zone_id", "hour", F.lit(1).alias("event_count"))
        )
        self._close_hours(
            counts, progress | {"votes": list(votes.items())}, self._clock(votes)
        )

    def close(self) -> None:
        """Finalize all remaining open hours at the end of the stream."""
        progress = self._counts.progress
        if votes := dict(progress.get("votes", [])):
            stream_hour = max(votes) + 1 + self._rule.grace_hours
            self._close_hours(self._counts.read(), progress, stream_hour)

    def result(self) -> DataFrame:
        return self._read(
            "alerts", _ALERTS_SCHEMA, below=self._counts.progress.get("first_open_hour")
        )

    def set_aside(self) -> DataFrame:
        """Return the quarantined rows, each with the ``reason`` it was excluded from the counts."""
        return self._read(
            "set_aside",
            _QUARANTINE_SCHEMA,
            below=self._counts.progress.get("batch_id", -1) + 1,
        )

    def _clock(self, votes: Counter[int]) -> int | None:
        hours = sorted(votes, reverse=True)
        votes_per_day = votes.total() / max(len({hour // 24 for hour in hours}), 1)
        quorum = max(self._rule.quorum_senders, self._rule.quorum_share * votes_per_day)
        cumulative_votes = accumulate(votes[hour] for hour in hours)
        return next(
            (
                hour
                for hour, total in zip(hours, cumulative_votes, strict=True)
                if total >= quorum
            ),
            None,
        )

    def _close_hours(
        self, counts: DataFrame, progress: dict[str, Any], stream_hour: int | None
    ) -> None:
        """Evaluate the hours whose grace period has expired as of ``stream_hour``, then commit the counts."""
        start_hour = progress.get("first_open_hour", progress.get("first_hour"))
        if (
            stream_hour is not None
            and (watermark := stream_hour - self._rule.grace_hours) > start_hour
        ):
            counts = checkpoint(_sum_counts(counts))
            is_closing = F.col("hour").between(start_hour, watermark - 1)
            self._write(
                self._jumps(counts, is_closing, progress["first_hour"]),
                "alerts",
                start_hour,
            )
            retention_cutoff = watermark - 24 * self._rule.baseline_days
            counts = counts.where(F.col("hour") >= retention_cutoff)
            votes = [vote for vote in progress["votes"] if vote[0] >= retention_cutoff]
            progress = progress | {"first_open_hour": watermark, "votes": votes}
        self._counts.replace(counts, progress)

    def _reason_to_set_aside(self, first_open_hour: int | None) -> Column:
        day_start = F.unix_date("date") * 24
        min_valid_hour = F.greatest(
            day_start - self._rule.grace_hours, F.lit(first_open_hour)
        )
        return F.when(F.col("hour") < min_valid_hour, "late").when(
            F.col("hour") >= day_start + 24, "future"
        )

    def _jumps(
        self, counts: DataFrame, is_closing: Column, first_hour: int
    ) -> DataFrame:
        same_hour_window = Window.partitionBy(
            "zone_id", F.pmod("hour", F.lit(24))
        ).orderBy("hour")
        baseline_sum = F.sum("event_count").over(
            same_hour_window.rangeBetween(-24 * self._rule.baseline_days, -1)
        )
        history_days = F.least(
            F.floor((F.col("hour") - first_hour) / 24), F.lit(self._rule.baseline_days)
        )
        return (
            counts.withColumn(
                "baseline",
                F.try_divide(F.coalesce(baseline_sum, F.lit(0)), history_days),
            )
            .where(is_closing & (history_days >= self._rule.min_baseline_days))
            .where(self._rule.is_jump(F.col("event_count"), F.col("baseline")))
            .select(
                "zone_id",
                F.timestamp_seconds(F.col("hour") * 3600).alias("hour_start"),
                "event_count",
                "baseline",
            )
        )

    def _write(self, df: DataFrame, output: str, partition_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{output}/part={partition_id}")

    def _read(self, output: str, schema: str, below: int | None) -> DataFrame:
        """Read only the partitions whose counts are committed; the others will be overwritten on retry."""
        folder = Folder(self.spark, f"{self.root}/{output}")
        committed = [
            name
            for name in folder.find("part=*")
            if below is not None and int(name.split("=")[1]) < below
        ]
        return read_table(self.spark, folder.path, schema, committed)


def _assign_zones(events: DataFrame, cities: Cities) -> DataFrame:
    valid_events = get_known_events(events).where(
        F.col("event_ts").isNotNull() & F.col("lat").isNotNull()
    )
    return cities.place(valid_events).withColumnRenamed("city_id", "zone_id")


def _sum_counts(counts: DataFrame) -> DataFrame:
    """Group by the first two columns (zone and hour) and sum the remaining count columns."""
    return counts.groupBy(counts.columns[:2]).agg(
        *(F.sum(name).alias(name) for name in counts.columns[2:])
    )
