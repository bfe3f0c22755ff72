"""Buffered state for stream-stream joins, where a matching row may arrive arbitrarily late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.functions.times import add_seconds, time_bucket, utc_day
from geotrail.sources.period_table import PeriodTable


class StreamJoinBuffer:
    """Append-only buffer of rows from previous batches, partitioned by event date.

    A replayed batch is stored twice. This is safe because matches are deduplicated by a min aggregation.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time_col: str,
        window_seconds: int,
    ):
        self._table = PeriodTable(spark, path, f"{schema}, day date", "day")
        self._time = time_col
        self._reach = window_seconds

    def remember(self, df: DataFrame) -> DataFrame:
        """Append a checkpointed batch and return previously buffered rows that may fall within its join windows."""
        day_sets = [
            F.collect_set(utc_day(add_seconds(self._time, offset)))
            for offset in (-self._reach, 0, self._reach)
        ]
        start_days, batch_days, end_days = df.agg(*day_sets).first()
        buffered = self._table.read_so_far({*start_days, *batch_days, *end_days}).drop(
            "day"
        )
        self._table.append(df.withColumn("day", utc_day(self._time)), batch_days)

        bucket = time_bucket(self._time, self._reach)
        candidate_buckets = df.select(
            F.explode(F.array(bucket - 1, bucket, bucket + 1)).alias("span")
        ).distinct()
        return buffered.join(candidate_buckets, bucket == F.col("span"), "left_semi")
