"""Partition layouts of the datasets in the data lake."""

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.functions.fields import KNOWN_EVENT_TYPES, is_event_type
from geotrail.sources import schemas
from geotrail.sources.period_table import PeriodTable

# Short, printable ASCII is a portable partition value, unless it is Spark's null placeholder or has the hash prefix.
_SAFE_PARTITION_PATTERN = r"^(?!~|__HIVE_DEFAULT_PARTITION__)[ -~]{1,64}\z"
_HASHED_TYPE_PREFIX = "~"


class _EventLayer(PeriodTable):
    """An event table that hashes event types unsafe for partition paths, storing the original in the data files."""

    def _to_files(self, df: DataFrame) -> DataFrame:
        event_type = F.col("event_type")
        needs_hash = ~is_event_type(*KNOWN_EVENT_TYPES) & ~event_type.rlike(
            _SAFE_PARTITION_PATTERN
        )
        partition_value = F.when(
            needs_hash,
            F.concat(
                F.lit(_HASHED_TYPE_PREFIX), F.sha2(event_type.cast("binary"), 224)
            ),
        ).otherwise(event_type)
        return df.withColumns(
            {
                "full_event_type": F.when(needs_hash, event_type),
                "event_type": partition_value,
            }
        )

    def _read(self, periods: Iterable[dt.date]) -> DataFrame:
        df = event_files(self.spark, self.folder.path)._read(periods)
        if self.folder.find(f"{self.column}=*/event_type={_HASHED_TYPE_PREFIX}*"):
            # Read hashed partitions separately so that partition pruning on event_type still works for the rest.
            is_hashed = F.col("event_type").startswith(_HASHED_TYPE_PREFIX)
            df = df.where(~is_hashed).union(restore_event_type(df.where(is_hashed)))
        return df.select(self.columns)


def event_layer(
    spark: SparkSession, path: str, schema: str = schemas.EVENTS
) -> PeriodTable:
    """Return the operational layer of unmodified raw events, partitioned as ``date=D/event_type=T``."""
    return _EventLayer(spark, path, schema, "date", ["event_type"])


def event_files(spark: SparkSession, path: str) -> PeriodTable:
    """Return the operational layer with its physical schema and partition values, for jobs that rewrite its files."""
    return PeriodTable(spark, path, schemas.EVENT_FILES, "date", ["event_type"])


def restore_event_type(df: DataFrame) -> DataFrame:
    """Restore the original ``event_type`` of rows read from ``event_files``."""
    return df.withColumn("event_type", F.coalesce("full_event_type", "event_type"))


def located_layer(spark: SparkSession, path: str) -> PeriodTable:
    """Messages with their nearest city, under ``date=D/event_type=message``."""
    return PeriodTable(spark, path, schemas.LOCATED, "date", ["event_type"])


def located_files(spark: SparkSession, path: str) -> PeriodTable:
    """Return the located layer with its full physical schema, for jobs that rewrite its files."""
    return PeriodTable(spark, path, schemas.LOCATED_FILES, "date", ["event_type"])


def user_mart_table(spark: SparkSession, path: str) -> PeriodTable:
    """Return the user mart, partitioned as ``date=D``."""
    return PeriodTable(spark, path, schemas.USER_MART, "date")


def zone_mart_table(spark: SparkSession, path: str) -> PeriodTable:
    """Return the zone mart, partitioned as ``month=M``."""
    return PeriodTable(spark, path, schemas.ZONE_MART, "month")


def recommend_mart_table(spark: SparkSession, path: str) -> PeriodTable:
    """Return the recommendation mart, partitioned as ``run_date=D/processed_dttm=P``.

    Late-arriving messages make a run produce rows for other dates, so reruns overwrite by run date.
    """
    return PeriodTable(
        spark, path, schemas.RECOMMEND_MART, "run_date", ["processed_dttm"]
    )


def pair_mart_table(spark: SparkSession, path: str) -> PeriodTable:
    """Return the recommendation mart with one row per pair, partitioned as ``run_date=D``."""
    return PeriodTable(spark, path, schemas.PAIR_MART, "run_date")


def channel_mart_table(spark: SparkSession, path: str) -> PeriodTable:
    """Return the channel mart, partitioned as ``week=W``."""
    return PeriodTable(spark, path, schemas.CHANNEL_MART, "week")
