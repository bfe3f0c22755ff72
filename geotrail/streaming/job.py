"""Base class and helpers for streaming jobs, including replay of stored tables."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from geotrail.sources import schemas
from geotrail.sources.files import Folder
from geotrail.sources.scratch import scratch_path
from geotrail.sources.standing_table import StateTable

_MAX_BATCH_BYTES = 64 << 30


class StreamJob(ABC):
    """A job that streams Parquet files from a directory and stores its checkpoint and tables under ``root``."""

    source_schema = schemas.EVENTS
    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def transform(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream. Only filters and projections applied here are pushed down to the scan."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write one transformed micro-batch. Must be idempotent, as Spark may replay the last batch on restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(
        self,
        source_path: str,
        interval: str | None = None,
        max_batch_bytes: int = _MAX_BATCH_BYTES,
    ) -> StreamingQuery:
        """Start or resume the query. Trigger every ``interval`` if set; otherwise process available files and stop."""
        reader = self.spark.readStream.schema(self.source_schema).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        writer = self.transform(reader.parquet(source_path)).writeStream.outputMode(
            self.output_mode
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return (
            writer.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.root}/checkpoint")
            .start()
        )


def is_new_batch(table: StateTable, batch_id: int) -> bool:
    """Return True if the batch has not yet been committed to the table."""
    return batch_id > table.progress.get("batch_id", -1)


def upsert(table: StateTable, batch_id: int, changes: DataFrame) -> None:
    """Merge a batch's changes into the table, skipping batches that are already committed."""
    if is_new_batch(table, batch_id):
        table.merge(changes, {"batch_id": batch_id})


def replay(job: StreamJob, df: DataFrame, arrival_order: Column) -> DataFrame:
    """Replay stored rows through a job, as in a backfill, and return its result.

    Rows are delivered unchanged, in groups sorted by the integer expression ``arrival_order`` (ascending).
    The query stops after each group and resumes from its checkpoint for the next.
    """
    replay_dir = Folder(job.spark, scratch_path(job.spark, "replay"))
    df.withColumn("wave", arrival_order).write.partitionBy("wave").parquet(
        replay_dir.child("waiting")
    )
    for group_id in sorted(
        int(name.split("=")[1]) for name in replay_dir.find("waiting/wave=*")
    ):
        replay_dir.move(f"waiting/wave={group_id}", f"arrived-{group_id}")
        job.start(replay_dir.child("arrived-*")).awaitTermination()
    return job.result()
