"""Staging of intermediate tables with automatic cleanup, and size-aware lookup joins."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geotrail.operators.skew import salted_join
from geotrail.settings import Limit
from geotrail.sources.files import Folder
from geotrail.sources.scratch import scratch_path

# Staged tables up to this in-memory size are broadcast; larger ones are shuffled.
MAX_BROADCAST_BYTES = Limit("spark.geotrail.llm.broadcastBytes", 16 << 20)

# Overrides for staging writes: delete shuffle files on completion, and send long texts to Python in small batches.
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(3 << 20),
}


def stage_to_storage(rows: DataFrame) -> DataFrame:
    """Write the rows to shared storage and read them back, releasing the upstream shuffle files."""
    return _write(rows)[0]


@contextmanager
def temporarily_stored(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a large table like ``stage_to_storage``, then delete it when the ``with`` block completes."""
    staged_df, folder = _write(rows)
    yield staged_df
    folder.remove()


def join_lookup_table(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a staged lookup table with unique keys, using a broadcast join if it is small and a salted join otherwise.

    In-memory size is estimated from each row's JSON length, since compressed file sizes would underestimate it.
    """
    estimated_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    if estimated_bytes <= MAX_BROADCAST_BYTES.of(rows.sparkSession):
        return rows.join(F.broadcast(lookup_df), list(join_keys), how)
    return salted_join(rows, lookup_df, join_keys, how)


def _write(rows: DataFrame) -> tuple[DataFrame, Folder]:
    spark = rows.sparkSession
    folder = Folder(spark, scratch_path(spark, "corpus"))
    with _override_conf(spark, _WRITE_CONF):
        rows.write.parquet(folder.path, compression="zstd")
    folder.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(folder.path), folder


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
