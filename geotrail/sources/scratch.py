"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from geotrail.sources.files import Folder


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage."""
    _get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so later reads can be pruned and the planner gets accurate sizes."""
    spark = df.sparkSession
    path = scratch_path(spark, "staged")
    df.write.partitionBy(*partition_cols).parquet(path)
    Folder(spark, path).remove_at_exit()
    return spark.read.schema(df.schema).parquet(path).select(df.columns)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="geotrail-"))
    return sc.getCheckpointDir()
