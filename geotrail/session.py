"""Spark session builders for the CLI and for steps that need configuration overrides."""

from pyspark.sql import SparkSession

# None of these settings affect results.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# For input that already matches the output layout. Use small splits and concurrent partition writers to avoid a sort.
NO_SHUFFLE_COPY_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}

# Same as above, but each task reads exactly one whole file.
PER_FILE_COPY_SETTINGS = NO_SHUFFLE_COPY_SETTINGS | {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


def build_session(name: str, settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources are configured through ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config(map=RECOMMENDED_SETTINGS | (settings or {}))
        .getOrCreate()
    )


def with_settings(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Return a new session with the same configuration plus these overrides. Concurrent jobs are unaffected."""
    session = spark.newSession()
    inherited = dict(spark.conf.getAll.items() - session.conf.getAll.items())
    for key, value in (inherited | settings).items():
        session.conf.set(key, value)
    return session
