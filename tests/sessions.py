"""Spark settings for the tests."""

from geotrail import settings

TEST_SETTINGS = {
    "spark.master": "local[*]",
    "spark.driver.memory": "8g",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.showConsoleProgress": "false",
    # Fail any test that runs an implicit cross join.
    "spark.sql.crossJoin.enabled": "false",
    # Enlarge the code caches because the suite runs thousands of small, often similar jobs.
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
}

# Force small inputs through the code paths for hot keys, large groups and tables too large to broadcast.
LOW_THRESHOLDS = {
    settings.HOT_KEY_THRESHOLD.key: 12,
    settings.LARGE_GROUP_THRESHOLD.key: 6,
    settings.LEAF_SITES.key: 3,
    settings.MAX_BROADCAST_ROWS.key: 30,
}
