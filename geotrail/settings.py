"""Size thresholds at which operators switch execution strategy.

Each threshold is a Spark setting. They affect only how work is distributed, never the results.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A positive integer read from the session's configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, got {value}")
        return value


# Keys with more rows than this are split across multiple tasks.
HOT_KEY_THRESHOLD = Limit("spark.geotrail.hotKeyRows", 50_000)

# Groups with more members than this are never self-joined in a single task.
LARGE_GROUP_THRESHOLD = Limit("spark.geotrail.largeGroup", 256)

# A city dimension up to this size is inlined in the query plan; a larger one uses the general nearest-site search.
MAX_INLINE_CITIES = Limit("spark.geotrail.inlineCities", 256)

# Maximum sites per task in a nearest-site search. Larger inputs are spatially partitioned into regions.
REGION_SITES = Limit("spark.geotrail.regionSites", 50_000)

# In a k-nearest-neighbour search, cells are subdivided until they hold at most this many sites. Also the
# number of points per leaf in a member's spatial tree.
LEAF_SITES = Limit("spark.geotrail.leafSites", 24)

# Cell width in a spatiotemporal join, as a multiple of the search radius. Narrower cells replicate more rows
# but compare fewer pairs, so they suit dense data.
CELL_WIDTH = Limit("spark.geotrail.cellWidth", 8)

# Raw events are copied without a shuffle if that gives at least this many rows per task and date.
ROWS_PER_FILE = Limit("spark.geotrail.fileRows", 25_000)

# Tables with a known row count up to this limit are broadcast; larger ones are shuffled.
MAX_BROADCAST_ROWS = Limit("spark.geotrail.broadcastRows", 500_000)

SHUFFLE_PARTITIONS = Limit("spark.sql.shuffle.partitions", 200)
