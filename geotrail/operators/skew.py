"""Hot key detection and salted joins for skewed data.

Adaptive query execution (AQE) also handles skew, but only based on partition size on disk, and only when nothing
but a sort sits between the shuffle and the join. Joins where hot keys are expected are salted explicitly instead.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrail.settings import HOT_KEY_THRESHOLD, SHUFFLE_PARTITIONS, Limit

SALT_BUCKETS = "_pieces"
_SALT = "_salt"

# Salt buckets are hash-partitioned, so several per partition are needed to balance the load.
SALT_BUCKETS_PER_PARTITION = 8

# Keys are counted on a sample, sized so that a key at the threshold contributes about this many rows.
_SAMPLE_ROWS_AT_THRESHOLD = 500


class HotKeys:
    """The keys whose row count exceeds a threshold, and the number of salt buckets for each.

    At most one key per shuffle partition is kept, which bounds the data collected and broadcast. Any key
    beyond that cap has no more rows than an average partition. The counts are estimates: they affect how
    the work is distributed, never which rows are joined.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        threshold: Limit = HOT_KEY_THRESHOLD,
        max_pieces: int | None = None,
    ):
        spark = df.sparkSession
        num_partitions = SHUFFLE_PARTITIONS.of(spark)
        sample_threshold = min(threshold.of(spark), _SAMPLE_ROWS_AT_THRESHOLD)
        sample = df.select(*keys).sample(sample_threshold / threshold.of(spark), seed=0)
        key_counts = (
            sample.groupBy(*keys).count().where(F.col("count") > sample_threshold)
        )
        required_buckets = F.ceil(F.col("count") / sample_threshold)
        num_buckets = F.least(
            required_buckets,
            F.lit(max_pieces or num_partitions * SALT_BUCKETS_PER_PARTITION),
        )
        top_keys = (
            key_counts.orderBy(F.desc("count"))
            .limit(num_partitions)
            .select(*keys, num_buckets.alias(SALT_BUCKETS))
        )
        arrow_table = top_keys.toArrow()
        self._keys = list(keys)
        self._table = (
            spark.createDataFrame(arrow_table, top_keys.schema)
            if arrow_table.num_rows
            else None
        )

    def __bool__(self) -> bool:
        return self._table is not None

    def with_pieces(self, df: DataFrame) -> DataFrame:
        """Add the ``SALT_BUCKETS`` column: the bucket count for rows with a hot key, otherwise 1."""
        if self._table is None:
            return df.withColumn(SALT_BUCKETS, F.lit(1).cast("bigint"))
        return df.join(F.broadcast(self._table), self._keys, "left").fillna(
            1, [SALT_BUCKETS]
        )

    def scatter(
        self, df: DataFrame, salt_col: str, *hash_cols: Column | str
    ) -> DataFrame:
        """Add a salt column that hashes each row of a hot key into one of the key's buckets."""
        return (
            self.with_pieces(df)
            .withColumn(salt_col, F.pmod(F.xxhash64(*hash_cols), SALT_BUCKETS))
            .drop(SALT_BUCKETS)
        )

    def replicate(self, df: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row of a hot key once per bucket, so it can be joined to the salted side on key and salt."""
        salt_values = F.explode(F.sequence(F.lit(0), F.col(SALT_BUCKETS) - 1))
        return self.with_pieces(df).withColumn(salt_col, salt_values).drop(SALT_BUCKETS)

    def join(self, df: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        """Inner or left join on the keys, spreading each hot key's distinct rows in ``df`` across several tasks."""
        salted, replicated, join_keys = self._salted(df, other)
        return salted.join(replicated, join_keys, how).drop(_SALT)

    def fan_out(self, df: DataFrame, other: DataFrame) -> DataFrame:
        """Like an inner ``join``, but for high fan-out, where a row with a hot key may have many matches."""
        return (
            join_without_coalescing(*self._salted(df, other)).drop(_SALT)
            if self
            else self.join(df, other)
        )

    def _salted(
        self, df: DataFrame, other: DataFrame
    ) -> tuple[DataFrame, DataFrame, list[str]]:
        if not self:
            return df, other, self._keys
        # Spark cannot hash map or variant columns.
        hashable_cols = [
            name
            for name, dtype in df.dtypes
            if not re.search(r"\bmap<|\bvariant\b", dtype)
        ]
        return (
            self.scatter(df, _SALT, *hashable_cols),
            self.replicate(other, _SALT),
            [*self._keys, _SALT],
        )


def salted_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect the hot keys in ``df`` and apply ``HotKeys.join``. This reads ``df`` twice."""
    return HotKeys(df, keys).join(df, other, how)


def salted_lookups(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Join a materialized DataFrame to several lookup tables on one key each, e.g. both edge endpoints to vertices."""
    joined = df
    for key, lookup in lookups.items():
        joined = HotKeys(df, [key]).join(joined, lookup)
    return joined


def salted_fan_out(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    threshold: Limit = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Detect the hot keys in ``df`` and apply ``HotKeys.fan_out``. This reads ``df`` twice."""
    return HotKeys(df, keys, threshold).fan_out(df, other)


def join_without_coalescing(
    left: DataFrame, right: DataFrame, on: list[str]
) -> DataFrame:
    """Inner join with a fixed partition count, as AQE coalesces by input size and the output may be much larger."""
    num_partitions = SHUFFLE_PARTITIONS.of(left.sparkSession)
    return left.repartition(num_partitions, *on).join(
        right.repartition(num_partitions, *on), on
    )
