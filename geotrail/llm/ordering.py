"""Global ordering utilities that avoid moving all rows to a single partition."""

from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotrail.llm.expressions import count_below
from geotrail.llm.staging import stage_to_storage

# Number of low bits that ``monotonically_increasing_id`` uses for the row index within a partition.
_POSITION_BITS = 33


def range_bucket_id(df: DataFrame, value: Column, n_buckets: int) -> Column:
    """Map an integer column to a zero-based id in at most ``n_buckets`` range buckets of similar row count."""
    percentiles = F.lit(np.arange(1, n_buckets + 1) / n_buckets)
    quantiles = (
        df.agg(
            F.percentile_approx(value, percentiles, max(10_000, 4 * n_buckets))
        ).first()[0]
        or []
    )
    return count_below(F.lit(np.unique(np.array(quantiles[:-1], np.int64))), value)


def sum_preceding_ranges(totals: dict[int, int], range_id: Column) -> Column:
    """Return the sum of the totals of all ranges before ``range_id`` (an exclusive prefix sum)."""
    ordered_totals = (totals.get(i, 0) for i in range(max(totals, default=0)))
    return F.get(
        F.lit(np.array(list(accumulate(ordered_totals, initial=0)), np.int64)), range_id
    )


def numbered(df: DataFrame, order_by: Column, output_col: str) -> DataFrame:
    """Add a zero-based global row number, ordered by ``order_by``."""
    sorted_df = stage_to_storage(
        df.orderBy(order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _POSITION_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    return sorted_df.withColumn(
        output_col,
        sum_preceding_ranges(row_counts, partition_id)
        + F.col(output_col) % (1 << _POSITION_BITS),
    )
