"""Ordered per-key window functions that tolerate heavily skewed keys."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from geotrail.operators.skew import SALT_BUCKETS, HotKeys
from geotrail.settings import SHUFFLE_PARTITIONS
from geotrail.sources.scratch import checkpoint

_SLICE = "_slice"


@dataclass(frozen=True)
class SkewAwareWindow:
    """A window partitioned by key and sorted in ascending order, nulls first.

    A plain window sorts all of a key's rows in one task. This class range-partitions hot keys into ordered
    slices. Each slice gets its own window, and state is carried between slices through one summary
    row per slice. There are at most two such rows per shuffle partition, so they are broadcast. Without
    hot keys, every method falls back to a plain window.
    """

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _sliced: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Self:
        """Keys must not be null. The rows are read more than once, so pass stored or checkpointed ones."""
        hot_keys = HotKeys(df, keys)
        if hot_keys:
            with_buckets = hot_keys.with_pieces(df)
            is_hot = F.col(SALT_BUCKETS) > 1
            range_partitioned = with_buckets.where(is_hot).repartitionByRange(
                SHUFFLE_PARTITIONS.of(df.sparkSession), *keys, *order_by
            )
            # Range bounds are sampled, so checkpoint to keep them stable for downstream reads.
            slices = checkpoint(
                range_partitioned.withColumn(_SLICE, F.spark_partition_id() + 1)
            )
            df = (
                with_buckets.where(~is_hot)
                .withColumn(_SLICE, F.lit(0))
                .unionByName(slices)
                .drop(SALT_BUCKETS)
            )
        return cls(df, tuple(keys), tuple(order_by), bool(hot_keys))

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far."""
        return self._rows.drop(_SLICE)

    def where(self, condition: Column) -> Self:
        """Filter the rows. Later window operations treat the remaining rows as adjacent."""
        return replace(self, _rows=self._rows.where(condition))

    def transform(self, add_columns: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a function that preserves every row and column, such as a lookup."""
        return replace(self, _rows=add_columns(self._rows))

    def with_neighbours(self, *columns: str) -> Self:
        """Add ``previous`` and ``following`` structs with the lag and lead of ``columns``, null at key boundaries."""
        value = F.struct(*columns)
        sort_key = F.struct(*self._order)
        return self._extend(
            within={
                "previous": F.lag(value).over(self._within),
                "following": F.lead(value).over(self._within),
            },
            across={
                "previous": F.lag(F.max_by(value, sort_key)).over(self._across),
                "following": F.lead(F.min_by(value, sort_key)).over(self._across),
            },
            combine=F.coalesce,
        )

    def change_points(self, column: str) -> Self:
        """Keep each key's first row and every row whose ``column`` differs from the previous row's."""
        is_changed = F.col("previous").isNull() | ~F.col("previous")[column].eqNullSafe(
            F.col(column)
        )
        return self.with_neighbours(column).where(is_changed)

    def with_running_total(self, name: str, amount: Column) -> Self:
        """Add the cumulative sum of ``amount``, including the current row. ``amount`` must not be null."""
        return self._extend(
            within={
                name: F.sum(amount).over(
                    self._within.rowsBetween(Window.unboundedPreceding, 0)
                )
            },
            across={name: F.sum(F.sum(amount)).over(self._earlier_slices)},
            combine=lambda slice_total, offset: slice_total
            + F.coalesce(offset, F.lit(0)),
        )

    def numbered(self, name: str) -> Self:
        """Add a 1-based row number within each key."""
        return self.with_running_total(name, F.lit(1))

    def fill_forward(self, column: str) -> Self:
        """Replace nulls in ``column`` with the last preceding non-null value."""
        non_null_sort_key = F.when(F.col("_known").isNotNull(), F.struct(*self._order))
        running_window = self._within.rowsBetween(Window.unboundedPreceding, 0)
        filled = self.transform(
            lambda df: df.withColumn("_known", F.col(column))
        )._extend(
            within={column: F.last("_known", ignorenulls=True).over(running_window)},
            across={
                column: F.last(
                    F.max_by("_known", non_null_sort_key), ignorenulls=True
                ).over(self._earlier_slices)
            },
            combine=F.coalesce,
        )
        return filled.transform(lambda df: df.drop("_known"))

    def with_trail(self, name: str, column: str, length: int) -> Self:
        """Add an array of up to ``length`` trailing values of ``column``, ending with the current row."""

        def merge_trailing_values(
            slice_values: Column, carried_values: Column
        ) -> Column:
            combined = F.concat(F.coalesce(carried_values, F.array()), slice_values)
            return F.slice(
                combined, F.greatest(F.size(combined) - length + 1, F.lit(1)), length
            )

        slice_tail = F.max_by(name, F.struct(*self._order))
        return self._extend(
            within={
                name: F.collect_list(column).over(
                    self._within.rowsBetween(1 - length, 0)
                )
            },
            across={
                name: F.flatten(
                    F.collect_list(slice_tail).over(
                        self._across.rowsBetween(-length, -1)
                    )
                )
            },
            combine=merge_trailing_values,
        )

    def to_arrays(self, name: str, value: Column) -> DataFrame:
        """Collect each key's values into one ordered array. Use only when the arrays themselves are the result."""
        sorted_entries = F.sort_array(
            F.collect_list(F.struct(*self._order, value.alias("_value")))
        )
        arrays = self._rows.groupBy(*self._partition).agg(
            sorted_entries["_value"].alias(name)
        )
        if not self._sliced:
            return arrays
        sorted_slices = F.sort_array(F.collect_list(F.struct(_SLICE, name)))
        return arrays.groupBy(*self._keys).agg(
            F.flatten(sorted_slices[name]).alias(name)
        )

    @property
    def _partition(self) -> list[str]:
        return [*self._keys, _SLICE] if self._sliced else list(self._keys)

    @property
    def _within(self) -> WindowSpec:
        return Window.partitionBy(*self._partition).orderBy(*self._order)

    @property
    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self._keys).orderBy(_SLICE)

    @property
    def _earlier_slices(self) -> WindowSpec:
        return self._across.rowsBetween(Window.unboundedPreceding, -1)

    def _extend(
        self,
        within: dict[str, Column],
        across: dict[str, Column],
        combine: Callable[[Column, Column], Column],
    ) -> Self:
        """Add columns computed ``within`` each slice, combined with values computed ``across`` slice summaries."""
        df = self._rows.withColumns(within)
        if self._sliced:
            carry_columns = {name: f"_carried_{name}" for name in within}
            slices = df.where(F.col(_SLICE) > 0).groupBy(*self._partition)
            carry_df = slices.agg(
                *(across[name].alias(carry_columns[name]) for name in within)
            )
            df = (
                df.join(F.broadcast(carry_df), self._partition, "left")
                .withColumns(
                    {
                        name: combine(F.col(name), F.col(carry_columns[name]))
                        for name in within
                    }
                )
                .drop(*carry_columns.values())
            )
        return replace(self, _rows=df)


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute the exact ``median`` of a column per key, averaging the two middle values for an even count.

    Spark's built-in exact median holds every value of a group in one task's memory.
    """
    value_counts = checkpoint(df.groupBy(*keys, column).count())
    totals = checkpoint(value_counts.groupBy(*keys).agg(F.sum("count").alias("total")))
    cumulative_counts = (
        SkewAwareWindow.of(value_counts, keys, [column])
        .with_running_total("reached", F.col("count"))
        .rows
    )
    is_middle_value = F.col("total").between(
        2 * (F.col("reached") - F.col("count")), 2 * F.col("reached")
    )
    return (
        cumulative_counts.join(totals, list(keys))
        .where(is_middle_value)
        .groupBy(*keys)
        .agg(F.avg(column).alias("median"))
    )
