"""Helpers for adding and renaming DataFrame columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated exactly once per row.

    Catalyst inlines a column's expression into every filter that it pushes down. Predicate pushdown
    stops at a generator, so the value is passed through a single-element ``explode``.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))


def add_column_suffix(
    df: DataFrame, suffix: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Suffix all columns not in ``keep``: ``user_id`` becomes ``user_left``, ``point`` becomes ``point_left``."""
    return df.toDF(
        *(
            name if name in keep else get_suffixed_name(name, suffix)
            for name in df.columns
        )
    )


def get_suffixed_name(column: str, suffix: str) -> str:
    """Return the name that ``add_column_suffix`` gives a column."""
    return f"{column.removesuffix('_id')}_{suffix}"
