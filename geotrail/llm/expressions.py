"""Column expressions for word tokenization and array operations."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def split_words(text: Column) -> Column:
    """Split a text into an array of words, preserving their order."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.size(split_words(text)).cast("bigint")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression wherever it is referenced, and once per element inside a lambda.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def map_sliding_windows(
    items: Column, length: int, combine: Callable[..., Column], min_windows: int = 0
) -> Column:
    """Apply ``combine(*window)`` to every sliding window of ``length`` array elements.

    ``items`` is referenced repeatedly, so it should be cheap to evaluate (see ``let``). With ``min_windows=1``, a
    non-empty array shorter than ``length`` produces one window, padded with nulls.
    """
    first_items = F.slice(
        items, 1, F.greatest(F.size(items) - (length - 1), F.lit(min_windows))
    )
    return F.transform(
        first_items,
        lambda item, i: combine(
            item, *(F.get(items, i + offset) for offset in range(1, length))
        ),
    )


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of an ascending array less than ``value`` using binary search. A null value returns 0."""
    exponents = F.sequence(
        F.log2(F.greatest(F.size(sorted_array), F.lit(1))).cast("int") + 1, F.lit(0)
    )

    def advance(count: Column, exponent: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(F.get(sorted_array, candidate - 1) < value, candidate).otherwise(
            count
        )

    return F.aggregate(exponents, F.lit(0), advance)
