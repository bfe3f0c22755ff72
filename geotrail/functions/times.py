"""Timestamp and calendar expressions that are independent of the session time zone."""

from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
_MIN_BIGINT = -(2**63)


def parse_utc(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.SSSSSS]`` as UTC, allowing ``T`` and a trailing ``Z``. Return null if invalid."""
    # A plain cast would also accept a year alone, or a time alone (using the current date).
    starts_with_year = (F.substring(text, 5, 1) == "-") & (text >= "0001")
    with_utc_suffix = F.when(text.endswith("Z"), text).otherwise(
        F.concat(text, F.lit("Z"))
    )
    return F.when(starts_with_year, with_utc_suffix.try_cast("timestamp"))


def parse_day(text: Column) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format. Return null for invalid input."""
    return F.when(text.rlike(r"^(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def assume_utc(timestamp_ntz: Column) -> Column:
    """Interpret a timestamp without a time zone as UTC."""
    return parse_utc(timestamp_ntz.cast("string"))


def time_bucket(timestamp: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / bucket_seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, 86_400).cast("int"))


def local_time(timestamp: Column | str) -> Column:
    """Convert a UTC timestamp to the row's ``timezone``, accounting for daylight saving time."""
    return F.from_utc_timestamp(timestamp, F.col("timezone"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add a number of seconds to a timestamp."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def asc_nulls_first_key(timestamp: Column | str) -> Column:
    """Return a numeric sort key that orders timestamps ascending, with nulls first."""
    return F.coalesce(F.unix_micros(timestamp), F.lit(_MIN_BIGINT))


def desc_nulls_last_key(timestamp: Column | str) -> Column:
    """Return a numeric sort key that orders timestamps descending, with nulls last."""
    return F.bitwise_not(asc_nulls_first_key(timestamp))


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.trunc(date, "week")


def month_start(date: Column | str) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(date, "month")


def is_valid_time_zone(name: Column) -> Column:
    """Check whether the name exactly matches an IANA time zone id supported by Spark. Return false for null."""
    return F.coalesce(
        F.find_in_set(name, F.lit(_get_supported_time_zones())) > 0, F.lit(False)
    )


@cache
def _get_supported_time_zones() -> str:
    jvm = SparkSession.active()._jvm
    jvm_zone_ids = jvm.java.lang.String.join(
        ",", jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split(",")
    return ",".join(sorted(available_timezones().intersection(jvm_zone_ids)))
