"""Helpers for date and month job arguments."""

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame

Day = dt.date | str


def parse_date(value: Day) -> dt.date:
    """Parse a ``yyyy-MM-dd`` argument, raising ``ValueError`` for anything else."""
    text = str(value)
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"expected a date as yyyy-MM-dd, got {value!r}")
    try:
        return dt.date.fromisoformat(text)
    except ValueError as error:
        raise ValueError(f"{text} is not a day of the calendar") from error


def parse_month(value: Day) -> dt.date:
    """Return the first day of the month containing the given date."""
    return parse_date(value).replace(day=1)


def date_range(start_date: Day, end_date: Day) -> list[dt.date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    start = parse_date(start_date)
    end = parse_date(end_date)
    if start > end:
        raise ValueError(f"the first date {start} lies after the last date {end}")
    return [
        start + dt.timedelta(days=offset) for offset in range((end - start).days + 1)
    ]


def group_by_month(dates: Iterable[dt.date]) -> dict[dt.date, list[dt.date]]:
    """Group dates by the first day of their month, in ascending order."""
    dates_by_month: dict[dt.date, list[dt.date]] = {}
    for date in sorted(dates):
        dates_by_month.setdefault(parse_month(date), []).append(date)
    return dates_by_month


def collect_distinct_dates(df: DataFrame, column: str = "date") -> list[dt.date]:
    """Return a date column's distinct values in ascending order. At most one row per calendar day reaches the driver."""
    return sorted(row[0] for row in df.select(column).distinct().collect())
