"""Builders for test input rows. All users, places and texts are synthetic."""

import datetime as dt
import json
import math
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from geotrail.periods import Day, date_range, parse_date
from geotrail.sources import inputs

Position = tuple[float | None, float | None]

DAY = dt.date(2022, 2, 1)
KM_PER_DEGREE = math.radians(6371)
NULL_POSITION = (None, None)

# Centre coordinates of cities 1, 2 and 3. The first two are near each other; the third is far from both.
ALPHA = (0.0, 10.0)
BETA = (0.0, 14.0)
GAMMA = (50.0, 179.5)

_TABLES = (
    inputs.EVENTS,
    inputs.RESENT_EVENTS,
    inputs.FEED_LINES,
    inputs.CITIES,
    inputs.CITY_UPDATES,
    inputs.DISTRICTS,
)


def city(city_id: int, name: str, at: Position, timezone: str = "UTC") -> dict:
    return {"city_id": city_id, "city_name": name, "timezone": timezone} | _centre(at)


def district(district_id: int, at: Position) -> dict:
    return {"district_id": district_id} | _centre(at)


def default_cities() -> list[dict]:
    return [
        city(1, "Alpha", ALPHA, "Europe/Berlin"),
        city(2, "Beta", BETA, "Asia/Kathmandu"),
        city(3, "Gamma", GAMMA, "Pacific/Auckland"),
    ]


def event(
    event_type: str, date: Day = DAY, at: Position = NULL_POSITION, **members: object
) -> dict:
    return {
        "date": parse_date(date),
        "event_type": event_type,
        "lat": at[0],
        "lon": at[1],
        "event": members or None,
    }


def message(
    user: int | None,
    clock: str | None = "12:00:00",
    at: Position = ALPHA,
    date: Day = DAY,
    **members: object,
) -> dict:
    timestamp = f"{date} {clock}" if clock else None
    return event(
        "message", date, at, **{"message_from": user, "message_ts": timestamp} | members
    )


def direct_message(
    sender: int | None, recipient: int | None, date: Day = "2022-01-15"
) -> dict:
    """Build a direct message with null coordinates, so it only establishes a contact between the users."""
    return message(sender, at=NULL_POSITION, date=date, message_to=recipient)


def reaction(
    user: object,
    clock: str = "12:00:00",
    at: Position = NULL_POSITION,
    date: Day = DAY,
    **members: object,
) -> dict:
    return event(
        "reaction",
        date,
        at,
        **{"reaction_from": str(user), "datetime": f"{date} {clock}"} | members,
    )


def subscription(user: object, channel: int | None, date: Day = "2022-01-15") -> dict:
    return event(
        "subscription",
        date,
        user=str(user),
        subscription_channel=channel,
        datetime=f"{date} 12:00:00",
    )


def daily_messages(
    user: int, at: Position, start_date: Day, n_days: int, clock: str = "12:00:00"
) -> list[dict]:
    """Build one message per day for ``n_days`` consecutive days from ``start_date``."""
    end_date = parse_date(start_date) + dt.timedelta(days=n_days - 1)
    return [message(user, clock, at, date) for date in date_range(start_date, end_date)]


def feed_line(
    line_id: int, payload: dict | str | None, received_at: str = "2022-04-01 00:00:00"
) -> dict:
    text = json.dumps(payload, default=str) if isinstance(payload, dict) else payload
    return {
        "line_id": line_id,
        "received_at": dt.datetime.fromisoformat(received_at),
        "payload": text,
    }


def city_update(
    update_id: int, city_id: int | None, minute: int = 0, **overrides: object
) -> dict:
    metadata = {
        "update_id": update_id,
        "city_id": city_id,
        "changed_at": dt.datetime(2022, 4, 1, 0, minute),
    }
    defaults = {
        "change_type": "upsert",
        "city_name": "New",
        "timezone": "UTC",
        "latitude": "1.5",
        "longitude": "2.5",
    }
    return metadata | defaults | overrides


def offset_east(at: Position, km: float) -> Position:
    """Shift a position east by ``km`` kilometres. The distance is exact only on the equator."""
    return at[0], at[1] + km / KM_PER_DEGREE


def write_tables(data_dir: Path, **rows: Iterable[dict]) -> str:
    """Write all input tables. Tables not passed by name are empty, except cities, which uses ``default_cities``."""
    data_dir.mkdir(exist_ok=True)
    rows_by_table = {"cities": default_cities()} | rows
    for table in _TABLES:
        schema = to_arrow_schema(StructType.fromDDL(table.schema))
        pq.write_table(
            pa.Table.from_pylist(list(rows_by_table.pop(table.name, ())), schema),
            table.path(str(data_dir)),
        )
    assert not rows_by_table, f"unknown tables: {list(rows_by_table)}"
    return str(data_dir)


def _centre(at: Position) -> dict:
    return {"rad_latitude": math.radians(at[0]), "rad_longitude": math.radians(at[1])}
