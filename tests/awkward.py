"""A small random dataset rich in edge cases. Its malformed ids, timestamps and lines are synthetic and intentional."""

import datetime as dt
import json
import math
import random

from geotrail.periods import date_range
from tests import rows
from tests.rows import Position

HIGH_VOLUME_USER_ID = 7
USER_IDS = [*range(-2, 44), 2**63 - 1, -(2**63)]
CHANNEL_IDS = [0, -5, 2**40, *range(1, 12)]
DATES = [
    *date_range("2022-01-04", "2022-02-08"),
    *date_range("2022-02-27", "2022-03-02"),
    dt.date(2022, 3, 31),
]
HIGH_VOLUME_DATES = [*date_range("2022-02-01", "2022-02-03"), DATES[-1]]

# Two cities share a centre and two share a name; others lie on the antimeridian, on the equator and near the pole.
CITY_SPECS = {
    9: ("Twin", "Europe/Berlin", (48.0, 11.0)),
    4: ("Twin", "Europe/London", (51.5, -0.1)),
    12: ("Shadow", "Asia/Tokyo", (48.0, 11.0)),
    -3: ("Date 'Line'", "Pacific/Fiji", (-17.0, 180.0)),
    2**40: ('Équateur, "sud"', "Asia/Kathmandu", (0.0, 6.7)),
    0: ("North", "America/St_Johns", (88.5, -60.0)),
    5: ("Neighbour", "Australia/Lord_Howe", (44.0, 21.5)),
}
CITY_CENTRES = [centre for _, _, centre in CITY_SPECS.values()]

_EDGE_CASE_POSITIONS = [
    (None, None),
    (None, 3.0),
    (math.nan, 1.0),
    (1.0, math.inf),
    (90.5, 0.0),
    (0.0, -180.01),
    (0.0, 0.0),
    (90.0, 13.0),
    (-90.0, 0.0),
    (-17.0, -180.0),
]
_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2022-02-30 10:00:00",
    "2022-02-01 25:00:00",
    "2021-02-01 12:00:00",
]
_INVALID_IDS = [None, "", "1 2", "3.0", "1e1", "0x1", "9223372036854775808"]
_EDGE_CASE_EVENT_TYPES = ["Message", " message", "a/b=c%", "007"]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    events = _generate_streak_events() + [
        _generate_event(rng, rng.choice(DATES + HIGH_VOLUME_DATES * 8))
        for _ in range(2600)
    ]
    events += [_duplicate_event(rng, row) for row in rng.sample(events, 250)]
    rng.shuffle(events)
    return {
        "geo_events": events,
        "resent_events": _generate_resent_events(rng, events),
        "feed_lines": _generate_feed_lines(rng),
        "cities": [
            rows.city(city_id, name, centre, timezone)
            for city_id, (name, timezone, centre) in CITY_SPECS.items()
        ],
        "city_updates": _generate_city_updates(rng),
        "districts": [
            rows.district(rng.getrandbits(40) - 2**39, _generate_position(rng))
            for _ in range(120)
        ],
    }


def _generate_streak_events() -> list[dict]:
    """Generate daily streaks at and just below the minimum length, plus long overlapping streaks in two cities."""
    return [
        *rows.daily_messages(1, CITY_CENTRES[0], "2022-01-06", 27),
        *rows.daily_messages(100, CITY_CENTRES[1], "2022-01-07", 26),
        *rows.daily_messages(3, CITY_CENTRES[3], "2022-01-09", 31),
        *rows.daily_messages(4, CITY_CENTRES[0], "2022-01-04", 30, "01:00:00"),
        *rows.daily_messages(4, CITY_CENTRES[1], "2022-01-04", 28, "02:00:00"),
        *rows.daily_messages(5, CITY_CENTRES[6], "2022-01-05", 27, "01:00:00"),
        *rows.daily_messages(5, CITY_CENTRES[4], "2022-01-11", 29, "02:00:00"),
        *rows.daily_messages(HIGH_VOLUME_USER_ID, CITY_CENTRES[1], "2022-01-04", 33),
    ]


def _generate_event(rng: random.Random, date: dt.date) -> dict:
    user_id = HIGH_VOLUME_USER_ID if rng.random() < 1 / 3 else rng.choice(USER_IDS)
    position = (
        rng.choice(_EDGE_CASE_POSITIONS)
        if rng.random() < 0.12
        else _generate_position(rng, user_id)
    )
    event_type = rng.choices(
        ["message", "reaction", "subscription", rng.choice(_EDGE_CASE_EVENT_TYPES)],
        [64, 20, 15, 1],
    )[0]
    if rng.random() < 0.01:
        return rows.event(event_type, date, position)

    fields = {
        "message_id": rng.choice([None, 1, 1, 2, 3]),
        "message": rng.choice([None, "", 'a "b"\n', "é"]),
    }
    for field in rng.choice([["message_ts"], ["datetime"], ["message_ts", "datetime"]]):
        fields[field] = _time(rng, date)
    channel_id = rng.choices([None, *CHANNEL_IDS], [1, 12, 6, 4] + [1] * 11)[0]
    if event_type == "message":
        fields["message_from"] = user_id if rng.random() < 0.98 else None
        fields |= (
            {"message_to": _choose_recipient(rng, user_id)}
            if rng.random() < 0.15
            else {"channel_id": channel_id}
        )
    else:
        fields["subscription_channel"] = channel_id
        for field in rng.choice(
            [["user"], ["user"], ["reaction_from"], ["user", "reaction_from"]]
        ):
            fields[field] = rng.choice(
                [str(user_id)] * 6 + [f" {user_id:04d} ", rng.choice(_INVALID_IDS)]
            )
    return rows.event(event_type, date, position, **fields)


def _choose_recipient(rng: random.Random, sender_id: int) -> int | None:
    """Choose a random recipient, except for users 36 to 43, who message nobody, one fixed contact or themselves."""
    fixed_recipients = {
        36: 37,
        37: 36,
        38: 38,
        39: 40,
        40: None,
        41: None,
        42: None,
        43: None,
    }
    return fixed_recipients.get(
        sender_id,
        rng.choice(
            [user_id for user_id in USER_IDS if user_id not in fixed_recipients]
        ),
    )


def _generate_position(rng: random.Random, user_id: int | None = None) -> Position:
    in_home_city = user_id is not None and rng.random() < 0.7
    lat, lon = (
        CITY_CENTRES[user_id % len(CITY_CENTRES)]
        if in_home_city
        else rng.choice(CITY_CENTRES)
    )
    jitter = rng.choice([0, 0.0008, 0.01, 1.4])
    lat = lat + rng.uniform(-jitter, jitter)
    lon = lon + rng.uniform(-jitter, jitter)
    return lat, lon - 360 if lon > 180 else lon


def _time(rng: random.Random, date: dt.date) -> str | None:
    """Generate a timestamp, usually on a ten-minute boundary near midnight, to cause ties and exact-threshold gaps."""
    if rng.random() < 0.08:
        return rng.choice(_EDGE_CASE_TIMESTAMPS)
    offset = dt.timedelta(
        minutes=10 * rng.randint(-6, 20), microseconds=rng.choice([0, 0, 0, 1])
    )
    timestamp = (
        dt.datetime.combine(date, dt.time())
        + offset
        - dt.timedelta(days=rng.choice([0] * 12 + [-1, 1, 9]))
    )
    return rng.choice([str(timestamp), str(timestamp), timestamp.isoformat() + "Z"])


def _duplicate_event(rng: random.Random, row: dict) -> dict:
    lat, lon = _generate_position(rng)
    return row | rng.choice([{}, {"date": rng.choice(DATES)}, {"lat": lat, "lon": lon}])


def _generate_resent_events(rng: random.Random, events: list[dict]) -> list[dict]:
    deliveries = [
        (rows.DAY, 1, "message"),
        (rows.DAY, 4, "reaction"),
        (DATES[3], 2, ""),
        (dt.date(2022, 5, 9), 1, ""),
    ]
    resent = []
    for date, delivery, omitted_type in deliveries:
        sampled = [row for row in events if row["date"] == date and rng.random() < 0.8]
        candidates = (
            sampled + sampled[:5] + [_generate_event(rng, date) for _ in range(30)]
        )
        resent += [
            row | {"delivery": delivery}
            for row in candidates
            if row["event_type"] != omitted_type
        ]
    return resent


def _generate_feed_lines(rng: random.Random) -> list[dict]:
    lines = []
    for index in range(500):
        date = dt.date(2022, 4, rng.randint(1, 3))
        row = _generate_event(rng, date)
        row = {
            name: value
            for name, value in row.items()
            if not isinstance(value, float) or math.isfinite(value)
        }
        payload = json.dumps(row, default=str)
        malformed = [
            None,
            "  ",
            payload[:-4],
            "[]",
            payload + "}",
            row | {"lat": "1"},
            row | {"date": "April"},
        ]
        lines.append(
            rows.feed_line(
                index,
                rng.choice(malformed + [row] * 40),
                f"{date} 23:59:{index % 60:02d}.5",
            )
        )
    return lines + rng.sample(lines, 40)


def _generate_city_updates(rng: random.Random) -> list[dict]:
    return [
        rows.city_update(
            index,
            rng.choice([*CITY_SPECS, 70, 71, 72, None]),
            minute=rng.randint(0, 3),
            change_type=rng.choice(["upsert"] * 8 + ["delete", "Upsert", None]),
            city_name=rng.choice(["Renamed", " Padded ", "Renamed", "  ", None]),
            timezone=rng.choice(
                ["Asia/Tokyo", "America/Lima"] * 3 + ["asia/tokyo", "+03:00", None]
            ),
            latitude=rng.choice([f"{index}.5", f" -{index},25 ", "90", "90.1", "1e1"]),
            longitude=rng.choice([f"{4 * index}", f"-{index},5", "-180", "east"]),
        )
        for index in range(40)
    ]
