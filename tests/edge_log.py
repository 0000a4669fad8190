"""A small hand-made event log with its expected results (all 2024, UTC).

Every user id, match id and value here is made up for the tests. The log
covers a gap of exactly 60 s and of 61 s, a session across midnight, a short
gap and a same-second tie, a one-ping session, a user who never registered
and one who never pinged, unpaired starts and ends, a draw and a one-sided
score, an unknown country and device, and rows curation must drop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from matchday.schemas import RAW_EVENT, TIMEZONES


def epoch(month: int, day: int, hh: int, mm: int, ss: int = 0) -> int:
    return int(dt.datetime(2024, month, day, hh, mm, ss, tzinfo=dt.timezone.utc).timestamp())


def ts(month: int, day: int, hh: int, mm: int, ss: int = 0) -> dt.datetime:
    return dt.datetime(2024, month, day, hh, mm, ss)


def _payload(**kw):
    fields = [
        "country", "user_id", "device_os", "type", "match_id",
        "home_user_id", "away_user_id", "home_goals_scored", "away_goals_scored",
    ]
    return tuple(kw.get(f) for f in fields)


def _reg(i, user, country, t, device="iOS"):
    return (i, "registration", t, None, _payload(country=country, user_id=user, device_os=device))


def _ping(i, user, t, kind=""):
    return (i, "session_ping", t, None, _payload(user_id=user, type=kind))


def _match(i, m, home, away, t, hg=None, ag=None):
    return (i, "match", t, None, _payload(match_id=m, home_user_id=home, away_user_id=away,
                                          home_goals_scored=hg, away_goals_scored=ag))


ROWS = [
    _reg(1, "a", "DE", epoch(10, 7, 10, 0)),
    _reg(2, "b", "US", epoch(10, 7, 2, 0), "Android"),
    _reg(3, "c", "BR", epoch(10, 7, 12, 0), "Windows Phone"),
    _reg(4, "e", "JP", epoch(10, 7, 20, 0), "Web"),
    _ping(10, "a", epoch(10, 8, 23, 58), "session_start"),
    _ping(11, "a", epoch(10, 8, 23, 59)),
    _ping(12, "a", epoch(10, 9, 0, 0)),
    _ping(13, "a", epoch(10, 9, 0, 1, 1)),
    _ping(14, "a", epoch(10, 9, 0, 1, 31)),
    _ping(15, "a", epoch(10, 9, 0, 1, 31)),
    _ping(20, "b", epoch(10, 8, 23, 59, 30)),
    _ping(21, "b", epoch(10, 9, 0, 0, 30)),
    _ping(30, "c", epoch(10, 8, 12, 0)),
    _ping(40, "d", epoch(10, 10, 8, 0)),
    _ping(41, "d", epoch(10, 10, 8, 1)),
    _match(50, "m1", "a", "b", epoch(10, 8, 23, 59)),
    _match(51, "m1", "a", "b", epoch(10, 9, 0, 0, 41), 5, 0),
    _match(52, "m2", "b", "c", epoch(10, 9, 10, 0)),
    _match(53, "m2", "b", "c", epoch(10, 9, 10, 2), 2, 2),
    _match(54, "m3", "c", "e", epoch(10, 8, 12, 0)),
    _match(55, "m3", "c", "e", epoch(10, 8, 12, 1, 30), 0, 1),
    _match(56, "m4", "a", "c", epoch(10, 10, 9, 0)),
    _match(57, "m5", "b", "a", epoch(10, 10, 9, 30), 1, 0),
    _match(58, "m6", "a", "c", epoch(10, 9, 11, 0)),
    _match(59, "m6", "a", "c", epoch(10, 9, 11, 0, 50), 1, None),
    # Rows curation must drop: an exact copy, null id, null kind, null time,
    # and an unknown kind.
    _ping(11, "a", epoch(10, 8, 23, 59)),
    (None, "session_ping", epoch(10, 8, 1, 0), None, _payload(user_id="a")),
    (90, None, epoch(10, 8, 1, 0), None, _payload(user_id="a")),
    (91, "session_ping", None, None, _payload(user_id="a")),
    (92, "purchase", epoch(10, 8, 1, 0), None, _payload(user_id="a")),
]

ZONES = [("US", "America/New_York"), ("JP", "Asia/Tokyo"), ("DE", "Europe/Berlin"), ("IT", "Europe/Rome")]

# (event_id, time_diff, session_duration, is_new_session) of the session fact.
EXPECTED_PINGS = {
    10: (None, None, True),
    11: (60, 60, False),
    12: (60, 120, False),
    13: (61, 181, True),
    14: (30, 211, False),
    15: (0, 211, False),
    20: (None, None, True),
    21: (60, 60, False),
    30: (None, None, True),
    40: (None, None, True),
    41: (60, 60, False),
}

# match_id -> (duration, home points, away points)
EXPECTED_MATCHES = {
    "m1": (101, 3, 0),
    "m2": (120, 1, 1),
    "m3": (90, 0, 3),
    "m6": (50, None, None),
}

# user -> (days since login, sessions, time spent, home pts, away pts, match %)
EXPECTED_ALL_TIME = {
    "a": (26, 2, 240, 3, 0, 62.916667),
    "b": (27, 1, 60, 1, 0, 368.333333),
    "c": (27, 1, 0, 0, 1, 0.0),
    "d": (25, 1, 60, 0, 0, 0.0),
    "e": (None, None, 0, 0, 3, 0.0),
}
EXPECTED_DAYS = {
    dt.date(2024, 10, 7): {},
    dt.date(2024, 10, 8): {
        "a": (0, 1, 101, 3, 0, 168.333333),
        "b": (0, 1, 101, 0, 0, 0.0),
        "c": (0, 1, 90, 0, 0, 0.0),
        "e": (None, None, 90, 0, 3, 0.0),
    },
    dt.date(2024, 10, 9): {
        "a": (0, 1, 50, 0, 0, 27.777778),
        "b": (1, 0, 120, 1, 0, 200.0),
        "c": (1, 0, 170, 0, 1, 0.0),
    },
    dt.date(2024, 10, 10): {
        "a": (1, 0, 0, 0, 0, 0.0),
        "b": (2, 0, 0, 0, 0, 0.0),
        "c": (2, 0, 0, 0, 0, 0.0),
        "d": (0, 1, 0, 0, 0, 0.0),
    },
}
AS_OF = dt.date(2024, 11, 4)

# day (None for all time) -> (active users, sessions, mean, leaders) or None
EXPECTED_GAME = {
    None: (4, 5, 1.25, ["a", "e"]),
    dt.date(2024, 10, 7): None,
    dt.date(2024, 10, 8): (3, 3, 1.0, ["a", "e"]),
    dt.date(2024, 10, 9): (1, 1, 1.0, ["b", "c"]),
    dt.date(2024, 10, 10): None,
}


def raw_events(spark: SparkSession):
    return spark.createDataFrame(ROWS, RAW_EVENT)


def timezones(spark: SparkSession):
    return spark.createDataFrame(ZONES, TIMEZONES)
