"""Focused cases: conflicting copies of one id, repeated and reversed
matches, null user ids, a clock change and an unknown zone. All ids and
values are made up for the tests."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import edge_log as E
from matchday.operators.cleaning import clean_events, quarantine_invalid_events
from matchday.operators.curation import curate_matches, curate_registrations, curate_session_pings
from matchday.operators.matches import build_match_stats, match_sides, match_sides_from_stats, user_match_totals
from matchday.operators.quality import known_zone_names, validate_timezones
from matchday.operators.sessions import registrations_with_timezone
from matchday.plans.reports import game_report
from matchday.schemas import RAW_EVENT, TIMEZONES


def _p(**kw):
    fields = ["country", "user_id", "device_os", "type", "match_id", "home_user_id",
              "away_user_id", "home_goals_scored", "away_goals_scored"]
    return tuple(kw.get(f) for f in fields)


def test_conflicting_copies(spark):
    rows = [
        (1, "session_ping", 100, None, _p(user_id="a")),
        (1, "registration", 50, None, _p(user_id="b", country="DE")),
        (2, "session_ping", 100, None, _p(user_id="a")),
        (2, None, 1, None, _p(user_id="z")),
        (3, "session_ping", 70, None, _p(user_id="a")),
        (3, "match", 70, None, _p(match_id="m")),
        (4, "session_ping", 70, None, _p(user_id="b")),
        (4, "session_ping", 70, None, _p(user_id=None)),
        (4, "session_ping", 70, None, None),
    ]
    kept = {r.event_id: r for r in clean_events(spark.createDataFrame(rows, RAW_EVENT)).collect()}
    assert kept[1].event_type == "registration" and kept[1].event_data.user_id == "b"
    assert kept[2].event_type == "session_ping" and kept[2].event_timestamp == 100
    assert kept[3].event_type == "match"
    assert kept[4].event_data is None


def test_quarantine_and_curated_rows_add_up(spark):
    raw = E.raw_events(spark)
    cleaned = clean_events(raw)
    curated = sum(f(cleaned).count() for f in (curate_registrations, curate_session_pings, curate_matches))
    reasons = {r.reason: r["count"] for r in quarantine_invalid_events(raw).groupBy("reason").count().collect()}
    assert reasons == {"null_field": 3, "duplicate": 1, "unknown_type": 1}
    assert curated + sum(reasons.values()) == raw.count()


SCHEMA = (
    "event_id long, match_id string, home_user_id string, away_user_id string, "
    "home_goals_scored int, away_goals_scored int, match_timestamp timestamp, match_status string"
)


def test_repeated_and_reversed_matches(spark):
    t0 = dt.datetime(2025, 10, 10, 12, 0)
    events = spark.createDataFrame(
        [
            (1, "m", "h", "a", None, None, t0, "match_start"),
            (2, "m", "h", "a", None, None, t0 + dt.timedelta(seconds=5), "match_start"),
            (3, "m", "h", "a", 2, 1, t0 + dt.timedelta(seconds=100), "match_end"),
            (4, "r", "x", "x", None, None, t0, "match_start"),
            (5, "r", "x", "x", 0, 0, t0 - dt.timedelta(seconds=30), "match_end"),
            (6, None, "q", "w", None, None, t0, "match_start"),
        ],
        SCHEMA,
    )
    stats = build_match_stats(events)
    got = sorted((r.match_id, r.match_duration, r.home_user_points) for r in stats.collect())
    assert got == [("m", 95, 3), ("m", 100, 3), ("r", -30, 1)]
    direct = {r.user_id: tuple(r[1:]) for r in user_match_totals(match_sides(events)).collect()}
    stored = {r.user_id: tuple(r[1:]) for r in user_match_totals(match_sides_from_stats(stats)).collect()}
    assert direct == stored
    assert direct["x"] == (2, -60, 1, 1)
    assert direct["h"] == (2, 195, 6, 0)


def test_null_user_ids_in_game_report(spark):
    stats = spark.createDataFrame(
        [("u", True, dt.datetime(2025, 10, 10, 1)), (None, True, dt.datetime(2025, 10, 10, 2)),
         (None, True, dt.datetime(2025, 10, 10, 3)), ("u", True, dt.datetime(2025, 10, 10, 4))],
        "user_id string, is_new_session boolean, session_timestamp timestamp",
    )
    sides = spark.createDataFrame(
        [("m", None, "u", dt.datetime(2025, 10, 10, 5), 1, 60, 3, 0)],
        "match_id string, home_user_id string, away_user_id string, start_time timestamp, "
        "pairs long, match_seconds long, home_points long, away_points long",
    )
    (row,) = game_report(stats, sides).collect()
    assert (row.active_users, row.number_of_sessions, row.average_number_of_sessions) == (1, 4, 2.0)
    assert row.users_with_max_points == ["u"]


def test_clock_change_and_unknown_zone(spark):
    regs = spark.createDataFrame(
        [(1, "a", "DE", dt.datetime(2024, 10, 27, 0, 30)), (2, "b", "DE", dt.datetime(2024, 10, 27, 1, 30)),
         (3, "c", "XX", dt.datetime(2024, 10, 27, 1, 30))],
        "event_id long, user_id string, country string, registration_timestamp timestamp",
    )
    zones = spark.createDataFrame([("DE", "Europe/Berlin"), ("XX", "Mars/Olympus"), ("DE", "Europe/Berlin")], TIMEZONES)
    problems = {(r.country, r.problem) for r in validate_timezones(zones, known_zone_names(spark)).collect()}
    assert problems == {("DE", "repeated_country"), ("XX", "unknown_zone")}
    good = registrations_with_timezone(regs.where(F.col("country") == "DE"), zones.where("country = 'DE'").distinct())
    local = {r.user_id: r.registration_local_datetime for r in good.collect()}
    assert local == {"a": dt.datetime(2024, 10, 27, 2, 30), "b": dt.datetime(2024, 10, 27, 2, 30)}
    with pytest.raises(PySparkException):
        registrations_with_timezone(regs, zones.where("country = 'XX'")).collect()
