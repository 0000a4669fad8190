"""The hand-made edge-case log, end to end: curation, both facts, and all
four reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import edge_log as E
from matchday.operators.cleaning import clean_events
from matchday.operators.curation import curate_matches, curate_registrations, curate_session_pings
from matchday.operators.matches import build_match_stats, match_sides, match_sides_from_stats
from matchday.operators.sessions import build_user_session_stats, registrations_with_timezone
from matchday.plans.reports import daily_game_reports, daily_user_reports, game_report, user_report


@pytest.fixture(scope="module")
def curated(spark):
    cleaned = clean_events(E.raw_events(spark))
    return curate_registrations(cleaned), curate_session_pings(cleaned), curate_matches(cleaned)


@pytest.fixture(scope="module")
def facts(spark, curated):
    regs, pings, matches = curated
    stats = build_user_session_stats(pings, regs, E.timezones(spark)).cache()
    return stats, match_sides(matches).cache(), build_match_stats(matches).cache()


def test_curation_counts(curated):
    regs, pings, matches = curated
    assert (regs.count(), pings.count(), matches.count()) == (4, 11, 10)
    devices = {r.device_os for r in regs.collect()}
    assert "Windows Phone" in devices


def test_local_registration_times(spark, curated):
    regs = registrations_with_timezone(curated[0], E.timezones(spark))
    got = {r.user_id: r.registration_local_datetime for r in regs.collect()}
    assert got == {
        "a": dt.datetime(2024, 10, 7, 12, 0),
        "b": dt.datetime(2024, 10, 6, 22, 0),
        "c": None,
        "e": dt.datetime(2024, 10, 8, 5, 0),
    }


def test_session_fact(facts):
    rows = {r.event_id: (r.time_diff, r.session_duration, r.is_new_session) for r in facts[0].collect()}
    assert rows == E.EXPECTED_PINGS


def test_match_fact(facts):
    rows = {r.match_id: (r.match_duration, r.home_user_points, r.away_user_points) for r in facts[2].collect()}
    assert rows == E.EXPECTED_MATCHES


def _report_dict(df):
    return {
        r.user_id: (
            r.days_since_last_login,
            r.number_of_sessions,
            r.time_spent_in_game,
            r.total_points_won_home,
            r.total_points_won_away,
            round(r.match_time_as_percentage_of_total_game_time, 6),
        )
        for r in df.collect()
    }


def test_user_report_all_time(facts):
    stats, sides, _ = facts
    assert _report_dict(user_report(stats, sides, as_of=E.AS_OF)) == E.EXPECTED_ALL_TIME


@pytest.mark.parametrize("day", sorted(E.EXPECTED_DAYS))
def test_user_report_day(facts, day):
    stats, sides, _ = facts
    assert _report_dict(user_report(stats, sides, day=day)) == E.EXPECTED_DAYS[day]


def test_user_report_profile_columns(facts):
    stats, sides, _ = facts
    rows = {r.user_id: (r.country, r.registration_local_datetime) for r in user_report(stats, sides, as_of=E.AS_OF).collect()}
    assert rows["a"] == ("DE", dt.datetime(2024, 10, 7, 12, 0))
    assert rows["c"] == ("BR", None)
    assert rows["d"] == (None, None)
    assert rows["e"] == (None, None)


def test_stored_match_fact_gives_same_reports(facts):
    stats, sides, match_stats = facts
    a = _report_dict(user_report(stats, match_sides_from_stats(match_stats), as_of=E.AS_OF))
    assert a == E.EXPECTED_ALL_TIME


@pytest.mark.parametrize("day", list(E.EXPECTED_GAME))
def test_game_report(facts, day):
    stats, sides, _ = facts
    rows = game_report(stats, sides, day=day).collect()
    want = E.EXPECTED_GAME[day]
    if want is None:
        assert rows == []
    else:
        (r,) = rows
        assert (r.active_users, r.number_of_sessions, r.average_number_of_sessions, r.users_with_max_points) == want


def test_daily_game_reports_match_one_day_reports(facts):
    stats, sides, _ = facts
    got = {r.day: (r.active_users, r.number_of_sessions, r.average_number_of_sessions, r.users_with_max_points)
           for r in daily_game_reports(stats, sides).collect()}
    want = {d: v for d, v in E.EXPECTED_GAME.items() if d is not None and v is not None}
    assert got == want


def test_daily_user_reports_match_one_day_reports(facts):
    stats, sides, _ = facts
    daily = daily_user_reports(stats, sides)
    for day, want in E.EXPECTED_DAYS.items():
        assert _report_dict(daily.where(F.col("day") == F.lit(day))) == want


def test_one_user_report_equals_filtered_report(facts):
    stats, sides, _ = facts
    for day in [None, dt.date(2024, 10, 9)]:
        full = _report_dict(user_report(stats, sides, day=day, as_of=E.AS_OF))
        for user in ["a", "e", "None", "x' OR '1'='1"]:
            one = _report_dict(user_report(stats, sides, day=day, as_of=E.AS_OF, user_id=user))
            assert one == ({user: full[user]} if user in full else {})
