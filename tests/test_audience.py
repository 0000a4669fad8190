"""Reports on days, countries and retention: made-up players, and the rules that tie reports together."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import normalized
from matchday.plans import audience, jobs, reports

REGISTRATIONS = "user_id string, country string, registration_timestamp timestamp"
SESSIONS = "user_id string, session_timestamp timestamp, is_new_session boolean"


@pytest.fixture(scope="module")
def players(spark):
    at = lambda day, hour: dt.datetime(2025, 10, day, hour, 30)
    registrations = [("de", "DE", at(8, 1)), ("de", "BR", at(9, 1)), ("br", "BR", at(8, 9)), ("none", None, at(9, 9)), (None, "DE", at(8, 1))]
    starts = [("de", at(10, 23), True), ("br", at(10, 23), True), ("none", at(10, 5), True), ("new", at(10, 5), True), (None, at(12, 5), True), ("de", at(10, 3), False)]
    return spark.createDataFrame(registrations, REGISTRATIONS), spark.createDataFrame(starts, SESSIONS)


def test_days_are_cut_on_local_clocks(spark, players):
    zones = spark.createDataFrame([("DE", "Europe/Berlin"), ("BR", "America/Sao_Paulo")], "country string, timezone string")
    got = {r.local_day: (r.active_users, r.number_of_sessions) for r in audience.local_day_activity(players[1], players[0], zones).collect()}
    assert got == {dt.date(2025, 10, 11): (1, 1), dt.date(2025, 10, 10): (1, 1), None: (2, 3)}


def test_sessions_by_country(spark, players):
    sessions = spark.createDataFrame([("de", 60), ("de", 0), ("br", 30), ("none", 5), ("new", 5), (None, 9)], "user_id string, play_seconds long")
    got = {r.country: tuple(r)[1:] for r in audience.session_length_by_country(sessions, players[0]).collect()}
    assert got == {"DE": (1, 2, 60, 2.0, 60.0), "BR": (1, 1, 30, 1.0, 30.0), None: (2, 2, 10, 1.0, 5.0)}


def test_retention(players):
    got = {(r.registration_day.day, r.days_after): (r.registered_users, r.active_users, r.retention) for r in audience.retention_by_registration_day(players[1], players[0]).collect()}
    assert got == {(8, 2): (2, 2, 1.0), (8, 3): (2, 0, 0.0), (8, 4): (2, 0, 0.0), (9, 1): (1, 1, 1.0), (9, 2): (1, 0, 0.0), (9, 3): (1, 0, 0.0)}


def test_rolling_users_come_from_daily_summaries(spark):
    """Made-up players: one group plays daily, others once; some days nobody plays."""
    start = dt.date(2025, 9, 1)
    days = [d for d in range(60) if d % 7 != 3]
    rows = [(f"daily{u}", d) for u in range(300) for d in days] + [(f"once{d}-{u}", d) for d in days for u in range(200)] + [(None, 3)]
    starts = spark.createDataFrame([(u, dt.datetime.combine(start + dt.timedelta(d), dt.time(12)), True) for u, d in rows], SESSIONS)
    sketches = audience.daily_user_sketches(starts).cache()
    assert sketches.agg(F.max(F.length("users"))).first()[0] <= 2**audience.SKETCH_BITS + 100
    exact = lambda last, n: len({u for u, d in rows if u and last - n < d <= last})
    got = {(r.day - start).days: tuple(r)[1:] for r in audience.rolling_active_users(sketches).collect()}
    assert sorted(got) == days
    for d, estimates in got.items():
        for n, users in zip((1, 7, 28), estimates, strict=True):
            assert abs(users - exact(d, n)) <= 0.05 * exact(d, n)
    month = audience.active_users_between(sketches, start, start + dt.timedelta(29)).first().active_users
    assert abs(month - exact(29, 30)) <= 0.05 * exact(29, 30)
    assert audience.active_users_between(sketches, dt.date(2020, 1, 1), dt.date(2020, 1, 2)).first().active_users == 0


def test_all_countries_and_devices_are_the_daily_report(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    days = jobs.activity_by_country_device_day(spark, folder).where("all_countries and all_devices and not all_days")
    daily = jobs.daily_session_activity(spark, folder)
    assert normalized(days.select(*daily.columns).collect()) == normalized(daily.collect())


def test_jobs_agree_with_related_reports(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    total = lambda df: df.agg(F.sum("number_of_sessions")).first()[0]
    assert total(jobs.local_day_activity(spark, folder)) == jobs.daily_session_activity(spark, folder).agg(F.sum("number_of_sessions")).first()[0]
    assert total(jobs.session_length_by_country(spark, folder)) == jobs.session_table(spark, folder).where("user_id is not null").count()
    t, day = jobs.Tables(spark, folder), dt.date(2025, 10, 20)
    one = reports.user_report_range(t.stats(), t.sides(), day, day)
    assert normalized(one.collect()) == normalized(reports.user_report(t.stats(), t.sides(), day=day).collect())
    assert jobs.user_report_range(spark, folder).count() > 0 and jobs.retention_by_registration_day(spark, folder).count() > 0


def test_jobs_on_an_empty_log(spark, data_root, tmp_path):
    t = jobs.Tables(spark, os.path.join(data_root, "sf0.001"))
    for name in ("game_events", "event_lines", "timezones", "country_zones"):
        spark.read.parquet(t.path(name)).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (
        jobs.build_user_session_stats, jobs.pair_matches, jobs.user_report_all_time, jobs.game_report_all_time, jobs.user_report_range,
        jobs.merge_event_lines_into_log, jobs.refresh_session_stats_after_merge, jobs.write_session_stats_by_day,
        jobs.local_day_activity, jobs.session_length_by_country, jobs.retention_by_registration_day,
        jobs.peak_players_by_hour, jobs.new_player_funnel, jobs.predict_returning_players, jobs.correct_daily_reports_after_merge,
        jobs.league_table, jobs.rolling_active_users, jobs.activity_by_country_device_day, jobs.pings_with_registration_in_force,
    ):
        assert job(spark, str(tmp_path)).count() == 0, job.__name__
    assert {r["rows"] for r in jobs.publish_daily_reports(spark, str(tmp_path)).collect()} == {0}
