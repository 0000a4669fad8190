"""Peaks, funnel and returning players, against plain Python on made-up players and real tables."""

import datetime as dt
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from matchday.plans import jobs, players

at = lambda day, hour, minute=0, second=0: dt.datetime(2025, 10, day, hour, minute, second)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_peaks_match_a_count_of_every_second(spark, folder):
    sessions = jobs.session_table(spark, folder).where("user_id is not null").cache()
    present = Counter()
    for r in sessions.collect():
        second = r.session_start
        while second <= r.session_end:
            present[second] += 1
            second += dt.timedelta(seconds=1)
    want = {}
    for second, n in sorted(present.items()):
        hour = second.replace(minute=0, second=0)
        if n > want.get(hour, (0,))[0]:
            want[hour] = n, second
    assert {r.hour: (r.peak_players, r.peak_at) for r in players.peak_players_by_hour(sessions).collect()} == want


def test_a_session_counts_in_every_hour_it_touches(spark):
    rows = [("a", at(8, 9, 59, 59), at(8, 12)), ("b", at(8, 10, 30), at(8, 10, 30)), ("c", at(8, 10, 30, 1), at(8, 10, 59, 59)), (None, at(8, 20), at(8, 21))]
    got = players.peak_players_by_hour(spark.createDataFrame(rows, "user_id string, session_start timestamp, session_end timestamp"))
    assert {tuple(r) for r in got.collect()} == {
        (at(8, 9), 1, at(8, 9, 59, 59)), (at(8, 10), 2, at(8, 10, 30)), (at(8, 11), 1, at(8, 11)), (at(8, 12), 1, at(8, 12))
    }


def test_funnel_counts_each_step_after_the_one_before(spark):
    registrations = spark.createDataFrame(
        [(1, "won", "iOS", at(7, 1)), (2, "won", "Web", at(9, 1)), (3, "early", "iOS", at(7, 1)), (4, "idle", "iOS", at(7, 1)), (5, "old", "iOS", at(5, 1)), (6, None, "iOS", at(7, 1)), (7, "odd", None, at(7, 1))],
        "event_id long, user_id string, device_os string, registration_timestamp timestamp",
    )
    starts = [("won", at(7, 1), True), ("early", at(7, 5), True), ("old", at(7, 5), True), ("odd", at(6, 5), True), ("idle", at(7, 5), False), (None, at(7, 5), True)]
    sessionized = spark.createDataFrame(starts, "user_id string, session_timestamp timestamp, is_new_session boolean")
    matches = [("won", "early", at(7, 2), 0, 3), ("x", "won", at(7, 3), 0, 3), ("won", None, at(7, 4), None, None)]
    match_stats = spark.createDataFrame(matches, "home_user_id string, away_user_id string, start_time timestamp, home_user_points int, away_user_points int")
    got = players.new_player_funnel(registrations, sessionized, match_stats, dt.date(2025, 10, 6))
    assert {tuple(r) for r in got.collect()} == {("iOS", 3, 2, 1, 1, 3600.0), (None, 1, 0, 0, 0, None)}


def test_returning_players_are_told_from_those_who_left(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    sessionized, matches = jobs.sessionize_pings(spark, folder).cache(), jobs.Tables(spark, folder).matches().cache()
    cutoff = dt.datetime(2025, 10, 27, tzinfo=dt.timezone.utc)
    rows = players.returning_players(sessionized, matches, cutoff).collect()
    back, gone = ([r.return_probability for r in rows if r.returned is side] for side in (True, False))
    better = sum((a > b) + (a == b) / 2 for a in back for b in gone) / (len(back) * len(gone))
    mean = sum(back + gone) / len(rows)
    assert better >= 0.65 and abs(mean - len(back) / len(rows)) <= 0.15, (better, mean, len(back), len(rows))
    past = players.returning_players(sessionized.where(F.col("session_timestamp") < F.lit(cutoff)), matches.where(F.col("match_timestamp") < F.lit(cutoff)), cutoff).collect()
    chances = {r.user_id: r.return_probability for r in past}
    assert {r.user_id: pytest.approx(r.return_probability) for r in rows} == chances


def test_returning_players_without_earlier_weeks(spark):
    starts = spark.createDataFrame([("a", at(26, 5), True)], "user_id string, session_timestamp timestamp, is_new_session boolean")
    matches = spark.createDataFrame([], "match_id string, match_status string, home_user_id string, away_user_id string, match_timestamp timestamp")
    assert [tuple(r) for r in players.returning_players(starts, matches, at(27, 0)).collect()] == [("a", False, 0.5)]


def test_match_share_counts_each_second_once(spark, data_root):
    folder = os.path.join(data_root, "odd")
    t = jobs.Tables(spark, folder)
    seconds = lambda a, b: set(range(int(a.timestamp()), int(b.timestamp())))
    played, matched = {}, {}
    for r in jobs.session_table(spark, folder).where("user_id is not null").collect():
        played.setdefault(r.user_id, []).append((r.session_start, r.session_end))
    for r in t.match_stats().collect():
        for user in {r.home_user_id, r.away_user_id} - {None}:
            matched.setdefault(user, []).append((r.start_time, r.end_time))
    want = {}
    for user in {*played, *matched}:
        game, match = (set().union(*(seconds(a, b) for a, b in spans.get(user, []))) for spans in (played, matched))
        want[user] = (len(game), len(match), len(game & match), pytest.approx(100 * len(game & match) / len(game) if game else 0))
    assert {r.user_id: tuple(r)[1:] for r in jobs.match_share_of_play_time(spark, folder).collect()} == want


def test_peaks_of_the_coming_week_are_forecast(spark, data_root):
    folder, cutoff = os.path.join(data_root, "sf0.01"), at(27, 0)
    peaks = {r.hour: r.peak_players for r in jobs.peak_players_by_hour(spark, folder).collect()}
    rows = {r.hour: r for r in jobs.forecast_peak_players(spark, folder).collect()}
    week = [cutoff + dt.timedelta(hours=n) for n in range(168)]
    assert sorted(rows) == week and all(rows[h].peak_players == peaks.get(h, 0) and rows[h].forecast >= 0 for h in week)
    plain = lambda h: sum(peaks.get(cutoff + dt.timedelta(hours=h.hour, days=-d), 0) for d in range(1, 22)) / 21
    error = lambda forecast: sum(abs(forecast(h) - rows[h].peak_players) for h in week)
    assert error(lambda h: rows[h].forecast) <= 1.1 * error(plain)


def test_a_forecast_follows_hours_and_weekdays(spark):
    """Made-up peaks: busy at noon, twice as busy on each seventh day; none at all in the other case."""
    busy = [(at(27, 12) - dt.timedelta(days=d), 20 if d % 7 == 0 else 10) for d in range(1, 22)]
    cutoff = dt.datetime(2025, 10, 27, tzinfo=dt.timezone.utc)
    past = spark.createDataFrame(busy, "hour timestamp, peak_players long")
    got = {r.hour: r.forecast for r in players.forecast_peak_players(past, past.limit(0), cutoff).collect()}
    assert got[at(27, 12)] == pytest.approx(20) and got[at(28, 12)] == pytest.approx(10) and got[at(28, 13)] == 0
    assert {r.forecast for r in players.forecast_peak_players(past.limit(0), past, cutoff).collect()} == {0.0}
