"""Approximate summaries stay within their stated error of the exact
answers."""

import os

import pytest
from pyspark.sql import functions as F

from matchday.operators import approx
from matchday.operators.matches import build_match_stats
from matchday.operators.sessions import session_table, sessionize_pings
from matchday.plans import jobs
from matchday.plans.reports import daily_session_activity


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return jobs.Tables(spark, os.path.join(data_root, "sf0.01"))


def test_daily_active_users_within_5_percent(tables):
    stats = tables.stats()
    exact = {r.day: r.active_users for r in daily_session_activity(stats).collect()}
    est = {r.day: r.active_users_estimate for r in approx.approx_daily_active_users(stats).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_heavy_pingers(tables):
    pings = tables.pings()
    n = pings.count()
    exact = {r.user_id: r["count"] for r in pings.where("user_id IS NOT NULL").groupBy("user_id").count().collect()}
    got = {r.user_id: r.pings_estimate for r in approx.approx_heavy_pingers(pings).collect()}
    assert {u for u, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[u] >= 0.005 * n and abs(got[u] - exact[u]) <= 0.005 * n for u in got)


def _check_quantiles(rows, values_by_day, count_col):
    for r in rows:
        vals = sorted(values_by_day[r.day])
        n = len(vals)
        assert r[count_col] == n
        assert r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_match_duration_quantiles(tables):
    ms = build_match_stats(tables.matches())
    by_day = {}
    for r in ms.select(F.to_date("start_time").alias("d"), "match_duration").collect():
        by_day.setdefault(r.d, []).append(r.match_duration)
    _check_quantiles(approx.approx_match_duration_quantiles(ms).collect(), by_day, "matches")


def test_session_length_quantiles(tables):
    sessions = session_table(sessionize_pings(tables.pings()))
    by_day = {}
    for r in sessions.select(F.to_date("session_start").alias("d"), "pings").collect():
        by_day.setdefault(r.d, []).append(r.pings)
    _check_quantiles(approx.approx_session_length_quantiles(sessions).collect(), by_day, "sessions")
