"""Physical plans: no Python evaluation, no cartesian products, and filters
and column pruning reaching the Parquet scan."""

import os

import pytest

from matchday.plans import jobs

JOBS = [
    "build_user_session_stats",
    "user_report_day",
    "user_report_all_time",
    "game_report_day",
    "game_report_all_time",
    "daily_user_reports",
    "daily_game_reports",
    "sessionize_pings",
    "answer_report_requests",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_cartesian(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_payload_fields(spark, data_root):
    t = jobs.Tables(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(t.matches())
    assert "match_status" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_stored_fact_day_filter_reaches_the_scan(spark, data_root, scratch):
    t = jobs.Tables(spark, os.path.join(data_root, "sf0.001"))
    path = os.path.join(scratch, "stats")
    t.stats().write.parquet(path)
    from pyspark.sql import functions as F

    from matchday.functions import utc_day

    df = spark.read.parquet(path).where(utc_day("session_timestamp") == F.lit("2025-10-20").cast("date"))
    assert "PushedFilters: [IsNotNull(session_timestamp), GreaterThanOrEqual" in _plan(df)


def test_session_windows_are_chunked(spark, data_root):
    """No window over the pings is partitioned by the user alone; only the
    small per-chunk summary is."""
    import re

    t = jobs.Tables(spark, os.path.join(data_root, "sf0.001"), stage=False)
    plan = _plan(t.stats())
    specs = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[", plan)
    assert specs, plan
    per_ping = [s for s in specs if "_c#" in s]
    assert per_ping and all("_g#" in s for s in per_ping)
