"""How often rows are moved between tasks, which decides what a job costs on a large log."""

from __future__ import annotations

import datetime as dt
import re

from matchday.operators.sessions import session_table, sessionize_pings


def _final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_sessions_move_each_ping_once(spark, scratch):
    start = dt.datetime(2025, 10, 6, 12)
    rows = [(n, f"u{n % 50}", start + dt.timedelta(seconds=37 * n)) for n in range(5000)]
    spark.createDataFrame(rows, "event_id long, user_id string, session_timestamp timestamp").write.parquet(f"{scratch}/pings")
    plan = _final_plan(session_table(sessionize_pings(spark.read.parquet(f"{scratch}/pings"))))
    dealt = re.findall(r"- Exchange hashpartitioning\(_g#\d+, _c#\d+L?, \d+\), REPARTITION_BY_COL", plan)
    assert len(dealt) == 1, plan
    assert "ReusedExchange" in plan
