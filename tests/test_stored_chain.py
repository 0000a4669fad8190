"""Jobs that start from what earlier jobs stored, and published reports that are corrected."""

import datetime as dt
import os

import pytest

from compare import normalized
from matchday.plans import jobs, pipelines
from matchday.schemas import EVENT_DATA, GAME_REPORT_COLUMNS, RAW_EVENT


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_a_report_from_stored_facts_reads_neither_log_nor_datasets(spark, folder, scratch):
    t, as_of = jobs.Tables(spark, folder), dt.date(2025, 11, 3)
    curated = pipelines.curate_event_log(t.events(), f"{scratch}/curated")
    facts = pipelines.store_facts(spark, curated, t.timezones(), f"{scratch}/facts")
    report = jobs.user_report_from_facts(spark, facts, as_of)
    assert all("/facts/" in path for path in report.inputFiles())
    assert normalized(report.collect()) == normalized(jobs.user_report_all_time(spark, folder, as_of=as_of).collect())


def test_a_json_log_gives_the_report_of_its_events(spark, folder, scratch):
    t, as_of = jobs.Tables(spark, folder), dt.date(2025, 11, 3)
    t.events().selectExpr("to_json(struct(*)) as value").write.text(f"{scratch}/log")
    # Made-up lines that are blank, broken or no event.
    spark.createDataFrame([("",), ('{"event_id": 1, "event_ty',), ("[]",)], "value string").write.mode("append").text(f"{scratch}/log")
    got = jobs.report_from_json_log(spark, f"{scratch}/log", t.path("timezones"), as_of)
    assert normalized(got.collect()) == normalized(jobs.user_report_all_time(spark, folder, as_of=as_of).collect())


def test_corrections_after_a_merge_lead_from_old_to_new_reports(spark, folder, scratch):
    changes = jobs.correct_daily_reports_after_merge(spark, folder).cache()
    merged = f"{scratch}/merged"
    spark.read.parquet(f"{folder}/timezones.parquet").write.parquet(f"{merged}/timezones.parquet")
    log = jobs.merge_event_lines_into_log(spark, folder)
    log.selectExpr("event_id", "event_type", "event_timestamp", "cast(null as string) as match_status", "event_data").write.parquet(f"{merged}/game_events.parquet")
    old, new = ({r.day: tuple(r)[1:] for r in jobs.daily_game_reports(spark, d).collect()} for d in (folder, merged))
    values = GAME_REPORT_COLUMNS
    got = {r.day: tuple(tuple(r[f"{side}_{v}"] for v in values) for side in ("old", "new")) for r in changes.collect()}
    none = (None,) * len(values)
    assert got == {d: (old.get(d, none), new.get(d, none)) for d in {*old, *new} if old.get(d) != new.get(d)} and got


def test_a_day_with_matches_but_no_session_has_its_report(spark, scratch):
    """Made-up log: one session on the first day, one match on the second."""
    day, data = 1760000000, lambda **k: tuple(k.get(f.name) for f in EVENT_DATA.fields)
    match = dict(match_id="m", home_user_id="h", away_user_id="a")
    events = [
        (1, "session_ping", day, None, data(user_id="h")),
        (2, "match", day + 86400, None, data(**match)),
        (3, "match", day + 86700, None, data(**match, home_goals_scored=1, away_goals_scored=0)),
    ]
    spark.createDataFrame(events, RAW_EVENT).write.parquet(f"{scratch}/game_events.parquet")
    for name, schema in (("timezones", "country string, timezone string"), ("event_lines", "line string")):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    second = dt.date(2025, 10, 10)
    assert [tuple(r) for r in jobs.daily_game_reports(spark, scratch).collect()] == [(second, 0, 0, 0.0, ["h"])]
    assert [tuple(r) for r in jobs.game_report_day(spark, scratch, day=second).collect()] == [(0, 0, 0.0, ["h"])]
    assert {(r.report, r.days) for r in jobs.publish_daily_reports(spark, scratch).collect()} == {("game", 1), ("user", 2)}
