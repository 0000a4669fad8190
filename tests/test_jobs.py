"""Jobs without reference SQL, checked against their definitions."""

import os

import pytest
from pyspark.sql import functions as F

from compare import normalized
from matchday.operators.cleaning import clean_events
from matchday.operators.curation import curate_matches, curate_registrations, curate_session_pings
from matchday.plans import jobs
from matchday.plans.reports import daily_user_reports
from matchday.schemas import USER_REPORT_COLUMNS
from matchday.sources import parse_event_lines


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_curate_event_lines_batch_counts(spark, folder):
    t = jobs.Tables(spark, folder)
    cleaned = clean_events(parse_event_lines(t.lines()))
    want = {
        "registration": curate_registrations(cleaned).count(),
        "session_ping": curate_session_pings(cleaned).count(),
        "match": curate_matches(cleaned).count(),
    }
    got = {r.dataset: r.rows for r in jobs.curate_event_lines_batch(spark, folder).collect()}
    assert got == want and want["session_ping"] > 0


def test_answers_hold_each_report_once(spark, folder):
    answers = jobs.answer_report_requests(spark, folder).cache()
    valid = jobs.validate_report_requests(spark, folder).where("status = 'ok'")
    asked = answers.where("request_id is not null")
    assert sorted(r[0] for r in asked.select("request_id").collect()) == sorted(r[0] for r in valid.select("request_id").collect())
    rows = answers.where("request_id is null")
    assert rows.count() == rows.select("report_id", "user_id").distinct().count() > 0
    assert rows.join(asked, "report_id", "left_anti").count() == 0

    t = jobs.Tables(spark, folder)
    daily = daily_user_reports(t.stats(), t.sides())
    columns = ["day", *USER_REPORT_COLUMNS]
    by_day = rows.where("api = 'user-level' and report_day is not null").withColumnRenamed("report_day", "day")
    whole = by_day.where("requested_user_id is null")
    assert normalized(whole.select(*columns).collect()) == normalized(daily.join(whole.select("day").distinct(), "day", "left_semi").select(*columns).collect())
    one = by_day.where("requested_user_id is not null").select(*columns)
    assert one.exceptAll(daily.select(*columns)).count() == 0
    for r in asked.where("api = 'user-level' and as_of is not null").select("report_id", "as_of", "requested_user_id").distinct().collect():
        want = jobs.user_report_all_time(spark, folder, as_of=r.as_of, user_id=r.requested_user_id)
        assert normalized(rows.where(F.col("report_id") == r.report_id).select(*USER_REPORT_COLUMNS).collect()) == normalized(want.collect())
        break


def test_merge_is_order_independent(spark, folder):
    t = jobs.Tables(spark, folder)
    delivery = parse_event_lines(t.lines())
    log = t.events().select("event_id", "event_type", "event_timestamp", "event_data")
    a = clean_events(log.unionByName(delivery))
    b = clean_events(delivery.unionByName(log).repartition(5))
    assert normalized(a.collect()) == normalized(b.collect())


def test_staged_facts_are_stored_densely(spark, data_root):
    files = jobs.Tables(spark, os.path.join(data_root, "sf0.001")).stats().inputFiles()
    assert files and all(".zstd." in f for f in files)
