"""Sources and sinks: JSON lines, Parquet save modes, partitioned facts,
JDBC round trips, upserts and restarts, each in a fresh folder."""

import datetime as dt
import os
import re
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from compare import normalized
from matchday.operators.cleaning import clean_events
from matchday.plans import jobs, pipelines
from matchday.sources import (
    dataset_complete,
    parse_event_lines,
    read_json_lines,
    write_dataset,
)

# Made-up JSON lines, good and broken.
LINES = [
    '{"event_id": 1, "event_type": "session_ping", "event_timestamp": 1760000000, '
    '"event_data": {"user_id": "u1", "type": "session_start"}}',
    '{"event_id": "2", "event_type": "match", "event_timestamp": 1760000001, '
    '"event_data": {"match_id": "m", "home_goals_scored": "2", "away_goals_scored": 1.5}}',
    '{"event_id": 3, "event_type": "  session_ping ", "event_timestamp": 1760000002, '
    '"event_data": {"user_id": 42, "type": "\\u00e9t\\u00e9"}, "extra": true}',
    '{"event_id": 4, "event_type": "registration", "event_tim',
    "",
    "   ",
    "[1, 2]",
]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return jobs.Tables(spark, os.path.join(data_root, "sf0.001"))


def test_parse_event_lines_keeps_bad_rows(spark, scratch):
    path = os.path.join(scratch, "delivery.jsonl")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(LINES) + "\n")
    rows = parse_event_lines(read_json_lines(spark, path)).collect()
    assert len(rows) == 5
    by_id = {r.event_id: r for r in rows if r.event_id is not None}
    assert by_id[1].event_data.user_id == "u1"
    assert by_id[3].event_type == "  session_ping "
    assert by_id[3].event_data.user_id == "42"
    assert by_id[3].event_data.type == "été"
    bad = [r for r in rows if r.event_id is None]
    assert len(bad) == 3
    typed = [r for r in bad if r.event_type == "match"][0]
    assert typed.event_data.home_goals_scored is None and typed.event_data.away_goals_scored is None
    assert sum(1 for r in bad if r.event_type is None and r.event_data is None) == 2


def test_write_modes(spark, scratch):
    df = spark.range(5)
    path = os.path.join(scratch, "ds")
    write_dataset(df, path)
    assert dataset_complete(spark, path)
    with pytest.raises(AnalysisException):
        write_dataset(df, path)
    write_dataset(spark.range(3), path, mode="overwrite")
    assert spark.read.parquet(path).count() == 3


def test_curate_event_log_writes_three_datasets(spark, scratch, tables):
    root = os.path.join(scratch, "curated")
    paths = pipelines.curate_event_log(tables.events(), root, sort_by_time=True)
    counts = {r.dataset: r.rows for r in pipelines.dataset_row_counts(spark, paths).collect()}
    assert counts == {
        "registration": tables.registrations().count(),
        "session_ping": tables.pings().count(),
        "match": tables.matches().count(),
    }
    times = [r[0] for r in spark.read.parquet(paths["session_ping"]).select("session_timestamp").collect()]
    assert times == sorted(times)
    with pytest.raises(AnalysisException):
        pipelines.curate_event_log(tables.events(), root)


def test_restart_replaces_partial_datasets(spark, scratch, tables):
    root = os.path.join(scratch, "restart")
    tables.registrations().write.parquet(f"{root}/registration")
    tables.pings().unionByName(tables.pings()).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{root}/session_ping")
    assert not dataset_complete(spark, f"{root}/session_ping")
    paths = pipelines.curate_event_log_resumable(tables.events(), root)
    assert spark.read.parquet(paths["session_ping"]).count() == tables.pings().count()
    assert spark.read.parquet(paths["match"]).count() == tables.matches().count()
    assert all(dataset_complete(spark, p) for p in paths.values())


def test_session_stats_by_day_round_trip(spark, scratch, tables):
    path = os.path.join(scratch, "by_day")
    stats = tables.stats()
    pipelines.write_session_stats_by_day(stats, path)
    back = spark.read.parquet(path)
    assert normalized(back.drop("session_day").collect()) == normalized(stats.collect())
    one_day = back.where(F.col("session_day") == F.lit("2025-10-20").cast("date"))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "session_day" in plan


def test_report_from_the_database_alone(spark, data_root):
    folder, as_of = os.path.join(data_root, "odd"), dt.date(2025, 11, 3)
    got = jobs.user_report_from_database(spark, folder)
    assert not got.inputFiles()
    assert normalized(got.collect()) == normalized(jobs.user_report_all_time(spark, folder, as_of=as_of).collect())


def test_partitioned_writes_do_not_scatter_files(spark, scratch):
    rows = spark.range(0, 2000, 1, 40).select("id", (F.col("id") % 3).alias("part"))
    path = os.path.join(scratch, "parts")
    write_dataset(rows, path, partition_by=["part"])
    assert sum(len([f for f in files if f.endswith(".parquet")]) for _, _, files in os.walk(path)) == 3


def test_lines_that_are_not_one_object(spark):
    good = '{"event_id": 1, "event_type": "match", "event_timestamp": 5}'
    # Made-up broken lines.
    lines = [good, f"{good} trailing", good * 2, f"{good},{good}", good.replace('"', "'")]
    rows = parse_event_lines(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert sorted(r.event_id or 0 for r in rows) == [0, 0, 0, 0, 1]


def test_refresh_equals_full_rebuild(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    refreshed = jobs.refresh_session_stats_after_merge(spark, folder)
    t = jobs.Tables(spark, folder)
    merged = clean_events(
        t.events().select(*pipelines.EVENT_COLUMNS).unionByName(parse_event_lines(t.lines()))
    )
    from matchday.operators.curation import curate_registrations, curate_session_pings
    from matchday.operators.sessions import build_user_session_stats

    full = build_user_session_stats(curate_session_pings(merged), curate_registrations(merged), t.timezones())
    assert normalized(refreshed.collect()) == normalized(full.collect())


def test_stored_datasets_are_compact(spark, scratch):
    """Ids make up most of what is stored; zstd keeps them smaller than Spark's default codec."""
    ids = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("user_id"))
    size = lambda path: sum(os.path.getsize(f"{path}/{f}") for f in os.listdir(path) if f.endswith(".parquet"))
    write_dataset(ids, f"{scratch}/stored")
    ids.write.option("compression", "snappy").parquet(f"{scratch}/default")
    assert size(f"{scratch}/stored") < 0.7 * size(f"{scratch}/default")
    assert spark.read.parquet(f"{scratch}/stored").exceptAll(ids).isEmpty()


@pytest.mark.parametrize("asked, used", [("134217728b", "16777216"), ("1g", "16777216"), ("64MB", "16777216"), ("1m", "1m")])
def test_jobs_read_files_in_small_parts(spark, scratch, asked, used):
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    try:
        spark.conf.set(size, asked)
        jobs.Tables(spark, scratch)
        assert spark.conf.get(size) == used
    finally:
        spark.conf.set(size, before)
