"""Streaming jobs over a log that arrives as several files, stopped after
the first files and restarted on the same folder: the final stores equal the
batch jobs over the whole log."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import normalized
from matchday.operators.matches import user_total_points
from matchday.operators.sessions import session_table, sessionize_pings
from matchday.plans import jobs
from matchday.schemas import RAW_EVENT
from matchday.streaming import TelemetryStream, dedup_within_watermark, event_stream, run_until_caught_up
from matchday.streaming import jobs as stream_jobs
from matchday.streaming.jobs import run_telemetry_stream


def _arrival_files(df, folder, parts, seed=5):
    """Write the whole table as ``parts`` files in arrival order; late
    copies of an event may land in any file."""
    os.makedirs(folder, exist_ok=True)
    names = []
    for i, piece in enumerate(df.randomSplit([1.0] * parts, seed)):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(piece.toArrow(), name)
        names.append(name)
    return names


@pytest.fixture(scope="module")
def stream_result(spark, data_root, tmp_path_factory):
    t = jobs.Tables(spark, os.path.join(data_root, "sf0.001"))
    staged = str(tmp_path_factory.mktemp("arrivals"))
    source = str(tmp_path_factory.mktemp("source"))
    root = str(tmp_path_factory.mktemp("state"))
    files = _arrival_files(t.events(), staged, 4)
    stores = dict(datasets=True, facts=True, sessions=True, days=True, matches=True, max_files_per_trigger=1)
    for f in files[:2]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    run_telemetry_stream(spark, source, root, t.timezones(), **stores)
    for f in files[2:]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    sink = run_telemetry_stream(spark, source, root, t.timezones(), **stores)
    return t, sink, root


def test_batches_were_separate(stream_result):
    _, _, root = stream_result
    assert {f for f in os.listdir(os.path.join(root, "log", "ids")) if f[0] == "v"} == {f"version={i}" for i in range(4)}


def test_curated_datasets(stream_result):
    t, sink, _ = stream_result
    wanted = {"registration": t.registrations(), "session_ping": t.pings(), "match": t.matches()}
    for kind, want in wanted.items():
        assert normalized(sink.curated(kind).collect()) == normalized(want.collect()), kind
    assert {r.dataset: r.rows for r in sink.curated_counts().collect()} == {k: w.count() for k, w in wanted.items()}


def test_session_fact(stream_result):
    t, sink, _ = stream_result
    assert normalized(sink.fact.rows().collect()) == normalized(t.stats().collect())


def test_sessions_and_daily_activity(stream_result):
    t, sink, _ = stream_result
    sessions = session_table(sessionize_pings(t.pings())).where("user_id IS NOT NULL")
    want = sessions.select("user_id", "session_start", "session_end", "pings")
    assert normalized(sink.sessions().collect()) == normalized(want.collect())
    daily = {r.day: (r.active_users, r.sessions) for r in sink.daily_activity().collect()}
    exact = {
        r.day: (r.a, r.s)
        for r in sessions.groupBy(F.to_date("session_start").alias("day"))
        .agg(F.count_distinct("user_id").alias("a"), F.count(F.lit(1)).alias("s"))
        .collect()
    }
    assert daily == exact


def test_pairs_and_standings(stream_result):
    t, sink, _ = stream_result
    assert normalized(sink.pairs().collect()) == normalized(t.match_stats().collect())
    assert normalized(sink.standings().collect()) == normalized(user_total_points(t.sides()).collect())


def test_watermark_dedup_keeps_every_id_once(spark, data_root, tmp_path):
    """Late events are kept, whatever the order in which files arrive."""
    t = jobs.Tables(spark, os.path.join(data_root, "sf0.001"))
    source = str(tmp_path / "src")
    _arrival_files(t.events().orderBy(F.desc("event_timestamp")), source, 5)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    q = (
        dedup_within_watermark(event_stream(spark, source, 1))
        .writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt).start()
    )
    run_until_caught_up(q)
    ids = [r[0] for r in spark.read.parquet(out).select("event_id").collect()]
    assert sorted(ids) == sorted(r[0] for r in t.cleaned().select("event_id").collect())


def test_one_file_or_a_folder_of_parts(spark, data_root, tmp_path):
    t = jobs.Tables(spark, os.path.join(data_root, "sf0.001"))
    t.events().repartition(3).write.parquet(str(tmp_path / "game_events.parquet"))
    t.timezones().write.parquet(str(tmp_path / "timezones.parquet"))
    for job in (stream_jobs.stream_curate_events, stream_jobs.stream_pair_matches):
        folder, file = (normalized(job(spark, d).collect()) for d in (str(tmp_path), t.base))
        assert folder == file and folder


def test_resent_events_keep_finished_pairs(spark, data_root, tmp_path):
    """A start and its end, another match ten days later, then copies of the first start."""
    event = lambda i, at, match, goals: (i, "match", at, None, (None, None, None, None, match, "h", "a", goals, goals))
    day = 1760000000
    deliveries = [
        [event(1, day, "m", None), event(2, day + 300, "m", 1)],
        [event(3, day + 864000, "n", None)],
        [event(1, day, "m", None)],
        [event(1, day - 60, "m", None)],
    ]
    sink = TelemetryStream(spark, str(tmp_path), matches=True, max_pair_gap_seconds=6 * 3600)
    lengths = []
    for i, rows in enumerate(deliveries):
        sink(spark.createDataFrame(rows, RAW_EVENT), i)
        lengths.append([r.match_duration for r in sink.pairs().collect()])
    assert lengths == [[300], [300], [300], [360]]


def test_a_batch_reads_nearby_matches_only(spark, tmp_path):
    """Made-up matches on four days; the last batch completes one and changes another's start."""
    event = lambda i, at, match, goals: (i, "match", at, None, (None, None, None, None, match, "h", "a", goals, goals))
    day = 1760000000
    first = [event(2 * d, day + d * 864000, f"m{d}", None) for d in range(4)] + [event(7, day + 3 * 864000 + 60, "m3", 2)]
    sink = TelemetryStream(spark, str(tmp_path), matches=True, max_pair_gap_seconds=600)
    sink(spark.createDataFrame(first, RAW_EVENT), 0)
    late = spark.createDataFrame([event(5, day + 2 * 864000 + 300, "m2", 1), event(6, day + 3 * 864000 - 60, "m3", None)], RAW_EVENT)
    for _ in range(2):  # the second time as after a stopped run
        sink(late, 1)
        assert sorted((r.match_id, r.match_duration) for r in sink.pairs().collect()) == [("m2", 300), ("m3", 120)]
        assert spark.read.parquet(str(tmp_path / "matches/pairs/version=1")).count() == 2
    changes = sink.log.merge(late, 1)
    near = sink.log.matches_near(changes, 600)
    assert {r.event_id for r in near.collect()} == {4, 5, 6, 7}
    assert "PartitionFilters: [part" in near._jdf.queryExecution().executedPlan().toString()


def test_bounded_pairs(spark, data_root, tmp_path):
    t = jobs.Tables(spark, os.path.join(data_root, "sf0.001"))
    source = str(tmp_path / "src")
    _arrival_files(t.events(), source, 3)
    bound = 600
    sink = run_telemetry_stream(spark, source, str(tmp_path / "state"), max_files_per_trigger=1, matches=True, max_pair_gap_seconds=bound)
    want = t.match_stats().where(F.abs("match_duration") <= bound)
    assert normalized(sink.pairs().collect()) == normalized(want.collect())
