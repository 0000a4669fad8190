"""Runnable streaming jobs: each reads ``game_events`` from the tables folder
as a stream of files, processes everything available, and returns its final
result. State and output live under a new folder in the shared scratch
directory, with the stream's checkpoint beside them, so a restart on the same
folder resumes where the last run stopped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchday.plans.jobs import Tables
from matchday.sources import scratch_folder
from matchday.streaming.dedup import dedup_within_watermark
from matchday.streaming.source import event_stream, run_until_caught_up
from matchday.streaming.state import TelemetryStream

MAX_PAIR_GAP_SECONDS = 6 * 3600


def run_telemetry_stream(
    spark: SparkSession,
    source: str,
    root: str,
    timezones: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
    **stores,
) -> TelemetryStream:
    """Run (or resume) the merging stream over ``source``, a file or folder,
    into ``root`` until it has caught up; returns the sink for reading results."""
    sink = TelemetryStream(spark, root, timezones=timezones, **stores)
    query = (
        event_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .start()
    )
    run_until_caught_up(query)
    return sink


def _run(spark: SparkSession, base_dir: str, **stores) -> TelemetryStream:
    t = Tables(spark, base_dir)
    return run_telemetry_stream(spark, t.path("game_events"), scratch_folder(spark, "stream"), t.timezones(), **stores)


def stream_curate_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curate the log as a stream into the three datasets; returns rows per dataset."""
    return _run(spark, base_dir, datasets=True).curated_counts()


def stream_user_session_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maintain the per-ping session fact on the stream; returns the final fact."""
    return _run(spark, base_dir, facts=True).fact.rows()


def stream_sessionize_pings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maintain one row per session of non-null users on the stream."""
    return _run(spark, base_dir, sessions=True).sessions()


def stream_daily_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maintain sessions and one row per day on the stream; returns daily active users and sessions."""
    return _run(spark, base_dir, sessions=True, days=True).daily_activity()


def stream_pair_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair starts and ends within six hours on the stream; returns the stored pairs."""
    return _run(spark, base_dir, matches=True, max_pair_gap_seconds=MAX_PAIR_GAP_SECONDS).pairs()


def stream_points_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Maintain the scored pairs on the stream; returns every user's league points."""
    return _run(spark, base_dir, matches=True).standings()


def stream_dedup_within_watermark(spark: SparkSession, base_dir: str, remembered: str = "7 days") -> DataFrame:
    """Stream the log through the bounded-state de-duplicator into a Parquet
    dataset and return what it holds."""
    root = scratch_folder(spark, "dedup")
    events = dedup_within_watermark(event_stream(spark, Tables(spark, base_dir).path("game_events")), remembered)
    query = (
        events.writeStream.format("parquet")
        .option("path", f"{root}/events")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .start()
    )
    run_until_caught_up(query)
    kept = spark.read.schema(events.schema).parquet(f"{root}/events")
    return kept.select("event_id", "event_type", "event_timestamp", "event_data", "event_time")
