"""Data-quality checks on the raw log, the curated datasets, the facts and
the time-zone dimension. Each returns the offending rows (or a profile); none
changes what curation keeps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.functions import event_time, utc_day
from matchday.operators.joins import left_join_non_null
from matchday.schemas import MATCH_END, MATCH_START

# The value rules the event log documents: devices, ping types and the season.
VALID_DEVICES = ("iOS", "Android", "Web")
VALID_PING_TYPES = ("session_start", "session_end", "")


def event_log_quality_summary(events: DataFrame) -> DataFrame:
    """Per exact ``event_type`` (null is a group): rows, rows with a null id or
    time, rows whose id occurs on more than one row of any type, and the time
    range.

    Rows are first reduced to one per (id, type); the per-id total is then a
    window over those reduced rows, so a heavily repeated id is already one
    row per type when it is partitioned.
    """
    per = events.groupBy("event_id", "event_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("event_timestamp").isNull()).alias("nt"),
        F.min("event_timestamp").alias("lo"),
        F.max("event_timestamp").alias("hi"),
    )
    per = per.withColumn("id_rows", F.sum("n").over(Window.partitionBy("event_id")))
    repeated = F.col("event_id").isNotNull() & (F.col("id_rows") > 1)
    return per.groupBy("event_type").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("event_id").isNull(), F.col("n")).otherwise(0)).alias("null_id_rows"),
        F.sum("nt").alias("null_time_rows"),
        F.sum(F.when(repeated, F.col("n")).otherwise(0)).alias("repeated_id_rows"),
        event_time(F.min("lo")).alias("first_time"),
        event_time(F.max("hi")).alias("last_time"),
    )


def conflicting_event_ids(events: DataFrame) -> DataFrame:
    """Event ids sent more than once with different content (kind, time,
    status label or any payload field; nulls equal to nulls), with copy and
    version counts, the kinds seen, and the kind and time clean-up keeps."""
    versions = events.where(F.col("event_id").isNotNull()).groupBy(
        "event_id", "event_type", "event_timestamp", "match_status", "event_data"
    ).agg(F.count(F.lit(1)).alias("n"))
    valid = F.col("event_type").isNotNull() & F.col("event_timestamp").isNotNull()
    per_id = versions.groupBy("event_id").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.sort_array(F.collect_set("event_type")).alias("kinds"),
        F.min(F.when(valid, F.struct("event_timestamp", "event_type", "event_data"))).alias("k"),
    )
    return per_id.where(F.col("versions") > 1).select(
        "event_id",
        F.col("copies").cast("long").alias("copies"),
        "versions",
        "kinds",
        F.col("k.event_type").alias("kept_event_type"),
        F.col("k.event_timestamp").alias("kept_event_timestamp"),
    )


def _per_match_counts(match_events: DataFrame) -> DataFrame:
    return (
        match_events.where(F.col("match_id").isNotNull())
        .groupBy("match_id")
        .agg(
            F.count_if(F.col("match_status") == MATCH_START).alias("_starts"),
            F.count_if(F.col("match_status") == MATCH_END).alias("_ends"),
        )
    )


def unpaired_match_events(match_events: DataFrame) -> DataFrame:
    """Curated match events that pair with nothing: starts whose match has no
    end, ends whose match has no start, and every event without a match id."""
    counts = _per_match_counts(match_events)
    return (
        left_join_non_null(match_events, counts, "match_id")
        .where(
            F.col("match_id").isNull()
            | ((F.col("match_status") == MATCH_START) & (F.col("_ends") == 0))
            | ((F.col("match_status") == MATCH_END) & (F.col("_starts") == 0))
        )
        .select(
            "event_id",
            "match_id",
            "match_status",
            "match_timestamp",
            "home_user_id",
            "away_user_id",
        )
    )


def suspicious_matches(match_stats: DataFrame, match_events: DataFrame) -> DataFrame:
    """Paired matches with at least one issue, listed in sorted order:
    ``end_before_start``, ``missing_score``, ``repeated_end``,
    ``repeated_start``, ``self_match``."""
    counts = _per_match_counts(match_events)
    issues = F.array_sort(
        F.filter(
            F.array(
                F.when(F.col("match_duration") < 0, F.lit("end_before_start")),
                F.when(
                    F.col("home_goals_scored").isNull() | F.col("away_goals_scored").isNull(),
                    F.lit("missing_score"),
                ),
                F.when(F.col("_starts") > 1, F.lit("repeated_start")),
                F.when(F.col("_ends") > 1, F.lit("repeated_end")),
                F.when(F.col("home_user_id") == F.col("away_user_id"), F.lit("self_match")),
            ),
            lambda x: x.isNotNull(),
        )
    )
    return (
        match_stats.join(counts, "match_id", "left")
        .select("match_id", "start_time", "end_time", issues.alias("issues"))
        .where(F.size("issues") > 0)
    )


def users_without_registration(
    registrations: DataFrame, pings: DataFrame, match_events: DataFrame
) -> DataFrame:
    """Users who ping or play but match no registration's user id exactly:
    their pings, their match events (each event once, even against
    themself) and when they were first seen."""
    ping_rows = pings.where(F.col("user_id").isNotNull()).select(
        "user_id",
        F.lit(1).alias("_ping"),
        F.lit(0).alias("_match"),
        F.col("session_timestamp").alias("_ts"),
    )
    match_rows = (
        match_events.select(
            F.explode(F.array_distinct(F.array("home_user_id", "away_user_id"))).alias("user_id"),
            F.col("match_timestamp").alias("_ts"),
        )
        .where(F.col("user_id").isNotNull())
        .select("user_id", F.lit(0).alias("_ping"), F.lit(1).alias("_match"), "_ts")
    )
    activity = ping_rows.unionByName(match_rows).groupBy("user_id").agg(
        F.sum("_ping").cast("long").alias("pings"),
        F.sum("_match").cast("long").alias("match_events"),
        F.min("_ts").alias("first_seen"),
    )
    registered = registrations.where(F.col("user_id").isNotNull()).select("user_id")
    return activity.join(registered, "user_id", "left_anti")


def users_registered_twice(registrations: DataFrame) -> DataFrame:
    """Users with two or more registrations: how many, their distinct
    countries (sorted, exact text) and first and last registration times."""
    return (
        registrations.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.sort_array(F.collect_set("country")).alias("countries"),
            F.min("registration_timestamp").alias("first_registration"),
            F.max("registration_timestamp").alias("last_registration"),
        )
        .where(F.col("registrations") >= 2)
    )


def countries_without_timezone(registrations: DataFrame, timezones: DataFrame) -> DataFrame:
    """Registration countries (null included) that equal no zone table
    country exactly, with their registrations and distinct users."""
    zones = timezones.select("country").where(F.col("country").isNotNull())
    return (
        registrations.join(zones, "country", "left_anti")
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("registrations"),
            F.count_distinct("user_id").alias("users"),
        )
    )


def validate_event_values(
    registrations: DataFrame,
    pings: DataFrame,
    match_events: DataFrame,
    first_day: dt.date,
    last_day: dt.date,
) -> DataFrame:
    """One row per broken value rule per event: devices and ping types must
    be exactly one of the documented values (nulls break the rule), and pings
    and match events must fall within the season (inclusive UTC dates)."""
    devices = registrations.where(
        F.col("device_os").isNull() | ~F.col("device_os").isin(*VALID_DEVICES)
    ).select(
        "event_id",
        F.lit("registration").alias("dataset"),
        F.lit("device_os").alias("rule"),
        F.col("device_os").alias("value"),
    )
    types = pings.where(F.col("type").isNull() | ~F.col("type").isin(*VALID_PING_TYPES)).select(
        "event_id",
        F.lit("session_ping").alias("dataset"),
        F.lit("ping_type").alias("rule"),
        F.col("type").alias("value"),
    )

    def outside(df: DataFrame, ts: str, dataset: str) -> DataFrame:
        d = utc_day(ts)
        return df.where((d < F.lit(first_day)) | (d > F.lit(last_day))).select(
            "event_id",
            F.lit(dataset).alias("dataset"),
            F.lit("season").alias("rule"),
            d.cast("string").alias("value"),
        )

    return (
        devices.unionByName(types)
        .unionByName(outside(pings, "session_timestamp", "session_ping"))
        .unionByName(outside(match_events, "match_timestamp", "match"))
    )


def ping_gap_histogram(stats: DataFrame, gap_seconds: int = 60) -> DataFrame:
    """Rows and distinct users per gap between consecutive pings, and whether
    that gap starts a new session."""
    return (
        stats.where(F.col("time_diff").isNotNull())
        .groupBy("time_diff")
        .agg(F.count(F.lit(1)).alias("pings"), F.count_distinct("user_id").alias("users"))
        .withColumn("new_session", F.col("time_diff") > F.lit(gap_seconds))
    )


def known_zone_names(spark: SparkSession) -> DataFrame:
    """The region zone ids of the JVM's time-zone rules and its short names (such as
    ``PST``), with which Spark converts times. About 600 names, a bounded dimension."""
    zones = spark.sparkContext._jvm.java.time.ZoneId
    names = sorted({*zones.getAvailableZoneIds(), *zones.SHORT_IDS.keySet()})
    return spark.createDataFrame([(n,) for n in names], "timezone string")


def validate_timezones(timezones: DataFrame, known_zones: DataFrame) -> DataFrame:
    """Zone table rows with a problem, the first that applies: a null value, a
    country listed twice, or a zone name unknown to the time-zone rules (fixed
    offsets such as ``+01:00`` count as known, up to 18 hours either way)."""
    repeats = timezones.groupBy("country").agg(F.count(F.lit(1)).alias("_n"))
    known = known_zones.select("timezone", F.lit(True).alias("_known")).distinct()
    offset = F.col("timezone").rlike(
        r"^(UTC|GMT|UT)?[+-]((0?\d|1[0-7])(:[0-5]\d){0,2}|18(:00){0,2})$"
    ) | F.col(
        "timezone"
    ).isin("Z", "UTC", "GMT")
    problem = (
        F.when(F.col("country").isNull() | F.col("timezone").isNull(), F.lit("null_value"))
        .when(F.col("_n") > 1, F.lit("repeated_country"))
        .when(~(F.coalesce(F.col("_known"), F.lit(False)) | offset), F.lit("unknown_zone"))
    )
    return (
        timezones.join(repeats, "country", "left")
        .join(known, "timezone", "left")
        .select("country", "timezone", problem.alias("problem"))
        .where(F.col("problem").isNotNull())
    )
