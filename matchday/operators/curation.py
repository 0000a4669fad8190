"""Curated datasets: flat tables of one event kind each, with real UTC
instants in place of epoch seconds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions import event_time, match_status_of
from matchday.operators.cleaning import clean_events, events_of_kind
from matchday.schemas import MATCH, REGISTRATION, SESSION_PING

TIME_COLUMN = {
    REGISTRATION: "registration_timestamp",
    SESSION_PING: "session_timestamp",
    MATCH: "match_timestamp",
}


def curate_registrations(cleaned: DataFrame) -> DataFrame:
    """Registrations, payload copied unchanged (no trimming or case folding)."""
    return events_of_kind(cleaned, REGISTRATION).select(
        "event_id",
        F.col("event_data.user_id").alias("user_id"),
        F.col("event_data.country").alias("country"),
        F.col("event_data.device_os").alias("device_os"),
        event_time().alias("registration_timestamp"),
    )


def curate_session_pings(cleaned: DataFrame) -> DataFrame:
    """Session pings; null users and unlisted ping types are kept as they are."""
    return events_of_kind(cleaned, SESSION_PING).select(
        "event_id",
        F.col("event_data.user_id").alias("user_id"),
        F.col("event_data.type").alias("type"),
        event_time().alias("session_timestamp"),
    )


def curate_matches(cleaned: DataFrame) -> DataFrame:
    """Match events, each labelled a start (no score) or an end (any score).

    The sender's own top-level label is not trusted and not read.
    """
    return events_of_kind(cleaned, MATCH).select(
        "event_id",
        F.col("event_data.match_id").alias("match_id"),
        F.col("event_data.home_user_id").alias("home_user_id"),
        F.col("event_data.away_user_id").alias("away_user_id"),
        F.col("event_data.home_goals_scored").alias("home_goals_scored"),
        F.col("event_data.away_goals_scored").alias("away_goals_scored"),
        event_time().alias("match_timestamp"),
        match_status_of("event_data.home_goals_scored", "event_data.away_goals_scored").alias(
            "match_status"
        ),
    )


CURATORS = {
    REGISTRATION: curate_registrations,
    SESSION_PING: curate_session_pings,
    MATCH: curate_matches,
}


def curate(events: DataFrame, kind: str, cleaned: bool = False) -> DataFrame:
    """One curated dataset from the raw (or, with ``cleaned=True``, already
    cleaned) log."""
    return CURATORS[kind](events if cleaned else clean_events(events))
