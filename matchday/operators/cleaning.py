"""Cleaning the raw log: drop invalid rows, keep one copy per event id.

Order matters: invalid rows are dropped first, so an invalid copy can never
displace a valid one; de-duplication runs across all kinds before rows are
split by kind, so an id whose kept copy is of another kind reaches only that
kind's dataset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.schemas import EVENT_KINDS

KEY_FIELDS = ("event_id", "event_type", "event_timestamp")


def drop_invalid_events(events: DataFrame) -> DataFrame:
    """Drop rows whose id, kind or time is null; the payload is not checked."""
    return events.where(
        F.col("event_id").isNotNull()
        & F.col("event_type").isNotNull()
        & F.col("event_timestamp").isNotNull()
    )


def _copy_rank() -> Column:
    """The order in which copies of one id compete: earliest time, then the
    smallest kind (binary text order), then the smallest payload compared
    field by field with nulls first. ``min`` over this struct picks the
    winner."""
    return F.struct("event_timestamp", "event_type", "event_data")


def keep_earliest_copy(events: DataFrame) -> DataFrame:
    """One row per ``event_id``: the copy that ranks first.

    This is a grouped ``min`` over a struct rather than a ranking window, so
    Spark combines copies inside each input partition before the shuffle: an
    id repeated a billion times moves as one row per partition, and exact
    copies collapse early. The result does not depend on input order.
    """
    kept = events.groupBy("event_id").agg(F.min(_copy_rank()).alias("k"))
    return kept.select(
        "event_id",
        F.col("k.event_type").alias("event_type"),
        F.col("k.event_timestamp").alias("event_timestamp"),
        F.col("k.event_data").alias("event_data"),
    )


def clean_events(events: DataFrame, predicate: Column | None = None) -> DataFrame:
    """Valid rows, one per event id, of every kind (unknown kinds included).

    ``predicate`` is an optional extra filter applied to the cleaned rows.
    """
    cleaned = keep_earliest_copy(drop_invalid_events(events))
    if predicate is not None:
        cleaned = cleaned.where(predicate)
    return cleaned


def events_of_kind(events: DataFrame, kind: str) -> DataFrame:
    """Rows of exactly this kind: case and blanks matter."""
    return events.where(F.col("event_type") == F.lit(kind))


def quarantine_invalid_events(events: DataFrame) -> DataFrame:
    """Every raw row that reaches no curated dataset, with the first reason
    that applies: ``null_field``, ``duplicate`` or ``unknown_type``.

    Each row gets a position id; the kept copy of an id is the one with the
    smallest (rank, position), found by a grouped ``min`` so that a heavily
    repeated id is combined before the shuffle. Rows are then matched to their
    id's winner by an equi-join, which adaptive execution splits when one id
    is hot. Of n identical copies exactly one is kept and n-1 are duplicates.
    """
    raw = events.select("event_id", "event_type", "event_timestamp", "event_data").withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    invalid = drop_invalid_events(raw)
    winners = invalid.groupBy("event_id").agg(
        F.min(F.struct("event_timestamp", "event_type", "event_data", "_pos"))["_pos"].alias(
            "_kept_pos"
        )
    )
    judged = (
        invalid.join(winners, "event_id")
        .withColumn(
            "reason",
            F.when(F.col("_pos") != F.col("_kept_pos"), F.lit("duplicate")).when(
                ~F.col("event_type").isin(*EVENT_KINDS), F.lit("unknown_type")
            ),
        )
        .where(F.col("reason").isNotNull())
        .select("event_id", "event_type", "event_timestamp", "event_data", "reason")
    )
    nulls = raw.where(
        F.col("event_id").isNull()
        | F.col("event_type").isNull()
        | F.col("event_timestamp").isNull()
    ).select(
        "event_id", "event_type", "event_timestamp", "event_data", F.lit("null_field").alias("reason")
    )
    return nulls.unionByName(judged)
