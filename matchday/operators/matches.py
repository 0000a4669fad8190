"""Matches: pairing starts with ends, scoring, and per-user totals.

A match is a start event (no score) and an end event (the score) sharing a
``match_id``. The scored fact has one row per (start, end) pair. Per-user
totals are computed from a per-start summary instead of the pairs: every sum
over pairs factors into "per start" times "sum over the match's ends", so a
match id that was resent many times never multiplies rows before grouping.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions import league_points, on_day, seconds_between
from matchday.schemas import MATCH_END, MATCH_START, MATCH_STATS_COLUMNS


def match_starts(match_events: DataFrame) -> DataFrame:
    return match_events.where(
        (F.col("match_status") == MATCH_START) & F.col("match_id").isNotNull()
    ).select(
        "match_id", "home_user_id", "away_user_id", F.col("match_timestamp").alias("start_time")
    )


def match_ends(match_events: DataFrame) -> DataFrame:
    return match_events.where(
        (F.col("match_status") == MATCH_END) & F.col("match_id").isNotNull()
    ).select(
        "match_id",
        "home_goals_scored",
        "away_goals_scored",
        F.col("match_timestamp").alias("end_time"),
    )


def pair_matches(match_events: DataFrame) -> DataFrame:
    """Every start joined to every end of the same non-null match id.

    Players come from the start, goals from the end. Unpartnered events give no
    row, n starts and m ends give n*m rows, and time order is not checked.
    """
    return match_starts(match_events).join(match_ends(match_events), "match_id").select(
        "match_id",
        "home_user_id",
        "away_user_id",
        "start_time",
        "home_goals_scored",
        "away_goals_scored",
        "end_time",
    )


def with_match_duration(pairs: DataFrame) -> DataFrame:
    """``match_duration``: whole seconds from start to end; negative if the
    end came first. Replaces only its own column."""
    return pairs.withColumn("match_duration", seconds_between("end_time", "start_time"))


def with_match_points(pairs: DataFrame) -> DataFrame:
    """League points of both sides (3 win, 1 draw, 0 loss, null without a full
    score). Replaces only its own columns."""
    return pairs.withColumn(
        "home_user_points", league_points("home_goals_scored", "away_goals_scored")
    ).withColumn("away_user_points", league_points("away_goals_scored", "home_goals_scored"))


def build_match_stats(match_events: DataFrame) -> DataFrame:
    """The scored match fact: pairs with duration and points."""
    return with_match_points(with_match_duration(pair_matches(match_events))).select(
        *MATCH_STATS_COLUMNS
    )


def match_sides(match_events: DataFrame) -> DataFrame:
    """Per match start: its players and start time, and the sums over all its
    pairs (``pairs``, ``match_seconds``, ``home_points``, ``away_points``, null
    points counting 0).

    Ends are first reduced to one row per match id, so the join never fans
    out. Only starts with at least one end appear, as in the fact.
    """
    ends = match_ends(match_events).select(
        "match_id",
        F.unix_seconds("end_time").alias("_end_s"),
        F.coalesce(league_points("home_goals_scored", "away_goals_scored"), F.lit(0)).alias("_hp"),
        F.coalesce(league_points("away_goals_scored", "home_goals_scored"), F.lit(0)).alias("_ap"),
    )
    per_match = ends.groupBy("match_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("_end_s").alias("_end_sum"),
        F.sum("_hp").cast("long").alias("home_points"),
        F.sum("_ap").cast("long").alias("away_points"),
    )
    return match_starts(match_events).join(per_match, "match_id").select(
        "match_id",
        "home_user_id",
        "away_user_id",
        "start_time",
        "pairs",
        (F.col("_end_sum") - F.col("pairs") * F.unix_seconds("start_time")).alias("match_seconds"),
        "home_points",
        "away_points",
    )


def match_sides_from_stats(match_stats: DataFrame) -> DataFrame:
    """The same per-start summary from a stored match fact."""
    return match_stats.groupBy("match_id", "home_user_id", "away_user_id", "start_time").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("match_duration").alias("match_seconds"),
        F.sum(F.coalesce("home_user_points", F.lit(0))).cast("long").alias("home_points"),
        F.sum(F.coalesce("away_user_points", F.lit(0))).cast("long").alias("away_points"),
    )


def sides_on_day(sides: DataFrame, day: dt.date | None) -> DataFrame:
    """Matches that start on a UTC day (all of them for ``None``)."""
    return sides if day is None else sides.where(on_day(day, "start_time"))


def user_sides(sides: DataFrame) -> DataFrame:
    """Two rows per start, one per player, with that player's points; null
    players are dropped. A user facing themself appears twice."""
    home = F.struct(
        F.col("home_user_id").alias("user_id"),
        "start_time",
        "pairs",
        "match_seconds",
        F.col("home_points").alias("home_points"),
        F.lit(0).cast("long").alias("away_points"),
    )
    away = F.struct(
        F.col("away_user_id").alias("user_id"),
        "start_time",
        "pairs",
        "match_seconds",
        F.lit(0).cast("long").alias("home_points"),
        F.col("away_points").alias("away_points"),
    )
    return sides.select(F.inline(F.array(home, away))).where(F.col("user_id").isNotNull())


def user_match_totals(sides: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Per user: matches (pairs as home plus as away), match seconds and points."""
    return (
        user_sides(sides_on_day(sides, day))
        .groupBy("user_id")
        .agg(
            F.sum("pairs").cast("long").alias("matches"),
            F.sum("match_seconds").cast("long").alias("match_seconds"),
            F.sum("home_points").cast("long").alias("home_points"),
            F.sum("away_points").cast("long").alias("away_points"),
        )
    )


def user_total_points(sides: DataFrame, day: dt.date | None = None) -> DataFrame:
    """League points per user, home and away together; null points count 0."""
    return user_match_totals(sides, day).select(
        "user_id", (F.col("home_points") + F.col("away_points")).alias("total_points_won")
    )


def points_leaders(sides: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Every user whose total equals the top total (ties all kept, a top of 0
    included). The top is a scalar subquery, evaluated once; the filter then
    runs in parallel over all users."""
    totals = user_total_points(sides, day)
    top = totals.agg(F.max("total_points_won")).scalar()
    return totals.where(F.col("total_points_won") == top)


def match_outcomes_by_day(match_stats: DataFrame) -> DataFrame:
    """Per UTC day of match start: paired matches, fully scored ones, home
    wins, draws, away wins, and mean goals per scored match. One grouped
    aggregation over the match fact."""
    scored = F.col("home_goals_scored").isNotNull() & F.col("away_goals_scored").isNotNull()
    home_pts = F.col("home_user_points")
    return match_stats.groupBy(F.to_date("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(scored).alias("scored_matches"),
        F.count_if(home_pts == 3).alias("home_wins"),
        F.count_if(home_pts == 1).alias("draws"),
        F.count_if(home_pts == 0).alias("away_wins"),
        F.avg(F.when(scored, F.col("home_goals_scored") + F.col("away_goals_scored"))).alias(
            "goals_per_scored_match"
        ),
    )
