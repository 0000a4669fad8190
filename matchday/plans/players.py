"""What players do over time: how many are in the game at once, how far new
players get, and who is likely to come back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions import percent_of, seconds_between
from matchday.operators.matches import match_starts

HOUR = 3600
WEEK = dt.timedelta(days=7)


def peak_players_by_hour(sessions: DataFrame) -> DataFrame:
    """For each UTC hour with a player in the game: the most players in the same
    second, and the first second with that many.

    A player is in the game from the first to the last second of a session, both
    included. Arrivals and departures are summed per second first, so an
    hour has at most 3,600 rows to run through, however many players it has.
    """
    played = sessions.where(F.col("user_id").isNotNull()).select(
        F.unix_seconds("session_start").alias("first"), F.unix_seconds("session_end").alias("last")
    )
    hour_of = lambda second: F.floor(F.col(second) / HOUR)
    hours = played.select("*", F.explode(F.sequence(hour_of("first"), hour_of("last"))).alias("hour"))
    change = lambda second, players: F.struct(second.alias("second"), F.lit(players).alias("players"))
    arrives, leaves = F.greatest("first", F.col("hour") * HOUR), F.col("last") + 1
    changes = (
        hours.select("hour", F.inline(F.array(change(arrives, 1), change(leaves, -1))))
        .where(F.col("second") < (F.col("hour") + 1) * HOUR)
        .groupBy("hour", "second")
        .agg(F.sum("players").alias("players"))
    )
    present = F.sum("players").over(Window.partitionBy("hour").orderBy("second"))
    peaks = changes.select("hour", "second", present.alias("present")).groupBy("hour")
    return peaks.agg(F.max(F.struct("present", (-F.col("second")).alias("earliest"))).alias("peak")).select(
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour"),
        F.col("peak.present").alias("peak_players"),
        F.timestamp_seconds(-F.col("peak.earliest")).alias("peak_at"),
    )


def forecast_peak_players(past: DataFrame, peaks: DataFrame, cutoff: dt.datetime, weeks: int = 3) -> DataFrame:
    """For each hour of the week from ``cutoff`` (a full hour) on: the most players in the
    game at once, as in ``peaks``, and the number expected from the weeks before.

    ``past`` are the peaks as they were known at ``cutoff``. An hour without a row had no
    players. The forecast is the mean of the same hour of the day, times how
    busy that day of the week is compared with all days.
    """
    start = int(cutoff.timestamp())
    hours = lambda first, last, rows: (
        rows.sparkSession.range(first, last)
        .select(F.timestamp_seconds(F.lit(start) + F.col("id") * HOUR).alias("hour"), F.pmod("id", F.lit(24)).alias("of_day"), F.pmod(F.floor(F.col("id") / 24), F.lit(7)).alias("day"))
        .join(rows.select("hour", "peak_players"), "hour", "left")
        .fillna(0, "peak_players")
    )
    history = hours(-weeks * 7 * 24, 0, past)
    mean = F.avg("peak_players")
    of_day = history.groupBy("of_day").agg(mean.alias("usual"))
    days = history.groupBy("day").agg(mean.alias("level"))
    overall = history.agg(mean).scalar()
    forecast = F.coalesce(F.col("usual") * F.try_divide("level", overall), F.lit(0.0))
    return hours(0, 7 * 24, peaks).join(of_day, "of_day").join(days, "day").select("hour", "peak_players", forecast.alias("forecast"))


def new_player_funnel(registrations: DataFrame, sessionized: DataFrame, match_stats: DataFrame, opened: dt.date) -> DataFrame:
    """Per device: users who registered from ``opened`` on, those who then played,
    then had a match, then won one, and the mean time to the first match.

    Each step counts only what happens at or after the step before it. Users
    count by their first registration; null user ids are ignored.
    """
    first = F.min(F.struct("registration_timestamp", "event_id", "device_os"))
    users = registrations.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(first.alias("r"))
    users = users.select("user_id", "r.device_os", F.col("r.registration_timestamp").alias("registered"))
    users = users.where(F.col("registered") >= F.lit(opened))

    starts = sessionized.where("is_new_session").select("user_id", "session_timestamp")
    played = starts.join(users, "user_id").where(F.col("session_timestamp") >= F.col("registered"))
    played = played.groupBy("user_id").agg(F.min("session_timestamp").alias("first_session"))

    side = lambda who: F.struct(
        F.col(f"{who}_user_id").alias("user_id"), "start_time", (F.col(f"{who}_user_points") == 3).alias("won")
    )
    sides = match_stats.select(F.inline(F.array(side("home"), side("away"))))
    matched = sides.join(played, "user_id").where(F.col("start_time") >= F.col("first_session"))
    matched = matched.groupBy("user_id").agg(F.min("start_time").alias("first_match"), F.max("won").alias("won"))

    steps = users.join(played, "user_id", "left").join(matched, "user_id", "left")
    return steps.groupBy("device_os").agg(
        F.count(F.lit(1)).alias("registered_users"),
        F.count("first_session").alias("playing_users"),
        F.count("first_match").alias("match_users"),
        F.count_if("won").alias("winning_users"),
        F.avg(seconds_between("first_match", "registered")).alias("mean_seconds_to_match"),
    )


def _habits(cutoff: dt.datetime) -> Column:
    """How much a user did in the two weeks before a cut-off (by powers of
    two), and whether the user returned in the week after it."""
    at, plays = F.col("at"), ~F.col("is_match")
    lately = (at < F.lit(cutoff)) & (at >= F.lit(cutoff - 2 * WEEK))
    much = lambda what: F.floor(F.log2(F.count_if(lately & what) + 1))
    return F.struct(
        F.lit(cutoff).alias("cutoff"),
        F.coalesce(F.max(plays & (at < F.lit(cutoff))), F.lit(False)).alias("known"),
        much(plays).alias("sessions"),
        much(F.col("is_match")).alias("matches"),
        F.coalesce(F.max(plays & (at >= F.lit(cutoff)) & (at < F.lit(cutoff + WEEK))), F.lit(False)).alias("returned"),
    )


def returning_players(
    sessionized: DataFrame, match_events: DataFrame, cutoff: dt.datetime, weeks: int = 2, prior: float = 10.0
) -> DataFrame:
    """Every user with a session start before ``cutoff``: whether they return in the
    week after it, and the chance of that as learned from the ``weeks`` before.

    Users are alike if they started about as many sessions and matches in the last
    two weeks. The chance is the share of such users who returned after the earlier
    cut-offs, drawn towards the share of all users by the weight of ``prior``
    users; it is a half if there are none to learn from.
    """
    starts = sessionized.where("is_new_session").select("user_id", F.col("session_timestamp").alias("at"), F.lit(False).alias("is_match"))
    played = match_starts(match_events).select(
        F.explode(F.array("home_user_id", "away_user_id")).alias("user_id"), F.col("start_time").alias("at"), F.lit(True).alias("is_match")
    )
    users = starts.unionByName(played).where(F.col("user_id").isNotNull()).groupBy("user_id")
    cutoffs = [cutoff - WEEK * k for k in range(weeks + 1)]
    habits = users.agg(F.array(*map(_habits, cutoffs)).alias("habits")).select("user_id", F.inline("habits")).where("known")
    past = habits.where(F.col("cutoff") < F.lit(cutoff))
    share = F.coalesce(past.agg(F.avg(F.col("returned").cast("int"))).scalar(), F.lit(0.5))
    alike = ["sessions", "matches"]
    learned = past.groupBy(*alike).agg(F.count(F.lit(1)).alias("users"), F.count_if("returned").alias("back"))
    count = lambda name: F.coalesce(F.col(name), F.lit(0))
    chance = (count("back") + share * prior) / (count("users") + F.lit(prior))
    return habits.where(F.col("cutoff") == F.lit(cutoff)).join(learned, alike, "left").select(
        "user_id", "returned", chance.alias("return_probability")
    )


def match_share_of_play_time(session_table: DataFrame, match_stats: DataFrame) -> DataFrame:
    """Per player: seconds in the game, in a match and in both, and the share of the time in
    the game that goes into matches, in percent.

    A second counts once, also where matches overlap or repeat; a match that ends before it
    starts has no seconds. The begins and ends of a player's sessions and matches are put in
    order, never the pings; between two of them nothing changes.
    """
    change = lambda at, session, match: F.struct(F.unix_seconds(at).alias("at"), F.lit(session).alias("session"), F.lit(match).alias("match"))
    user = lambda name, begin, end: F.struct(F.col(name).alias("user_id"), F.array(begin, end).alias("changes"))
    sessions = session_table.select("user_id", F.inline(F.array(change("session_start", 1, 0), change("session_end", -1, 0))))
    lasts = F.greatest("start_time", "end_time")
    sides = [user(f"{side}_user_id", change("start_time", 0, 1), change(lasts, 0, -1)) for side in ("home", "away")]
    matches = match_stats.select(F.inline(F.array(*sides))).select("user_id", F.inline("changes"))
    changes = sessions.unionByName(matches).where(F.col("user_id").isNotNull())
    changes = changes.groupBy("user_id", "at").agg(F.sum("session").alias("session"), F.sum("match").alias("match"))

    order = Window.partitionBy("user_id").orderBy("at")
    running = lambda c: F.sum(c).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) > 0
    spans = changes.select("user_id", (F.lead("at").over(order) - F.col("at")).alias("seconds"), running("session").alias("session"), running("match").alias("match"))
    total = lambda when: F.coalesce(F.sum(F.when(when, F.col("seconds"))), F.lit(0)).cast("long")
    session, match = F.col("session"), F.col("match")
    totals = spans.groupBy("user_id").agg(
        total(session).alias("session_seconds"), total(match).alias("match_seconds"), total(session & match).alias("match_seconds_in_sessions")
    )
    return totals.withColumn("match_share", percent_of("match_seconds_in_sessions", "session_seconds"))
