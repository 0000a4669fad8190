"""User-level and game-level reports, for one UTC day, for all time, or for
every day at once.

Reports read two facts: ``stats`` is the per-ping session fact (one row per
ping and registration copy) and ``sides`` the per-start match summary of
:func:`matchday.operators.matches.match_sides` (or
:func:`~matchday.operators.matches.match_sides_from_stats` for a stored match
fact). Each report makes one pass over each fact: every per-user measure is a
conditional aggregate in a single ``groupBy``, and the user's match totals
are a second ``groupBy``; the two meet in one join on ``user_id``, where both
sides are already partitioned by that key.

A session start is a row with ``is_new_session`` true, a continuation one with
false. Days are UTC dates of ``session_timestamp`` or of a match's
``start_time``; a session counts on its start day while each continuation
counts on its own day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions import days_between, is_user, on_day, percent_of, session_start, up_to_day, utc_day
from matchday.operators.matches import points_leaders, sides_on_day, user_match_totals, user_sides
from matchday.operators.sessions import PING_SECONDS
from matchday.schemas import GAME_REPORT_COLUMNS, USER_REPORT_COLUMNS

_TS = "session_timestamp"


def _new() -> Column:
    return session_start()


def _profile_key() -> Column:
    """Orders a user's registration copies: earliest registration time, then
    smallest country, then smallest local time, nulls last. ``min`` over it
    picks the profile row."""
    return F.struct(
        F.col("registration_timestamp").isNull(),
        F.col("registration_timestamp").alias("registration_timestamp"),
        F.col("country").isNull(),
        F.col("country").alias("country"),
        F.col("registration_local_datetime").isNull(),
        F.col("registration_local_datetime").alias("registration_local_datetime"),
        F.col("timezone").alias("timezone"),
    )


def _users(stats: DataFrame, user_id: str | None) -> DataFrame:
    rows = stats.where(F.col("user_id").isNotNull())
    if user_id is not None:
        rows = rows.where(is_user(user_id))
    return rows


def _profiles(stats: DataFrame, user_id=None) -> DataFrame:
    """Per non-null user, the profile struct ``_p`` (first registration copy).

    Every ping of a user carries the same registration copies, so the fact
    is first reduced to its distinct registration columns per user (a hash
    aggregate combined inside each task: a few rows per user whatever the
    user's ping count), and only those few rows are ordered.
    """
    cols = ["user_id", "registration_timestamp", "country", "registration_local_datetime", "timezone"]
    return (
        _users(stats, user_id)
        .select(*cols)
        .distinct()
        .groupBy("user_id")
        .agg(F.min(_profile_key()).alias("_p"))
    )


def user_profile(stats: DataFrame) -> DataFrame:
    """One row per non-null user of the session fact: country, registration
    time, zone and local time of the user's first registration (nulls for a
    user who never registered)."""
    return _profiles(stats).select(
        "user_id",
        F.col("_p.country").alias("country"),
        F.col("_p.registration_timestamp").alias("registration_timestamp"),
        F.col("_p.timezone").alias("timezone"),
        F.col("_p.registration_local_datetime").alias("registration_local_datetime"),
    )


def _session_measures(stats: DataFrame, day, user_id) -> DataFrame:
    """Per non-null user with a start on or before ``day`` (any start for all
    time): last login, starts and continuations on the day (or in all), and the
    profile. Rows after ``day`` are filtered before grouping; the profile is
    unaffected, since every ping of a user carries all of the user's
    registrations. The measures are plain hash aggregates."""
    rows = _users(stats, user_id)
    if day is not None:
        rows = rows.where(up_to_day(day, _TS))
    today = on_day(day, _TS)
    measures = (
        rows.groupBy("user_id")
        .agg(
            F.max(F.when(_new(), F.col(_TS))).alias("last_login"),
            F.count_if(_new() & today).alias("number_of_sessions"),
            F.count_if(~_new() & today).alias("_continuations"),
        )
        .where(F.col("last_login").isNotNull())
    )
    return measures.join(_profiles(rows), "user_id", "left")


def user_session_summary(
    stats: DataFrame,
    day: dt.date,
    ping_seconds: int = PING_SECONDS,
    user_id: str | None = None,
) -> DataFrame:
    """Per user with a start on or before ``day``: last login, days since it,
    sessions and counted session seconds on the day, and profile."""
    m = _session_measures(stats, day, user_id)
    return m.select(
        "user_id",
        "last_login",
        days_between(F.lit(day), "last_login").alias("days_since_last_login"),
        F.col("number_of_sessions").cast("long").alias("number_of_sessions"),
        (F.col("_continuations") * F.lit(ping_seconds)).cast("long").alias("session_seconds"),
        F.col("_p.country").alias("country"),
        F.col("_p.registration_local_datetime").alias("registration_local_datetime"),
    )


def user_report(
    stats: DataFrame,
    sides: DataFrame,
    day: dt.date | None = None,
    as_of: dt.date | None = None,
    user_id: str | None = None,
    ping_seconds: int = PING_SECONDS,
) -> DataFrame:
    """User-level metrics for one UTC day, or for all time as of a date.

    With a ``day``: one row per user with a start on or before it or a match
    starting on it; ``time_spent_in_game`` is the match seconds of the day and
    the share divides them by the day's counted session seconds. Without a
    day: one row per user with any start or match; ``time_spent_in_game`` is
    the counted session seconds, and recency is measured to ``as_of`` (today's
    UTC date by default). ``user_id`` restricts the report to one user,
    compared exactly and passed as a value, never as query text.
    """
    sessions = _session_measures(stats, day, user_id)
    sides_u = sides
    if user_id is not None:
        sides_u = sides.where(is_user(user_id, "home_user_id") | is_user(user_id, "away_user_id"))
    matches = user_match_totals(sides_u, day)
    if user_id is not None:
        matches = matches.where(is_user(user_id))
    joined = sessions.join(matches, "user_id", "full")
    ref_day = F.lit(day) if day is not None else (F.lit(as_of) if as_of else F.current_date())
    match_seconds = F.coalesce("match_seconds", F.lit(0).cast("long"))
    session_seconds = F.coalesce("_continuations", F.lit(0).cast("long")) * F.lit(ping_seconds)
    time_spent = match_seconds if day is not None else session_seconds
    return joined.select(
        "user_id",
        F.col("_p.country").alias("country"),
        F.col("_p.registration_local_datetime").alias("registration_local_datetime"),
        days_between(ref_day, "last_login").alias("days_since_last_login"),
        F.col("number_of_sessions").cast("long").alias("number_of_sessions"),
        time_spent.cast("long").alias("time_spent_in_game"),
        F.coalesce("home_points", F.lit(0).cast("long")).alias("total_points_won_home"),
        F.coalesce("away_points", F.lit(0).cast("long")).alias("total_points_won_away"),
        percent_of(match_seconds, session_seconds).alias(
            "match_time_as_percentage_of_total_game_time"
        ),
    ).select(*USER_REPORT_COLUMNS)


def user_report_range(
    stats: DataFrame, sides: DataFrame, first: dt.date, last: dt.date, ping_seconds: int = PING_SECONDS
) -> DataFrame:
    """The one-day user report widened to the UTC days ``first`` to ``last``.

    One row per user with a session start on or before ``last`` or a match that
    starts in the range; sessions, play and match measures are those of the
    range, and recency is measured to ``last``.
    """
    within = lambda ts: utc_day(ts).between(F.lit(first), F.lit(last))
    rows = _users(stats, None).where(up_to_day(last, _TS))
    sessions = rows.groupBy("user_id").agg(
        F.max(F.when(_new(), F.col(_TS))).alias("last_login"),
        F.count_if(_new() & within(_TS)).alias("number_of_sessions"),
        F.count_if(~_new() & within(_TS)).alias("_continuations"),
    )
    sessions = sessions.where(F.col("last_login").isNotNull()).join(_profiles(rows), "user_id", "left")
    joined = sessions.join(user_match_totals(sides.where(within("start_time"))), "user_id", "full")
    zero = F.lit(0).cast("long")
    return joined.select(
        "user_id",
        F.col("_p.country").alias("country"),
        F.col("_p.registration_local_datetime").alias("registration_local_datetime"),
        days_between(F.lit(last), "last_login").alias("days_since_last_login"),
        "number_of_sessions",
        F.coalesce("match_seconds", zero).alias("time_spent_in_game"),
        F.coalesce("home_points", zero).alias("total_points_won_home"),
        F.coalesce("away_points", zero).alias("total_points_won_away"),
        percent_of(F.coalesce("match_seconds", zero), F.col("_continuations") * F.lit(ping_seconds)).alias(
            "match_time_as_percentage_of_total_game_time"
        ),
    )


def _start_counts(starts: DataFrame, *keys: str | Column) -> DataFrame:
    """Active users (distinct non-null ids), sessions (null ids included) and
    the mean per user, where a null id counts as one user."""
    ids_with_null = F.count_distinct("user_id") + F.coalesce(
        F.max(F.col("user_id").isNull().cast("int")), F.lit(0)
    )
    agg = [
        F.count_distinct("user_id").alias("active_users"),
        F.count(F.lit(1)).alias("number_of_sessions"),
        ids_with_null.alias("_ids"),
    ]
    grouped = starts.groupBy(*keys).agg(*agg) if keys else starts.agg(*agg)
    return grouped.withColumn(
        "average_number_of_sessions",
        F.when(
            F.col("_ids") > 0, F.col("number_of_sessions").cast("double") / F.col("_ids")
        ).otherwise(F.lit(0.0)),
    ).drop("_ids")


def game_report(stats: DataFrame, sides: DataFrame, day: dt.date | None = None) -> DataFrame:
    """Game-level metrics for one UTC day or all time: active users, sessions,
    mean sessions per user and the ascending list of points leaders.

    At most one row, and none when no non-null user plays a match in scope,
    even if there were sessions. The session counts and the leader list are two
    one-row aggregates merged by a union and a final one-row aggregate, so no
    join is needed.
    """
    starts = stats.where(_new() & on_day(day, _TS))
    counts = _start_counts(starts).withColumn(
        "users_with_max_points", F.lit(None).cast("array<string>")
    )
    leaders = points_leaders(sides, day).agg(
        F.sort_array(F.collect_list("user_id")).alias("users_with_max_points")
    )
    merged = counts.unionByName(leaders, allowMissingColumns=True).agg(
        *[F.max(c).alias(c) for c in GAME_REPORT_COLUMNS]
    )
    return merged.where(F.size("users_with_max_points") > 0).select(*GAME_REPORT_COLUMNS)


def daily_session_activity(stats: DataFrame) -> DataFrame:
    """Per UTC day with a session start: active users, sessions and the mean,
    whether or not anyone played a match that day."""
    starts = stats.where(_new()).withColumn("day", utc_day(_TS))
    return _start_counts(starts, "day").select(
        "day", "active_users", "number_of_sessions", "average_number_of_sessions"
    )


def user_day_activity(stats: DataFrame, ping_seconds: int = PING_SECONDS) -> DataFrame:
    """Per non-null user and UTC day: session starts, continuation pings and
    counted session seconds."""
    return (
        _users(stats, None)
        .groupBy("user_id", utc_day(_TS).alias("day"))
        .agg(
            F.count_if(_new()).alias("session_starts"),
            F.count_if(~_new()).alias("continuation_pings"),
        )
        .withColumn(
            "session_seconds", (F.col("continuation_pings") * F.lit(ping_seconds)).cast("long")
        )
    )


def daily_game_reports(stats: DataFrame, sides: DataFrame) -> DataFrame:
    """The one-day game report of every day at once, in one pass.

    Leaders per day: per (day, user) points, the day's top by a grouped max
    joined back on the day (one row per day), then the day's sorted list. A day
    with leaders but without session starts has counts of 0.
    """
    counts = _start_counts(stats.where(_new()).withColumn("day", utc_day(_TS)), "day")
    points = (
        user_sides(sides)
        .withColumn("day", utc_day("start_time"))
        .groupBy("day", "user_id")
        .agg((F.sum("home_points") + F.sum("away_points")).alias("points"))
    )
    tops = points.groupBy("day").agg(F.max("points").alias("_top"))
    leaders = (
        points.join(tops, "day")
        .where(F.col("points") == F.col("_top"))
        .groupBy("day")
        .agg(F.sort_array(F.collect_list("user_id")).alias("users_with_max_points"))
    )
    return leaders.join(counts, "day", "left").fillna(0, counts.columns).select("day", *GAME_REPORT_COLUMNS)


def last_active_day(stats: DataFrame, sides: DataFrame) -> DataFrame:
    """The latest date of any ping or match start, as the only value."""
    days = stats.select(utc_day(_TS).alias("d")).unionByName(sides.select(utc_day("start_time").alias("d")))
    return days.agg(F.max("d"))


def daily_user_reports(
    stats: DataFrame, sides: DataFrame, ping_seconds: int = PING_SECONDS, last_day: dt.date | None = None
) -> DataFrame:
    """The one-day user report of every user for every day at once.

    Days run from the earliest to the latest date of any ping or match start, or to
    ``last_day`` where the rows are those of some users only.
    A user has a row on every day from their first session start on, and on
    the days of their matches. All measures are summed per (user, day) in one
    aggregation over the union of the day grid, the session counts and the
    match totals; the last login up to each day is then a running maximum over
    the user's days (at most one row per day per user).
    """
    users = _users(stats, None)
    per_day = users.groupBy("user_id", utc_day(_TS).alias("day")).agg(
        F.count_if(_new()).alias("_starts"), F.count_if(~_new()).alias("_continuations")
    )
    match_days = (
        user_sides(sides)
        .groupBy("user_id", utc_day("start_time").alias("day"))
        .agg(
            F.sum("match_seconds").alias("_match_seconds"),
            F.sum("home_points").alias("_home"),
            F.sum("away_points").alias("_away"),
        )
    )
    last_day = last_active_day(stats, sides).scalar() if last_day is None else F.lit(last_day)
    first_starts = per_day.where(F.col("_starts") > 0).groupBy("user_id").agg(
        F.min("day").alias("_first")
    )
    grid = first_starts.select("user_id", F.explode(F.sequence("_first", last_day)).alias("day"))
    zero = F.lit(0).cast("long")
    measures = ["_starts", "_continuations", "_match_seconds", "_home", "_away"]
    pieces = [
        grid.select("user_id", "day", *[zero.alias(m) for m in measures]),
        per_day.select(
            "user_id", "day", "_starts", "_continuations", zero.alias("_match_seconds"),
            zero.alias("_home"), zero.alias("_away"),
        ),
        match_days.select(
            "user_id", "day", zero.alias("_starts"), zero.alias("_continuations"),
            "_match_seconds", "_home", "_away",
        ),
    ]
    cells = (
        pieces[0].unionByName(pieces[1]).unionByName(pieces[2])
        .groupBy("user_id", "day")
        .agg(*[F.sum(m).cast("long").alias(m) for m in measures])
    )
    so_far = Window.partitionBy("user_id").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cells = cells.withColumn("_last", F.max(F.when(F.col("_starts") > 0, F.col("day"))).over(so_far))
    profiles = user_profile(stats).select("user_id", "country", "registration_local_datetime")
    active = F.col("_last").isNotNull()
    return cells.join(profiles, "user_id", "left").select(
        "day",
        "user_id",
        F.when(active, F.col("country")).alias("country"),
        F.when(active, F.col("registration_local_datetime")).alias("registration_local_datetime"),
        F.datediff("day", "_last").cast("int").alias("days_since_last_login"),
        F.when(active, F.col("_starts")).alias("number_of_sessions"),
        F.col("_match_seconds").alias("time_spent_in_game"),
        F.col("_home").alias("total_points_won_home"),
        F.col("_away").alias("total_points_won_away"),
        percent_of("_match_seconds", F.col("_continuations") * F.lit(ping_seconds)).alias(
            "match_time_as_percentage_of_total_game_time"
        ),
    )


__all__ = [
    "daily_game_reports",
    "daily_session_activity",
    "daily_user_reports",
    "game_report",
    "last_active_day",
    "sides_on_day",
    "user_day_activity",
    "user_profile",
    "user_report",
    "user_report_range",
    "user_session_summary",
]
