"""Scalar column expressions, all built from Spark's own functions.

Everything here stays inside whole-stage code generation: no Python runs per
row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchday.schemas import MATCH_END, MATCH_START


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(epoch_seconds: Column | str = "event_timestamp") -> Column:
    """Whole epoch seconds as a UTC instant."""
    return F.timestamp_seconds(_col(epoch_seconds))


def utc_day(ts: Column | str) -> Column:
    """Calendar date of an instant on the UTC clock.

    Jobs pin the session zone to UTC, so ``to_date`` cuts days at UTC midnight.
    """
    return F.to_date(_col(ts))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``; negative if reversed."""
    return F.unix_seconds(_col(later)) - F.unix_seconds(_col(earlier))


def match_status_of(home_goals: Column | str, away_goals: Column | str) -> Column:
    """A match event with no score at all is a start; any score makes it an end."""
    return F.when(
        _col(home_goals).isNull() & _col(away_goals).isNull(), F.lit(MATCH_START)
    ).otherwise(F.lit(MATCH_END))


def league_points(own_goals: Column | str, other_goals: Column | str) -> Column:
    """3 for a win, 1 for a draw, 0 for a loss; null if either score is missing."""
    own, other = _col(own_goals), _col(other_goals)
    return (
        F.when(own > other, F.lit(3))
        .when(own == other, F.lit(1))
        .when(own < other, F.lit(0))
        .cast("int")
    )


def local_wall_clock(ts: Column | str, zone: Column | str) -> Column:
    """An instant as wall-clock time (``timestamp_ntz``) in a per-row IANA zone.

    The instant is first read on the session clock and then moved from the
    session zone to the target zone, so the result does not depend on the
    session zone. A null zone gives null; a zone name unknown to the JVM's
    time-zone rules raises, as a bad dimension row should.
    """
    return F.convert_timezone(None, _col(zone), _col(ts).cast("timestamp_ntz"))


def days_between(later_day: Column | str, earlier_ts: Column | str) -> Column:
    """Calendar days from the UTC date of ``earlier_ts`` to ``later_day``."""
    return F.datediff(_col(later_day), F.to_date(_col(earlier_ts))).cast("int")


def percent_of(part: Column | str, whole: Column | str) -> Column:
    """``part / whole * 100`` in double precision; 0 when ``whole`` is 0 or null."""
    ratio = F.try_divide(_col(part).cast("double"), _col(whole).cast("double"))
    return F.coalesce(ratio * F.lit(100.0), F.lit(0.0))


def group_key(user_id: Column | str = "user_id") -> Column:
    """A never-null text key that keeps null user ids as one group of their own.

    Used where a null group must take part in plain equi-joins and share a hash
    partitioning with a window: the prefix keeps the mapping one-to-one.
    """
    u = _col(user_id)
    return F.when(u.isNull(), F.lit("-")).otherwise(F.concat(F.lit("+"), u))


def is_user(user_id, column: Column | str = "user_id") -> Column:
    """Rows of one user, compared exactly; the id is a value, never query
    text."""
    return _col(column) == F.lit(user_id)


def on_day(day, ts: Column | str) -> Column:
    """Rows whose instant falls on a UTC day (``True`` for ``None``: all time)."""
    return F.lit(True) if day is None else utc_day(ts) == F.lit(day)


def up_to_day(day, ts: Column | str) -> Column:
    """Rows on or before a UTC day (``True`` for ``None``: all time)."""
    return F.lit(True) if day is None else utc_day(ts) <= F.lit(day)


def session_start(flag: Column | str = "is_new_session") -> Column:
    """Ping rows that start a session; ``~session_start()`` are continuations."""
    return _col(flag)
