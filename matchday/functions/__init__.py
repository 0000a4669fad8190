"""Column expressions shared by the operators: each metric is defined once."""

from matchday.functions.columns import (
    days_between,
    event_time,
    group_key,
    is_user,
    league_points,
    local_wall_clock,
    match_status_of,
    on_day,
    percent_of,
    seconds_between,
    session_start,
    up_to_day,
    utc_day,
)

__all__ = [
    "days_between",
    "event_time",
    "group_key",
    "is_user",
    "league_points",
    "local_wall_clock",
    "match_status_of",
    "on_day",
    "percent_of",
    "seconds_between",
    "session_start",
    "up_to_day",
    "utc_day",
]
