"""Schemas of the raw event log and of the curated tables.

The raw schema is fixed: every event kind shares one envelope, and the payload
struct carries the fields of all three kinds, of which only those of the
event's own kind are set.
"""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_DATA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("device_os", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("match_id", T.StringType()),
        T.StructField("home_user_id", T.StringType()),
        T.StructField("away_user_id", T.StringType()),
        T.StructField("home_goals_scored", T.IntegerType()),
        T.StructField("away_goals_scored", T.IntegerType()),
    ]
)

# The envelope as events are cleaned and merged: no top-level status label.
EVENT = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_data", EVENT_DATA),
    ]
)

# The stored log also keeps the sender's own match label, which no job trusts.
RAW_EVENT = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("match_status", T.StringType()),
        T.StructField("event_data", EVENT_DATA),
    ]
)

TIMEZONES = T.StructType(
    [T.StructField("country", T.StringType()), T.StructField("timezone", T.StringType())]
)

REGISTRATION = "registration"
SESSION_PING = "session_ping"
MATCH = "match"
EVENT_KINDS = (REGISTRATION, SESSION_PING, MATCH)

MATCH_START = "match_start"
MATCH_END = "match_end"

SESSION_STATS_COLUMNS = [
    "user_id",
    "event_id",
    "type",
    "session_timestamp",
    "country",
    "registration_timestamp",
    "timezone",
    "registration_local_datetime",
    "previous_session_timestamp",
    "time_diff",
    "session_duration",
    "is_new_session",
]

MATCH_STATS_COLUMNS = [
    "match_id",
    "home_user_id",
    "away_user_id",
    "start_time",
    "home_goals_scored",
    "away_goals_scored",
    "end_time",
    "match_duration",
    "home_user_points",
    "away_user_points",
]

USER_REPORT_COLUMNS = [
    "user_id",
    "country",
    "registration_local_datetime",
    "days_since_last_login",
    "number_of_sessions",
    "time_spent_in_game",
    "total_points_won_home",
    "total_points_won_away",
    "match_time_as_percentage_of_total_game_time",
]

GAME_REPORT_COLUMNS = [
    "active_users",
    "number_of_sessions",
    "average_number_of_sessions",
    "users_with_max_points",
]
