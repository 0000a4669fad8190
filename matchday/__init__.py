"""matchday: Spark jobs for the telemetry of an online football-manager game.

Raw events (registrations, session pings, match events) are cleaned and
curated, turned into a per-ping session fact and a scored match fact, and
summarised into user-level and game-level reports, for one UTC day or for all
time. Every step is a DataFrame function built from Spark's own expressions.
"""

__version__ = "0.1.0"
