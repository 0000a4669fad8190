"""Where players are and how much they play: activity by the players' own days,
sessions by country, and who comes back after registering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions import local_wall_clock, utc_day
from matchday.operators.joins import left_join_non_null

# Size of a day's summary of its users: 2 ** 14 bytes, for a standard error of about 0.8 %.
SKETCH_BITS = 14


def home_countries(registrations: DataFrame) -> DataFrame:
    """(``user_id``, ``country``): the country of each user's first registration;
    of several at the same time the smallest, nulls last."""
    order = F.struct("registration_timestamp", F.col("country").isNull().alias("unknown"), "country")
    users = registrations.where(F.col("user_id").isNotNull()).groupBy("user_id")
    return users.agg(F.min(order)["country"].alias("country"))


def local_day_activity(sessionized: DataFrame, registrations: DataFrame, zones: DataFrame) -> DataFrame:
    """Active users and session starts for each day on the players' own clocks.

    A session counts on the date its start has in the zone of the player's home
    country. Sessions of players without a known zone share the null day.
    """
    starts = sessionized.where("is_new_session").select("user_id", "session_timestamp")
    homes = home_countries(registrations).join(zones.select("country", "timezone"), "country", "left").select("user_id", "timezone")
    day = F.to_date(local_wall_clock("session_timestamp", "timezone"))
    return (
        left_join_non_null(starts, homes, "user_id")
        .groupBy(day.alias("local_day"))
        .agg(F.count_distinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("number_of_sessions"))
    )


def session_length_by_country(sessions: DataFrame, registrations: DataFrame) -> DataFrame:
    """Sessions and counted play seconds for each home country, in total and
    per active user. Sessions are summed per user first, so a busy player
    joins as one row."""
    users = (
        sessions.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("play_seconds").alias("seconds"))
    )
    countries = (
        users.join(home_countries(registrations), "user_id", "left")
        .groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("active_users"),
            F.sum("sessions").alias("number_of_sessions"),
            F.sum("seconds").alias("play_seconds"),
        )
    )
    each = lambda total: F.col(total) / F.col("active_users")
    return countries.withColumns(
        {"sessions_per_user": each("number_of_sessions"), "play_seconds_per_user": each("play_seconds")}
    )


def retention_by_registration_day(sessionized: DataFrame, registrations: DataFrame) -> DataFrame:
    """For each registration day and number of days after it: registered users,
    those with a session start that day, and their share.

    There is a row for every day of the log from the first to the last session
    start, also if nobody played. Users count on the day of their first registration.
    """
    users = registrations.where(F.col("user_id").isNotNull()).groupBy("user_id")
    users = users.agg(utc_day(F.min("registration_timestamp")).alias("registration_day"))
    starts = sessionized.where(F.col("is_new_session") & F.col("user_id").isNotNull())
    played = starts.select("user_id", utc_day("session_timestamp").alias("day")).distinct()
    active = played.join(users, "user_id").groupBy("registration_day", "day").agg(F.count(F.lit(1)).alias("active_users"))
    span = sessionized.where("is_new_session").agg(
        F.struct(F.min(utc_day("session_timestamp")).alias("first"), F.max(utc_day("session_timestamp")).alias("last"))
    ).scalar()
    cohorts = users.groupBy("registration_day").agg(F.count(F.lit(1)).alias("registered_users")).withColumn("span", span)
    from_day = F.greatest("registration_day", F.col("span.first"))
    days = F.when(from_day <= F.col("span.last"), F.sequence(from_day, F.col("span.last")))
    grid = cohorts.select("registration_day", "registered_users", F.explode(days).alias("day"))
    return grid.join(active, ["registration_day", "day"], "left").select(
        "registration_day",
        F.datediff("day", "registration_day").alias("days_after"),
        "registered_users",
        F.coalesce("active_users", F.lit(0).cast("long")).alias("active_users"),
        (F.coalesce("active_users", F.lit(0)) / F.col("registered_users")).alias("retention"),
    )


def activity_by_country_device_day(sessionized: DataFrame, registrations: DataFrame) -> DataFrame:
    """Active users and session starts by country, device and day, with all subtotals.

    Country and device are those of a user's first registration. ``all_countries``,
    ``all_devices`` and ``all_days`` tell a subtotal from a null value. Users are reduced
    to one row for each of their days, and one of these is marked as the first, so every
    subtotal counts its users as rows in a single pass and nothing is made distinct again.
    """
    values = ["registration_timestamp", "country", "device_os"]
    order = F.struct(*(x for v in values for x in (F.col(v).isNull().alias(f"no_{v}"), F.col(v))))
    homes = registrations.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.min(order).alias("home"))
    starts = sessionized.where("is_new_session").groupBy("user_id", utc_day("session_timestamp").alias("day")).agg(F.count(F.lit(1)).alias("starts"))
    first = F.col("day") == F.min("day").over(Window.partitionBy("user_id"))
    rows = left_join_non_null(starts.withColumn("first", first), homes, "user_id")
    rows = rows.select("home.country", "home.device_os", "day", "starts", "first", F.col("user_id").isNotNull().alias("known"))

    all_days = F.grouping("day") == 1
    users = lambda known: F.when(all_days, F.count_if(F.col("first") & known)).otherwise(F.count_if(known))
    return rows.cube("country", "device_os", "day").agg(
        (F.grouping("country") == 1).alias("all_countries"),
        (F.grouping("device_os") == 1).alias("all_devices"),
        all_days.alias("all_days"),
        users(F.col("known")).alias("active_users"),
        F.sum("starts").alias("number_of_sessions"),
        (F.sum("starts") / users(F.lit(True))).alias("average_number_of_sessions"),
    ).where("number_of_sessions > 0")


def daily_user_sketches(sessionized: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """(``day``, ``users``): for each day a mergeable summary (HyperLogLog) of the users who started a
    session. Its size has a fixed limit, however many users play."""
    starts = sessionized.where(F.col("is_new_session") & F.col("user_id").isNotNull())
    return starts.groupBy(utc_day("session_timestamp").alias("day")).agg(F.hll_sketch_agg("user_id", bits).alias("users"))


def active_users_between(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row with ``active_users``: the estimated distinct users of the days ``first`` to
    ``last``, both included, from their daily summaries alone."""
    within = sketches.where(F.col("day").between(F.lit(first), F.lit(last)))
    return within.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("users")), F.lit(0)).cast("double").alias("active_users"))


def rolling_active_users(sketches: DataFrame) -> DataFrame:
    """For each day with a summary: estimated distinct users of that day, and of the 7 and 28
    days that end with it. Each summary is merged into the periods it belongs to."""
    spread = sketches.select(F.explode(F.sequence(F.lit(0), F.lit(27))).alias("ago"), "day", "users")
    spread = spread.withColumn("day", F.date_add("day", F.col("ago")))
    users = lambda days: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < days, F.col("users")))).cast("double")
    periods = spread.groupBy("day").agg(
        F.min("ago").alias("latest"), users(1).alias("daily_users"), users(7).alias("weekly_users"), users(28).alias("four_week_users")
    )
    return periods.where("latest = 0").drop("latest")
