"""Report requests: validate the options users typed into the report tool and
answer all valid requests in one batch.

Reports are computed once for every day (and once for all time), never one
query per request, and requests for the same report share its rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.plans.reports import daily_game_reports, daily_user_reports, game_report, user_report
from matchday.schemas import GAME_REPORT_COLUMNS, USER_REPORT_COLUMNS

USER_LEVEL = "user-level"
GAME_LEVEL = "game-level"
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def validate_report_requests(requests: DataFrame) -> DataFrame:
    """Typed parameters and a status per request.

    ``api`` must equal ``user-level`` or ``game-level`` exactly. ``report_day``
    must read ``YYYY-MM-DD`` with no blanks and be a real calendar date; a null
    date means all time. The status is ``bad_api``, else ``bad_date``, else
    ``ok``; ``report_day`` is set only when the status is ``ok``. The user id
    is kept as typed (null means all users).
    """
    api = F.when(F.col("api").isin(USER_LEVEL, GAME_LEVEL), F.col("api"))
    raw_date = F.col("report_date")
    parsed = F.when(
        raw_date.rlike(_DATE_SHAPE), F.try_to_date(raw_date, "yyyy-MM-dd")
    )
    status = (
        F.when(api.isNull(), F.lit("bad_api"))
        .when(raw_date.isNotNull() & parsed.isNull(), F.lit("bad_date"))
        .otherwise(F.lit("ok"))
    )
    return requests.select(
        "request_id",
        api.alias("api"),
        "user_id",
        F.when(status == "ok", parsed).alias("report_day"),
        status.alias("status"),
    )


REPORT_KEY = ["api", "report_day", "as_of", "requested_user_id"]
ANSWER_COLUMNS = ["request_id", "report_id", *REPORT_KEY, *dict.fromkeys(USER_REPORT_COLUMNS + GAME_REPORT_COLUMNS)]


def requested_reports(validated: DataFrame, requested_at: DataFrame | None = None) -> DataFrame:
    """Each valid request with the key of the report it asks for.

    ``report_id`` names the key: the kind of report, then its day or the date up to
    which it looks back, then the user if it is about one. Game reports are
    never about one user. Only reports over all time have an ``as_of``: the UTC date of
    ``requested_at`` in the raw request table, or today without that table.
    """
    ok = validated.where(F.col("status") == "ok")
    if requested_at is not None:
        ok = ok.join(requested_at.select("request_id", F.to_date("requested_at").alias("_asked")), "request_id", "left")
    else:
        ok = ok.withColumn("_asked", F.current_date())
    user_level = F.col("api") == USER_LEVEL
    keyed = ok.select(
        "request_id",
        "api",
        "report_day",
        F.when(user_level & F.col("report_day").isNull(), F.col("_asked")).alias("as_of"),
        F.when(user_level, F.col("user_id")).alias("requested_user_id"),
    )
    scope = F.coalesce(F.col("report_day").cast("string"), F.concat(F.lit("until "), F.col("as_of").cast("string")), F.lit("all time"))
    return keyed.select("request_id", F.concat_ws("/", "api", scope, "requested_user_id").alias("report_id"), *REPORT_KEY)


def answer_report_requests(
    validated: DataFrame, stats: DataFrame, sides: DataFrame, requested_at: DataFrame | None = None
) -> DataFrame:
    """All valid requests, and each report that any of them asks for, once.

    A row with a ``request_id`` is a request; its ``report_id`` leads to the rows of
    its report, which have no ``request_id``. So the result grows with the requests
    plus the reports. A report is one user's row, every user's rows or the game's row, for a
    day or for all time; a report about nothing has no rows.
    """
    asked = requested_reports(validated, requested_at)
    wanted = asked.drop("request_id").distinct()

    # The reports of all days, and those over all time under a null day. Recency over all time is
    # measured to a fixed date and moved to the date of each report after the join.
    epoch = dt.date(1970, 1, 1)
    no_day = F.lit(None).cast("date").alias("_day")
    user_rows = daily_user_reports(stats, sides).withColumnRenamed("day", "_day")
    user_rows = user_rows.unionByName(user_report(stats, sides, as_of=epoch).select("*", no_day))
    game_rows = daily_game_reports(stats, sides).withColumnRenamed("day", "_day")
    game_rows = game_rows.unionByName(game_report(stats, sides).select("*", no_day))

    same_day = F.col("report_day").eqNullSafe(F.col("_day"))
    about_users, about_one = F.col("api") == USER_LEVEL, F.col("requested_user_id").isNotNull()
    one = wanted.where(about_users & about_one).join(user_rows, same_day & (F.col("requested_user_id") == F.col("user_id")))
    every = wanted.where(about_users & ~about_one).join(user_rows, same_day)
    moved = F.col("days_since_last_login") + F.coalesce(F.datediff("as_of", F.lit(epoch)), F.lit(0))
    users = one.unionByName(every).withColumn("days_since_last_login", moved.cast("int"))
    games = wanted.where(F.col("api") == GAME_LEVEL).join(game_rows, same_day)
    answers = asked.unionByName(users.drop("_day"), allowMissingColumns=True)
    return answers.unionByName(games.drop("_day"), allowMissingColumns=True).select(*ANSWER_COLUMNS)
