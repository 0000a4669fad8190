"""Sessions: pings enriched with registrations and cut into sessions by the
gap between consecutive pings.

Ordering a user's pings needs every ping of that user in sequence, which a
window partitioned by user would put in one task; a load-test account alone
can hold a large share of all pings. So pings are cut into time chunks per
user (``chunk_seconds``), ordered within each chunk, and stitched together
with a small per-chunk summary that carries the last time of the previous
chunk forward. Equal timestamps always share a chunk. The largest task is
then one user's pings within one chunk, whatever the user's total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.functions import group_key, local_wall_clock, seconds_between
from matchday.operators.joins import left_join_non_null
from matchday.schemas import SESSION_STATS_COLUMNS

GAP_SECONDS = 60
PING_SECONDS = 60
CHUNK_SECONDS = 3600
# A (user, chunk) with more pings than this is cut into finer time slices.
CHUNK_ROWS = 1_000_000

_TS = "session_timestamp"


def registrations_with_timezone(registrations: DataFrame, timezones: DataFrame) -> DataFrame:
    """Each registration with its country's zone and its local wall-clock time.

    Countries match exactly (case and blanks matter); an unknown country keeps
    its row with a null zone and local time. The zone table is a small
    dimension, which Spark broadcasts when its measured size is under the
    broadcast threshold.
    """
    return _with_local_time(registrations, timezones).select(
        "event_id",
        "user_id",
        "country",
        "registration_timestamp",
        "timezone",
        "registration_local_datetime",
    )


def _with_local_time(registrations: DataFrame, timezones: DataFrame) -> DataFrame:
    zones = timezones.select("country", "timezone")
    local = local_wall_clock("registration_timestamp", "timezone")
    return registrations.join(zones, "country", "left").withColumn("registration_local_datetime", local)


def pings_with_registration(pings: DataFrame, registrations_tz: DataFrame) -> DataFrame:
    """Every ping with every registration of its (non-null) user; pings of
    unregistered or null users keep one row with null registration columns."""
    regs = registrations_tz.select(
        "user_id", "country", "registration_timestamp", "timezone", "registration_local_datetime"
    )
    return left_join_non_null(pings, regs, "user_id").select(
        "user_id",
        "event_id",
        "type",
        _TS,
        "country",
        "registration_timestamp",
        "timezone",
        "registration_local_datetime",
    )


def pings_with_registration_in_force(pings: DataFrame, registrations: DataFrame, timezones: DataFrame) -> DataFrame:
    """Every ping once, with the registration in force at that moment: its user's latest
    one up to then, of several at the same time the one with the largest event id.

    Pings before the first registration, of unregistered and of null users keep null
    registration columns. Each registration holds from its time to that of the next one, so a
    ping meets at most one; only registrations are put in order, and a
    user with very many pings is an ordinary skewed join, which adaptive execution splits.
    """
    columns = ["country", "device_os", "registration_timestamp", "timezone", "registration_local_datetime"]
    by_user = Window.partitionBy("user_id").orderBy("registration_timestamp", "event_id")
    held = _with_local_time(registrations.where(F.col("user_id").isNotNull()), timezones)
    held = held.withColumn("_until", F.lead("registration_timestamp").over(by_user)).select("user_id", *columns, "_until")
    own = pings.select("event_id", "user_id", "type", _TS)
    known, held = own.where(F.col("user_id").isNotNull()).alias("p"), held.alias("r")
    in_force = (F.col(_TS) >= F.col("registration_timestamp")) & (F.col("_until").isNull() | (F.col(_TS) < F.col("_until")))
    joined = known.join(held, (F.col("p.user_id") == F.col("r.user_id")) & in_force, "left").select("p.*", *columns)
    return joined.unionByName(own.where(F.col("user_id").isNull()), allowMissingColumns=True)


def _chunked(
    pings: DataFrame, chunk_seconds: int, chunk_rows: int = CHUNK_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Cut each user's pings into time chunks; returns the pings with a group
    key ``_g`` and a chunk number ``_c`` that grows with time within a user,
    and one summary row per chunk (``_first`` and ``_last`` ping time).

    Chunks are ``chunk_seconds`` wide, except that a (user, chunk) holding
    more than ``chunk_rows`` pings is cut into slices of
    ``chunk_seconds * chunk_rows / count`` seconds (at least one second), so
    even a user sending a third of all pings is spread over many tasks. Large
    counts are estimated from one ping in ``chunk_rows / 1000``: they only decide
    how the work is dealt out, and any slices give the same sessions. There are at most
    (pings / ``chunk_rows``) hot chunks, so their list is broadcast.

    The pings are dealt by chunk once, for the summary and for all later steps
    per chunk. The user id is not moved, as ``_g`` holds it.
    """
    secs = F.unix_seconds(_TS)
    base = pings.withColumn("_g", group_key("user_id")).drop("user_id").withColumn(
        "_coarse", F.floor(secs / F.lit(chunk_seconds))
    )
    one_in = max(1, chunk_rows // 1000)
    counted = base if one_in == 1 else base.where(F.pmod(F.xxhash64("event_id"), F.lit(one_in)) == 0)
    count = F.col("_n") * F.lit(one_in)
    hot = counted.groupBy("_g", "_coarse").agg(F.count(F.lit(1)).alias("_n")).where(count > F.lit(chunk_rows)).select(
        "_g",
        "_coarse",
        F.greatest(F.lit(1), F.floor(F.lit(chunk_seconds * chunk_rows) / count)).alias("_w"),
    )
    offset = secs - F.col("_coarse") * F.lit(chunk_seconds)
    fine = F.when(F.col("_w").isNull(), F.lit(0)).otherwise(F.floor(offset / F.col("_w")))
    chunked = (
        base.join(F.broadcast(hot), ["_g", "_coarse"], "left")
        .withColumn("_c", F.col("_coarse") * F.lit(chunk_seconds) + fine)
        .drop("_coarse", "_w")
        .where(F.col("_c").isNotNull())
        .repartition("_g", "_c")
    )
    # With all columns in use here too, Spark sees that both need the same shuffle and runs it once.
    used = F.expr(f"count({', '.join(c for c in pings.columns if c not in ('user_id', _TS))})")
    summary = chunked.groupBy("_g", "_c").agg(F.min(_TS).alias("_first"), F.max(_TS).alias("_last"), used.alias("_used"))
    return chunked.withColumn("user_id", _user_of()), summary.where(F.col("_used") >= 0).drop("_used")


def _user_of(group: str = "_g") -> Column:
    """The user id that :func:`~matchday.functions.group_key` made a key of."""
    return F.when(F.col(group) != "-", F.substring(group, 2, 2**31 - 1))


def _chunk_carry(per_chunk: DataFrame) -> DataFrame:
    """Per (user, chunk): the last ping time of the user's previous non-empty
    chunk, and the user's first ping time. One row per chunk, so even a hot
    user has at most (time span / slice width) rows here."""
    by_user = Window.partitionBy("_g")
    return per_chunk.select(
        "_g",
        "_c",
        F.lag("_last").over(by_user.orderBy("_c")).alias("_carry"),
        F.min("_first").over(by_user).alias("_user_first"),
    )


def sequence_pings(
    pings: DataFrame,
    gap_seconds: int = GAP_SECONDS,
    chunk_seconds: int = CHUNK_SECONDS,
    chunk_rows: int = CHUNK_ROWS,
    per_user: DataFrame | None = None,
) -> DataFrame:
    """Per ping, in (time, event id) order within its user (null users are
    one group): the previous ping's time, the whole seconds since it, the
    running ``session_duration`` (seconds since the user's first ping, null on
    a first ping with no same-second partner) and ``is_new_session`` (first
    ping, or a gap over ``gap_seconds``). The ping type is ignored, and kept if there is one.

    Keeps the chunk columns ``_g`` and ``_c`` for later per-chunk steps. The
    columns of ``per_user`` (one row per ``_g``) are added: they join the small
    chunk table and reach the pings with it, so pings are never dealt by user.
    """
    kind = [c for c in pings.columns if c == "type"]
    chunked, per_chunk = _chunked(pings.select("event_id", "user_id", *kind, _TS), chunk_seconds, chunk_rows)
    carry, added = _chunk_carry(per_chunk), []
    if per_user is not None:
        carry, added = carry.join(per_user, "_g", "left"), [c for c in per_user.columns if c != "_g"]
    joined = chunked.join(carry, ["_g", "_c"])
    w = Window.partitionBy("_g", "_c").orderBy(_TS, "event_id")
    ts = F.col(_TS)
    prev = F.coalesce(F.lag(ts).over(w), F.col("_carry"))
    with_prev = joined.withColumn("previous_session_timestamp", prev).withColumn(
        "_tie_next", F.coalesce(F.lead(ts).over(w) == ts, F.lit(False))
    )
    diff = seconds_between(_TS, "previous_session_timestamp")
    first = F.col("previous_session_timestamp").isNull()
    return with_prev.select(
        "event_id",
        "user_id",
        *kind,
        _TS,
        "previous_session_timestamp",
        diff.alias("time_diff"),
        F.when(first, F.when(F.col("_tie_next"), F.lit(0).cast("long")))
        .otherwise(seconds_between(_TS, "_user_first"))
        .alias("session_duration"),
        (first | (diff > F.lit(gap_seconds))).alias("is_new_session"),
        "_g",
        "_c",
        *added,
    )


def number_sessions(sequenced: DataFrame) -> DataFrame:
    """Adds ``session_number``: the running count of session starts in the
    user's order, so a user's first session is 1. Counted inside each chunk,
    plus the starts of all earlier chunks of the user."""
    w = (
        Window.partitionBy("_g", "_c")
        .orderBy(_TS, "event_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = sequenced.withColumn("_in_chunk", F.count_if("is_new_session").over(w))
    per_chunk = sequenced.groupBy("_g", "_c").agg(F.count_if("is_new_session").alias("_n"))
    earlier = Window.partitionBy("_g").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(
        "_g", "_c", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    return running.join(offsets, ["_g", "_c"]).withColumn(
        "session_number", (F.col("_before") + F.col("_in_chunk")).cast("long")
    )


def sessionize_pings(
    pings: DataFrame,
    gap_seconds: int = GAP_SECONDS,
    chunk_seconds: int = CHUNK_SECONDS,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Pings alone cut into numbered sessions by the gap rule."""
    return number_sessions(sequence_pings(pings.drop("type"), gap_seconds, chunk_seconds, chunk_rows)).select(
        "event_id",
        "user_id",
        _TS,
        "previous_session_timestamp",
        "time_diff",
        "is_new_session",
        "session_number",
    )


def session_table(sessionized: DataFrame, ping_seconds: int = PING_SECONDS) -> DataFrame:
    """One row per (user, session number): start, end, pings, counted play
    seconds (``ping_seconds`` per ping after the first) and the real span."""
    return (
        sessionized.groupBy("user_id", "session_number")
        .agg(
            F.min(_TS).alias("session_start"),
            F.max(_TS).alias("session_end"),
            F.count(F.lit(1)).alias("pings"),
        )
        .select(
            "user_id",
            "session_number",
            "session_start",
            "session_end",
            "pings",
            ((F.col("pings") - 1) * F.lit(ping_seconds)).cast("long").alias("play_seconds"),
            seconds_between("session_end", "session_start").alias("span_seconds"),
        )
    )


def build_user_session_stats(
    pings: DataFrame,
    registrations: DataFrame,
    timezones: DataFrame,
    gap_seconds: int = GAP_SECONDS,
    chunk_seconds: int = CHUNK_SECONDS,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """The per-ping fact: pings with registration and local time, gap to the
    previous row, running duration and new-session flag.

    A user registered k times has each ping k times, ordered by (time, event
    id, registration time, country). Sequencing the pings alone and then
    joining registrations gives the same values: the first copy of a ping
    keeps the ping's own gap, every later copy follows a copy of the same ping
    (gap 0, not a new session), and the running duration of a user with
    several registrations is 0 rather than null on the first ping.
    """
    copy = F.struct("registration_timestamp", "country", "event_id", "timezone", "registration_local_datetime")
    copies = (
        registrations_with_timezone(registrations, timezones)
        .where(F.col("user_id").isNotNull())
        .groupBy(group_key("user_id").alias("_g"))
        .agg(F.sort_array(F.collect_list(copy)).alias("_copies"))
    )
    sequenced = sequence_pings(pings, gap_seconds, chunk_seconds, chunk_rows, per_user=copies)
    joined = sequenced.select("*", F.posexplode_outer("_copies").alias("_place", "_copy"))
    later = F.coalesce(F.col("_place") > 0, F.lit(False))
    several = F.coalesce(F.size("_copies") >= 2, F.lit(False))
    return joined.select(
        "user_id",
        "event_id",
        "type",
        _TS,
        "_copy.country",
        "_copy.registration_timestamp",
        "_copy.timezone",
        "_copy.registration_local_datetime",
        F.when(later, F.col(_TS))
        .otherwise(F.col("previous_session_timestamp"))
        .alias("previous_session_timestamp"),
        F.when(later, F.lit(0).cast("long")).otherwise(F.col("time_diff")).alias("time_diff"),
        F.when(several, F.coalesce("session_duration", F.lit(0).cast("long")))
        .otherwise(F.col("session_duration"))
        .alias("session_duration"),
        F.when(later, F.lit(False)).otherwise(F.col("is_new_session")).alias("is_new_session"),
    ).select(*SESSION_STATS_COLUMNS)
