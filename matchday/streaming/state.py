"""Exact streaming: each micro-batch is merged into a stored event log, and what
follows from the events it changed is recomputed and stored.

The number of a batch is the version under which its changes are stored, so a batch
that runs again after a failure ends as after one clean run: no event is lost
or counted twice. Whatever arrives, however late, the results are those of
the batch jobs over all events so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchday.functions import group_key, seconds_between, utc_day
from matchday.operators.curation import curate_matches, curate_session_pings
from matchday.operators.matches import with_match_duration, with_match_points
from matchday.operators.sessions import session_table, sessionize_pings
from matchday.plans.pipelines import CuratedTables, SessionStatsTable, touched_users
from matchday.schemas import EVENT, MATCH, MATCH_END, MATCH_START, MATCH_STATS_COLUMNS
from matchday.sources.versioned import EventLog, VersionedRows, VersionedTable

SESSION_COLUMNS = ["user_id", "session_start", "session_end", "pings"]


class PairStore:
    """Scored pairs of match starts and ends, each written once, when it completes.

    A changed event is paired with the match events around it. If it replaces an earlier
    copy, the pairs written before for that event no longer count.
    """

    def __init__(self, spark: SparkSession, root: str, max_gap_seconds: int | None):
        self.max_gap = max_gap_seconds
        pairs = self._paired(spark.createDataFrame([], EVENT), spark.createDataFrame([], "event_id long"))
        self.pairs = VersionedRows(spark, f"{root}/pairs", pairs.schema)
        self.replaced = VersionedRows(spark, f"{root}/replaced", StructType([EVENT["event_id"]]))

    def _paired(self, events: DataFrame, changed: DataFrame) -> DataFrame:
        """The pairs that a changed event takes part in."""
        matches = curate_matches(events).where(F.col("match_id").isNotNull()).join(changed.select("event_id", F.lit(True).alias("new")), "event_id", "left")
        starts = matches.where(F.col("match_status") == MATCH_START).select(
            "match_id", "home_user_id", "away_user_id", F.col("match_timestamp").alias("start_time"), F.col("event_id").alias("start_id"), F.col("new").alias("new_start")
        )
        ends = matches.where(F.col("match_status") == MATCH_END).select(
            "match_id", "home_goals_scored", "away_goals_scored", F.col("match_timestamp").alias("end_time"), F.col("event_id").alias("end_id"), F.col("new").alias("new_end")
        )
        pairs = starts.join(ends, "match_id").where("new_start or new_end")
        if self.max_gap is not None:
            pairs = pairs.where(F.abs(seconds_between("end_time", "start_time")) <= self.max_gap)
        return with_match_points(with_match_duration(pairs)).select(*MATCH_STATS_COLUMNS, "start_id", "end_id")

    def refresh(self, log: EventLog, changes: DataFrame, version: int) -> None:
        changed = changes.where(F.col("event_type") == MATCH).select("event_id")
        self.pairs.write(self._paired(log.matches_near(changes, self.max_gap), changed), version)
        self.replaced.write(changes.where(F.col("replaced.event_type") == MATCH), version)

    def rows(self) -> DataFrame:
        pairs, replaced = self.pairs.rows(), self.replaced.rows().groupBy("event_id").agg(F.max("version").alias("_since"))
        for event in ("start_id", "end_id"):
            later = (F.col(event) == F.col("event_id")) & (F.col("version") < F.col("_since"))
            pairs = pairs.join(replaced, later, "left_anti")
        return pairs.select(*MATCH_STATS_COLUMNS)


class TelemetryStream:
    """A ``foreachBatch`` target that keeps a cleaned event log under ``root``
    and, as asked for, the three curated datasets (``datasets``), the session fact (``facts``),
    the sessions (``sessions``), the activity of each day (``days``, needs ``sessions``) and the
    scored pairs of matches (``matches``).

    With ``max_pair_gap_seconds``, a start and an end pair only if they are at
    most that far apart, and a batch reads only the match events of nearby days.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        timezones: DataFrame | None = None,
        datasets: bool = False,
        facts: bool = False,
        sessions: bool = False,
        days: bool = False,
        matches: bool = False,
        gap_seconds: int = 60,
        max_pair_gap_seconds: int | None = None,
    ):
        self.gap_seconds = gap_seconds
        root = root.rstrip("/")
        also = (("players",) if facts or sessions else ()) + (("matches",) if matches else ())
        self.log = EventLog(spark, f"{root}/log", also)
        nothing = self._sessions(spark.createDataFrame([], EVENT))
        self.datasets = CuratedTables(spark, f"{root}/curated") if datasets else None
        self.fact = SessionStatsTable(spark, f"{root}/user_session_stats", timezones, gap_seconds) if facts else None
        self.session_store = VersionedTable(spark, f"{root}/sessions", nothing.schema, "_g") if sessions else None
        self.day_store = VersionedTable(spark, f"{root}/days", self._activity(nothing).schema, "day") if days else None
        self.pair_store = PairStore(spark, f"{root}/matches", max_pair_gap_seconds) if matches else None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        changes = self.log.merge(batch, batch_id)
        if changes.isEmpty():
            return
        if self.datasets:
            self.datasets.refresh(changes, batch_id)
        if self.fact:
            self.fact.refresh(self.log.players_of(changes), changes, batch_id)
        if self.session_store:
            users = touched_users(changes)
            known = None if self.session_store.empty_before(batch_id) else users  # at first, all users are new
            self.session_store.replace(users, self._sessions(self.log.players_of(changes), known), batch_id)
            if self.day_store:
                self._refresh_days(users, batch_id)
        if self.pair_store:
            self.pair_store.refresh(self.log, changes, batch_id)

    def _sessions(self, events: DataFrame, users: DataFrame | None = None) -> DataFrame:
        pings = curate_session_pings(events).where(F.col("user_id").isNotNull())
        if users is not None:
            pings = pings.withColumn("_g", group_key()).join(users, "_g", "left_semi").drop("_g")
        return session_table(sessionize_pings(pings, self.gap_seconds)).select(*SESSION_COLUMNS, group_key().alias("_g"))

    def _refresh_days(self, users: DataFrame, version: int) -> None:
        """Writes again the days on which a session of the users starts or started before this version."""
        day = utc_day("session_start").alias("day")
        sessions = self.session_store.rows()
        if self.day_store.empty_before(version):
            return self.day_store.replace(sessions.select(day), self._activity(sessions), version)
        touched = self.session_store.rows(before=version).unionByName(sessions).join(users, "_g", "left_semi").select(day).distinct()
        self.day_store.replace(touched, self._activity(sessions.withColumn("day", day).join(touched, "day", "left_semi")), version)

    @staticmethod
    def _activity(sessions: DataFrame) -> DataFrame:
        days = sessions.groupBy(utc_day("session_start").alias("day")).agg(
            F.count_distinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("sessions")
        )
        return days.withColumn("average_sessions", F.col("sessions") / F.col("active_users"))

    # Results ------------------------------------------------------------

    def curated(self, kind: str) -> DataFrame:
        return self.datasets.tables[kind].rows()

    def curated_counts(self) -> DataFrame:
        """Rows of each curated dataset, those without rows included."""
        return self.datasets.row_counts()

    def sessions(self) -> DataFrame:
        return self.session_store.rows().select(*SESSION_COLUMNS)

    def daily_activity(self) -> DataFrame:
        return self.day_store.rows()

    def pairs(self) -> DataFrame:
        return self.pair_store.rows()

    def standings(self) -> DataFrame:
        """League points of every user over all stored pairs."""
        side = lambda who: F.struct(
            F.col(f"{who}_user_id").alias("user_id"), F.coalesce(f"{who}_user_points", F.lit(0)).alias("points")
        )
        sides = self.pairs().select(F.inline(F.array(side("home"), side("away")))).where(F.col("user_id").isNotNull())
        return sides.groupBy("user_id").agg(F.sum("points").cast("long").alias("total_points_won"))
