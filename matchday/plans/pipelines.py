"""Jobs that store their results: curated datasets, the event log kept up to
date by upserts, the session fact refreshed per touched user, fact tables
published to a database, and daily reports partitioned by day.

Every writer takes its target paths or connection settings as arguments.
Intermediate results that must survive lost executors are written as
datasets under the shared scratch folder, never kept on a local disk.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchday.functions import group_key, utc_day
from matchday.operators.cleaning import clean_events
from matchday.operators.curation import CURATORS, TIME_COLUMN, curate_registrations, curate_session_pings
from matchday.operators.matches import build_match_stats
from matchday.operators.sessions import build_user_session_stats
from matchday.plans.reports import daily_game_reports, daily_user_reports
from matchday.schemas import EVENT, EVENT_KINDS, MATCH_STATS_COLUMNS, REGISTRATION, SESSION_PING, SESSION_STATS_COLUMNS
from matchday.sources.datasets import dataset_complete, scratch_folder, write_dataset
from matchday.sources.jdbc import read_table_parallel, table_row_count, write_table
from matchday.sources.versioned import VersionedTable, touched_events

EVENT_COLUMNS = ["event_id", "event_type", "event_timestamp", "event_data"]


def _sort_keys(kind: str, sort_by_time: bool) -> list[str] | None:
    return [TIME_COLUMN[kind], "event_id"] if sort_by_time else None


def curate_event_log(
    events: DataFrame,
    root: str,
    mode: str = "errorifexists",
    sort_by_time: bool = False,
    kinds: Iterable[str] = EVENT_KINDS,
) -> dict[str, str]:
    """Clean the log once and write one Parquet dataset per kind under
    ``root`` (``registration``, ``session_ping``, ``match``).

    The cleaned rows are stored once in the shared scratch folder, by kind, and
    each dataset is made from its own kind. Returns dataset paths.
    """
    paths = {k: f"{root.rstrip('/')}/{k}" for k in kinds}
    spark = events.sparkSession
    cleaned = scratch_folder(spark, "cleaned")
    store_cleaned_by_kind(clean_events(events), cleaned)
    for kind, path in paths.items():
        write_dataset(CURATORS[kind](read_cleaned_kind(spark, cleaned, kind)), path, mode, sort_by=_sort_keys(kind, sort_by_time))
    return paths


def curate_event_log_resumable(
    events: DataFrame, root: str, sort_by_time: bool = False
) -> dict[str, str]:
    """Curation that can be started again after a stop.

    A dataset whose write was committed (Spark's ``_SUCCESS`` marker) is kept;
    a missing or partial one is written again whole, replacing what the stop
    left behind. Running it again after success writes nothing.
    """
    spark = events.sparkSession
    paths = {k: f"{root.rstrip('/')}/{k}" for k in EVENT_KINDS}
    pending = [k for k, p in paths.items() if not dataset_complete(spark, p)]
    if pending:
        curate_event_log(events, root, mode="overwrite", sort_by_time=sort_by_time, kinds=pending)
    return paths


def _kind_folder() -> F.Column:
    """Folder name per event kind: the known kinds by name, every other
    value (misspelt or padded kinds included) under ``other``."""
    known = F.col("event_type").isin(*EVENT_KINDS)
    return F.when(known, F.col("event_type")).otherwise(F.lit("other"))


def store_cleaned_by_kind(cleaned: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store a cleaned log in one folder per kind (``kind=...``), so a reader
    of one kind lists only its folder. One write for all kinds; there are four
    folders, so each task writes up to four files and no row is moved for them."""
    write_dataset(cleaned.select(*EVENT_COLUMNS).withColumn("kind", _kind_folder()), path, mode, ["kind"], gather=False)


def read_cleaned_kind(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The cleaned events of one exact kind from :func:`store_cleaned_by_kind`."""
    return (
        spark.read.schema(StructType([*EVENT.fields]).add("kind", "string"))
        .parquet(path)
        .where((F.col("kind") == F.lit(kind)) & (F.col("event_type") == F.lit(kind)))
        .drop("kind")
    )


def read_curated(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """A stored curated dataset of one kind, also if it is empty."""
    return spark.read.schema(CURATORS[kind](spark.createDataFrame([], EVENT)).schema).parquet(path)


def store_facts(spark: SparkSession, curated: dict[str, str], timezones: DataFrame, root: str) -> dict[str, str]:
    """Derives both facts from the datasets that :func:`curate_event_log` stored
    and stores them under ``root``. Returns their paths."""
    registrations, pings, matches = (read_curated(spark, curated[kind], kind) for kind in EVENT_KINDS)
    facts = {"user_session_stats": build_user_session_stats(pings, registrations, timezones), "match_stats": build_match_stats(matches)}
    paths = {name: f"{root.rstrip('/')}/{name}" for name in facts}
    for name, fact in facts.items():
        write_dataset(fact, paths[name])
    return paths


def correct_daily_reports(published: VersionedTable, reports: DataFrame, version: int) -> DataFrame:
    """Brings published daily reports in line with new ones; returns the changes.

    Only days whose report differs, is new or is gone are replaced. There is one
    row for each of them, with the old and new values (``old_...``, ``new_...``), null where
    there is no report. Equal reports change nothing. The old reports are those before
    ``version``, so the same correction run again ends the same.
    """
    values = [c for c in reports.columns if c != "day"]
    side = lambda df, name: df.select("day", F.struct(*values).alias(name))
    both = side(published.rows(before=version), "old").join(side(reports, "new"), "day", "full").where(~F.col("old").eqNullSafe(F.col("new")))
    spark, path = reports.sparkSession, f"{published.path}/changes/version={version}"
    both.write.mode("overwrite").parquet(path)
    changes = spark.read.schema(both.schema).parquet(path)
    published.replace(changes, changes.where("new is not null").select("day", "new.*"), version)
    return changes.select("day", *[F.col(f"{name}.{v}").alias(f"{name}_{v}") for v in values for name in ("old", "new")])


def dataset_row_counts(spark: SparkSession, paths: dict[str, str], label: str = "dataset") -> DataFrame:
    """(``label``, ``rows``) per stored dataset, read back from storage."""
    parts = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias(label), "rows"
        )
        for name, p in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_PLAY_KINDS = (REGISTRATION, SESSION_PING)


def touched_users(changes: DataFrame) -> DataFrame:
    """Keys (``_g``) of the users whose pings or registrations changed,
    before or after: those of :meth:`EventLog.merge`'s new and replaced copies."""
    events = touched_events(changes).where(F.col("event_type").isin(*_PLAY_KINDS))
    return events.select(group_key(F.col("event_data.user_id")).alias("_g")).distinct()


class CuratedTables:
    """The three stored curated datasets, kept up to date event by event."""

    def __init__(self, spark: SparkSession, root: str):
        schema = lambda kind: CURATORS[kind](spark.createDataFrame([], EVENT)).schema
        self.tables = {kind: VersionedTable(spark, f"{root.rstrip('/')}/{kind}", schema(kind), "event_id") for kind in EVENT_KINDS}

    def refresh(self, changes: DataFrame, version: int) -> None:
        """Puts the new copies of :meth:`EventLog.merge`'s changes in place of the ones they replaced."""
        for kind, table in self.tables.items():
            touched = changes.where((F.col("event_type") == kind) | (F.col("replaced.event_type") == kind))
            table.replace(touched, CURATORS[kind](touched.select(*EVENT_COLUMNS)), version)

    def row_counts(self) -> DataFrame:
        """(``dataset``, ``rows``), those without rows included."""
        counts = [t.rows().agg(F.count(F.lit(1)).alias("rows")).select(F.lit(kind).alias("dataset"), "rows") for kind, t in self.tables.items()]
        return counts[0].unionByName(counts[1]).unionByName(counts[2])


class SessionStatsTable(VersionedTable):
    """The stored session fact, kept up to date user by user."""

    def __init__(self, spark: SparkSession, path: str, timezones: DataFrame, gap_seconds: int = 60):
        self.timezones, self.gap_seconds = timezones, gap_seconds
        super().__init__(spark, path, self._built(spark.createDataFrame([], EVENT)).schema, "_g")

    def _built(self, events: DataFrame) -> DataFrame:
        return self._fact(curate_session_pings(events), curate_registrations(events))

    def _fact(self, pings: DataFrame, registrations: DataFrame) -> DataFrame:
        return build_user_session_stats(pings, registrations, self.timezones, self.gap_seconds).withColumn("_g", group_key())

    def refresh(self, log: DataFrame, changes: DataFrame, version: int) -> None:
        """Recomputes the rows of the users that ``changes`` touched over their
        whole history in ``log``, which needs to hold these users only; all other rows stay where they are.
        The first time, all users are new and none is looked up."""
        users = touched_users(changes)
        if self.empty_before(version):
            return self.replace(users, self._built(log), version)
        events = log.where(F.col("event_type").isin(*_PLAY_KINDS)).withColumn("_g", group_key(F.col("event_data.user_id")))
        self.replace(users, self._built(events.join(users, "_g", "left_semi").drop("_g")), version)

    def refresh_from_datasets(self, pings: DataFrame, registrations: DataFrame, changes: DataFrame, version: int) -> None:
        """The same from the curated datasets, which hold ``changes`` already."""
        users = touched_users(changes)
        if self.empty_before(version):
            return self.replace(users, self._fact(pings, registrations), version)
        own = (rows.withColumn("_g", group_key()).join(users, "_g", "left_semi").drop("_g") for rows in (pings, registrations))
        self.replace(users, self._fact(*own), version)

    def rows(self, before: int | None = None) -> DataFrame:
        return super().rows(before).select(*SESSION_STATS_COLUMNS)


def write_session_stats_by_day(stats: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store the session fact in one folder per UTC day (``session_day``), so
    a one-day report reads only its day. Gaps and flags are computed over each
    user's whole history before the split."""
    write_dataset(stats.withColumn("session_day", utc_day("session_timestamp")), path, mode, ["session_day"])


def publish_daily_reports(stats: DataFrame, sides: DataFrame, root: str) -> dict[str, str]:
    """Write the daily game and user reports, each partitioned by day,
    replacing earlier versions. Returns the dataset paths by report."""
    paths = {"game": f"{root.rstrip('/')}/daily_game_reports", "user": f"{root.rstrip('/')}/daily_user_reports"}
    write_dataset(daily_game_reports(stats, sides), paths["game"], "overwrite", ["day"])
    write_dataset(daily_user_reports(stats, sides), paths["user"], "overwrite", ["day"])
    return paths


def publish_stats_to_database(
    stats: DataFrame, match_stats: DataFrame, url: str, properties: dict[str, str]
) -> DataFrame:
    """Replace the database tables ``user_session_stats`` and ``match_stats``
    with the facts; returns (``table_name``, ``rows``) as counted by the
    database after the writes."""
    spark = stats.sparkSession
    tables = {"user_session_stats": stats, "match_stats": match_stats}
    counts = []
    for name, df in tables.items():
        write_table(df, url, name, properties, mode="overwrite")
        counts.append((name, table_row_count(spark, url, name, properties)))
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def read_stats_from_database(
    spark: SparkSession, url: str, properties: dict[str, str], num_partitions: int = 8
) -> tuple[DataFrame, DataFrame]:
    """Both facts as :func:`publish_stats_to_database` stored them, each read in parallel ranges."""
    stats = read_table_parallel(spark, url, "user_session_stats", "event_id", properties, num_partitions)
    types = {"registration_local_datetime": "timestamp_ntz", "is_new_session": "boolean"}
    stats = stats.withColumns({c: F.col(c).cast(t) for c, t in types.items()}).select(*SESSION_STATS_COLUMNS)
    matches = read_table_parallel(spark, url, "match_stats", "start_time", properties, num_partitions)
    return stats, matches.select(*MATCH_STATS_COLUMNS)
