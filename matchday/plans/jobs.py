"""Runnable jobs: each takes a Spark session and the folder holding the
tables (``game_events``, ``event_lines``, ``timezones``, ``report_requests``
as Parquet) and returns its result as a DataFrame.

Jobs that store data write under a new folder in the shared scratch
directory (``spark.checkpoint.dir``) and return what they stored, read back.
Report parameters default as a daily job would: the report day is the latest
UTC day with a session start, ``as_of`` is today, and a one-user report
looks at the user with the most session starts.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchday import sources
from matchday.functions import utc_day
from matchday.operators import approx, cleaning, curation, matches, quality, sessions
from matchday.plans import audience, league, pipelines, players, ratings, reports, requests
from matchday.plans.upkeep import GameStore
from matchday.schemas import MATCH_STATS_COLUMNS, TIMEZONES
from matchday.sources.versioned import EventLog, VersionedTable

# The season the log documents: 28 days from 2025-10-06, last day inclusive.
SEASON_FIRST_DAY = dt.date(2025, 10, 6)
SEASON_LAST_DAY = dt.date(2025, 11, 2)


class Tables:
    """The input tables of one folder, with the curated datasets and facts
    every job builds on.

    The first job step that needs curated events cleans the log once and
    writes the three curated datasets to the shared scratch folder; the
    session and match facts are staged the same way. Later steps read those
    Parquet datasets, so the log is de-duplicated once per job however many
    branches use it, each branch reads only its columns, and lineage stays
    short if executors are lost. With ``stage=False`` everything stays one
    lazy plan instead.
    """

    def __init__(self, spark: SparkSession, base_dir: str, stage: bool = True):
        sources.prepare_session(spark)
        self.spark = spark
        self.base = base_dir.rstrip("/")
        self.stage = stage
        self._root: str | None = None
        self._staged: dict[str, str | DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def events(self) -> DataFrame:
        return sources.read_game_events(self.spark, self.path("game_events"))

    def timezones(self) -> DataFrame:
        return sources.read_timezones(self.spark, self.path("timezones"))

    def lines(self) -> DataFrame:
        return sources.read_event_lines(self.spark, self.path("event_lines"))

    def requests(self) -> DataFrame:
        return self.spark.read.parquet(self.path("report_requests"))

    def cleaned(self) -> DataFrame:
        return cleaning.clean_events(self.events())

    def _scratch(self) -> str:
        if self._root is None:
            self._root = sources.scratch_folder(self.spark, "job")
        return self._root

    def _curated(self, kind: str, build) -> DataFrame:
        if not self.stage:
            return build(self.cleaned())
        if "cleaned" not in self._staged:
            path = f"{self._scratch()}/cleaned"
            pipelines.store_cleaned_by_kind(self.cleaned(), path)
            self._staged["cleaned"] = path
        return build(pipelines.read_cleaned_kind(self.spark, self._staged["cleaned"], kind))

    def registrations(self) -> DataFrame:
        return self._curated("registration", curation.curate_registrations)

    def pings(self) -> DataFrame:
        return self._curated("session_ping", curation.curate_session_pings)

    def matches(self) -> DataFrame:
        return self._curated("match", curation.curate_matches)

    def _fact(self, name: str, build, stage: bool | None = None) -> DataFrame:
        if not (self.stage if stage is None else stage):
            return build()
        if name not in self._staged:
            path, fact = f"{self._scratch()}/{name}", build()
            pipelines.write_dataset(fact, path)
            self._staged[name] = self.spark.read.schema(fact.schema).parquet(path)
        return self._staged[name]

    def stats(self, stage: bool | None = None) -> DataFrame:
        """The session fact; ``stage=False`` keeps it lazy for a job that
        reads it only once."""
        return self._fact(
            "user_session_stats",
            lambda: sessions.build_user_session_stats(self.pings(), self.registrations(), self.timezones()),
            stage,
        )

    def match_stats(self, stage: bool | None = None) -> DataFrame:
        return self._fact("match_stats", lambda: matches.build_match_stats(self.matches()), stage)

    def sides(self) -> DataFrame:
        return matches.match_sides(self.matches())


def latest_start_day(stats: DataFrame) -> Column:
    """The latest UTC day with a session start, as a scalar subquery."""
    return stats.where(F.col("is_new_session")).agg(F.max(utc_day("session_timestamp"))).scalar()


def busiest_user(stats: DataFrame) -> Column:
    """The non-null user with the most session starts (ties: smallest id), as
    a scalar subquery."""
    return (
        stats.where(F.col("is_new_session") & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .count()
        .orderBy(F.desc("count"), "user_id")
        .limit(1)
        .select("user_id")
        .scalar()
    )


def _store(spark: SparkSession, df: DataFrame, name: str, **kw) -> DataFrame:
    path = f"{sources.scratch_folder(spark, name)}/{name}"
    pipelines.write_dataset(df, path, **kw)
    return sources.read_dataset(spark, path)


# Cleaning and curation -----------------------------------------------------


def clean_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned log: valid rows only, one per event id (earliest copy wins), all kinds."""
    return Tables(spark, base_dir).cleaned()


def parse_event_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The JSON line delivery parsed under the fixed event schema; bad lines become null rows."""
    return sources.parse_event_lines(Tables(spark, base_dir).lines())


def quarantine_invalid_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store every raw row curation rejects, with its reason, apart from the curated data."""
    t = Tables(spark, base_dir)
    return _store(spark, cleaning.quarantine_invalid_events(t.events()), "quarantine")


def curate_registration_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the curated registrations (flattened payload, UTC registration time)."""
    t = Tables(spark, base_dir, stage=False)
    return _store(spark, t.registrations(), "registration")


def curate_session_ping_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the curated session pings (user, ping type, UTC time)."""
    t = Tables(spark, base_dir, stage=False)
    return _store(spark, t.pings(), "session_ping")


def curate_match_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the curated match events, labelled starts or ends."""
    t = Tables(spark, base_dir, stage=False)
    return _store(spark, t.matches(), "match")


def curate_event_log(spark: SparkSession, base_dir: str, sort_by_time: bool = False) -> DataFrame:
    """Clean the log once and store all three curated datasets; returns rows per dataset."""
    t = Tables(spark, base_dir)
    root = sources.scratch_folder(spark, "curated")
    paths = pipelines.curate_event_log(t.events(), root, sort_by_time=sort_by_time)
    return pipelines.dataset_row_counts(spark, paths)


def restart_curation(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Curate into ``root``, keeping datasets a stopped earlier run completed."""
    t = Tables(spark, base_dir)
    paths = pipelines.curate_event_log_resumable(t.events(), root)
    return pipelines.dataset_row_counts(spark, paths)


def curate_event_lines_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curate one JSON line delivery into its own three datasets; returns rows per dataset."""
    t = Tables(spark, base_dir)
    root = sources.scratch_folder(spark, "delivery")
    paths = pipelines.curate_event_log(sources.parse_event_lines(t.lines()), root)
    return pipelines.dataset_row_counts(spark, paths)


def merge_event_lines_into_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the cleaned log and the three curated datasets, upsert the delivery
    into them by event id and return the merged log."""
    t = Tables(spark, base_dir)
    root = sources.scratch_folder(spark, "event_log")
    log, curated = EventLog(spark, f"{root}/log"), pipelines.CuratedTables(spark, f"{root}/curated")
    for version, delivery in enumerate((t.events(), sources.parse_event_lines(t.lines()))):
        curated.refresh(log.merge(delivery, version), version)
    return log.rows()


def refresh_session_stats_after_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the log and its session fact, merge the delivery, refresh the
    fact for touched users only, and return the refreshed fact."""
    t = Tables(spark, base_dir)
    root = sources.scratch_folder(spark, "refresh")
    log = EventLog(spark, f"{root}/log", also=("players",))
    stats = pipelines.SessionStatsTable(spark, f"{root}/user_session_stats", t.timezones())
    for version, delivery in enumerate((t.events(), sources.parse_event_lines(t.lines()))):
        changes = log.merge(delivery, version)
        stats.refresh(log.players_of(changes), changes, version)
    return stats.rows()


# Facts ------------------------------------------------------------------


def build_user_session_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the session fact and store it as ``user_session_stats``."""
    return Tables(spark, base_dir).stats()


def build_match_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the scored match fact and store it as ``match_stats``."""
    return Tables(spark, base_dir).match_stats()


def write_session_stats_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the session fact in one folder per UTC day so one-day reads prune to it."""
    t = Tables(spark, base_dir)
    path, stats = f"{sources.scratch_folder(spark, 'facts')}/user_session_stats_by_day", t.stats(stage=False)
    pipelines.write_session_stats_by_day(stats, path)
    return sources.read_dataset(spark, path, StructType([*stats.schema.fields]).add("session_day", "date"))


def _jdbc_settings(spark: SparkSession) -> tuple[str, dict[str, str]]:
    """Connection settings from the session (``spark.matchday.jdbc.url``,
    ``.driver``, ``.user``, ``.password``). Without them, an embedded Derby
    database held in this Spark process's memory is used; only this process
    can see it."""
    url = spark.conf.get("spark.matchday.jdbc.url", None)
    if url:
        props = {"driver": spark.conf.get("spark.matchday.jdbc.driver", "")}
        for k in ("user", "password"):
            v = spark.conf.get(f"spark.matchday.jdbc.{k}", None)
            if v:
                props[k] = v
        return url, {k: v for k, v in props.items() if v}
    name = f"matchday_{uuid.uuid4().hex}"
    return f"jdbc:derby:memory:{name};create=true", {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def publish_stats_to_database(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace both fact tables in a JDBC database; returns the rows the database holds."""
    t = Tables(spark, base_dir)
    url, props = _jdbc_settings(spark)
    return pipelines.publish_stats_to_database(t.stats(stage=False), t.match_stats(stage=False), url, props)


def read_stats_from_database(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the match fact, then read it back in parallel ranges of
    ``start_time``."""
    t = Tables(spark, base_dir)
    url, props = _jdbc_settings(spark)
    sources.write_table(t.match_stats(), url, "match_stats", props)
    return sources.read_table_parallel(spark, url, "match_stats", "start_time", props, num_partitions=8).select(
        *MATCH_STATS_COLUMNS
    )


def user_report_from_database(spark: SparkSession, base_dir: str, as_of: dt.date = SEASON_LAST_DAY + dt.timedelta(1)) -> DataFrame:
    """Publish both facts to the database, then report on every user from its two tables alone."""
    t = Tables(spark, base_dir)
    url, props = _jdbc_settings(spark)
    pipelines.publish_stats_to_database(t.stats(stage=False), t.match_stats(stage=False), url, props)
    stats, match_stats = pipelines.read_stats_from_database(spark, url, props)
    return reports.user_report(stats, matches.match_sides_from_stats(match_stats), as_of=as_of)


# Sessions and matches -------------------------------------------------------


def registrations_with_timezone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registrations with their country's zone and local registration time."""
    t = Tables(spark, base_dir, stage=False)
    return sessions.registrations_with_timezone(t.registrations(), t.timezones())


def pings_with_registration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ping with its user's registration(s); unregistered users keep their pings."""
    t = Tables(spark, base_dir)
    return sessions.pings_with_registration(
        t.pings(), sessions.registrations_with_timezone(t.registrations(), t.timezones())
    )


def pings_with_registration_in_force(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ping once, with the registration its user had at that moment."""
    t = Tables(spark, base_dir)
    return sessions.pings_with_registration_in_force(t.pings(), t.registrations(), t.timezones())


def sessionize_pings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pings with gap to the previous ping, new-session flag and session number."""
    return sessions.sessionize_pings(Tables(spark, base_dir).pings())


def session_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per play session: start, end, pings, counted play seconds and span."""
    return sessions.session_table(sessions.sessionize_pings(Tables(spark, base_dir).pings()))


def pair_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every match start paired with every end of the same match."""
    return matches.pair_matches(Tables(spark, base_dir).matches())


def user_match_totals(spark: SparkSession, base_dir: str, day: dt.date | None = None) -> DataFrame:
    """Per user: matches, match seconds and home and away points (one day or all time)."""
    return matches.user_match_totals(Tables(spark, base_dir).sides(), day)


def user_total_points(spark: SparkSession, base_dir: str, day: dt.date | None = None) -> DataFrame:
    """League points per user, home and away together (one day or all time)."""
    return matches.user_total_points(Tables(spark, base_dir).sides(), day)


def points_leaders(spark: SparkSession, base_dir: str, day: dt.date | None = None) -> DataFrame:
    """The users with the top points total, ties included (one day or all time)."""
    return matches.points_leaders(Tables(spark, base_dir).sides(), day)


def league_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every player's place in the league, with wins, draws, losses and goals."""
    return league.league_table(Tables(spark, base_dir).match_stats())


def match_outcomes_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day of match start: matches, home wins, draws, away wins and goals."""
    return matches.match_outcomes_by_day(Tables(spark, base_dir, stage=False).match_stats())


# Data quality -------------------------------------------------------------


def event_log_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw event kind: rows, null ids and times, repeated ids, time range."""
    return quality.event_log_quality_summary(Tables(spark, base_dir).events())


def conflicting_event_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event ids sent with different contents, and the copy curation keeps."""
    return quality.conflicting_event_ids(Tables(spark, base_dir).events())


def unpaired_match_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Curated match starts without an end and ends without a start."""
    return quality.unpaired_match_events(Tables(spark, base_dir).matches())


def suspicious_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paired matches with reversed times, missing scores, repeats or self-play."""
    t = Tables(spark, base_dir)
    return quality.suspicious_matches(t.match_stats(), t.matches())


def users_without_registration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who ping or play but never registered."""
    t = Tables(spark, base_dir)
    return quality.users_without_registration(t.registrations(), t.pings(), t.matches())


def users_registered_twice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with more than one registration, which doubles their pings in the fact."""
    return quality.users_registered_twice(Tables(spark, base_dir, stage=False).registrations())


def countries_without_timezone(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registration countries with no zone, so their local times are null."""
    t = Tables(spark, base_dir, stage=False)
    return quality.countries_without_timezone(t.registrations(), t.timezones())


def validate_event_values(
    spark: SparkSession,
    base_dir: str,
    first_day: dt.date = SEASON_FIRST_DAY,
    last_day: dt.date = SEASON_LAST_DAY,
) -> DataFrame:
    """Store every broken value rule (devices, ping types, season) per event."""
    t = Tables(spark, base_dir)
    violations = quality.validate_event_values(
        t.registrations(), t.pings(), t.matches(), first_day, last_day
    )
    return _store(spark, violations, "violations")


def validate_timezones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zone table rows with a null value, a repeated country or an unknown zone."""
    t = Tables(spark, base_dir)
    return quality.validate_timezones(t.timezones(), quality.known_zone_names(spark))


def ping_gap_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and users per gap between consecutive pings, and whether it starts a session."""
    return quality.ping_gap_histogram(Tables(spark, base_dir).stats(stage=False))


# Approximate summaries ------------------------------------------------------


def approx_daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct active users per UTC day (HyperLogLog++)."""
    return approx.approx_daily_active_users(Tables(spark, base_dir).stats(stage=False))


def approx_distinct_users_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct registered users per country (HyperLogLog++)."""
    return approx.approx_distinct_users_per_country(Tables(spark, base_dir, stage=False).registrations())


def approx_heavy_pingers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users sending an outsized share of pings, from a frequent-items sketch."""
    return approx.approx_heavy_pingers(Tables(spark, base_dir, stage=False).pings())


def approx_session_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: sessions and approximate quantiles of pings per session."""
    table = sessions.session_table(sessions.sessionize_pings(Tables(spark, base_dir).pings()))
    return approx.approx_session_length_quantiles(table)


def approx_match_duration_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: paired matches and approximate quantiles of their duration."""
    return approx.approx_match_duration_quantiles(Tables(spark, base_dir).match_stats())


# Audience -----------------------------------------------------------------


def local_day_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active users and sessions per day on the players' own clocks (zones from ``country_zones``)."""
    t = Tables(spark, base_dir)
    zones = spark.read.schema(TIMEZONES).parquet(t.path("country_zones"))
    return audience.local_day_activity(sessions.sessionize_pings(t.pings()), t.registrations(), zones)


def session_length_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions and play seconds per active user for every registration country."""
    t = Tables(spark, base_dir)
    return audience.session_length_by_country(sessions.session_table(sessions.sessionize_pings(t.pings())), t.registrations())


def activity_by_country_device_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active users and sessions by country, device and day, with every subtotal."""
    t = Tables(spark, base_dir)
    return audience.activity_by_country_device_day(sessions.sessionize_pings(t.pings()), t.registrations())


def rolling_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store a small summary of each day's users; daily, weekly and four-weekly users come from these alone."""
    sketches = audience.daily_user_sketches(sessions.sessionize_pings(Tables(spark, base_dir).pings()))
    return audience.rolling_active_users(_store(spark, sketches, "daily_users"))


def retention_by_registration_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each registration day's users who start a session n days later."""
    t = Tables(spark, base_dir)
    sessionized = _store(spark, sessions.sessionize_pings(t.pings()), "sessionized")
    return audience.retention_by_registration_day(sessionized, t.registrations())


def peak_players_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most players in the game at once in every UTC hour, and when."""
    return players.peak_players_by_hour(session_table(spark, base_dir))


def forecast_peak_players(
    spark: SparkSession, base_dir: str, cutoff: dt.datetime = dt.datetime(2025, 10, 27, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """The most players at once in every hour of the week from ``cutoff`` on, and the
    number expected from the pings before it."""
    sessionized = _store(spark, sessions.sessionize_pings(Tables(spark, base_dir).pings()), "sessionized")
    peaks = lambda pings: players.peak_players_by_hour(sessions.session_table(pings))
    return players.forecast_peak_players(peaks(sessionized.where(F.col("session_timestamp") < F.lit(cutoff))), peaks(sessionized), cutoff)


def new_player_funnel(spark: SparkSession, base_dir: str, opened: dt.date = SEASON_FIRST_DAY) -> DataFrame:
    """How many new players get to a first session, match and win, per device."""
    t = Tables(spark, base_dir)
    return players.new_player_funnel(t.registrations(), sessions.sessionize_pings(t.pings()), t.match_stats(stage=False), opened)


def match_share_of_play_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each player's time in the game goes into matches."""
    t = Tables(spark, base_dir)
    return players.match_share_of_play_time(sessions.session_table(sessions.sessionize_pings(t.pings())), t.match_stats())


def predict_returning_players(
    spark: SparkSession, base_dir: str, cutoff: dt.datetime = dt.datetime(2025, 10, 27, tzinfo=dt.timezone.utc)
) -> DataFrame:
    """Each player's chance to start a session in the week from ``cutoff`` on."""
    t = Tables(spark, base_dir)
    return players.returning_players(_store(spark, sessions.sessionize_pings(t.pings()), "sessionized"), t.matches(), cutoff)


def player_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each player's strength from match results and the strength of their opponents."""
    return ratings.player_strength(Tables(spark, base_dir).match_stats(stage=False))


# Reports ------------------------------------------------------------------


def report_from_json_log(spark: SparkSession, log: str, timezones: str, as_of: dt.date | None = None) -> DataFrame:
    """The all-time user report of a raw log in JSON Lines, by way of storage:
    the log is curated into datasets, the facts come from these, the report from the facts."""
    sources.prepare_session(spark)
    root = sources.scratch_folder(spark, "season")
    curated = pipelines.curate_event_log(sources.read_raw_events(spark, log), f"{root}/curated")
    facts = pipelines.store_facts(spark, curated, sources.read_timezones(spark, timezones), f"{root}/facts")
    return user_report_from_facts(spark, facts, as_of)


def user_report_from_facts(spark: SparkSession, facts: dict[str, str], as_of: dt.date | None = None) -> DataFrame:
    """The all-time user report from facts that :func:`~matchday.plans.pipelines.store_facts` stored."""
    stats, match_stats = (sources.read_dataset(spark, facts[name]) for name in ("user_session_stats", "match_stats"))
    return reports.user_report(stats, matches.match_sides_from_stats(match_stats), as_of=as_of)


def correct_daily_reports_after_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the daily game reports, merge the delivery into the log and correct
    the days it changes; returns those days with old and new values."""
    t = Tables(spark, base_dir)
    root = sources.scratch_folder(spark, "corrections")
    log = EventLog(spark, f"{root}/log", also=("players",))
    stats = pipelines.SessionStatsTable(spark, f"{root}/user_session_stats", t.timezones())
    published = None
    for version, delivery in enumerate((t.events(), sources.parse_event_lines(t.lines()))):
        merged = log.merge(delivery, version)
        stats.refresh(log.players_of(merged), merged, version)
        daily = reports.daily_game_reports(stats.rows(), matches.match_sides(curation.curate_matches(log.rows())))
        published = published or VersionedTable(spark, f"{root}/daily_game_reports", daily.schema, "day")
        changes = pipelines.correct_daily_reports(published, daily, version)
    return changes


def update_all_after_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the curated datasets, both facts and the daily reports, bring them all up to
    date with the delivery, and return how many rows of each it removed and added."""
    t = Tables(spark, base_dir)
    store = GameStore(spark, sources.scratch_folder(spark, "game"), t.timezones())
    for version, delivery in enumerate((t.events(), sources.parse_event_lines(t.lines()))):
        store.update(delivery, version)
    return store.summary(1)


def user_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user: country, registration time, zone and local time of the first registration."""
    return reports.user_profile(Tables(spark, base_dir).stats(stage=False))


def user_session_summary_day(spark: SparkSession, base_dir: str, day=None) -> DataFrame:
    """Per user for one day: last login, days since it, sessions, session seconds, profile."""
    stats = Tables(spark, base_dir).stats()
    return reports.user_session_summary(stats, day if day is not None else latest_start_day(stats))


def daily_session_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day with a session start: active users, sessions and mean sessions per user."""
    return reports.daily_session_activity(Tables(spark, base_dir).stats(stage=False))


def user_day_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and day: session starts, continuation pings and counted session seconds."""
    return reports.user_day_activity(Tables(spark, base_dir).stats(stage=False))


def user_report_day(spark: SparkSession, base_dir: str, day=None, user_id=None) -> DataFrame:
    """User-level report for one UTC day (default: the latest day with a session start)."""
    t = Tables(spark, base_dir)
    stats = t.stats()
    day = day if day is not None else latest_start_day(stats)
    return reports.user_report(stats, t.sides(), day=day, user_id=user_id)


def user_report_all_time(spark: SparkSession, base_dir: str, as_of=None, user_id=None) -> DataFrame:
    """User-level report over the whole log, recency measured to ``as_of`` (default today)."""
    t = Tables(spark, base_dir)
    return reports.user_report(t.stats(), t.sides(), day=None, as_of=as_of, user_id=user_id)


def user_report_one_user_day(spark: SparkSession, base_dir: str, day=None, user_id=None) -> DataFrame:
    """The one-day user report of one user (default: the user with most sessions)."""
    t = Tables(spark, base_dir)
    stats = t.stats()
    day = day if day is not None else latest_start_day(stats)
    user_id = user_id if user_id is not None else busiest_user(stats)
    return reports.user_report(stats, t.sides(), day=day, user_id=user_id)


def user_report_one_user_all_time(spark: SparkSession, base_dir: str, as_of=None, user_id=None) -> DataFrame:
    """The all-time user report of one user (default: the user with most sessions)."""
    t = Tables(spark, base_dir)
    stats = t.stats()
    user_id = user_id if user_id is not None else busiest_user(stats)
    return reports.user_report(stats, t.sides(), day=None, as_of=as_of, user_id=user_id)


def user_report_range(
    spark: SparkSession, base_dir: str, first: dt.date = dt.date(2025, 10, 13), last: dt.date = dt.date(2025, 10, 19)
) -> DataFrame:
    """User-level report over the UTC days from ``first`` to ``last``, both included."""
    t = Tables(spark, base_dir)
    return reports.user_report_range(t.stats(), t.sides(), first, last)


def game_report_day(spark: SparkSession, base_dir: str, day=None) -> DataFrame:
    """Game-level report for one UTC day (default: the latest day with a session start)."""
    t = Tables(spark, base_dir)
    stats = t.stats()
    day = day if day is not None else latest_start_day(stats)
    return reports.game_report(stats, t.sides(), day=day)


def game_report_all_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Game-level report over the whole log."""
    t = Tables(spark, base_dir)
    return reports.game_report(t.stats(stage=False), t.sides(), day=None)


def daily_game_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one-day game report for every day, in one pass."""
    t = Tables(spark, base_dir)
    return reports.daily_game_reports(t.stats(stage=False), t.sides())


def daily_user_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one-day user report for every user and every day, in one pass."""
    t = Tables(spark, base_dir)
    return reports.daily_user_reports(t.stats(), t.sides())


def publish_daily_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store daily game and user reports partitioned by day; returns days and rows."""
    t = Tables(spark, base_dir)
    root = sources.scratch_folder(spark, "daily_reports")
    paths = pipelines.publish_daily_reports(t.stats(), t.sides(), root)
    parts = [
        spark.read.schema("day date").parquet(p).agg(
            F.count_distinct("day").alias("days"), F.count(F.lit(1)).alias("rows")
        ).select(F.lit(name).alias("report"), "days", "rows")
        for name, p in paths.items()
    ]
    return parts[0].unionByName(parts[1])


def validate_report_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw report requests turned into typed parameters, or rejected with a reason."""
    return requests.validate_report_requests(Tables(spark, base_dir).requests())


def answer_report_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every valid report request, and each report asked for once."""
    t = Tables(spark, base_dir)
    raw = t.requests()
    return requests.answer_report_requests(
        requests.validate_report_requests(raw), t.stats(), t.sides(), requested_at=raw
    )
