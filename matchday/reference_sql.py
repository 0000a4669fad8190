"""DuckDB reference SQL for queries whose result plain SQL can state, used to
check the Spark jobs. Each statement reads the input tables as views named
``game_events``, ``timezones``, ``event_lines`` and ``report_requests``.

The statements are written the direct way, with a ranking window per event
id, a window per user over all of the user's pings and explicit joins of the
paired matches, so they check the Spark jobs' one-pass and chunked forms
independently. Report parameters follow the jobs' defaults: the report day is
the latest UTC day with a session start, ``as_of`` is today's UTC date and a
one-user report looks at the user with the most session starts.
"""

# Cleaned events: valid rows, the earliest copy per event id.
CLEAN = """
clean AS (
  SELECT event_id, event_type, event_timestamp, event_data FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id ORDER BY event_timestamp, event_type, (event_data IS NOT NULL),
        event_data.country NULLS FIRST, event_data.user_id NULLS FIRST,
        event_data.device_os NULLS FIRST, event_data."type" NULLS FIRST,
        event_data.match_id NULLS FIRST, event_data.home_user_id NULLS FIRST,
        event_data.away_user_id NULLS FIRST, event_data.home_goals_scored NULLS FIRST,
        event_data.away_goals_scored NULLS FIRST) AS rn
    FROM game_events
    WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL)
  WHERE rn = 1
)"""

# The three curated datasets; _e keeps the epoch seconds.
CURATED = CLEAN + """,
regs AS (
  SELECT event_id, event_data.user_id AS user_id, event_data.country AS country,
         event_data.device_os AS device_os,
         make_timestamp(event_timestamp * 1000000) AS registration_timestamp,
         event_timestamp AS _e
  FROM clean WHERE event_type = 'registration'
),
pings AS (
  SELECT event_id, event_data.user_id AS user_id, event_data."type" AS "type",
         make_timestamp(event_timestamp * 1000000) AS session_timestamp, event_timestamp AS _e
  FROM clean WHERE event_type = 'session_ping'
),
matches AS (
  SELECT event_id, event_data.match_id AS match_id, event_data.home_user_id AS home_user_id,
         event_data.away_user_id AS away_user_id,
         event_data.home_goals_scored AS home_goals_scored,
         event_data.away_goals_scored AS away_goals_scored,
         make_timestamp(event_timestamp * 1000000) AS match_timestamp,
         CASE WHEN event_data.home_goals_scored IS NULL AND event_data.away_goals_scored IS NULL
              THEN 'match_start' ELSE 'match_end' END AS match_status,
         event_timestamp AS _e
  FROM clean WHERE event_type = 'match'
)"""

# The session fact, one window per user over all pings and registration copies.
FACT = CURATED + """,
regs_tz AS (
  SELECT r.event_id, r.user_id, r.country, r.registration_timestamp, z.timezone,
         timezone(z.timezone, to_timestamp(r._e)) AS registration_local_datetime
  FROM regs r LEFT JOIN timezones z ON r.country = z.country
),
pr AS (
  SELECT p.user_id, p.event_id, p."type", p.session_timestamp, r.country,
         r.registration_timestamp, r.timezone, r.registration_local_datetime, p._e
  FROM pings p LEFT JOIN regs_tz r ON p.user_id = r.user_id
),
pw AS (
  SELECT *, lag(_e) OVER w AS _prev_e, lag(session_timestamp) OVER w AS previous_session_timestamp
  FROM pr
  WINDOW w AS (PARTITION BY user_id ORDER BY session_timestamp, event_id,
               registration_timestamp NULLS FIRST, country NULLS FIRST)
),
S AS (
  SELECT user_id, event_id, "type", session_timestamp, country, registration_timestamp, timezone,
         registration_local_datetime, previous_session_timestamp,
         _e - _prev_e AS time_diff,
         CAST(sum(_e - _prev_e) OVER (PARTITION BY user_id ORDER BY session_timestamp
              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS session_duration,
         (_prev_e IS NULL OR _e - _prev_e > 60) AS is_new_session
  FROM pw
)"""

# The scored match fact and its two rows per pair, one per player.
MATCH = """,
MS AS (
  SELECT s.match_id, s.home_user_id, s.away_user_id, s.match_timestamp AS start_time,
         e.home_goals_scored, e.away_goals_scored, e.match_timestamp AS end_time,
         e._e - s._e AS match_duration,
         CASE WHEN e.home_goals_scored > e.away_goals_scored THEN 3
              WHEN e.home_goals_scored = e.away_goals_scored THEN 1
              WHEN e.home_goals_scored < e.away_goals_scored THEN 0 END AS home_user_points,
         CASE WHEN e.away_goals_scored > e.home_goals_scored THEN 3
              WHEN e.away_goals_scored = e.home_goals_scored THEN 1
              WHEN e.away_goals_scored < e.home_goals_scored THEN 0 END AS away_user_points
  FROM matches s JOIN matches e ON s.match_id = e.match_id
  WHERE s.match_status = 'match_start' AND e.match_status = 'match_end'
),
MU AS (
  SELECT home_user_id AS user_id, start_time, match_duration,
         coalesce(home_user_points, 0) AS hp, 0 AS ap FROM MS
  UNION ALL
  SELECT away_user_id, start_time, match_duration, 0, coalesce(away_user_points, 0) FROM MS
)"""

REPORT_DAY = """,
D AS (SELECT max(CAST(session_timestamp AS DATE)) AS d FROM S WHERE is_new_session)"""

AS_OF = """,
A AS (SELECT CAST(timezone('UTC', current_timestamp) AS DATE) AS d)"""

BUSIEST = """,
U AS (SELECT user_id AS u FROM S WHERE is_new_session AND user_id IS NOT NULL
      GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)"""

PROFILE = """,
prof AS (
  SELECT user_id, country, registration_timestamp, timezone, registration_local_datetime FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY registration_timestamp NULLS LAST,
              country NULLS LAST, registration_local_datetime NULLS LAST) AS rn
    FROM S WHERE user_id IS NOT NULL)
  WHERE rn = 1
)"""

FACT_COLUMNS = """user_id, event_id, "type", session_timestamp, country, registration_timestamp,
  timezone, registration_local_datetime, previous_session_timestamp, time_diff, session_duration,
  is_new_session"""

MATCH_COLUMNS = """match_id, home_user_id, away_user_id, start_time, home_goals_scored,
  away_goals_scored, end_time, match_duration, home_user_points, away_user_points"""


def _with(ctes: str, select: str) -> str:
    return f"WITH {ctes.strip()}\n{select.strip()}\n"


def _user_report_day(user_filter: str) -> str:
    return _with(
        FACT + MATCH + REPORT_DAY + PROFILE + BUSIEST,
        f"""
, logins AS (
  SELECT user_id, max(session_timestamp) AS last_login FROM S, D
  WHERE user_id IS NOT NULL AND is_new_session AND CAST(session_timestamp AS DATE) <= D.d
  GROUP BY user_id),
sess AS (
  SELECT user_id,
    count(*) FILTER (WHERE is_new_session AND CAST(session_timestamp AS DATE) = D.d) AS n,
    count(*) FILTER (WHERE NOT is_new_session AND CAST(session_timestamp AS DATE) = D.d) AS c
  FROM S, D WHERE user_id IS NOT NULL GROUP BY user_id),
home AS (
  SELECT home_user_id AS user_id, sum(match_duration) AS secs, sum(coalesce(home_user_points, 0)) AS pts
  FROM MS, D WHERE CAST(start_time AS DATE) = D.d AND home_user_id IS NOT NULL GROUP BY 1),
away AS (
  SELECT away_user_id AS user_id, sum(match_duration) AS secs, sum(coalesce(away_user_points, 0)) AS pts
  FROM MS, D WHERE CAST(start_time AS DATE) = D.d AND away_user_id IS NOT NULL GROUP BY 1),
games AS (
  SELECT coalesce(h.user_id, a.user_id) AS user_id,
         coalesce(h.secs, 0) + coalesce(a.secs, 0) AS secs,
         coalesce(h.pts, 0) AS hp, coalesce(a.pts, 0) AS ap
  FROM home h FULL JOIN away a ON h.user_id = a.user_id),
summary AS (
  SELECT l.user_id, l.last_login, s.n, s.c, p.country, p.registration_local_datetime
  FROM logins l LEFT JOIN sess s ON l.user_id = s.user_id LEFT JOIN prof p ON l.user_id = p.user_id)
SELECT coalesce(m.user_id, g.user_id) AS user_id, m.country, m.registration_local_datetime,
  CAST(D.d - CAST(m.last_login AS DATE) AS INTEGER) AS days_since_last_login,
  CAST(m.n AS BIGINT) AS number_of_sessions,
  CAST(coalesce(g.secs, 0) AS BIGINT) AS time_spent_in_game,
  CAST(coalesce(g.hp, 0) AS BIGINT) AS total_points_won_home,
  CAST(coalesce(g.ap, 0) AS BIGINT) AS total_points_won_away,
  CASE WHEN coalesce(m.c, 0) > 0
       THEN CAST(coalesce(g.secs, 0) AS DOUBLE) / CAST(60 * m.c AS DOUBLE) * 100 ELSE 0.0 END
    AS match_time_as_percentage_of_total_game_time
FROM summary m FULL JOIN games g ON m.user_id = g.user_id CROSS JOIN D
WHERE {user_filter}
""",
    )


def _user_report_all_time(user_filter: str) -> str:
    return _with(
        FACT + MATCH + AS_OF + PROFILE + BUSIEST,
        f"""
, sess AS (
  SELECT user_id, max(session_timestamp) FILTER (WHERE is_new_session) AS last_login,
    count(*) FILTER (WHERE is_new_session) AS n, count(*) FILTER (WHERE NOT is_new_session) AS c
  FROM S WHERE user_id IS NOT NULL GROUP BY user_id),
home AS (
  SELECT home_user_id AS user_id, sum(match_duration) AS secs, sum(coalesce(home_user_points, 0)) AS pts
  FROM MS WHERE home_user_id IS NOT NULL GROUP BY 1),
away AS (
  SELECT away_user_id AS user_id, sum(match_duration) AS secs, sum(coalesce(away_user_points, 0)) AS pts
  FROM MS WHERE away_user_id IS NOT NULL GROUP BY 1),
games AS (
  SELECT coalesce(h.user_id, a.user_id) AS user_id,
         coalesce(h.secs, 0) + coalesce(a.secs, 0) AS secs,
         coalesce(h.pts, 0) AS hp, coalesce(a.pts, 0) AS ap
  FROM home h FULL JOIN away a ON h.user_id = a.user_id),
summary AS (
  SELECT s.*, p.country, p.registration_local_datetime
  FROM sess s LEFT JOIN prof p ON s.user_id = p.user_id)
SELECT coalesce(m.user_id, g.user_id) AS user_id, m.country, m.registration_local_datetime,
  CAST(A.d - CAST(m.last_login AS DATE) AS INTEGER) AS days_since_last_login,
  CAST(m.n AS BIGINT) AS number_of_sessions,
  CAST(60 * coalesce(m.c, 0) AS BIGINT) AS time_spent_in_game,
  CAST(coalesce(g.hp, 0) AS BIGINT) AS total_points_won_home,
  CAST(coalesce(g.ap, 0) AS BIGINT) AS total_points_won_away,
  CASE WHEN coalesce(m.c, 0) > 0
       THEN CAST(coalesce(g.secs, 0) AS DOUBLE) / CAST(60 * m.c AS DOUBLE) * 100 ELSE 0.0 END
    AS match_time_as_percentage_of_total_game_time
FROM summary m FULL JOIN games g ON m.user_id = g.user_id CROSS JOIN A
WHERE {user_filter}
""",
    )


def _game_report(day_filter_s: str, day_filter_m: str, ctes: str) -> str:
    return _with(
        FACT + MATCH + ctes,
        f"""
, st AS (SELECT * FROM S WHERE is_new_session AND {day_filter_s}),
c AS (
  SELECT count(DISTINCT user_id) AS active_users, count(*) AS number_of_sessions,
    CASE WHEN count(*) = 0 THEN 0.0 ELSE CAST(count(*) AS DOUBLE) /
      (count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END)) END
      AS average_number_of_sessions
  FROM st),
pts AS (
  SELECT user_id, sum(hp + ap) AS p FROM MU
  WHERE user_id IS NOT NULL AND {day_filter_m} GROUP BY user_id),
lead AS (
  SELECT list(user_id ORDER BY user_id) AS users_with_max_points FROM pts
  WHERE p = (SELECT max(p) FROM pts) HAVING count(*) > 0)
SELECT c.active_users, c.number_of_sessions, c.average_number_of_sessions, lead.users_with_max_points
FROM c CROSS JOIN lead
""",
    )


DAILY_USER_REPORTS = _with(
    FACT + MATCH + PROFILE,
    """
, bounds AS (
  SELECT min(d) AS lo, max(d) AS hi FROM (
    SELECT CAST(session_timestamp AS DATE) AS d FROM S
    UNION ALL SELECT CAST(start_time AS DATE) FROM MS)),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM bounds),
su AS (SELECT *, CAST(session_timestamp AS DATE) AS day FROM S WHERE user_id IS NOT NULL),
firsts AS (SELECT user_id, min(day) AS f FROM su WHERE is_new_session GROUP BY user_id),
mdays AS (
  SELECT DISTINCT user_id, CAST(start_time AS DATE) AS day FROM MU WHERE user_id IS NOT NULL),
keys AS (
  SELECT f.user_id, d.day FROM firsts f JOIN days d ON d.day >= f.f
  UNION SELECT user_id, day FROM mdays),
cells AS (
  SELECT k.user_id, k.day,
    (SELECT max(s.session_timestamp) FROM su s
      WHERE s.user_id = k.user_id AND s.is_new_session AND s.day <= k.day) AS last_login,
    (SELECT count(*) FROM su s WHERE s.user_id = k.user_id AND s.is_new_session AND s.day = k.day) AS n,
    (SELECT count(*) FROM su s
      WHERE s.user_id = k.user_id AND NOT s.is_new_session AND s.day = k.day) AS c,
    (SELECT sum(match_duration) FROM MU m
      WHERE m.user_id = k.user_id AND CAST(m.start_time AS DATE) = k.day) AS secs,
    (SELECT sum(hp) FROM MU m WHERE m.user_id = k.user_id AND CAST(m.start_time AS DATE) = k.day) AS hp,
    (SELECT sum(ap) FROM MU m WHERE m.user_id = k.user_id AND CAST(m.start_time AS DATE) = k.day) AS ap
  FROM keys k)
SELECT c.day, c.user_id,
  CASE WHEN c.last_login IS NOT NULL THEN p.country END AS country,
  CASE WHEN c.last_login IS NOT NULL THEN p.registration_local_datetime END
    AS registration_local_datetime,
  CAST(c.day - CAST(c.last_login AS DATE) AS INTEGER) AS days_since_last_login,
  CASE WHEN c.last_login IS NOT NULL THEN CAST(c.n AS BIGINT) END AS number_of_sessions,
  CAST(coalesce(c.secs, 0) AS BIGINT) AS time_spent_in_game,
  CAST(coalesce(c.hp, 0) AS BIGINT) AS total_points_won_home,
  CAST(coalesce(c.ap, 0) AS BIGINT) AS total_points_won_away,
  CASE WHEN c.c > 0 THEN CAST(coalesce(c.secs, 0) AS DOUBLE) / CAST(60 * c.c AS DOUBLE) * 100
       ELSE 0.0 END AS match_time_as_percentage_of_total_game_time
FROM cells c LEFT JOIN prof p ON c.user_id = p.user_id
""",
)

DAILY_GAME_REPORTS = _with(
    FACT + MATCH,
    """
, st AS (SELECT CAST(session_timestamp AS DATE) AS day, user_id FROM S WHERE is_new_session),
c AS (
  SELECT day, count(DISTINCT user_id) AS active_users, count(*) AS number_of_sessions,
    CAST(count(*) AS DOUBLE) / (count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END))
      AS average_number_of_sessions
  FROM st GROUP BY day),
pts AS (
  SELECT CAST(start_time AS DATE) AS day, user_id, sum(hp + ap) AS p FROM MU
  WHERE user_id IS NOT NULL GROUP BY 1, 2),
lead AS (
  SELECT day, list(user_id ORDER BY user_id) AS users_with_max_points FROM pts
  WHERE (day, p) IN (SELECT day, max(p) FROM pts GROUP BY day) GROUP BY day)
SELECT lead.day, coalesce(c.active_users, 0) AS active_users, coalesce(c.number_of_sessions, 0) AS number_of_sessions,
       coalesce(c.average_number_of_sessions, 0) AS average_number_of_sessions, lead.users_with_max_points
FROM lead LEFT JOIN c ON c.day = lead.day
""",
)

QUARANTINE = _with(
    """
ranked AS (
  SELECT event_id, event_type, event_timestamp, event_data,
    row_number() OVER (
      PARTITION BY event_id ORDER BY event_timestamp, event_type, (event_data IS NOT NULL),
        event_data.country NULLS FIRST, event_data.user_id NULLS FIRST,
        event_data.device_os NULLS FIRST, event_data."type" NULLS FIRST,
        event_data.match_id NULLS FIRST, event_data.home_user_id NULLS FIRST,
        event_data.away_user_id NULLS FIRST, event_data.home_goals_scored NULLS FIRST,
        event_data.away_goals_scored NULLS FIRST) AS rn
  FROM game_events
  WHERE event_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL)""",
    """
SELECT event_id, event_type, event_timestamp, event_data, 'null_field' AS reason FROM game_events
WHERE event_id IS NULL OR event_type IS NULL OR event_timestamp IS NULL
UNION ALL
SELECT event_id, event_type, event_timestamp, event_data,
  CASE WHEN rn > 1 THEN 'duplicate' ELSE 'unknown_type' END
FROM ranked WHERE rn > 1 OR event_type NOT IN ('registration', 'session_ping', 'match')
""",
)

CURATED_COUNTS = _with(
    CURATED,
    """
SELECT 'registration' AS dataset, count(*) AS "rows" FROM regs
UNION ALL SELECT 'session_ping', count(*) FROM pings
UNION ALL SELECT 'match', count(*) FROM matches
""",
)

SESSIONIZED = CURATED + """,
sq AS (
  SELECT event_id, user_id, session_timestamp, _e,
    lag(session_timestamp) OVER w AS previous_session_timestamp, _e - lag(_e) OVER w AS time_diff
  FROM pings WINDOW w AS (PARTITION BY user_id ORDER BY session_timestamp, event_id)),
sn AS (
  SELECT *, (time_diff IS NULL OR time_diff > 60) AS is_new_session FROM sq),
sessionized AS (
  SELECT event_id, user_id, session_timestamp, previous_session_timestamp, time_diff, is_new_session,
    sum(CASE WHEN is_new_session THEN 1 ELSE 0 END) OVER (PARTITION BY user_id
      ORDER BY session_timestamp, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      AS session_number
  FROM sn)"""

REFERENCE_SQL: dict[str, str] = {
    "clean_events": _with(CLEAN, "SELECT * FROM clean"),
    "curate_registration_dataset": _with(
        CURATED, "SELECT event_id, user_id, country, device_os, registration_timestamp FROM regs"
    ),
    "curate_session_ping_dataset": _with(
        CURATED, 'SELECT event_id, user_id, "type", session_timestamp FROM pings'
    ),
    "curate_match_dataset": _with(
        CURATED,
        """SELECT event_id, match_id, home_user_id, away_user_id, home_goals_scored,
           away_goals_scored, match_timestamp, match_status FROM matches""",
    ),
    "curate_event_log": CURATED_COUNTS,
    "restart_curation_after_stop": CURATED_COUNTS,
    "quarantine_invalid_events": QUARANTINE,
    "event_log_quality_summary": _with(
        """
ids AS (SELECT event_id, count(*) AS n FROM game_events WHERE event_id IS NOT NULL GROUP BY 1)""",
        """
SELECT g.event_type, count(*) AS "rows",
  count(*) FILTER (WHERE g.event_id IS NULL) AS null_id_rows,
  count(*) FILTER (WHERE g.event_timestamp IS NULL) AS null_time_rows,
  count(*) FILTER (WHERE ids.n > 1) AS repeated_id_rows,
  make_timestamp(min(g.event_timestamp) * 1000000) AS first_time,
  make_timestamp(max(g.event_timestamp) * 1000000) AS last_time
FROM game_events g LEFT JOIN ids ON g.event_id = ids.event_id
GROUP BY g.event_type
""",
    ),
    "build_user_session_stats": _with(FACT, f"SELECT {FACT_COLUMNS} FROM S"),
    "write_session_stats_by_day": _with(
        FACT, f"SELECT {FACT_COLUMNS}, CAST(session_timestamp AS DATE) AS session_day FROM S"
    ),
    "build_match_stats": _with(CURATED + MATCH, f"SELECT {MATCH_COLUMNS} FROM MS"),
    "read_stats_from_database": _with(CURATED + MATCH, f"SELECT {MATCH_COLUMNS} FROM MS"),
    "publish_stats_to_database": _with(
        FACT + MATCH,
        """SELECT 'user_session_stats' AS table_name, count(*) AS "rows" FROM S
           UNION ALL SELECT 'match_stats', count(*) FROM MS""",
    ),
    "pair_matches": _with(
        CURATED + MATCH,
        """SELECT match_id, home_user_id, away_user_id, start_time, home_goals_scored,
           away_goals_scored, end_time FROM MS""",
    ),
    "registrations_with_timezone": _with(
        FACT,
        """SELECT event_id, user_id, country, registration_timestamp, timezone,
           registration_local_datetime FROM regs_tz""",
    ),
    "pings_with_registration": _with(
        FACT,
        """SELECT user_id, event_id, "type", session_timestamp, country, registration_timestamp,
           timezone, registration_local_datetime FROM pr""",
    ),
    "sessionize_pings": _with(
        SESSIONIZED,
        """SELECT event_id, user_id, session_timestamp, previous_session_timestamp, time_diff,
           is_new_session, CAST(session_number AS BIGINT) AS session_number FROM sessionized""",
    ),
    "session_table": _with(
        SESSIONIZED,
        """SELECT user_id, CAST(session_number AS BIGINT) AS session_number,
             min(session_timestamp) AS session_start, max(session_timestamp) AS session_end,
             count(*) AS pings, CAST(60 * (count(*) - 1) AS BIGINT) AS play_seconds,
             CAST(max(_e) - min(_e) AS BIGINT) AS span_seconds
           FROM sessionized JOIN (SELECT event_id, _e FROM pings) USING (event_id)
           GROUP BY user_id, session_number""",
    ),
    "user_match_totals": _with(
        CURATED + MATCH,
        """SELECT user_id, count(*) AS matches, CAST(sum(match_duration) AS BIGINT) AS match_seconds,
             CAST(sum(hp) AS BIGINT) AS home_points, CAST(sum(ap) AS BIGINT) AS away_points
           FROM MU WHERE user_id IS NOT NULL GROUP BY user_id""",
    ),
    "user_total_points": _with(
        CURATED + MATCH,
        """SELECT user_id, CAST(sum(hp + ap) AS BIGINT) AS total_points_won
           FROM MU WHERE user_id IS NOT NULL GROUP BY user_id""",
    ),
    "points_leaders": _with(
        CURATED + MATCH,
        """, t AS (SELECT user_id, CAST(sum(hp + ap) AS BIGINT) AS total_points_won
                  FROM MU WHERE user_id IS NOT NULL GROUP BY user_id)
           SELECT * FROM t WHERE total_points_won = (SELECT max(total_points_won) FROM t)""",
    ),
    "user_profile": _with(
        FACT + PROFILE,
        "SELECT user_id, country, registration_timestamp, timezone, registration_local_datetime FROM prof",
    ),
    "daily_session_activity": _with(
        FACT,
        """SELECT CAST(session_timestamp AS DATE) AS day, count(DISTINCT user_id) AS active_users,
             count(*) AS number_of_sessions,
             CAST(count(*) AS DOUBLE) / (count(DISTINCT user_id) +
               max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END)) AS average_number_of_sessions
           FROM S WHERE is_new_session GROUP BY 1""",
    ),
    "user_day_activity": _with(
        FACT,
        """SELECT user_id, CAST(session_timestamp AS DATE) AS day,
             count(*) FILTER (WHERE is_new_session) AS session_starts,
             count(*) FILTER (WHERE NOT is_new_session) AS continuation_pings,
             CAST(60 * count(*) FILTER (WHERE NOT is_new_session) AS BIGINT) AS session_seconds
           FROM S WHERE user_id IS NOT NULL GROUP BY 1, 2""",
    ),
    "user_session_summary_day": _with(
        FACT + REPORT_DAY + PROFILE,
        """, m AS (
             SELECT user_id,
               max(session_timestamp) FILTER (WHERE is_new_session
                 AND CAST(session_timestamp AS DATE) <= D.d) AS last_login,
               count(*) FILTER (WHERE is_new_session AND CAST(session_timestamp AS DATE) = D.d) AS n,
               count(*) FILTER (WHERE NOT is_new_session AND CAST(session_timestamp AS DATE) = D.d) AS c
             FROM S, D WHERE user_id IS NOT NULL GROUP BY user_id)
           SELECT m.user_id, m.last_login,
             CAST(D.d - CAST(m.last_login AS DATE) AS INTEGER) AS days_since_last_login,
             m.n AS number_of_sessions, CAST(60 * m.c AS BIGINT) AS session_seconds,
             p.country, p.registration_local_datetime
           FROM m CROSS JOIN D LEFT JOIN prof p ON m.user_id = p.user_id
           WHERE m.last_login IS NOT NULL""",
    ),
    "conflicting_event_ids": _with(
        CLEAN,
        """, v AS (
             SELECT event_id, count(*) AS copies,
               count(DISTINCT (event_type, event_timestamp, match_status, event_data)) AS versions,
               list(DISTINCT event_type ORDER BY event_type) FILTER (WHERE event_type IS NOT NULL) AS kinds
             FROM game_events WHERE event_id IS NOT NULL GROUP BY event_id)
           SELECT v.event_id, v.copies, v.versions, coalesce(v.kinds, []) AS kinds,
             c.event_type AS kept_event_type, c.event_timestamp AS kept_event_timestamp
           FROM v LEFT JOIN clean c ON v.event_id = c.event_id WHERE v.versions > 1""",
    ),
    "unpaired_match_events": _with(
        CURATED,
        """SELECT event_id, match_id, match_status, match_timestamp, home_user_id, away_user_id
           FROM matches m
           WHERE match_id IS NULL
             OR (match_status = 'match_start' AND NOT EXISTS (SELECT 1 FROM matches e
                 WHERE e.match_id = m.match_id AND e.match_status = 'match_end'))
             OR (match_status = 'match_end' AND NOT EXISTS (SELECT 1 FROM matches s
                 WHERE s.match_id = m.match_id AND s.match_status = 'match_start'))""",
    ),
    "suspicious_matches": _with(
        CURATED + MATCH,
        """, k AS (
             SELECT match_id, count(*) FILTER (WHERE match_status = 'match_start') AS s,
               count(*) FILTER (WHERE match_status = 'match_end') AS e
             FROM matches WHERE match_id IS NOT NULL GROUP BY match_id),
           i AS (
             SELECT m.match_id, m.start_time, m.end_time, list_sort(list_concat(
               CASE WHEN m.match_duration < 0 THEN ['end_before_start'] ELSE [] END,
               CASE WHEN m.home_goals_scored IS NULL OR m.away_goals_scored IS NULL
                    THEN ['missing_score'] ELSE [] END,
               CASE WHEN k.s > 1 THEN ['repeated_start'] ELSE [] END,
               CASE WHEN k.e > 1 THEN ['repeated_end'] ELSE [] END,
               CASE WHEN m.home_user_id = m.away_user_id THEN ['self_match'] ELSE [] END))
               AS issues
             FROM MS m JOIN k ON m.match_id = k.match_id)
           SELECT * FROM i WHERE len(issues) > 0""",
    ),
    "users_without_registration": _with(
        CURATED,
        """, act AS (
             SELECT user_id, 1 AS p, 0 AS m, session_timestamp AS ts FROM pings WHERE user_id IS NOT NULL
             UNION ALL
             SELECT user_id, 0, 1, ts FROM (
               SELECT DISTINCT event_id, user_id, ts FROM (
                 SELECT event_id, home_user_id AS user_id, match_timestamp AS ts FROM matches
                 UNION ALL SELECT event_id, away_user_id, match_timestamp FROM matches)
               WHERE user_id IS NOT NULL))
           SELECT user_id, CAST(sum(p) AS BIGINT) AS pings, CAST(sum(m) AS BIGINT) AS match_events,
             min(ts) AS first_seen
           FROM act WHERE user_id NOT IN (SELECT user_id FROM regs WHERE user_id IS NOT NULL)
           GROUP BY user_id""",
    ),
    "users_registered_twice": _with(
        CURATED,
        """SELECT user_id, count(*) AS registrations,
             coalesce(list(DISTINCT country ORDER BY country) FILTER (WHERE country IS NOT NULL), [])
               AS countries,
             min(registration_timestamp) AS first_registration,
             max(registration_timestamp) AS last_registration
           FROM regs WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) >= 2""",
    ),
    "countries_without_timezone": _with(
        CURATED,
        """SELECT country, count(*) AS registrations, count(DISTINCT user_id) AS users
           FROM regs WHERE country IS NULL OR country NOT IN (SELECT country FROM timezones)
           GROUP BY country""",
    ),
    "validate_event_values": _with(
        CURATED,
        """SELECT event_id, 'registration' AS dataset, 'device_os' AS rule, device_os AS value
           FROM regs WHERE device_os IS NULL OR device_os NOT IN ('iOS', 'Android', 'Web')
           UNION ALL
           SELECT event_id, 'session_ping', 'ping_type', "type" FROM pings
           WHERE "type" IS NULL OR "type" NOT IN ('session_start', 'session_end', '')
           UNION ALL
           SELECT event_id, 'session_ping', 'season', CAST(CAST(session_timestamp AS DATE) AS VARCHAR)
           FROM pings WHERE CAST(session_timestamp AS DATE) NOT BETWEEN DATE '2025-10-06' AND DATE '2025-11-02'
           UNION ALL
           SELECT event_id, 'match', 'season', CAST(CAST(match_timestamp AS DATE) AS VARCHAR)
           FROM matches WHERE CAST(match_timestamp AS DATE) NOT BETWEEN DATE '2025-10-06' AND DATE '2025-11-02'""",
    ),
    "ping_gap_histogram": _with(
        FACT,
        """SELECT time_diff, count(*) AS pings, count(DISTINCT user_id) AS users,
             time_diff > 60 AS new_session
           FROM S WHERE time_diff IS NOT NULL GROUP BY time_diff""",
    ),
    "validate_timezones": _with(
        """
z AS (SELECT *, count(*) OVER (PARTITION BY country) AS n FROM timezones)""",
        """SELECT country, timezone, CASE
             WHEN country IS NULL OR timezone IS NULL THEN 'null_value'
             WHEN n > 1 THEN 'repeated_country'
             WHEN timezone NOT IN (SELECT name FROM pg_timezone_names()) THEN 'unknown_zone' END AS problem
           FROM z WHERE country IS NULL OR timezone IS NULL OR n > 1
             OR timezone NOT IN (SELECT name FROM pg_timezone_names())""",
    ),
    "user_report_day": _user_report_day("coalesce(m.user_id, g.user_id) IS NOT NULL"),
    "user_report_one_user_day": _user_report_day(
        "coalesce(m.user_id, g.user_id) = (SELECT u FROM U)"
    ),
    "user_report_all_time": _user_report_all_time("coalesce(m.user_id, g.user_id) IS NOT NULL"),
    "user_report_one_user_all_time": _user_report_all_time(
        "coalesce(m.user_id, g.user_id) = (SELECT u FROM U)"
    ),
    "game_report_day": _game_report(
        "CAST(session_timestamp AS DATE) = (SELECT d FROM D)",
        "CAST(start_time AS DATE) = (SELECT d FROM D)",
        REPORT_DAY,
    ),
    "game_report_all_time": _game_report("TRUE", "TRUE", ""),
    "daily_game_reports": DAILY_GAME_REPORTS,
    "daily_user_reports": DAILY_USER_REPORTS,
    "publish_daily_reports": f"""
SELECT 'game' AS report, count(DISTINCT day) AS days, count(*) AS "rows" FROM ({DAILY_GAME_REPORTS})
UNION ALL
SELECT 'user', count(DISTINCT day), count(*) FROM ({DAILY_USER_REPORTS})
""",
    "validate_report_requests": """
SELECT request_id,
  CASE WHEN api IN ('user-level', 'game-level') THEN api END AS api,
  user_id,
  CASE WHEN api IN ('user-level', 'game-level')
        AND (report_date IS NULL OR (regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND try_strptime(report_date, '%Y-%m-%d') IS NOT NULL))
       THEN CAST(try_strptime(report_date, '%Y-%m-%d') AS DATE) END AS report_day,
  CASE WHEN api IS NULL OR api NOT IN ('user-level', 'game-level') THEN 'bad_api'
       WHEN report_date IS NOT NULL AND NOT (regexp_full_match(report_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            AND try_strptime(report_date, '%Y-%m-%d') IS NOT NULL) THEN 'bad_date'
       ELSE 'ok' END AS status
FROM report_requests
""",
    "league_table": _with(
        CURATED + MATCH,
        """, sides AS (
             SELECT home_user_id AS user_id, home_user_points AS p, home_goals_scored AS own, away_goals_scored AS other FROM MS
             UNION ALL SELECT away_user_id, away_user_points, away_goals_scored, home_goals_scored FROM MS)
           SELECT rank() OVER (ORDER BY coalesce(sum(p), 0) DESC) AS place, user_id, coalesce(sum(p), 0) AS total_points_won,
             count(*) AS matches, count(*) FILTER (WHERE p = 3) AS wins, count(*) FILTER (WHERE p = 1) AS draws,
             count(*) FILTER (WHERE p = 0) AS losses, coalesce(sum(own) FILTER (WHERE p IS NOT NULL), 0) AS goals_scored,
             coalesce(sum(other) FILTER (WHERE p IS NOT NULL), 0) AS goals_conceded
           FROM sides WHERE user_id IS NOT NULL GROUP BY user_id""",
    ),
    "pings_with_registration_in_force": _with(
        CURATED,
        """SELECT event_id, user_id, "type", session_timestamp, country, device_os, registration_timestamp, timezone,
             registration_local_datetime FROM (
             SELECT p.*, r.country, r.device_os, r.registration_timestamp, z.timezone,
               timezone(z.timezone, to_timestamp(r._e)) AS registration_local_datetime,
               row_number() OVER (PARTITION BY p.event_id ORDER BY r._e DESC NULLS LAST, r.event_id DESC) AS n
             FROM pings p LEFT JOIN regs r ON p.user_id = r.user_id AND r._e <= p._e LEFT JOIN timezones z ON r.country = z.country)
           WHERE n = 1""",
    ),
    "activity_by_country_device_day": _with(
        SESSIONIZED,
        """, homes AS (
             SELECT user_id, country, device_os, row_number() OVER (PARTITION BY user_id
               ORDER BY registration_timestamp, country NULLS LAST, device_os NULLS LAST) AS n FROM regs WHERE user_id IS NOT NULL),
           starts AS (
             SELECT s.user_id, h.country, h.device_os, CAST(session_timestamp AS DATE) AS day
             FROM sessionized s LEFT JOIN homes h ON s.user_id = h.user_id AND h.n = 1 WHERE is_new_session)
           SELECT country, device_os, day, grouping(country) = 1 AS all_countries, grouping(device_os) = 1 AS all_devices,
             grouping(day) = 1 AS all_days, count(DISTINCT user_id) AS active_users, count(*) AS number_of_sessions,
             count(*) / (count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END)) AS average_number_of_sessions
           FROM starts GROUP BY CUBE (country, device_os, day) HAVING count(*) > 0""",
    ),
    "stream_curate_events": CURATED_COUNTS,
    "stream_user_session_stats": _with(FACT, f"SELECT {FACT_COLUMNS} FROM S"),
    "stream_sessionize_pings": _with(
        SESSIONIZED,
        """SELECT user_id, min(session_timestamp) AS session_start,
             max(session_timestamp) AS session_end, count(*) AS pings
           FROM sessionized WHERE user_id IS NOT NULL GROUP BY user_id, session_number""",
    ),
    "stream_daily_activity": _with(
        SESSIONIZED,
        """, s AS (
             SELECT user_id, min(session_timestamp) AS session_start FROM sessionized
             WHERE user_id IS NOT NULL GROUP BY user_id, session_number)
           SELECT CAST(session_start AS DATE) AS day, count(DISTINCT user_id) AS active_users,
             count(*) AS sessions, CAST(count(*) AS DOUBLE) / count(DISTINCT user_id) AS average_sessions
           FROM s GROUP BY 1""",
    ),
    "stream_pair_matches": _with(
        CURATED + MATCH, f"SELECT {MATCH_COLUMNS} FROM MS WHERE abs(match_duration) <= 21600"
    ),
    "stream_points_standings": _with(
        CURATED + MATCH,
        """SELECT user_id, CAST(sum(hp + ap) AS BIGINT) AS total_points_won
           FROM MU WHERE user_id IS NOT NULL GROUP BY user_id""",
    ),
    "match_outcomes_by_day": _with(
        CURATED + MATCH,
        """SELECT CAST(start_time AS DATE) AS day, count(*) AS matches,
             count(*) FILTER (WHERE home_goals_scored IS NOT NULL AND away_goals_scored IS NOT NULL)
               AS scored_matches,
             count(*) FILTER (WHERE home_user_points = 3) AS home_wins,
             count(*) FILTER (WHERE home_user_points = 1) AS draws,
             count(*) FILTER (WHERE home_user_points = 0) AS away_wins,
             avg(CASE WHEN home_goals_scored IS NOT NULL AND away_goals_scored IS NOT NULL
                      THEN home_goals_scored + away_goals_scored END) AS goals_per_scored_match
           FROM MS GROUP BY 1""",
    ),
}
