"""Report requests as typed into the report tool (all made up here)."""

import datetime as dt

from matchday.plans.requests import validate_report_requests

REQUESTS = [
    (1, "user-level", "u1", "2025-10-07"),
    (2, "User-Level", "u1", "2025-10-07"),
    (3, "game_level", None, None),
    (4, None, None, None),
    (5, "game-level", None, None),
    (6, "user-level", None, " 2025-10-07"),
    (7, "user-level", None, "07.10.2025"),
    (8, "user-level", None, "2025-02-30"),
    (9, "user-level", None, ""),
    (10, "user-level", "x' OR '1'='1", "2024-01-01"),
    (11, "user-level", "None", "2025-1-07"),
    (12, "game-level", None, "2025-10-07 "),
]


def test_validate_report_requests(spark):
    df = spark.createDataFrame(REQUESTS, "request_id long, api string, user_id string, report_date string")
    got = {r.request_id: (r.api, r.user_id, r.report_day, r.status) for r in validate_report_requests(df).collect()}
    day = dt.date(2025, 10, 7)
    assert got == {
        1: ("user-level", "u1", day, "ok"),
        2: (None, "u1", None, "bad_api"),
        3: (None, None, None, "bad_api"),
        4: (None, None, None, "bad_api"),
        5: ("game-level", None, None, "ok"),
        6: ("user-level", None, None, "bad_date"),
        7: ("user-level", None, None, "bad_date"),
        8: ("user-level", None, None, "bad_date"),
        9: ("user-level", None, None, "bad_date"),
        10: ("user-level", "x' OR '1'='1", dt.date(2024, 1, 1), "ok"),
        11: ("user-level", "None", None, "bad_date"),
        12: ("game-level", None, None, "bad_date"),
    }
