"""The single-match cases: pairing, points and duration of a 5-0 match."""

import datetime as dt

from matchday.operators.matches import pair_matches, with_match_duration, with_match_points

# Made-up ids standing for the match and its two players.
START = (402, "M", "H", "A", None, None, dt.datetime(2024, 10, 8, 12, 31, 30), "match_start")
END = (406, "M", "H", "A", 5, 0, dt.datetime(2024, 10, 8, 12, 33, 11), "match_end")
SCHEMA = (
    "event_id long, match_id string, home_user_id string, away_user_id string, "
    "home_goals_scored int, away_goals_scored int, match_timestamp timestamp, match_status string"
)


def test_pair_matches(spark):
    (row,) = pair_matches(spark.createDataFrame([START, END], SCHEMA)).collect()
    assert row.asDict() == {
        "match_id": "M",
        "home_user_id": "H",
        "away_user_id": "A",
        "start_time": START[6],
        "home_goals_scored": 5,
        "away_goals_scored": 0,
        "end_time": END[6],
    }


def _paired(spark):
    return spark.createDataFrame(
        [("M", "H", "A", START[6], 5, 0, END[6], None, None, None)],
        "match_id string, home_user_id string, away_user_id string, start_time timestamp, "
        "home_goals_scored int, away_goals_scored int, end_time timestamp, "
        "match_duration long, home_user_points int, away_user_points int",
    )


def test_points_replace_only_their_columns(spark):
    (row,) = with_match_points(_paired(spark)).collect()
    assert (row.home_user_points, row.away_user_points, row.match_duration) == (3, 0, None)


def test_duration_replaces_only_its_column(spark):
    (row,) = with_match_duration(_paired(spark)).collect()
    assert (row.match_duration, row.home_user_points) == (101, None)
