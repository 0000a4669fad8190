"""Player strengths against a plain fixed-point search, on made-up and real matches."""

import os
from collections import defaultdict

import pytest

from matchday.plans import jobs
from matchday.plans.ratings import player_strength

SCHEMA = "home_user_id string, away_user_id string, home_goals_scored int, away_goals_scored int"


def plain_strengths(rows):
    wins, met = defaultdict(float), defaultdict(list)
    for home, away, scored, let_in in rows:
        if None in (home, away, scored, let_in) or home == away:
            continue
        won = (scored > let_in) + (scored == let_in) / 2
        for user, other, w in ((home, away, won), (away, home, 1 - won)):
            wins[user] += w
            met[user].append(other)
    s = dict.fromkeys(wins, 1.0)
    for _ in range(3000):
        s = {u: (wins[u] + 1) / (sum(1 / (s[u] + s[o]) for o in met[u]) + 2 / (s[u] + 1)) for u in s}
    return {u: (len(met[u]), wins[u], pytest.approx(s[u], rel=1e-3)) for u in s}


def strengths(df):
    return {r.user_id: (r.matches, r.wins, r.strength) for r in df.collect()}


def test_made_up_matches(spark):
    rows = [("a", "b", 2, 1)] * 3 + [("b", "c", 0, 0), ("c", "d", 1, 3), ("d", "a", 0, 5), ("e", "f", 1, 0)]
    odd = [("a", "a", 1, 0), (None, "b", 1, 0), ("b", None, 1, 0), ("a", "g", None, 1), ("a", "g", 1, None)]
    got = strengths(player_strength(spark.createDataFrame(rows + odd, SCHEMA)))
    assert got == plain_strengths(rows + odd)
    assert got["a"][2] > got["b"][2] and "g" not in got
    swapped = [(b, a, y, x) for a, b, x, y in rows]
    assert strengths(player_strength(spark.createDataFrame(swapped, SCHEMA))) == plain_strengths(rows)


def test_no_matches(spark):
    assert strengths(player_strength(spark.createDataFrame([], SCHEMA))) == {}


def test_stored_matches(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = jobs.build_match_stats(spark, folder).select("home_user_id", "away_user_id", "home_goals_scored", "away_goals_scored").collect()
    assert strengths(jobs.player_strength(spark, folder)) == plain_strengths(map(tuple, rows))


def test_rounds_move_numbers_instead_of_user_ids(spark, monkeypatch):
    from matchday.plans import ratings

    stored, keep = [], ratings._stored
    monkeypatch.setattr(ratings, "_stored", lambda df, name: stored.append((name, dict(df.dtypes))) or keep(df, name))
    rows = [("ann", "bob", 2, 1), ("bob", "cid", 0, 0), ("cid", "ann", 3, 1)]
    matches = spark.createDataFrame(rows, "home_user_id string, away_user_id string, home_goals_scored int, away_goals_scored int")
    result = {r.user_id: (r.matches, r.wins) for r in ratings.player_strength(matches).collect()}
    assert result == {"ann": (2, 1.0), "bob": (2, 0.5), "cid": (2, 1.5)}
    rounds = [types for name, types in stored if name == "strength"]
    assert rounds and all("string" not in types.values() for types in rounds)
