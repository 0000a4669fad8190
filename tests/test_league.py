"""Places in the league, and plans that rank without one task for all players."""

import os
import random

import pytest
from pyspark.sql import functions as F

from matchday.operators.matches import points_leaders
from matchday.plans import jobs, league


@pytest.mark.parametrize("seed", range(2))
def test_places_equal_plain_ranks(spark, seed):
    rng = random.Random(seed)
    points = [rng.choice([0, 0, 0, rng.randrange(500)]) for _ in range(3000)] + [None]
    totals = spark.createDataFrame([(p,) for p in points], "points long").repartition(5)
    known = sorted((p for p in points if p is not None), reverse=True)
    want = {p: known.index(p) + 1 for p in known}
    assert {r.points: r.place for r in league.places(totals, "points").collect()} == want
    assert league.places(totals.limit(0), "points").count() == 0


def test_ranks_are_counted_within_ranges(spark, data_root):
    table = jobs.league_table(spark, os.path.join(data_root, "sf0.001"))
    plan = table._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition(_range" in plan and plan.count("windowspecdefinition(") == 1


def test_first_place_and_points(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    table = jobs.league_table(spark, folder).cache()
    leaders = {r.user_id for r in points_leaders(jobs.Tables(spark, folder).sides()).collect()}
    assert {r.user_id for r in table.where("place = 1").collect()} == leaders
    assert table.where(F.col("total_points_won") != 3 * F.col("wins") + F.col("draws")).count() == 0
