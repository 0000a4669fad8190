"""Laws the jobs must keep whatever the input order or duplication."""

import os

import pytest
from pyspark.sql import functions as F

from compare import normalized
from matchday.operators.cleaning import clean_events
from matchday.plans import jobs
from matchday.plans.reports import daily_session_activity, game_report, user_report


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return jobs.Tables(spark, os.path.join(data_root, "sf0.001"))


def test_cleaning_ignores_order_partitioning_and_duplicates(tables):
    raw = tables.events()
    base = normalized(clean_events(raw).collect())
    shuffled = raw.unionByName(raw).repartition(7).orderBy(F.rand(3))
    assert normalized(clean_events(shuffled).collect()) == base


def test_fully_scored_matches_give_two_or_three_points(tables):
    stats = tables.match_stats().where(
        F.col("home_goals_scored").isNotNull() & F.col("away_goals_scored").isNotNull()
    )
    totals = {r[0] for r in stats.select(F.col("home_user_points") + F.col("away_user_points")).collect()}
    assert totals <= {2, 3}


def test_daily_sessions_add_up_to_all_time(tables):
    stats = tables.stats()
    daily = daily_session_activity(stats).agg(F.sum("number_of_sessions")).first()[0]
    (all_time,) = game_report(stats, tables.sides()).collect()
    assert daily == all_time.number_of_sessions == stats.where("is_new_session").count()


def test_one_user_report_equals_filtered_all_user_report(tables):
    stats, sides = tables.stats(), tables.sides()
    full = user_report(stats, sides, as_of=None)
    user = full.orderBy(F.desc("number_of_sessions"), "user_id").first().user_id
    one = user_report(stats, sides, user_id=user)
    assert normalized(one.collect()) == normalized(full.where(F.col("user_id") == user).collect())
