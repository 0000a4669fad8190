"""How strong players are, judged by their results and by whom they met."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.sources.datasets import scratch_folder, write_dataset


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_folder(df.sparkSession, name)
    write_dataset(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def player_strength(match_stats: DataFrame, tolerance: float = 5e-4, most_rounds: int = 1000) -> DataFrame:
    """Every user of the scored matches: ``matches``, ``wins`` (a draw is half a
    win) and ``strength``.

    A player of strength s beats one of strength t with the chance s / (s + t). The
    strengths are those under which each user is expected to win as often as they did,
    with one more win and one more loss against a player of strength 1, so that
    users without a loss or a win get a finite strength too.

    Each round moves the logarithm of every strength towards the user's result and keeps
    half of the last move, which stays stable for any set of matches. Rounds end when
    no strength can be further than ``tolerance`` (relative) from the solution: some 30 rounds,
    and more if a few users only ever meet each other, very often. Matches are first summed by pair of users, users are
    numbered so that a round moves numbers and not their ids, and each round is stored in the
    shared scratch folder.

    Matches without a full score, without both users or of a user against themself
    do not count; repeated rows count each time.
    """
    scored = match_stats.where("home_user_id <> away_user_id and home_goals_scored is not null and away_goals_scored is not null")
    home_won = (F.signum(F.col("home_goals_scored") - F.col("away_goals_scored")) + 1) / 2
    home_first = F.col("home_user_id") < F.col("away_user_id")
    pairs = scored.groupBy(F.least("home_user_id", "away_user_id").alias("a"), F.greatest("home_user_id", "away_user_id").alias("b"))
    pairs = _stored(pairs.agg(F.count(F.lit(1)).alias("matches"), F.sum(F.when(home_first, home_won).otherwise(1 - home_won)).alias("wins")), "pairs")

    of_both = lambda name, a, b: F.inline(F.array(*(F.struct(F.col(u).alias("player"), "matches", v.alias(name)) for u, v in (("a", a), ("b", b)))))
    players = pairs.select(of_both("wins", F.col("wins"), F.col("matches") - F.col("wins"))).groupBy(F.col("player").alias("user_id"))
    players = players.agg(F.sum("matches").alias("matches"), F.sum("wins").alias("wins"))
    players = _stored(players.withColumn("player", F.monotonically_increasing_id()), "players")
    for user in ("a", "b"):
        pairs = pairs.withColumnRenamed(user, "user_id").join(players.select("user_id", F.col("player").alias(user)), "user_id").drop("user_id")
    pairs = _stored(pairs.select("a", "b", F.col("matches").cast("int").alias("matches")), "pairs")
    users = players.select("player", "wins", *(F.lit(0.0).alias(c) for c in ("level", "before", "error")))

    strength, target = F.exp("level"), F.col("wins") + 1
    expected = strength * (F.col("chances") + 2 / (strength + 1))
    for _ in range(most_rounds):
        met = pairs
        for user in ("a", "b"):
            met = met.join(users.select(F.col("player").alias(user), strength.alias(f"{user}_strength")), user)
        chance = F.col("matches") / (F.col("a_strength") + F.col("b_strength"))
        chances = met.select(of_both("chance", chance, chance)).groupBy("player").agg(F.sum("chance").alias("chances"))
        users = _stored(
            users.join(chances, "player").select(
                "player",
                "wins",
                (F.col("level") + 1.5 * F.log(target / expected) + (F.col("level") - F.col("before")) / 2).alias("level"),
                F.col("level").alias("before"),
                # The extra win and loss alone pull a strength back at least this hard.
                (F.abs(target - expected) * (1 + strength) ** 2 / (2 * strength)).alias("error"),
            ),
            "strength",
        )
        if (users.agg(F.max("error")).first()[0] or 0.0) <= tolerance:
            return players.join(users.select("player", "before"), "player").select("user_id", "matches", "wins", F.exp("before").alias("strength"))
    raise RuntimeError(f"strengths are not within {tolerance} of the solution after {most_rounds} rounds")
