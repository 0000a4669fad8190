"""The league: every player's record and place, ranked without bringing all players together."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.sources.datasets import scratch_folder, write_dataset


def places(totals: DataFrame, column: str) -> DataFrame:
    """(``column``, ``place``) for each distinct value in ``totals``: 1 for the largest,
    otherwise 1 plus the number of rows with a larger value. Nulls have no place.

    Distinct values are counted, dealt in ranges and ranked within their range; a
    range starts after the rows of all ranges before it. Only one number for
    each range reaches the driver. The ranges are stored first, so that a task that runs again sees the same ones.
    """
    spark = totals.sparkSession
    counts = totals.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    ranges = counts.repartitionByRange(F.desc(column)).withColumn("_range", F.spark_partition_id())
    path = scratch_folder(spark, "ranges")
    write_dataset(ranges, path)
    stored = spark.read.schema(ranges.schema).parquet(path)
    sizes = stored.groupBy("_range").agg(F.sum("_n").alias("n")).orderBy("_range").collect()
    starts = accumulate((r.n for r in sizes), initial=0)
    before = spark.createDataFrame([(r["_range"], n) for r, n in zip(sizes, starts, strict=False)], "_range int, _before long")
    larger = Window.partitionBy("_range").orderBy(F.desc(column)).rowsBetween(Window.unboundedPreceding, -1)
    ranked = stored.withColumn("_larger", F.coalesce(F.sum("_n").over(larger), F.lit(0)))
    return ranked.join(before, "_range").select(column, (F.col("_before") + F.col("_larger") + 1).alias("place"))


def player_records(match_stats: DataFrame) -> DataFrame:
    """Per player: matches, wins, draws, losses, goals and league points over all rows
    of the match fact. Matches without a full score count as matches only."""
    side = lambda own, other: F.struct(
        F.col(f"{own}_user_id").alias("user_id"),
        F.col(f"{own}_user_points").alias("points"),
        F.col(f"{own}_goals_scored").alias("scored"),
        F.col(f"{other}_goals_scored").alias("conceded"),
    )
    sides = match_stats.select(F.inline(F.array(side("home", "away"), side("away", "home")))).where(F.col("user_id").isNotNull())
    finished = F.col("points").isNotNull()
    total = lambda c: F.coalesce(F.sum(F.when(finished, F.col(c))), F.lit(0)).cast("long")
    return sides.groupBy("user_id").agg(
        total("points").alias("total_points_won"),
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("points") == 3).alias("wins"),
        F.count_if(F.col("points") == 1).alias("draws"),
        F.count_if(F.col("points") == 0).alias("losses"),
        total("scored").alias("goals_scored"),
        total("conceded").alias("goals_conceded"),
    )


def league_table(match_stats: DataFrame) -> DataFrame:
    """Every player's place by league points, and the record behind it. Equal points
    share a place, and the places after them are skipped."""
    records = player_records(match_stats)
    columns = [c for c in records.columns if c != "user_id"]
    return records.join(places(records, "total_points_won"), "total_points_won").select("place", "user_id", *columns)
