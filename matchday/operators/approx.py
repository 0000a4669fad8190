"""Approximate summaries with bounded error, built on Spark's sketches:
HyperLogLog++ for distinct counts, the Greenwald-Khanna summary of
``percentile_approx`` for quantiles, and a frequent-items sketch for heavy
hitters. Each merges partial sketches from every task, so memory per task is
fixed whatever the data size or skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.functions import utc_day

# HLL++ relative standard deviation; 5% error is five standard deviations.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)


def approx_daily_active_users(stats: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null users starting a session, per UTC day."""
    return (
        stats.where(F.col("is_new_session"))
        .groupBy(utc_day("session_timestamp").alias("day"))
        .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("active_users_estimate"))
    )


def approx_distinct_users_per_country(
    registrations: DataFrame, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Estimated distinct registered users per exact country value (null is a
    value of its own)."""
    return registrations.groupBy("country").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate")
    )


def _quantile_columns(values: str, accuracy: int) -> list:
    q = F.percentile_approx(values, list(QUANTILES), accuracy)
    return [q[i].cast("long").alias(f"p{int(p * 100)}") for i, p in enumerate(QUANTILES)]


def approx_session_length_quantiles(
    sessions: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per UTC day of session start: exact session count and approximate
    median, 90th and 99th percentile of pings per session."""
    return sessions.groupBy(utc_day("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"), *_quantile_columns("pings", accuracy)
    )


def approx_match_duration_quantiles(
    match_stats: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per UTC day of match start: exact pair count and approximate median,
    90th and 99th percentile of match duration (negative ones included)."""
    return match_stats.groupBy(utc_day("start_time").alias("day")).agg(
        F.count(F.lit(1)).alias("matches"), *_quantile_columns("match_duration", accuracy)
    )


def approx_heavy_pingers(
    pings: DataFrame,
    report_share: float = 0.0075,
    top_k: int = 200,
    max_items_tracked: int = 10000,
) -> DataFrame:
    """Users sending an outsized share of all pings, in one pass.

    A frequent-items sketch tracking ``max_items_tracked`` ids estimates each
    count within about 3.5 / max_items_tracked of all pings; users whose
    estimate reaches ``report_share`` of all pings are reported. With the
    defaults, every user with 1% of pings is found, none under 0.5% is, and each
    estimate is within 0.05% of all pings. ``top_k`` must exceed
    1 / ``report_share``.
    """
    summary = pings.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(
            f"approx_top_k(user_id, {int(top_k)}, {int(max_items_tracked)})"
        ).alias("_top"),
    )
    return (
        summary.select("_n", F.explode("_top").alias("_t"))
        .select(
            F.col("_t.item").alias("user_id"),
            F.col("_t.count").cast("double").alias("pings_estimate"),
            "_n",
        )
        .where(F.col("user_id").isNotNull())
        .where(F.col("pings_estimate") >= F.col("_n") * F.lit(report_share))
        .select("user_id", "pings_estimate")
    )
