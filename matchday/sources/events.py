"""Reading the raw event log, in Parquet or as JSON Lines, under the fixed
event schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.schemas import EVENT, RAW_EVENT, TIMEZONES


def read_game_events(spark: SparkSession, path: str) -> DataFrame:
    """The stored event log (Parquet), one row per received line.

    Reading under the fixed schema keeps later jobs independent of how the
    files were written, and lets Catalyst prune the payload fields a job does
    not use.
    """
    return spark.read.schema(RAW_EVENT).parquet(path)


def read_timezones(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The country-to-zone dimension, from Parquet or JSON Lines."""
    return spark.read.schema(TIMEZONES).format(fmt).load(path)


def read_event_lines(spark: SparkSession, path: str) -> DataFrame:
    """A delivery of raw JSON text stored as a Parquet table with one ``line``
    column."""
    return spark.read.parquet(path).select("line")


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """A delivery of JSON Lines files, one text row per line (``line``)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """A raw log delivered as JSON Lines files, parsed under the fixed event
    schema (including the sender's top-level ``match_status``), as
    :func:`parse_event_lines` parses lines."""
    return parse_event_lines(read_json_lines(spark, path), schema=RAW_EVENT)


def parse_event_lines(lines: DataFrame, column: str = "line", schema=EVENT) -> DataFrame:
    """Parse JSON text lines under the fixed event schema, never failing.

    Blank lines give no row. A line that is not a complete JSON object gives a
    row of nulls; a value that does not fit its field's type makes only that
    field null; a number in a text field becomes its decimal text; unknown
    fields are ignored and text is kept exactly as sent. Parsing is
    ``from_json`` in PERMISSIVE mode, so it runs inside the JVM.
    """
    # As the only item of an array, a line with anything before or after its object does not parse.
    items = F.from_json(F.concat(F.lit("["), F.col(column), F.lit("]")), "array<string>", {"allowSingleQuotes": "false"})
    parsed = F.when(F.size(items) == 1, F.from_json(F.col(column), schema, {"mode": "PERMISSIVE"})).alias("e")
    return (
        lines.where(~F.col(column).rlike(r"^\s*$"))
        .select(parsed)
        .select(*[F.col(f"e.{f}").alias(f) for f in schema.fieldNames()])
    )
