"""Reading the event log as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matchday.schemas import RAW_EVENT
from matchday.sources.datasets import single_file


def event_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files of raw events at ``path``, a file or a folder in which
    new files arrive, under the fixed event schema. ``max_files_per_trigger``
    bounds how many new files one micro-batch takes."""
    reader = spark.readStream.schema(RAW_EVENT)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if file := single_file(spark, path):  # a stream reads folders only
        path, name = file
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(path)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Process everything available now, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
