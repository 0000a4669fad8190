"""Results that several later steps read are stored once in the shared scratch folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from matchday.sources.datasets import scratch_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a new shared folder and read back: it is
    computed once, and a lost executor costs no more than a re-read."""
    spark = df.sparkSession
    path = scratch_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def widened(schema: StructType, columns: str) -> StructType:
    """The schema with more columns, given as in SQL."""
    return StructType([*schema.fields, *StructType.fromDDL(columns).fields])
