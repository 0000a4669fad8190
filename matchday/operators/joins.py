"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_join_non_null(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left.join(right, key, "left")`` where rows with a null key skip the
    join (they can match nothing) and come back with null right-hand columns.
    A large group of null keys thus never lands in one shuffle partition."""
    matched = left.where(F.col(key).isNotNull()).join(right, key, "left")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in right.schema.fields if f.name != key]
    unmatched = left.where(F.col(key).isNull()).select(*left.columns, *missing)
    return matched.unionByName(unmatched)
