"""Corpus statistics as arrays of fixed size: each task adds up its own rows,
and the tasks' arrays are added in a tree."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

TABLES = "name string, sums binary"


def _added(tables: Iterator[tuple[str, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for name, values in tables:
        total[name] = total[name] + values if name in total else values
    for name, values in total.items():
        yield pa.RecordBatch.from_pydict({"name": [name], "sums": [values.astype(np.float64).tobytes()]})


def corpus_sums(
    rows: DataFrame, count: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[str, np.ndarray]]]
) -> dict[str, np.ndarray]:
    """The sums of the named arrays that ``count`` makes from batches of
    ``rows``. Every row is counted; what reaches the driver has the size of one array per name."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _added((r["name"], np.frombuffer(r["sums"])) for b in batches for r in b.to_pylist())

    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sums = rows.mapInArrow(lambda batches: _added(count(batches)), TABLES)
    for parts in (max(1, isqrt(tasks)), 1):
        sums = sums.repartition(parts).mapInArrow(add, TABLES)
    return {r["name"]: np.frombuffer(r["sums"]) for r in sums.collect()}
