"""Exact nearest vectors: for every query the k candidates with the highest
integer inner product, found by tiled matrix products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_TILE, CANDIDATE_TILE, FAN_IN = 1024, 4096, 16
BLOCK_VALUES = 1 << 20  # components in a block of vectors
PACKED = "part int, dim int, kind string, ids binary, vectors binary"
KINDS = (np.int16, np.int32, np.int64)
NOTHING = np.iinfo(np.int64).min


def _packed(scale: int):
    """Packs the valid vectors of one part into a matrix for each dimension, repeated rows
    once, in the smallest type of integers that holds them."""

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        ids, vectors = table.column("id").to_numpy(), table.column("vector").combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        values = np.array(vectors.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)  # a null component becomes nan
        ends = np.cumsum(lengths)
        rows = []
        for dim in np.unique(lengths):
            at = np.flatnonzero(lengths == dim)
            matrix = values[(ends[at] - dim)[:, None] + np.arange(dim)]
            finite = np.isfinite(matrix).all(axis=1)
            matrix = np.floor(scale * matrix[finite]).clip(-(2.0**62), 2.0**62).astype(np.int64)
            different = np.unique(np.column_stack([ids[at][finite], matrix]), axis=0)
            if len(different):
                own, matrix = different[:, 0], different[:, 1:]
                kind = next(k for k in KINDS if np.iinfo(k).min <= matrix.min() and matrix.max() <= np.iinfo(k).max)
                rows.append((key[0].as_py(), int(dim), np.dtype(kind).name, own.tobytes(), matrix.astype(kind).tobytes()))
        names = ["part", "dim", "kind", "ids", "vectors"]
        types = [pa.int32(), pa.int32(), pa.string(), pa.binary(), pa.binary()]
        return pa.table({n: pa.array([r[k] for r in rows], t) for k, (n, t) in enumerate(zip(names, types, strict=True))})

    return pack


def tile_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products as 64-bit integers: in floating point where every partial
    sum is exact, in integers otherwise (beyond 64 bits they wrap around)."""
    largest = [max(float(m.max(initial=0)), -float(m.min(initial=0))) for m in (queries, candidates)]
    most = largest[0] * largest[1] * max(1, queries.shape[1])
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    return (queries.astype(kind) @ candidates.astype(kind).T).astype(np.int64)


def best_of_tile(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's k highest scores, ties to the smaller id; ``ids`` ascend."""
    k = min(k, scores.shape[1])
    least = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
    above = scores > least[:, None]
    ties = scores == least[:, None]
    wanted = k - above.sum(axis=1)
    return np.nonzero((above | (ties & (np.cumsum(ties, axis=1) <= wanted[:, None]))) & (scores != NOTHING))


def best_of_blocks(q: np.ndarray, queries: np.ndarray, c: np.ndarray, candidates: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query row, candidate row and score of the k best candidates of each query, tile by
    tile. ``q`` and ``c`` are the ids, ascending; a query does not find its own id."""
    found = []
    for top in range(0, len(q), QUERY_TILE):
        own = q[top : top + QUERY_TILE]
        best = [np.zeros(0, dtype=np.int64)] * 3
        for left in range(0, len(c), CANDIDATE_TILE):
            ids = c[left : left + CANDIDATE_TILE]
            scores = tile_scores(queries[top : top + QUERY_TILE], candidates[left : left + CANDIDATE_TILE])
            scores[own[:, None] == ids[None, :]] = NOTHING
            i, j = best_of_tile(scores, ids, k)
            i, j, score = (np.concatenate(pair) for pair in zip(best, (i, j + left, scores[i, j]), strict=True))
            order = np.lexsort((j, -score, i))
            nth = np.arange(len(i)) - np.searchsorted(i[order], i[order])
            best = [x[order][nth < k] for x in (i, j, score)]
        found.append((best[0] + top, *best[1:]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _blocks(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n in range(batch.num_rows):
                row = batch.slice(n, 1).to_pylist()[0]
                q, c = (np.frombuffer(row[x], dtype=np.int64) for x in ("q_ids", "ids"))
                matrices = (np.frombuffer(row[f"{x}vectors"], dtype=row[f"{x}kind"]).reshape(-1, row["dim"]) for x in ("q_", ""))
                i, j, score = best_of_blocks(q, next(matrices), c, next(matrices), k)
                nth = i - np.searchsorted(q, q[i])  # among the queries that share an id
                dim, part = (np.full(len(i), row[x], dtype=np.int32) for x in ("dim", "part"))
                yield pa.RecordBatch.from_pydict({"query_id": q[i], "dim": dim, "nth": nth, "vec_id": c[j], "score": score, "part": part})

    return search


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256
) -> DataFrame:
    """The k best candidates of each query: (``query_id``, ``rank``, ``vec_id``, ``score``).

    A component x counts as floor(scale * x); the score is the inner product.
    Queries are the rows where ``is_query`` holds, candidates all rows but the
    query's own. Ties go to the smaller id, and a query with fewer candidates
    gets them all.

    Queries and candidates are packed into blocks of about a million components, and each
    pair of blocks is one row of the join. A task goes through a pair in tiles, one matrix
    product for each. The best k per query are then merged in a tree,
    ``FAN_IN`` blocks at a time. A vector is sent once for each block of the other
    side, as integers of two bytes where its components fit.

    Vectors that are null or empty, or hold a null, infinite or nan component, take no
    part; vectors of different lengths do not meet. Rows that share an id are
    not candidates of each other. Those that also have the same components count once, as a
    query and as a candidate; the others are vectors of their own, each with its own k
    candidates under the shared ``query_id``. No rows give no rows. Other columns are not read.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0))
    *values, longest = rows.agg(F.sum(F.size("vector")), F.sum(F.when(F.col("asks"), F.size("vector"))), F.max(F.size("vector"))).first()
    shards, blocks = (max(1, -(-(n or 0) // max(BLOCK_VALUES, longest or 0))) for n in values)

    def packs(rows: DataFrame, n: int) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.lit(n)).cast("int").alias("part")
        return rows.select("id", "vector", part).groupBy("part").applyInArrow(_packed(scale), PACKED)

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = packs(rows.where("asks"), blocks).select(
        F.col("part").alias("block"), every(shards).alias("part"), "dim", *(F.col(c).alias(f"q_{c}") for c in ("kind", "ids", "vectors"))
    )
    candidates = packs(rows, shards).select("part", every(blocks).alias("block"), "dim", "kind", "ids", "vectors")
    found = queries.join(candidates, ["block", "part", "dim"]).mapInArrow(
        _blocks(k), "query_id long, dim int, nth long, vec_id long, score long, part int"
    )
    while True:
        shards = -(-shards // FAN_IN)
        found = found.withColumn("part", (F.col("part") / FAN_IN).cast("int"))
        best = Window.partitionBy("query_id", "dim", "nth", "part").orderBy(F.desc("score"), "vec_id")
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        if shards == 1:
            return found.select("query_id", "rank", "vec_id", "score")
