"""Packing documents into training sequences of a fixed length, with as few
sequences as possible and without cutting a document that fits into one."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.bpe import WORD, token_bytes
from matchday.llm.staging import staged
from matchday.llm.words import small_batches

RANK_SLICES, SLICE_ROWS = 64, 1_000_000
LONG_RUN = 10_000


class Tokenizer:
    """A byte-level BPE from a tokenizer file (JSON), as a fast encoder.

    The split pattern tracks back over white space, which fails on very long
    runs. So these are encoded by themselves, cut where the pattern would cut them.
    """

    def __init__(self, path: str):
        import regex
        import tiktoken

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {token: i for i, token in token_bytes(spec).items() if i not in special.values()}
        self.special = frozenset(special)
        self.text = tiktoken.Encoding("text", pat_str=WORD, mergeable_ranks=ranks, special_tokens=special)
        self.run = tiktoken.Encoding("run", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
        self.runs = regex.compile(r"\s{%d,}" % LONG_RUN)

    def encode(self, text: str) -> list[int]:
        ids, at = [], 0
        for run in self.runs.finditer(text):
            end = run.end()
            if end < len(text) and not text.startswith(tuple(self.special), end):
                end -= 1  # the last blank goes with the word after it
            ids += self.text.encode(text[at : run.start()], allowed_special=self.special)
            ids += self.run.encode_ordinary(text[run.start() : end])
            at = end
        return ids + self.text.encode(text[at:], allowed_special=self.special)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    return Tokenizer(path)


def token_pieces(
    docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents' token ids in pieces of at most ``capacity``:
    (``id_col``, ``piece``, ``start``, ``length``, ``ids``).

    A document's ids are those of its whole text and then ``end_id``. Only
    longer ones are cut, and then only the first piece may be short. ``ids``
    holds unsigned 32-bit little-endian ids. ``tokenizer`` is the path of a
    byte-level BPE file in JSON, readable on every worker.

    A null text counts as empty and gives one piece with ``end_id`` alone. No
    rows give no rows. Other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_tokenizer(tokenizer)
        for batch in small_batches(batches):
            rows = []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = np.array([*bpe.encode(text or ""), end_id], dtype="<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity), len(ids)]
                rows += [(doc, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
            types = [batch.schema.field("id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    names = ["id", "piece", "start", "length", "ids"]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids binary"
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def pack_lengths(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """How to fill sequences of ``capacity`` with ``counts[n]`` pieces of each
    length n: a list of (lengths in a sequence, number of such sequences).

    From the longest length down, the gap it leaves is looked up among the
    lengths at hand: first one that is exactly the gap, then two that add up
    to it, then three. As many such sequences are made as the counts allow.
    What finds no exact complement goes, longest first, into the fullest
    sequence that still has room (best fit).

    The work and the result depend on the number of different lengths only.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for n, count in counts.items():
        if not 0 < n <= capacity:
            raise ValueError(f"a piece of {n} does not fit into sequences of {capacity}")
        left[n] = count
    full: list[tuple[tuple[int, ...], int]] = []

    def consume(lengths: tuple[int, ...]) -> None:
        need = Counter(lengths)
        times = min(int(left[n]) // k for n, k in need.items())
        if times:
            full.append((lengths, times))
            for n, k in need.items():
                left[n] -= k * times

    def pairs(total: int, most: int) -> np.ndarray:
        """The larger lengths a <= most of pairs at hand that add up to total."""
        a = np.arange(min(most, total - 1), (total - 1) // 2, -1)
        return a[(left[a] > 0) & (left[total - a] > 0)]

    for n in range(capacity, 0, -1):
        gap = capacity - n
        if left[n] and not gap:
            consume((n,))
        if left[n] and gap:
            consume((n, gap))
        for a in pairs(gap, gap) if left[n] and gap > 1 else ():
            consume((n, int(a), int(gap - a)))
        for a in range(gap - 2, (gap + 2) // 3 - 1, -1) if left[n] and gap > 2 else ():
            if not left[n]:
                break
            for b in pairs(gap - a, a) if left[a] else ():
                consume((n, a, int(b), int(gap - a - b)))

    room: dict[int, list[tuple[tuple[int, ...], int]]] = {}  # by free space
    for n in range(capacity, 0, -1):
        for space in range(n, capacity):
            while left[n] and room.get(space):
                lengths, times = room[space].pop()
                more = min(space // n, int(left[n]))  # the fullest sequence stays the fullest while it has room
                used = min(times, int(left[n]) // more)
                left[n] -= more * used
                room.setdefault(space - more * n, []).append((lengths + (n,) * more, used))
                if used < times:
                    room[space].append((lengths, times - used))
        if each := int(left[n]):
            per = capacity // n
            if each >= per:
                room.setdefault(capacity - per * n, []).append(((n,) * per, each // per))
            if each % per:
                room.setdefault(capacity - each % per * n, []).append(((n,) * (each % per), 1))
            left[n] = 0
    return full + [x for some in room.values() for x in some]


def pack(pieces: DataFrame, keys: list[str], capacity: int = 1024, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the sequence each one
    goes to and its place there. Sequences are filled without gaps from 0.

    The plan is made from the number of pieces of each length, at most
    ``capacity`` numbers, and has a few rows for each length. Each piece then finds its place
    by its length and its rank among the pieces of that length. Ranks are
    counted within slices of each length, so pieces that all have one length
    are spread over many tasks. Pieces of full length have a sequence to themselves, with
    a negative number, and stay where they are. ``keys`` identify a piece.

    Lengths must be between 1 and ``capacity``. No rows give no rows. Columns
    named ``sequence_id`` or ``offset`` are replaced.
    """
    spark = pieces.sparkSession
    pieces = staged(pieces.drop("sequence_id", "offset"), "pieces")
    length = F.col(length_col)
    counts = {r[0]: r[1] for r in pieces.groupBy(length_col).count().collect()}
    counts.pop(capacity, None)
    piece_slice = F.pmod(F.xxhash64(*keys), F.lit(max([RANK_SLICES, *(n // SLICE_ROWS for n in counts.values())])))
    places, sequence, seen = [], 0, Counter()
    for lengths, times in pack_lengths(counts, capacity):
        at = 0
        for n in lengths:
            places.append((n, seen[n], seen[n] + times, sequence - seen[n], at))
            seen[n] += times
            at += n
        sequence += times
    plan = spark.createDataFrame(places, "_length long, _from long, _to long, _shift long, offset long")

    rows = pieces.where(length != capacity).withColumns({"_slice": piece_slice, "_length": length.cast("long")})
    before = Window.partitionBy("_length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        rows.groupBy("_length", "_slice")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("_length", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    in_slice = F.row_number().over(Window.partitionBy("_length", "_slice").orderBy(*keys))
    ranked = rows.withColumn("_rank", in_slice - 1).join(slices, ["_length", "_slice"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before"))
    full = pieces.where(length == capacity).withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    return full.unionByName(
        ranked.join(F.broadcast(plan), "_length")
        .where((F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
        .select(*pieces.columns, (F.col("_rank") + F.col("_shift")).alias("sequence_id"), "offset")
    )
