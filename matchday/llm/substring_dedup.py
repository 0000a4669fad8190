"""Removal of passages that appeared before: every word in a run of ``window``
words that also starts earlier in the corpus.

Most runs occur once, and a count-min sketch finds them cheaply. Each block of
documents counts its runs in a sketch; the sketches are added, and a run whose
merged count is 1 has no second occurrence. A merged count may be too high but
never too low, so only the runs that seem repeated are then grouped exactly, by 128-bit
fingerprints, and no repetition is lost.

The sketch has one row, with 16 counters or more for each run of the corpus; a
second row would cost more than the few false alarms it prevents. It is never
held whole: its counters are cut into ranges, each merged by itself, and a
block gets back one bit for each counter that it used.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from matchday.llm.words import Words, text_bytes

BLOCK_BYTES = 8 << 20
RANGE_RUNS = 1 << 22
COUNTER_BITS = 26  # counters in a range
PACKET = {"range": pa.int32(), "block": pa.int32(), "kind": pa.string(), "data": pa.binary()}
REPLY = {"block": pa.int32(), "step": pa.int32(), "range": pa.int32(), "bits": pa.binary()}


class Block:
    """The runs of one block of documents, in the order of ids and positions."""

    def __init__(self, docs: pa.Table, window: int, range_bits: int):
        self.docs = docs.append_column("order", pc.fill_null(docs.column("id").cast(pa.int64()), -(2**63))).sort_by("order")
        self.words = Words(text_bytes(self.docs.column("text")))
        self.at, self.hash = self.words.runs(window)
        self.counter = self.hash >> np.uint64(64 - range_bits - COUNTER_BITS)
        self.ranges = 1 << range_bits

    def ranged(self, counters: np.ndarray) -> np.ndarray:
        """Where each range begins in sorted counters."""
        return np.searchsorted(counters, np.arange(self.ranges + 1, dtype=np.uint64) << np.uint64(COUNTER_BITS))

    def repeated(self, bits: dict[int, bytes]) -> np.ndarray:
        """The runs whose merged count is over 1."""
        used = np.unique(self.counter)
        return np.flatnonzero(_chosen(used, bits, self.ranged(used))[np.searchsorted(used, self.counter)])

    def first_seen(self, runs: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each different run its first occurrence, sorted by fingerprint, and both halves of that."""
        second = _second_hash(self.words, self.at[runs], window)
        order = np.lexsort((runs, second, self.hash[runs]))
        a, b = self.hash[runs][order], second[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        return runs[order][new], a[new], b[new]


def _second_hash(words: Words, at: np.ndarray, window: int) -> np.ndarray:
    every, h = words.runs(window, seed=1)
    return h[np.searchsorted(every, at)]


def _chosen(items: np.ndarray, bits: dict[int, bytes], cuts: np.ndarray) -> np.ndarray:
    """The replies of all ranges as one boolean for each item."""
    out = np.zeros(len(items), dtype=bool)
    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        if b > a:
            out[a:b] = np.unpackbits(np.frombuffer(bits[k], dtype=np.uint8), count=b - a)
    return out


def _replies(table: pa.Table, step: int) -> dict[int, bytes]:
    return {r["range"]: r["bits"] for r in table.to_pylist() if r["step"] == step}


def _rows(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.Table:
    return pa.table({n: pa.array([r[i] for r in rows], t) for i, (n, t) in enumerate(types.items())})


def _packets(block: pa.Table, data: list[tuple[int, np.ndarray]]) -> pa.Table:
    number = block.column("block")[0].as_py() if data else 0
    return _rows([(k, number, x.dtype.str, x.tobytes()) for k, x in data], PACKET)


def _reply(packets: list[dict], step: int, chosen: list[np.ndarray]) -> pa.Table:
    """To each block, which of the things in its packet are chosen."""
    return _rows([(p["block"], step, p["range"], np.packbits(x).tobytes()) for p, x in zip(packets, chosen, strict=True)], REPLY)


def _steps_up(counters: np.ndarray) -> np.ndarray:
    """Sorted counters as the steps between them, in two bytes each where that is enough."""
    steps = np.diff(counters, prepend=np.uint64(0))
    return steps.astype("<u2" if steps.max(initial=0) < 1 << 16 else "<u4")


def remove_repeated_passages(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without repeated passages, and with ``n_words`` and ``n_removed``.

    A word is a run of characters other than ASCII white space. It is removed
    if it lies in ``window`` consecutive words of its document that also start
    earlier: in a document with a smaller id, or before in the same one. What
    counts is the input, not what is left of it. The white space after a
    removed word goes with it; everything else stays as it is.

    The documents are dealt by a hash of their id into blocks of about 8 MB of
    text, which the three passes share. Only fingerprints move between blocks,
    once for each different run of a block, so a passage found in a third of all
    documents is no more work for any task than another.

    A null text stays null and has no words; texts with fewer than ``window``
    words stay whole. Of rows that share an id, any may count as the earlier.
    No rows give no rows. Columns named ``n_words`` or ``n_removed`` are replaced.
    """
    docs = docs.drop("n_words", "n_removed")
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    range_bits = (size // 6 // RANGE_RUNS).bit_length()  # a word has about six bytes
    extra = [c for c in docs.columns if c not in (id_col, text_col)]
    block = F.pmod(F.xxhash64(id_col), F.lit(blocks)).cast("int").alias("block")
    dealt = docs.select(block, F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.struct(F.lit(0), *extra).alias("rest"))
    dealt = dealt.repartition("block")  # one shuffle, read by all three passes

    def count(table: pa.Table) -> pa.Table:
        own = Block(table, window, range_bits)
        counters = np.sort(own.counter)
        third = np.zeros(len(counters), dtype=bool)
        third[2:] = counters[2:] == counters[:-2]  # a counter need not go beyond 2
        counters = counters[~third]
        cuts = own.ranged(counters)
        rows = [(k, _steps_up(counters[a:b] - (np.uint64(k) << np.uint64(COUNTER_BITS)))) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if b > a]
        return _packets(table, rows)

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        own = [np.cumsum(np.frombuffer(r["data"], dtype=r["kind"]), dtype=np.uint32) for r in rows]
        every = np.sort(np.concatenate(own))
        repeated = np.zeros(1 << COUNTER_BITS, dtype=bool)
        repeated[every[1:][every[1:] == every[:-1]]] = True
        return _reply(rows, 1, [repeated[np.unique(x)] for x in own])

    def fingerprint(docs: pa.Table, replies: pa.Table) -> pa.Table:
        own = Block(docs, window, range_bits)
        first, a, b = own.first_seen(own.repeated(_replies(replies, 1)), window)
        order = own.docs.column("order").to_numpy()
        doc = order[np.searchsorted(own.words.first, own.at[first], side="right") - 1]
        cuts = own.ranged(a >> np.uint64(64 - range_bits - COUNTER_BITS))
        rows = [(k, np.array([a[i:j], b[i:j], doc[i:j].astype(np.uint64)])) for k, (i, j) in enumerate(zip(cuts, cuts[1:], strict=False)) if j > i]
        return _packets(docs, rows)

    def find_first(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        own = [np.frombuffer(r["data"], dtype=np.uint64).reshape(3, -1) for r in rows]
        a, b, doc = np.concatenate(own, axis=1)
        order = np.lexsort((doc.astype(np.int64), b, a))
        a, b = a[order], b[order]
        first = np.ones(len(order), dtype=bool)
        first[order[1:]] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
        return _reply(rows, 2, np.split(first, np.cumsum([x.shape[1] for x in own])[:-1]))

    def cut(docs: pa.Table, replies: pa.Table) -> pa.Table:
        own = Block(docs, window, range_bits)
        repeated = own.repeated(_replies(replies, 1))
        first, a, _ = own.first_seen(repeated, window)
        cuts = own.ranged(a >> np.uint64(64 - range_bits - COUNTER_BITS))
        earliest = first[_chosen(a, _replies(replies, 2), cuts)]
        gone = np.setdiff1d(repeated, earliest, assume_unique=True)
        words = own.words
        depth = np.zeros(len(words.starts) + window + 1, dtype=np.int64)
        np.add.at(depth, own.at[gone], 1)
        np.add.at(depth, own.at[gone] + window, -1)
        removed = np.cumsum(depth)[: len(words.starts)] > 0
        n_removed = np.diff(np.concatenate([[0], np.cumsum(removed)])[words.first])
        texts = own.docs.column("text").to_pylist()
        for i in np.flatnonzero(n_removed):
            a, b = words.first[i], words.first[i + 1]
            lead, end = words.bounds[i], words.bounds[i + 1] - 1
            edges = np.append(words.starts[a:b], end)
            keep = np.repeat(~removed[a:b], np.diff(edges))
            texts[i] = (words.data[lead : edges[0]].tobytes() + words.data[edges[0] : end][keep].tobytes()).decode()
        columns = [own.docs.column("id"), pa.array(texts, pa.string()), own.docs.column("rest"), pa.array(words.counts), pa.array(n_removed)]
        return pa.table(columns, names=["id", "text", "rest", "n_words", "n_removed"])

    schema = lambda types: ", ".join(f"{n} {'int' if t == pa.int32() else t}" for n, t in types.items())
    seen = dealt.groupBy("block").applyInArrow(count, schema(PACKET)).groupBy("range").applyInArrow(merge, schema(REPLY))
    alike = dealt.groupBy("block").cogroup(seen.groupBy("block")).applyInArrow(fingerprint, schema(PACKET))
    first = alike.groupBy("range").applyInArrow(find_first, schema(REPLY))
    new = StructType([StructField("id", docs.schema[id_col].dataType), StructField("text", StringType()), dealt.schema["rest"]])
    new = new.add("n_words", "long").add("n_removed", "long")
    done = dealt.groupBy("block").cogroup(seen.unionByName(first).groupBy("block")).applyInArrow(cut, new)
    own = {id_col: F.col("id"), text_col: F.col("text")}
    return done.select(*(own.get(c, F.col("rest").getField(c)).alias(c) for c in docs.columns), "n_words", "n_removed")
