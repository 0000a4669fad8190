"""Words of whole texts as arrays of 64-bit fingerprints, for tasks that compare passages.

A word is a maximal run of bytes other than ASCII white space (blank, \\t to \\r).
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_CLASSES = np.ones(256, dtype=np.uint8)
WORD_CLASSES[[9, 10, 11, 12, 13, 32]] = 0
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
STEP = np.uint64(0x9E3779B97F4A7C15)
LONG_WORD = 64


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64) * STEP)


class Words:
    """The words of a list of texts (bytes; None counts as empty).

    ``hashes`` has one fingerprint per word, ``starts`` and ``ends`` its bytes
    in ``data``; the words of text i are ``first[i]`` to ``first[i + 1]``.
    ``lower`` reads A-Z as a-z. ``classes`` gives each byte value a class, 0 for
    white space; a word is then a run of one class.
    """

    def __init__(self, texts: list[bytes | None], lower: bool = False, classes: np.ndarray = WORD_CLASSES):
        texts = [t or b"" for t in texts]
        self.data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", dtype=np.uint8)
        if lower:
            self.data = LOWER[self.data]
        self.bounds = 1 + np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)])
        kind = classes[self.data]
        edges = np.flatnonzero(kind[1:] != kind[:-1]) + 1
        filled = kind[edges[:-1]] > 0
        self.starts, self.ends = edges[:-1][filled], edges[1:][filled]
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)
        self.hashes = self._fingerprints()

    def _fingerprints(self) -> np.ndarray:
        length = self.ends - self.starts
        order = np.argsort(-np.minimum(length, LONG_WORD + 1).astype(np.int8), kind="stable")
        at, sizes = self.starts[order], length[order]
        h = sizes.astype(np.uint64) * STEP
        left = np.searchsorted(-sizes.clip(max=LONG_WORD), -np.arange(LONG_WORD), side="left")
        for k, n in enumerate(left):  # the k-th byte of the n words that have one
            if not n:
                break
            h[:n] = (h[:n] ^ BYTE_CODES[self.data[at[:n] + k]]) * STEP
            h[:n] ^= h[:n] >> np.uint64(32)
        out = np.empty_like(h)
        out[order] = mixed(h)
        for i in np.flatnonzero(length > LONG_WORD):
            word = self.data[self.starts[i] : self.ends[i]].tobytes()
            out[i] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return out

    def runs(self, n: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Start (as a word number) and fingerprint of every n consecutive words of one text."""
        m = max(0, len(self.hashes) - n + 1)
        words = mixed(self.hashes + np.uint64(seed) * STEP) if seed else self.hashes
        h = np.zeros(m, dtype=np.uint64)
        for k in range(n):
            h = h * np.uint64(0xD6E8FEB86659FD93) + words[k : k + m]
        last = np.repeat(self.first[1:], self.counts)[:m]
        inside = np.flatnonzero(np.arange(m) + n <= last)
        return inside, mixed(h[inside])


def shingle_sets(words: Words, n: int) -> list[np.ndarray]:
    """Per text, the sorted distinct fingerprints of its n-word runs; a text
    with fewer words has its whole sequence as the only one, one without words none."""
    at, h = words.runs(n)
    bounds = np.searchsorted(at, words.first)
    sets = []
    for i, count in enumerate(words.counts):
        if 0 < count < n:
            part, whole = words.hashes[words.first[i] : words.first[i + 1]], int(count)
            for x in part:
                whole = (whole * 0xD6E8FEB86659FD93 + int(x)) % 2**64
            sets.append(mixed(np.array([whole], dtype=np.uint64)))
        else:
            sets.append(np.unique(h[bounds[i] : bounds[i + 1]]))
    return sets


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes | None]:
    return column.cast(pa.binary()).to_pylist()


def small_batches(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, or as many items
    of a list column (one row at least), so that arrays over a batch stay small."""
    for batch in batches:
        values = batch.column(column)
        lengths = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
        filled = np.cumsum(pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False).astype(np.int64))
        at = 0
        while at < batch.num_rows:
            done = filled[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(filled, done + size, side="right")))
            yield batch.slice(at, to - at)
            at = to


def group_starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins."""
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, dtype=np.int64)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int = 20_000, size: float = float("inf")) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows or ``size`` bytes that never cut a group; the rows come sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows and sum(b.nbytes for b in held) < size:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if cut:
            yield table.slice(0, cut)
        held, count = table.slice(cut).to_batches(), table.num_rows - cut
    if held:
        yield pa.Table.from_batches(held)
