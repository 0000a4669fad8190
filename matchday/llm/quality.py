"""A text quality classifier trained on a few labelled documents.

Word vectors come from random indexing over the whole corpus: every word has a
fixed sparse random vector, and a word's context is the sum of the random vectors
of its neighbours. A document is the average of its words' vectors, and a
two-layer network turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.staging import widened
from matchday.llm.tables import corpus_sums
from matchday.llm.words import Words, mixed, small_batches, text_bytes

# Words are runs of one kind of character, so case and symbols show: small letters and
# all that is beyond ASCII, capitals, digits, and each other sign by itself.
CHARACTER_KINDS = np.arange(256, dtype=np.uint8)
CHARACTER_KINDS[[9, 10, 11, 12, 13, 32]] = 0
CHARACTER_KINDS[97:123] = CHARACTER_KINDS[128:] = 1
CHARACTER_KINDS[65:91] = 2
CHARACTER_KINDS[48:58] = 3

SLOTS, DIMS, REACH = 1 << 14, 32, 2


def _random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Two positions and signs for each of the word slots."""
    x = mixed(np.arange(1, SLOTS + 1, dtype=np.uint64))
    places = np.array([x >> np.uint64(8), x >> np.uint64(24)]) % np.uint64(DIMS)
    signs = np.array([x & np.uint64(1), x >> np.uint64(1) & np.uint64(1)]).astype(np.int64) * 2 - 1
    return places.astype(np.int64), signs


def _slots(texts: list[bytes | None]) -> tuple[Words, np.ndarray]:
    words = Words(texts, classes=CHARACTER_KINDS)
    return words, (words.hashes >> np.uint64(50)).astype(np.int64)


def word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """One vector for each word slot, from the contexts in all ``docs``. Words share
    a fixed number of slots by fingerprint, so the table does not grow with the corpus."""
    places, signs = _random_vectors()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
        for batch in small_batches(batches):
            words, slots = _slots(text_bytes(batch.column("text")))
            text_of = np.repeat(np.arange(len(words.counts)), words.counts)
            table = np.zeros(SLOTS * DIMS)
            for step in range(1, REACH + 1):
                same = np.flatnonzero(text_of[step:] == text_of[:-step]) if len(slots) > step else []
                for word, other in ((slots[same], slots[step:][same]), (slots[step:][same], slots[same])) if len(same) else ():
                    for place, sign in zip(places, signs, strict=True):
                        table += np.bincount(word * DIMS + place[other], sign[other], SLOTS * DIMS)
            yield "contexts", table

    sums = corpus_sums(docs.select(F.col(text_col).alias("text")), count)
    vectors = sums.get("contexts", np.zeros(SLOTS * DIMS)).reshape(SLOTS, DIMS)
    vectors = vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9)
    for place, sign in zip(places, signs, strict=True):
        vectors[np.arange(SLOTS), place] += 0.5 * sign
    return vectors.astype(np.float32)


def pooled(texts: list[bytes | None], vectors: np.ndarray) -> np.ndarray:
    """A row for each text: the average of its words' vectors, its length (large where few
    words repeat) and the logarithm of the number of words. Texts without words give zeros."""
    words, slots = _slots(texts)
    out = np.zeros((len(texts), DIMS + 2), dtype=np.float32)
    filled = np.flatnonzero(words.counts)
    if len(filled):
        out[filled, :DIMS] = np.add.reduceat(vectors[slots], words.first[filled], axis=0) / words.counts[filled, None]
        out[:, DIMS] = np.linalg.norm(out[:, :DIMS], axis=1)
        out[:, DIMS + 1] = np.log1p(words.counts)
    return out


class Network:
    """Two layers over standardised inputs; its output is divided by a
    temperature that makes the probabilities fit rows it was not trained on."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, hidden: int = 32, steps: int = 600):
        rng = np.random.default_rng(7)
        check = rng.random(len(labels)) < 0.2
        self.prior = float(labels.mean()) if len(labels) else 0.5
        self.trained = len(set(labels[~check])) == 2
        if not self.trained:  # nothing to tell apart
            return
        x, y = inputs[~check].astype(np.float64), labels[~check].astype(np.float64)
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-6
        x = (x - self.mean) / self.spread
        self.weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(1)]
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):  # Adam over all rows
            a, _, c, _ = self.weights
            layer = np.tanh(x @ a + self.weights[1])
            error = (1 / (1 + np.exp(-(layer @ c + self.weights[3]))) - y) / len(y)
            back = np.outer(error, c) * (1 - layer**2)
            slopes = [x.T @ back + 1e-4 * a, back.sum(axis=0), layer.T @ error + 1e-4 * c, error.sum(keepdims=True)]
            for w, m, v, g in zip(self.weights, first, second, slopes, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        self.temperature = 1.0
        if check.any():
            z, y = self.logits(inputs[check]), labels[check]
            loss = lambda t: np.logaddexp(0, np.where(y == 1, -z, z) / t).mean()
            self.temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh((inputs - self.mean) / self.spread @ a + b) @ c + d[0]

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        if not self.trained:
            return np.full(len(inputs), self.prior)
        return 1 / (1 + np.exp(-(self.logits(inputs) / self.temperature).clip(-500, 500)))


def score_quality(
    docs: DataFrame, labels: DataFrame, max_labels: int = 20_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with ``score``, the probability (0 to 1) that a text is of good quality.

    ``labels`` has ``id_col`` and ``quality`` (1 good, 0 bad) for some of the
    documents. At most ``max_labels`` of them train the network, chosen by a
    hash of the id, so training takes the same time and memory for a corpus of
    any size. Word vectors are learned from all texts, and all are scored, by
    their text alone.

    Null and empty texts are scored like a text without words. Rows with a null
    label are not learned from. If the labels are of one kind only, that kind's
    share is every score; without labels it is 0.5. Repeated rows each give a
    row, no rows give none. A column named ``score`` is replaced.
    """
    vectors = word_vectors(docs, text_col)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rows = pooled(text_bytes(batch.column("text")), vectors)
            yield pa.RecordBatch.from_pydict({"label": batch.column("label"), "features": [r.tobytes() for r in rows]})

    chosen = labels.select(F.col(id_col).alias("id"), F.col("quality").cast("int").alias("label")).dropna()
    chosen = chosen.orderBy(F.xxhash64("id"), "id").limit(max_labels)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(chosen), "id").select("text", "label").mapInArrow(features, "label int, features binary")
    rows = sorted((r["features"], r["label"]) for r in sample.collect())  # the order of tasks makes no difference
    inputs = np.frombuffer(b"".join(r[0] for r in rows), dtype=np.float32).reshape(-1, DIMS + 2)
    network = Network(inputs, np.array([r[1] for r in rows], dtype=np.int64))

    docs = docs.drop("score")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            values = network.probabilities(pooled(text_bytes(batch.column(text_col)), vectors))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.float64())], [*batch.schema.names, "score"])

    return docs.mapInArrow(score, widened(docs.schema, "score double"))
