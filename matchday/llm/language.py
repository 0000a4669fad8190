"""Language identification for documents that may mix languages.

Each language has a model of three-byte sequences. A document's words are taken as
drawn from a mixture of languages, whose proportions are estimated by
expectation-maximisation; languages that do not pay for themselves leave the mixture.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.staging import widened
from matchday.llm.tables import corpus_sums
from matchday.llm.words import Words, small_batches, text_bytes

CODES = 1 << 16
FIRST_STEPS, NEXT_STEPS = 6, 4
UNKNOWN = "und"


def sequence_codes(words: Words) -> np.ndarray:
    """A code for each byte of the texts together with the bytes beside it."""
    x = np.zeros(len(words.data), dtype=np.uint32)
    x[1:-1] = words.data[:-2].astype(np.uint32) << 16 | words.data[1:-1].astype(np.uint32) << 8 | words.data[2:]
    return (x * np.uint32(2654435761)) >> np.uint32(16)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """The languages in ``docs`` and the log-probability of each sequence code
    in each, counted over all rows with a language and a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
        for batch in small_batches(batches):
            texts, langs = text_bytes(batch.column("text")), np.array(batch.column("lang").to_pylist())
            for lang in np.unique(langs):
                words = Words([texts[i] for i in np.flatnonzero(langs == lang)], lower=True)
                yield str(lang), np.bincount(sequence_codes(words), minlength=CODES)

    rows = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counts = corpus_sums(rows, count)
    names = sorted(counts)
    table = np.array([counts[n] for n in names]).reshape(-1, CODES) + 0.1
    return names, np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)


def mixtures(scores: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The proportions of the languages in each document.

    ``scores`` has the log-likelihood of each word in each language; document i
    has the words ``first[i]`` to ``first[i + 1]``, one at least. The mixture
    starts with every language. The one with the smallest share leaves if the
    likelihood, less half the logarithm of the number of words for each
    language, does not fall; this is repeated until no document changes.
    """
    sizes = np.diff(first)
    docs, k = len(sizes), scores.shape[1]
    likely = np.exp(scores - scores.max(axis=1, keepdims=True))

    def fit(share: np.ndarray, own: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        """Shares and log-likelihoods of the documents ``own`` after some steps."""
        n = sizes[own]
        starts = np.cumsum(n) - n
        of = np.repeat(np.arange(len(own)), n)
        near = likely if len(own) == docs else likely[np.repeat(first[own] - starts, n) + np.arange(n.sum())]
        for step in range(steps + 1):
            joint = share[of] * near
            total = joint.sum(axis=1, keepdims=True) + np.float32(1e-30)
            if step == steps:
                return share, np.add.reduceat(np.log(total[:, 0], dtype=np.float64), starts)
            share = np.add.reduceat(joint / total, starts, axis=0) / n[:, None].astype(np.float32)
        raise AssertionError

    share, fitted = fit(np.full((docs, k), 1 / k, dtype=np.float32), np.arange(docs), FIRST_STEPS)
    member = np.ones((docs, k), dtype=bool)
    open_docs = np.arange(docs)
    while k > 1 and len(open_docs):
        least = np.where(member[open_docs], share[open_docs], np.inf).argmin(axis=1)
        fewer = share[open_docs]
        fewer[np.arange(len(open_docs)), least] = 0
        fewer /= fewer.sum(axis=1, keepdims=True) + np.float32(1e-30)
        fewer, value = fit(fewer, open_docs, NEXT_STEPS)
        better = value + 0.5 * np.log(sizes[open_docs]) >= fitted[open_docs]
        changed = open_docs[better]
        share[changed], fitted[changed] = fewer[better], value[better]
        member[changed, least[better]] = False
        open_docs = changed[member[changed].sum(axis=1) > 1]
    return share


def identify_languages(docs: DataFrame, learn_from: Column, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` with ``lang_pred``, the language with the largest share of the
    text, ``score``, that share (0 to 1), and ``lang_shares``, a map with the
    share of every language found in the text.

    The models are learned from all rows where ``learn_from`` holds and
    ``lang_col`` is set; predictions use the text alone.

    A text that is null or has no letter gives ``und``, 0 and an empty map, and
    so do all texts if there is nothing to learn from. Repeated rows each give a
    row, no rows give none. Columns with the names of the new ones are replaced.
    """
    names, table = learn_languages(docs.where(learn_from), text_col, lang_col)
    docs = docs.drop(*({"lang_pred", "score", "lang_shares"} - {text_col}))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_col):
            texts = text_bytes(batch.column(text_col))
            texts = [t if t and any(map(str.isalpha, t.decode())) else None for t in texts]
            words = Words(texts, lower=True)
            known = np.flatnonzero(words.counts)
            best, shares = [(UNKNOWN, 0.0)] * len(texts), [[]] * len(texts)
            if names and len(known):
                codes = sequence_codes(words)
                scores = np.empty((len(words.starts), len(names)), dtype=np.float32)
                for i, row in enumerate(table):
                    sums = np.cumsum(row[codes], dtype=np.float64)
                    scores[:, i] = sums[words.ends - 1] - sums[words.starts - 1]
                found = mixtures(scores, np.append(words.first[known], len(words.starts)))
                for i, share in zip(known, found.tolist(), strict=True):
                    best[i] = names[int(np.argmax(share))], min(1.0, max(share))
                    shares[i] = [(n, s) for n, s in zip(names, share, strict=True) if s > 0]
            columns = [pa.array([b[0] for b in best]), pa.array([b[1] for b in best]), pa.array(shares, pa.map_(pa.string(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*batch.schema.names, "lang_pred", "score", "lang_shares"])

    schema = widened(docs.schema, "lang_pred string, score double, lang_shares map<string, double>")
    return docs.mapInArrow(predict, schema)
