"""Byte-level tokenizing with a table of ranks, in time linear in the text.

A word's encoding is the one sequence of tokens in which no two neighbours
would have been merged across their border. It is found from left to right: the
longest token that starts at a place is tried first, then its shorter prefixes, and where
none can follow the token before it, that token is taken back. A place that led nowhere
is never tried again. Longest tokens come from an Aho-Corasick automaton over
the bytes, read as Latin-1 characters.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.staging import widened
from matchday.llm.words import small_batches

# How the vocabularies' own tokenizers split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
START = -1
NEVER = 1 << 60
KNOWN_WORDS, KNOWN_PAIRS, KEPT_WORD = 300_000, 1_000_000, 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: a token in base64 and its id on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(i) for token, i in (line.split() for line in f if line.strip())}


class RankEncoder:
    """Encodes single words (matches of the split pattern) by merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        import ahocorasick

        self.ranks = ranks
        self.bytes_of = {i: token for token, i in ranks.items()}
        self.reach = 4 * max(map(len, ranks))
        self.longest = ahocorasick.Automaton()
        for token, i in ranks.items():
            self.longest.add_word(token.decode("latin-1"), i)
        self.longest.make_automaton()
        self.prefix: dict[int, int | None] = {}
        self.apart: dict[tuple[int, int], bool] = {}

    def _merged(self, word: bytes) -> list[bytes]:
        """The word's parts after all merges: the neighbours that form the token of
        the lowest rank first, the leftmost of equal ones. For short words only."""
        rank = self.ranks.get
        parts = [word[i : i + 1] for i in range(len(word))]
        ranks = [rank(a + b, NEVER) for a, b in pairwise(parts)]
        while ranks and (best := min(ranks)) < NEVER:
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del ranks[at]
            if at < len(ranks):
                ranks[at] = rank(parts[at] + parts[at + 1], NEVER)
            if at:
                ranks[at - 1] = rank(parts[at - 1] + parts[at], NEVER)
        return parts

    def _apart(self, before: int, token: int) -> bool:
        """Whether ``token`` can follow ``before`` (or begin a word, after START)."""
        parts = [self.bytes_of[i] for i in (before, token) if i != START]
        found = self.apart[before, token] = self._merged(b"".join(parts)) == parts
        return found

    def _prefix(self, token: int) -> int | None:
        """The longest token that is a proper prefix of this one."""
        if token not in self.prefix:
            own = self.bytes_of[token]
            self.prefix[token] = next((i for n in range(len(own) - 1, 0, -1) if (i := self.ranks.get(own[:n])) is not None), None)
        return self.prefix[token]

    def _matches(self, text: str, at: int) -> Iterator[int]:
        """The longest token from ``at`` on, then the longest from its end on, and so on."""
        while at < len(text):
            window = text[at : at + self.reach]
            for last, token in self.longest.iter_long(window):
                if last + 1 == len(window) < len(text) - at:
                    break  # it may go on beyond the window
                yield token
            else:
                return
            at += last + 1 - len(self.bytes_of[token])

    def encode(self, word: bytes) -> list[int]:
        if (whole := self.ranks.get(word)) is not None:
            return [whole]
        if len(self.apart) > KNOWN_PAIRS:
            self.apart.clear()
        text, apart, bytes_of = word.decode("latin-1"), self.apart, self.bytes_of
        tokens, closed, at, before = [], set(), 0, START
        matches = self._matches(text, 0)
        token = next(matches, None)
        while at < len(word):
            if token is None:  # nothing can follow: take back the token before
                if not tokens:
                    raise ValueError(f"the vocabulary cannot spell the word {word[:40]!r}")
                closed.add(at)
                token = tokens.pop()
                at -= len(bytes_of[token])
                before = tokens[-1] if tokens else START
            end = at + len(bytes_of[token])
            if end not in closed:
                if (fits := apart.get((before, token))) is None:
                    fits = self._apart(before, token)
                if fits:
                    tokens.append(token)
                    at, before = end, token
                    matches = matches or self._matches(text, at)
                    token = next(matches, None)
                    continue
            token, matches = self._prefix(token), None
        return tokens


class TextEncoder(dict):
    """Maps each word to its ids, packed as 32-bit numbers; a word is encoded when it
    is first seen. A bounded number of short words is kept."""

    def __init__(self, path: str):
        import regex

        self.ranks = RankEncoder(read_ranks(path))
        self.words = regex.compile(SPLIT).findall

    def __missing__(self, word: str) -> bytes:
        ids = self.ranks.encode(word.encode())
        packed = pack(f"={len(ids)}i", *ids)
        if len(word) <= KEPT_WORD:
            self[word] = packed
        return packed

    def encode(self, text: str) -> np.ndarray:
        if len(self) > KNOWN_WORDS:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, self.words(text))), dtype=np.int32)


@lru_cache(maxsize=2)
def load_encoder(path: str) -> TextEncoder:
    return TextEncoder(path)


@lru_cache(maxsize=2)
def load_tokens(path: str) -> dict[int, bytes]:
    return {i: token for token, i in read_ranks(path).items()}


def encode_texts(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, ``ids``): the token ids of each whole text, without special tokens.

    ``ranks`` is the path of a rank file, readable on every worker.

    Null and empty texts have no ids (an empty array). Repeated rows and null
    ids each give a row, no rows give none. Other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = load_encoder(ranks)
        for batch in small_batches(batches):
            ids = [own.encode(t or "") for t in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(ends, np.concatenate(ids))], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the bytes that each row's ``ids``
    stand for. A null array decodes to no bytes. A column named ``decoded`` is replaced."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = load_tokens(ranks).__getitem__
        for batch in small_batches(batches, "ids", 1 << 20):
            ids = batch.column("ids")
            values, ends = ids.flatten().to_numpy(), np.cumsum([0, *(n or 0 for n in pc.list_value_length(ids).to_pylist())])
            texts = [b"".join(map(token, values[a:b].tolist())) for a, b in pairwise(ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(decode, widened(encoded.schema, "decoded binary"))
