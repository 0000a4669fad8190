"""Byte-pair encoding of whole texts, word by word through a trie of prefixes.

How a prefix is encoded follows from the encodings of shorter prefixes: its
last token is the one suffix that stays separate from what comes before it.
So each prefix needs only that last token, and words that begin alike share it.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator, Sequence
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

WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NEVER = 1 << 60
TRIE_NODES, KNOWN_WORDS, KNOWN_PAIRS = 400_000, 300_000, 300_000
# The prefixes of longer words (in bytes) are not kept.
LONG_WORD = 1000


def token_bytes(spec: dict) -> dict[int, bytes]:
    """The bytes that each token of a byte-level vocabulary stands for."""
    # Printable bytes stand for themselves in the file; the others for 256, 257, ...
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    tokens = {i: bytes(byte_of[c] for c in t) for t, i in spec["model"]["vocab"].items() if t not in special}
    return tokens | {i: t.encode() for t, i in special.items()}


class Merges:
    """The merge rules of a vocabulary, and which tokens stay apart side by side."""

    def __init__(self, spec: dict):
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = spec["model"]["vocab"]
        self.bytes_of = token_bytes(spec)
        self.id_of = {b: i for i, b in self.bytes_of.items() if i not in self.special.values()}
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = vocab[left], vocab[right]
            self.rank[pair] = rank
            self.parts.setdefault(vocab[left + right], pair)
        self.longest = max(map(len, self.id_of))
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.known: dict[tuple[int, int], bool] = {}
        self.whole = {i: self._is_whole(i) for i in self.id_of.values()}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The symbols at one edge of a token while it is merged from its
        bytes, each with the rank of the merge that uses it up."""
        if (found := self.edges.get((token, side))) is None:
            found = [(token, NEVER)]
            while parts := self.parts.get(found[-1][0]):
                found.append((parts[side], self.rank[parts]))
            found.reverse()
            self.edges[token, side] = found
        return found

    def _merge_between(self, left: int, right: int) -> tuple[int, int] | None:
        """The first merge across the border of two tokens that are merged
        from their bytes side by side, or None if there is none."""
        a, b = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (x, x_gone), (y, y_gone) = a[i], b[j]
            rank = self.rank.get((x, y), NEVER)
            if rank < x_gone and rank <= y_gone:
                return x, y
            if x_gone == y_gone == NEVER:
                return None
            if x_gone <= y_gone:
                i += 1
            else:
                j += 1

    def _is_whole(self, token: int) -> bool:
        """Whether the token's own bytes are encoded as that one token."""
        parts = self.parts.get(token)
        return len(self.bytes_of[token]) == 1 if parts is None else self._merge_between(*parts) == parts

    def apart(self, left: int, right: int) -> bool:
        found = self.known[left, right] = self.whole[right] and self._merge_between(left, right) is None
        return found


class PrefixTrie:
    """Encodings of words; node 0 is the empty prefix.

    ``child`` leads from a node and a byte to the longer prefix, ``last`` has
    the last token of a prefix's encoding, ``before`` the node of what precedes it.
    """

    def __init__(self, merges: Merges):
        self.merges, self.child, self.last, self.before = merges, {}, [0], [0]

    def encode(self, word: bytes) -> tuple[int, ...]:
        if len(word) > LONG_WORD:
            return self._encode_long(word)
        child, path, ends = self.child, [0], [0]
        for end, byte in enumerate(word, 1):
            node = child.get(key := path[-1] << 8 | byte)
            if node is None:
                node = child[key] = len(self.last)
                token, start = self._last_token(word, end, ends)
                self.last.append(token)
                self.before.append(path[start])
            path.append(node)
            ends.append(self.last[node])
        tokens, node = [], path[-1]
        while node:
            tokens.append(self.last[node])
            node = self.before[node]
        return tuple(reversed(tokens))

    def _encode_long(self, word: bytes) -> tuple[int, ...]:
        ends = array("i", [0])
        for end in range(1, len(word) + 1):
            ends.append(self._last_token(word, end, ends)[0])
        tokens, end = [], len(word)
        while end:
            tokens.append(ends[end])
            end -= len(self.merges.bytes_of[ends[end]])
        return tuple(reversed(tokens))

    def _last_token(self, word: bytes, end: int, ends: Sequence[int]) -> tuple[int, int]:
        """The last token of the first ``end`` bytes and where it starts; ``ends`` has the last tokens of all shorter prefixes."""
        m = self.merges
        token_of, known = m.id_of.get, m.known.get
        for start in range(end - 1, max(-1, end - m.longest - 1), -1):
            if (token := token_of(word[start:end])) is None:
                continue
            if not start:
                if m.whole[token]:
                    return token, start
                continue
            pair = ends[start], token
            if (apart := known(pair)) is None:
                apart = m.apart(*pair)
            if apart:
                return token, start
        raise ValueError(f"the vocabulary has no token for the byte {word[end - 1]}")


class Encoder(dict):
    """Maps each word to its ids, packed as 32-bit numbers; a word is encoded when
    it is first seen. A bounded number of words and prefixes is kept."""

    def __init__(self, path: str):
        import regex

        with open(path, encoding="utf-8") as f:
            self.merges = Merges(json.load(f))
        self.trie = PrefixTrie(self.merges)
        self.words = regex.compile(WORD).findall
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.merges.special)) + ")") if self.merges.special else None

    def __missing__(self, word: str) -> bytes:
        ids = self.trie.encode(word.encode())
        packed = self[word] = pack(f"={len(ids)}i", *ids)
        return packed

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text; the strings of special tokens become those tokens."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        if len(self.trie.last) > TRIE_NODES:
            self.trie = PrefixTrie(self.merges)
        if len(self.merges.known) > KNOWN_PAIRS:
            self.merges.known.clear()
        parts = self.specials.split(text) if self.specials else [text]
        ids = [b"".join(map(self.__getitem__, self.words(parts[0])))]
        for special, part in zip(parts[1::2], parts[2::2], strict=True):
            ids += [pack("=i", self.merges.special[special]), *map(self.__getitem__, self.words(part))]
        return np.frombuffer(b"".join(ids), dtype=np.int32)


class Decoder:
    """The bytes of all tokens in one array, from which texts are put together."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            tokens = token_bytes(json.load(f))
        self.size = np.zeros(max(tokens) + 1, dtype=np.int64)
        for i, t in tokens.items():
            self.size[i] = len(t)
        self.start = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), dtype=np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        size = self.size[ids]
        ends = np.cumsum(size)
        places = np.repeat(self.start[ids] - ends + size, size) + np.arange(size.sum())
        return self.data[places].tobytes().decode(errors="replace")


@lru_cache(maxsize=2)
def load_encoder(path: str) -> Encoder:
    return Encoder(path)


@lru_cache(maxsize=2)
def load_decoder(path: str) -> Decoder:
    return Decoder(path)


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, ``ids``): the token ids of each whole text.

    ``tokenizer`` is the path of a byte-level BPE file in JSON, readable on every
    worker. Truncation and padding settings in it are not used.

    Null and empty texts have no ids (an empty array). Repeated rows each give
    a row, no rows give none. Other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = load_encoder(tokenizer)
        for batch in small_batches(batches):
            ids = [own.encode(t or "") for t in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(ends, np.concatenate(ids))], ["id", "ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>").withColumnRenamed("id", id_col)


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the text that each row's ``ids``
    stand for, special tokens included. A null array decodes to an empty text;
    bytes that are no UTF-8 become replacement characters. A column named
    ``decoded`` is replaced."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = load_decoder(tokenizer)
        for batch in small_batches(batches, "ids", 1 << 20):
            ids = batch.column("ids")
            values, ends = ids.flatten().to_numpy(), np.cumsum([0, *(n or 0 for n in pc.list_value_length(ids).to_pylist())])
            texts = [own.decode(values[a:b]) for a, b in pairwise(ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(decode, widened(encoded.schema, "decoded string"))
