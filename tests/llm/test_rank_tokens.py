"""Merging by ranks against the tiktoken library."""

import os
import random
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql import functions as F

from matchday.llm import rank_tokens
from matchday.llm.queries import rank_encoded_documents

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module", params=["byte_bpe_multi_50k.tiktoken", "byte_bpe_50k.tiktoken"])
def path(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def public(path):
    return tiktoken.Encoding("test", pat_str=rank_tokens.SPLIT, mergeable_ranks=rank_tokens.read_ranks(path), special_tokens={})


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: special strings, control characters, many scripts, long words."""
    rng = random.Random(8)
    odd = [None, "", "<|endoftext|>", "it's we'll  you'd 's  ''s\n\n  x\t\ty  ", "\x1c\x1d a\x85b\x00", "\U0001f642\U0001f469‍\U0001f469", "a" * 5000, " " * 700 + "x", "-" * 700 + "="]
    scripts = [(1, 128), (0x80, 0x500), (0x3040, 0x30FF), (0x4E00, 0x9FFF), (0xAC00, 0xD7A3), (0x1F300, 0x1F640)]
    odd += ["".join(chr(rng.randrange(*s)) for _ in range(150)) for s in scripts * 40]
    return odd + ["".join(rng.choice("aeinrst 'lvd\n") for _ in range(2500)) for _ in range(20)]


def test_ids_and_decoded_bytes(spark, path, public, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumns({"ids": F.lit(1), "decoded": F.lit(2)})
    got = rank_tokens.decode_ids(rank_tokens.encode_texts(docs, path), path).collect()
    assert {r.doc_id: r.ids for r in got} == {i: public.encode_ordinary(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: bytes(r.decoded) for r in got} == {i: (t or "").encode() for i, t in enumerate(texts)}


def test_long_words_take_linear_time(path, public):
    own = rank_tokens.TextEncoder(path)
    for text in ("a" * 2_000_000, "\n" * 2_000_000, "abcdefgh" * 100_000):
        assert own.encode(text).tolist() == public._encode_single_piece(text.encode())
    blanks = public._encode_single_piece(b" " * 1_999_999)
    assert own.encode(" " * 2_000_000 + "x").tolist() == blanks + public.encode_ordinary(" x")


def test_bounded_memory_gives_the_same_ids(path, public, texts, monkeypatch):
    monkeypatch.setattr(rank_tokens, "KNOWN_WORDS", 3)
    monkeypatch.setattr(rank_tokens, "KNOWN_PAIRS", 3)
    own = rank_tokens.TextEncoder(path)
    assert all(own.encode(t or "").tolist() == public.encode_ordinary(t or "") for t in texts[:60])


def test_digests_of_documents(spark, texts, tmp_path):
    ranks = rank_tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    public = tiktoken.Encoding("test", pat_str=rank_tokens.SPLIT, mergeable_ranks=ranks, special_tokens={})
    spark.createDataFrame(list(enumerate(texts)), DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    want = set()
    for i, text in enumerate(texts):
        ids, data = public.encode_ordinary(text or ""), (text or "").encode()
        want.add((i, len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256(data).hexdigest()))
    assert {tuple(r) for r in rank_encoded_documents(spark, str(tmp_path)).collect()} == want


def test_no_rows_and_a_vocabulary_with_gaps(spark, path):
    assert rank_tokens.encode_texts(spark.createDataFrame([], DOCS), path).count() == 0
    with pytest.raises(ValueError, match="cannot spell"):
        rank_tokens.RankEncoder({b"a": 0, b"ab": 1}).encode(b"abb")
