"""Token ids against the tokenizers library, and packing against its own rules."""

import os
import random
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from matchday.llm.bpe import Encoder, decode_ids, encode_texts
from matchday.llm.packing import load_tokenizer, pack, pack_lengths, token_pieces
from matchday.llm.queries import encoded_documents, packed_documents

DOCS = "doc_id long, text string"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts, among them special tokens, control characters and very long words."""
    rng = random.Random(3)
    odd = [None, "", "<|endoftext|> a<|endoftext|>", "it's we'll  you'd 's  ''s\n\n  x\t\ty  ", "日本語 ½ Ⅷ ٣ \x1c\x1d a\x85b", "a" * 3000, " " * 500 + "x", "-" * 700, "🙂👩‍👩‍👧"]
    ranges = [(1, 128), (1, 0x3000), (0x10000, 0x1FFFF)]
    odd += ["".join(chr(rng.randrange(*rng.choice(ranges))) for _ in range(200)) for _ in range(60)]
    return odd + ["".join(rng.choice("aeinrst 'lvd\n") for _ in range(2500)) for _ in range(20)]


def test_ids_and_decoded_texts(spark, path, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumns({"ids": F.lit(1), "decoded": F.lit(2)})
    public = Tokenizer.from_file(path)
    want = {i: public.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    got = decode_ids(encode_texts(docs, path), path).collect()
    assert {r.doc_id: r.ids for r in got} == want
    assert {r.doc_id: r.decoded for r in got} == {i: public.decode(w, skip_special_tokens=False) for i, w in want.items()}


@pytest.mark.parametrize("text", [" " * 2_000_000 + "x y", "a\n" + "\n" * 2_000_000, "b" * 2_000_000, " " * 20_000 + "<|endoftext|>" + "\t" * 20_000 + "\nz"], ids=["blanks", "breaks", "letters", "special"])
def test_very_long_words(path, text):
    want = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert Encoder(path).encode(text).tolist() == want
    assert load_tokenizer(path).encode(text) == want


def test_digests_of_documents(spark, path, texts, tmp_path):
    """The reports on ids and on packed pieces, with digests of what the tokenizers library gives."""
    public = Tokenizer.from_file(path)
    spark.createDataFrame(list(enumerate(texts)), DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    ids = {i: public.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    digest = lambda data: sha256(data.encode()).hexdigest()
    want = {(i, len(w), digest(",".join(map(str, w))), digest(public.decode(w, skip_special_tokens=False))) for i, w in ids.items()}
    assert {tuple(r) for r in encoded_documents(spark, str(tmp_path)).collect()} == want
    want = set()
    for i, w in ids.items():
        own = [*w, 2]
        cuts = [0, *range(len(own) % 1024 or 1024, len(own) + 1, 1024)]
        want |= {(i, k, a, b - a, zlib.crc32(np.array(own[a:b], "<u4").tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))}
    rows = packed_documents(spark, str(tmp_path)).collect()
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows} == want and len(rows) == len(want)
    filled = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 1024


def test_bounded_memory_gives_the_same_ids(path, texts, monkeypatch):
    from matchday.llm import bpe

    want = [Encoder(path).encode(t or "").tolist() for t in texts[:40]]
    for name in ("TRIE_NODES", "KNOWN_WORDS", "KNOWN_PAIRS"):
        monkeypatch.setattr(bpe, name, 3)
    small = Encoder(path)
    assert [small.encode(t or "").tolist() for t in texts[:40]] == want


def test_packed_pieces(spark, path, texts):
    public = Tokenizer.from_file(path)
    ids = {i: [*public.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    rows = pack(token_pieces(docs, path, capacity=64), ["doc_id", "piece"], capacity=64).collect()
    sequences = {}
    for i, own in ids.items():
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.piece for r in pieces] == list(range(-(-len(own) // 64)))
        assert [x for r in pieces for x in np.frombuffer(r.ids, "<u4").tolist()] == own
        assert all(r.length == 64 for r in pieces[1:])
        for r in pieces:
            assert r.start == sum(p.length for p in pieces[: r.piece])
            sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 64
    assert len(sequences) <= 1.1 * sum(map(len, ids.values())) / 64 + 1


@pytest.mark.parametrize("seed", range(6))
def test_plans_use_every_length_once(seed):
    rng = np.random.default_rng(seed)
    counts = Counter(rng.integers(1, 101, int(rng.integers(1, 4000))).tolist())
    used, sequences = Counter(), 0
    for lengths, times in pack_lengths(counts, 100):
        assert sum(lengths) <= 100 and times > 0
        sequences += times
        for n in lengths:
            used[n] += times
    assert used == counts
    least = -(-sum(n * c for n, c in counts.items()) // 100)
    assert sequences <= max(1.05 * least + 2, sum(c for n, c in counts.items() if n > 50))


def test_exact_complements_fill_sequences():
    for counts in ({60: 5, 40: 5}, {50: 3, 30: 3, 20: 3}, {40: 2, 30: 2, 20: 2, 10: 2}, {100: 4}):
        assert all(sum(lengths) == 100 for lengths, _ in pack_lengths(counts, 100))


def test_plan_size_does_not_grow_with_the_counts():
    few, many = (pack_lengths({n: 7 * k for n in range(1, 101)}, 100) for k in (1, 10**9))
    assert len(many) <= len(few) + 100


def test_lengths_out_of_range_and_no_rows(spark, path):
    for n in (0, 101):
        with pytest.raises(ValueError, match="does not fit"):
            pack_lengths({n: 1}, 100)
    none = spark.createDataFrame([], DOCS)
    assert encode_texts(none, path).count() == 0
    assert pack(token_pieces(none, path), ["doc_id", "piece"]).count() == 0


def test_ranks_spread_over_slices(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit(0).alias("piece"), F.lit(30).alias("length"), F.lit(9).alias("offset"))
    got = pack(rows, ["doc_id", "piece"], capacity=100)
    assert got.groupBy("sequence_id").agg(F.sort_array(F.collect_list("offset")).alias("o")).where("o != array(0L, 30L, 60L)").count() <= 1
    assert got.count() == 5000 and zlib.crc32(b"") == 0
