"""Exact copies, near copies and repeated passages against brute-force versions."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchday.llm import near_dedup
from matchday.llm.exact_dedup import exact_groups
from matchday.llm.near_dedup import connected_components, near_duplicates
from matchday.llm.substring_dedup import remove_repeated_passages
from matchday.llm.words import Words, shingle_sets

DOCS = "doc_id long, text string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    """Made-up documents: copies, near copies in chains, shared passages, odd and very long texts."""
    rng = random.Random(5)
    texts = [" ".join(words(rng, rng.randrange(1, 120))) for _ in range(60)]
    for base in range(8):
        w = words(rng, 90)
        for _ in range(6):
            texts.append(" ".join(w))
            w = list(w)
            w[rng.randrange(len(w))] = f"new{rng.randrange(10**6)}"
    passage = " ".join(words(rng, 30))
    texts += [f"{' '.join(words(rng, 15))}\n{passage}\t{' '.join(words(rng, 15))} " for _ in range(10)]
    texts += [texts[0], texts[0], texts[3].upper(), "", " \n ", None, None, "one", "one", "one two", "é ü x\x1cy", "na " * 400, "z" * 5000, " ".join(words(rng, 30_000, 10**6))]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(i * 3 - 50, texts[k]) for i, k in enumerate(order)]


def test_exact_groups(spark, corpus):
    docs = spark.createDataFrame(corpus, DOCS)
    for keep, best in (("smallest", min), ("largest", max)):
        groups = {}
        for i, t in corpus:
            groups.setdefault(t or "", []).append(i)
        want = {i: (best(groups[t or ""]), len(groups[t or ""])) for i, t in corpus}
        got = exact_groups(docs, keep=keep).collect()
        assert {r.doc_id: (r.keep_id, r.group_size) for r in got} == want and len(got) == len(corpus)
        assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_texts_that_share_a_hash_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(F, "md5", lambda _: F.lit("00"))
    got = exact_groups(spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], DOCS)).collect()
    assert {r.doc_id: r.keep_id for r in got} == {1: 1, 2: 2, 3: 1}


def brute_components(corpus, n, percent):
    sets = {}
    for i, t in corpus:
        w = [re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in WORD.findall(t or "")]
        sets[i] = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= percent * len(sets[i] | sets[j]) and root[i] != root[j]:
                a, b = sorted((root[i], root[j]))
                root = {k: a if r == b else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("block_docs", [1000, 3])
def test_near_duplicates(spark, corpus, monkeypatch, block_docs):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", block_docs)
    got = near_duplicates(spark.createDataFrame(corpus, DOCS), shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_components(corpus, 4, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


@pytest.mark.parametrize("n", [2000, 8000])
def test_texts_moved_grow_with_a_group(spark, monkeypatch, n):
    """A group in which 50 documents are apart from the rest, which the first comparison ties together."""
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", 100)
    rows = spark.range(n).selectExpr("id as node", "0L as component")
    clusters = rows.where("node < %d" % (n - 50))
    first, second = near_dedup.around_the_first(rows, "component"), near_dedup.across_clusters(rows, "component", clusters)
    assert first.count() == n - 1 + n // 100
    assert second.count() <= n + 50 * (n // 100 + 1)
    tasks = {}
    for r in second.collect():
        tasks.setdefault(r.node, set()).add(r.task)
    assert all(tasks[a] & tasks[b] for a in range(n - 50, n) for b in range(0, n, 7))
    assert near_dedup.across_clusters(rows, "component", rows).count() == 0


def test_estimated_similarity_is_close(spark):
    rng = np.random.default_rng(1)
    for shared in (100, 400, 700):
        x = rng.integers(0, 2**63, 1600, dtype=np.uint64)
        a, b = np.unique(x[: 800]), np.unique(np.concatenate([x[:shared], x[800 : 1600 - shared]]))
        bits = near_dedup.packed_bits(near_dedup.minima([a, b]))
        got = near_dedup.estimated_similarity(bits[:1], bits[1:])[0]
        assert abs(got - shared / (1600 - shared)) < 0.2


def test_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)]
    links = spark.createDataFrame([(max(p), min(p)) for p in path], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def brute_cut(corpus, window):
    seen, out = set(), {}
    for i, t in sorted(corpus, key=lambda x: x[0]):
        w, gone = WORD.findall(t or ""), set()
        for k in range(len(w) - window + 1):
            run = tuple(w[k : k + window])
            if run in seen:
                gone.update(range(k, k + window))
            seen.add(run)
        out[i] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone])
    return out


@pytest.mark.parametrize("window", [5, 20])
def test_repeated_passages(spark, corpus, window):
    got = remove_repeated_passages(spark.createDataFrame(corpus, DOCS), window=window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in got} == brute_cut(corpus, window)
    untouched = {i: t for i, t in corpus}
    assert all(r.text == untouched[r.doc_id] for r in got if not r.n_removed)


def test_white_space_of_what_stays_is_kept(spark):
    rows = [(1, "a b c"), (2, " x\ta  b\nc\n\ny z ")]
    got = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(rows, DOCS), window=3).collect()}
    assert got == {1: "a b c", 2: " x\ty z "}


def test_no_rows_and_clashing_columns(spark):
    none = spark.createDataFrame([], DOCS)
    assert exact_groups(none).count() == near_duplicates(none).count() == remove_repeated_passages(none).count() == 0
    names = ["block", "node", "text_sha256", "n_words", "same", "hash", "id", "component", "rest"]
    docs = spark.createDataFrame([(1, "a b"), (2, "a b")], DOCS).withColumns({c: F.lit(7) for c in names})
    assert {r.doc_id: r.keep_id for r in exact_groups(docs).collect()} == {1: 1, 2: 1}
    assert {r.doc_id: r.component_id for r in near_duplicates(docs).collect()} == {1: 1, 2: 1}
    left = remove_repeated_passages(docs, window=2).orderBy("doc_id").collect()
    assert [(r.text, r.n_words, r.n_removed, r.block, r.id) for r in left] == [("a b", 2, 0, 7, 7), ("", 2, 2, 7, 7)]


def test_word_fingerprints_follow_the_words():
    texts = [b"a bb  a", None, b"bb\x0ba" + b"q" * 80, b" " + b"q" * 80 + b" a"]
    found = Words(texts)
    assert found.counts.tolist() == [3, 0, 2, 2]
    plain = [w for t in texts for w in (t or b"").split()]
    assert len(set(found.hashes.tolist())) == len(set(plain))
    assert Counter(zip(plain, found.hashes.tolist())).keys() == set(zip(plain, found.hashes.tolist()))
    assert [len(s) for s in shingle_sets(found, 2)] == [2, 0, 1, 1]
