"""Licence scans, quality scores, languages and nearest vectors. All texts are made up for the tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchday.llm import topk
from matchday.llm.language import identify_languages
from matchday.llm.licenses import NOTICES, PHRASES, scan_licences
from matchday.llm.queries import licence_labels
from matchday.llm.quality import score_quality
from matchday.llm.topk import nearest, tile_scores

DOCS = "doc_id long, text string"


def licence_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_phrase_places(spark, tmp_path):
    texts = [
        None, "", "!", "CC BY", "cc-by cc by", "All Rights\nReserved. all rights reservedx", "xall rights reserved",
        "GNU General Public License, version 3", "general public", "license general public license", "Released under the MIT License.",
        "ALL RIGHTS RESERVED " * 300, "écc by ccKby, K cc,by", "Licensed under CC BY-NC 4.0.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    docs.withColumns({"words": F.lit(1), "hits": F.lit(2)}).write.parquet(f"{tmp_path}/documents.parquet")
    scanned = {r.doc_id: r for r in scan_licences(docs).collect()}
    labelled = {r.doc_id: r for r in licence_labels(spark, str(tmp_path)).collect()}
    assert len(scanned) == len(labelled) == len(texts)
    for i, t in enumerate(texts):
        words = licence_words(t)
        want = sorted((k, label) for phrase, label in PHRASES.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split())
        assert sorted((p.start, p.label) for p in scanned[i].phrases) == want and not scanned[i].notices
        labels = ",".join(sorted({label for _, label in want}))
        ends = (want[0][0], want[-1][0]) if want else (None, None)
        assert tuple(labelled[i]) == (i, len(words), len(want), *ends, labels, labels, float(bool(want)))
    assert scan_licences(spark.createDataFrame([], DOCS)).count() == 0


def test_notices_are_found_with_small_edits_only(spark):
    """Every notice as it is, with a word added, replaced and left out, twice, in a long text, and only named."""
    rng = random.Random(2)
    other = lambda n: " ".join(rng.choice(["terms", "of", "the", "software", "license", "use", "public", "free"]) for _ in range(n))
    texts, want = [], []
    for notice in NOTICES:
        words, key = notice.wording.split(), notice.wording[: notice.wording.index(notice.key)].count(" ")
        after = key + len(notice.key.split())
        edits = [words, [*words[:after], "very", *words[after:]], [*words[:after], "x", *words[after + 1 :]], [*words[:after], *words[after + 1 :]]]
        for edited in edits:
            texts.append(f"{other(50)} {' '.join(edited).upper()}. {other(40)}")
            want.append([(notice.label, 50)])
        texts.append(f"{notice.wording} {other(5000)}\n{notice.wording}")
        want.append([(notice.label, 0), (notice.label, len(words) + 5000)])
        texts += [f"See the {notice.label} license. {notice.key}", " ".join(sorted(words)), " ".join(words).replace(notice.key, "")]
        want += [[], [], []]
    got = {r.doc_id: sorted((p.label, p.start) for p in r.notices) for r in scan_licences(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    for i, places in enumerate(want):
        assert [label for label, _ in got[i]] == [label for label, _ in places], texts[i]
        assert all(abs(a - b) <= 1 for (_, a), (_, b) in zip(got[i], places, strict=True))


@pytest.fixture(scope="module")
def spoken():
    """Made-up documents in two languages with different syllables."""
    rng = random.Random(2)
    syllables = {"aa": ["lo", "mi", "ra", "tu"], "bb": ["schk", "ent", "ung", "ör"]}
    say = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    return say, [(i, say(lang, 40), lang) for i, lang in enumerate(["aa", "bb"] * 40)]


def test_languages(spark, spoken):
    say, rows = spoken
    rows = [*rows, (1000, say("aa", 30), "bb"), (1001, say("aa", 70) + " " + say("bb", 30), None), (1002, None, "aa"), (1003, "12 !?", "aa"), (1004, say("bb", 1), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("score", F.lit(9))
    got = {r.doc_id: r for r in identify_languages(docs, F.col("doc_id") < 60).collect()}
    assert len(got) == len(rows)
    assert all(got[i].lang_pred == lang for i, _, lang in rows[60:80])
    assert got[1000].lang_pred == "aa" and got[1000].lang_shares == {"aa": pytest.approx(1)}
    assert got[1001].lang_pred == "aa" and got[1001].lang_shares["bb"] == pytest.approx(0.3, abs=0.05)
    assert got[1004].lang_pred == "bb"
    assert [(got[i].lang_pred, got[i].score) for i in (1002, 1003)] == [("und", 0.0)] * 2
    untaught = identify_languages(docs, F.lit(False)).select("lang_pred").distinct().collect()
    assert [r[0] for r in untaught] == ["und"]
    assert identify_languages(docs.limit(0), F.lit(True)).count() == 0


def test_quality(spark, spoken):
    say, _ = spoken
    good = [(i, say("aa", 50), 1) for i in range(60)]
    bad = [(100 + i, say("aa", 50).upper().replace(" ", "!! "), 0) for i in range(60)]
    docs = spark.createDataFrame([*good, *bad, (900, None, 1), (901, "", None)], "doc_id long, text string, quality int")
    labels = docs.where("doc_id % 3 != 0").select("doc_id", "quality")
    got = {r.doc_id: r.score for r in score_quality(docs, labels).collect()}
    held = [(got[i] >= 0.5) == q for i, _, q in good + bad if i % 3 == 0]
    assert np.mean(held) > 0.95 and len(got) == 122
    assert all(0 <= s <= 1 for s in got.values()) and got[900] == got[901]
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert {r.score for r in score_quality(docs, labels.where("quality = 1")).collect()} == {1.0}
    assert score_quality(docs.limit(0), labels).count() == 0


def test_best_of_blocks_over_many_tiles(monkeypatch):
    rng = np.random.default_rng(5)
    ids, matrix = np.sort(rng.integers(0, 40, 60)), rng.integers(-2, 3, (60, 3)).astype(np.int16)  # many ties, repeated ids
    whole = [x.tolist() for x in topk.best_of_blocks(ids, matrix, ids, matrix, 5)]
    for n, q in enumerate(ids):
        scores = matrix.astype(int) @ matrix[n].astype(int)
        best = [j for j in np.lexsort((np.arange(60), -scores)) if ids[j] != q][:5]
        assert [(j, s) for i, j, s in zip(*whole, strict=True) if i == n] == [(j, scores[j]) for j in best]
    monkeypatch.setattr(topk, "QUERY_TILE", 7)
    monkeypatch.setattr(topk, "CANDIDATE_TILE", 9)
    assert sorted(zip(*[x.tolist() for x in topk.best_of_blocks(ids, matrix, ids, matrix, 5)], strict=True)) == sorted(zip(*whole, strict=True))


@pytest.mark.parametrize("block_values", [1 << 20, 200])
def test_nearest_vectors(spark, monkeypatch, block_values):
    monkeypatch.setattr(topk, "BLOCK_VALUES", block_values)
    rng = np.random.default_rng(4)
    vectors = {i: v for i, v in enumerate(rng.normal(0, 0.3, (300, 6)).round(1).tolist())}
    vectors |= {i: vectors[7] for i in range(300, 330)}  # ties
    bad = {500: None, 510: [], 520: [1.0, None, 0.0, 0.0, 0.0, 0.0], 530: [float("nan")] * 6, 540: [float("inf")] * 6, 550: [1.0, 2.0]}
    rows = spark.createDataFrame([*vectors.items(), *bad.items()], "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    got = {}
    for r in nearest(rows, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    ids = np.array(sorted(vectors))
    matrix = np.floor(256 * np.array([vectors[i] for i in ids])).astype(np.int64)
    for q in ids[ids % 10 == 0]:
        scores = matrix @ matrix[q]
        best = [k for k in np.lexsort((ids, -scores)) if k != q][:5]
        assert got.pop(int(q)) == [(n, ids[k], scores[k]) for n, k in enumerate(best, 1)]
    assert not got
    assert nearest(rows.limit(0), F.lit(True)).count() == 0


def test_nearest_of_repeated_ids(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [0.0, 1.0]), (1, [0.0, -1.0]), (1, [1.0])]
    rows += [(i, [i / 10, i / 10]) for i in range(2, 9)] + [(8, [0.8, 0.8]), (9, [2.0])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in nearest(docs, F.col("vec_id") < 2, k=5).select("query_id", "rank", "vec_id").collect()]
    up, down = [8, 7, 6, 5, 4], [0, 2, 3, 4, 5]
    want = [(q, n, c) for q, best in ((0, up), (1, up), (1, down), (1, [9])) for n, c in enumerate(best, 1)]
    assert sorted(got) == sorted(want)


def test_large_components_stay_exact():
    a = np.array([[2**40 + 1, 3], [1, -1]])
    assert (tile_scores(a[:1] // 2**12, a) == (a[:1] // 2**12) @ a.T).all()
    assert tile_scores(a, a)[1, 1] == 2
