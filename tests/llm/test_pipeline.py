"""The stages from raw documents to packed sequences. All texts are made up for the tests."""

import json
from collections import Counter

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string"
LONG = " ".join(f"w{i}" for i in range(60))


@pytest.mark.parametrize("stage", [pipeline.drop_exact_copies, pipeline.drop_near_copies])
def test_copies_go_by_row(spark, stage):
    rows = [
        (None, "a text without an id"), (None, "another text without an id"), (None, "another text without an id"),
        (1, "a row that is there twice"), (1, "a row that is there twice"),
        (2, "one of two texts of an id"), (3, "the other text of that id"), (3, "one of two texts of an id"),
        (5, "a copy with an id"), (4, "a copy with an id"), (None, "a copy with an id"),
    ]
    got = stage(spark, spark.createDataFrame(rows, DOCS), "")
    assert got.columns == ["doc_id", "text"]
    assert Counter(map(tuple, got.collect())) == Counter(set(rows) - {rows[7], rows[8], rows[10]})


def test_near_copies_without_ids(spark):
    rows = [(None, LONG), (None, LONG + " end"), (None, None), (None, None), (7, "start " + LONG)]
    got = pipeline.drop_near_copies(spark, spark.createDataFrame(rows, DOCS), "")
    assert Counter(map(tuple, got.collect())) == Counter([rows[2], rows[3], rows[4]])


def test_all_stages_keep_rows_without_ids(spark, scratch, monkeypatch):
    vocab = {chr(b) if 33 <= b < 127 else chr(256 + b): b for b in range(33)} | {chr(b): b for b in range(33, 127)}
    vocab |= {chr(b): b for b in [*range(161, 173), *range(174, 256)]}
    vocab |= {chr(256 + 33 + i): b for i, b in enumerate([*range(127, 161), 173])}
    with open(f"{scratch}/byte_bpe_50k.json", "w", encoding="utf-8") as f:
        json.dump({"added_tokens": [], "model": {"vocab": vocab}}, f)
    monkeypatch.setenv("TOKENIZER_DIR", scratch)
    rows = [(None, "q" * 1500), (None, "r" * 1500), (1, "s" * 9), (1, "s" * 9), (1, "t" * 9)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    texts = {}
    for r in pipeline.run(spark, scratch).orderBy("row_id", "piece").collect():
        texts.setdefault((r.doc_id, r.row_id), []).append(bytes(r.ids[::4]))
    found = [(doc, b"".join(parts)[:-1].decode()) for (doc, _), parts in texts.items()]
    assert Counter(found) == Counter(set(rows))
