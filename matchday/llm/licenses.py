"""Licence scans: which licence notices a text holds, and where.

The notices are indexed by word and position. Of a file's licence words those
with the highest inverse document frequency among the notices are looked up;
each posting tells where its notice would start in the file. Where several different words
agree on a start, the notice's key phrase is looked for, which must be there. So a
notice is found also with small edits, and naming a licence is not enough.
"""

from __future__ import annotations

import string
from collections import Counter
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Notice(NamedTuple):
    """A licence notice: its usual wording, and the key phrase in it that must be there."""

    label: str
    wording: str
    key: str


# Phrases that count wherever they stand, each with its label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# The usual notices of common licences, in lower case and without punctuation.
NOTICES = (
    Notice(
        "apache-2.0",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license "
        "you may obtain a copy of the license at",
        "apache license version 2 0",
    ),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
        "conditions are met redistributions of source code must retain the above copyright notice this list of conditions and the "
        "following disclaimer",
        "redistribution and use in source and binary forms",
    ),
    Notice("cc-by-4.0", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    Notice(
        "cc-by-sa-4.0",
        "this work is licensed under a creative commons attribution sharealike 4 0 international license",
        "creative commons attribution sharealike 4 0",
    ),
    Notice(
        "gpl-2.0",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as "
        "published by the free software foundation either version 2 of the license or at your option any later version",
        "either version 2 of the license",
    ),
    Notice(
        "gpl-3.0",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as "
        "published by the free software foundation either version 3 of the license or at your option any later version",
        "either version 3 of the license",
    ),
    Notice(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided "
        "that the above copyright notice and this permission notice appear in all copies",
        "with or without fee is hereby granted",
    ),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the software to deal in the software without restriction including without limitation the rights to use copy modify merge "
        "publish distribute sublicense and or sell copies of the software",
        "permission is hereby granted free of charge",
    ),
    Notice(
        "mpl-2.0",
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed "
        "with this file you can obtain one at",
        "mozilla public license v 2 0",
    ),
)
# A word is looked up if at most so many notices contain it.
RARE_IN = 2
# So many neighbouring words must agree on a start, up to words added or left out.
AGREEING, DRIFT = 3, 4
# The share of a notice's different words that must be there.
LEAST = 0.7


def licence_words(text: Column) -> Column:
    """The words of a text: runs of a-z, 0-9 and characters beyond ASCII, with
    A-Z read as a-z."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    parts = F.split(F.concat(F.lit(" "), lowered), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", -1)
    # The text now begins with a separator, so the first part is empty; so is the last after a trailing one.
    size = F.size(parts) - 1
    return F.slice(parts, F.lit(2), size - F.when(F.element_at(parts, -1) == "", 1).otherwise(0))


def rare_postings(notices: tuple[Notice, ...]) -> dict[str, list[tuple[int, int]]]:
    """The positional index: for each word that few notices contain, the number of
    each such notice and the word's positions in it."""
    contain = Counter(w for n in notices for w in set(n.wording.split()))
    postings: dict[str, list[tuple[int, int]]] = {}
    for i, notice in enumerate(notices):
        for at, word in enumerate(notice.wording.split()):
            if contain[word] <= RARE_IN:
                postings.setdefault(word, []).append((i, at))
    return postings


def _words(text: str) -> Column:
    return F.array(*map(F.lit, text.split()))


def _chosen(values: list[Column], number: Column) -> Column:
    return F.get(F.array(*values), number)


def scan_licences(
    docs: DataFrame,
    notices: tuple[Notice, ...] = NOTICES,
    phrases: dict[str, str] = PHRASES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """(``id_col``, ``n_words``, ``phrases``, ``notices``) for each document: arrays of
    (``label``, ``start``, ``score``) with every place where a phrase stands and every
    notice; ``start`` counts words from 0, for a notice back from its key phrase. The score of a notice is the share of its
    different words found there, that of a phrase is 1.

    A null text counts as empty; texts without words have empty arrays. Repeated rows each give
    a row, no rows give none. Other columns are not read. Whole texts are read once and no rows move.
    """
    rows = docs.select(F.col(id_col), licence_words(F.col(text_col)).alias("words"))
    index = rare_postings(notices)
    anchors = {phrase: max(phrase.split(), key=len) for phrase in phrases}
    numbered = F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    rows = rows.withColumn("hits", F.filter(numbered, lambda h: h["word"].isin(sorted({*index, *anchors.values()}))))
    rows = rows.select(
        id_col,
        F.size("words").cast("long").alias("n_words"),
        "words",
        "hits",
        _phrase_places(phrases, anchors).alias("phrases"),
        _starts(index).alias("starts"),
    )
    rows = rows.withColumn("agreed", _agreed())
    return rows.select(id_col, "n_words", "phrases", _verified(notices).alias("notices"))


PLACES = "array<struct<label:string,start:bigint,score:double>>"


def _phrase_places(phrases: dict[str, str], anchors: dict[str, str]) -> Column:
    """The places of the phrases, from the hits of one word of each."""

    def places(phrase: str) -> Column:
        back, size = phrase.split().index(anchors[phrase]), len(phrase.split())
        start = lambda h: h["at"] - back
        holds = lambda h: (h["word"] == anchors[phrase]) & (start(h) >= 0) & (F.slice("words", F.greatest(start(h), F.lit(0)) + 1, F.lit(size)) == _words(phrase))
        place = lambda h: F.struct(F.lit(phrases[phrase]).alias("label"), start(h).cast("long").alias("start"), F.lit(1.0).alias("score"))
        return F.transform(F.filter("hits", holds), place)

    return F.flatten(F.array(*map(places, phrases))).cast(PLACES) if phrases else F.array().cast(PLACES)


def _starts(index: dict[str, list[tuple[int, int]]]) -> Column:
    """Where the notices would start, by each looked-up word: sorted (``notice``, ``start``, ``at``)."""
    if not index:
        return F.array().cast("array<struct<notice:int,start:int,at:int>>")
    words = sorted(index)
    posting = lambda p: F.struct(F.lit(p[0]).alias("notice"), F.lit(p[1]).alias("position"))
    postings = F.array(*(F.array(*map(posting, index[w])) for w in words))
    found = lambda h: F.get(postings, F.array_position(F.array(*map(F.lit, words)), h["word"]).cast("int") - 1)
    start = lambda h: F.transform(found(h), lambda p: F.struct(p["notice"].alias("notice"), (h["at"] - p["position"]).alias("start"), h["at"].alias("at")))
    rare = F.filter("hits", lambda h: h["word"].isin(words))
    return F.when(F.size("hits") >= AGREEING, F.array_sort(F.flatten(F.transform(rare, start)))).otherwise(F.array())


def _agreed() -> Column:
    """The starts on which enough words at different places agree; of close ones the first."""

    def agree(s: Column, i: Column) -> Column:
        near = [F.get("starts", i + k) for k in range(1, AGREEING)]
        before = [s, *near[:-1]]
        same = [(n["notice"] == s["notice"]) & (n["start"] - s["start"] <= DRIFT) & (n["at"] != b["at"]) for n, b in zip(near, before, strict=True)]
        return F.coalesce(reduce(Column.__and__, same), F.lit(False))

    return F.transform(F.filter("starts", agree), lambda s: F.struct(s["notice"].alias("notice"), s["start"].alias("start")))


def _verified(notices: tuple[Notice, ...]) -> Column:
    """The agreed starts with the notice's key phrase at its place, up to the drift, and
    with enough of its other words."""
    if not notices:
        return F.array().cast(PLACES)
    wordings = [n.wording.split() for n in notices]
    lead = [n.wording[: n.wording.index(n.key)].count(" ") for n in notices]

    def first(s: Column, i: Column) -> Column:
        before = F.get("agreed", i - 1)
        follows = (i > 0) & (before["notice"] == s["notice"]) & (s["start"] - before["start"] <= DRIFT)
        return ~F.coalesce(follows, F.lit(False))

    def with_key(s: Column) -> Column:
        """The notice, and where its key phrase stands near the place that the words agree on."""
        key, size = (_chosen(x, s["notice"]) for x in ([_words(n.key) for n in notices], [F.lit(len(n.key.split())) for n in notices]))
        tried = F.transform(F.sequence(F.lit(-2 * DRIFT), F.lit(2 * DRIFT)), lambda d: s["start"] + _chosen([F.lit(n) for n in lead], s["notice"]) + d)
        found = F.filter(tried, lambda k: (k >= 0) & (F.slice("words", F.greatest(k, F.lit(0)) + 1, size) == key))
        return F.struct(s["notice"].alias("notice"), F.get(found, F.lit(0)).alias("key_at"))

    def place(s: Column) -> Column:
        start = F.greatest(s["key_at"] - _chosen([F.lit(n) for n in lead], s["notice"]), F.lit(0))
        near = F.slice("words", start + 1, _chosen([F.lit(len(w) + DRIFT) for w in wordings], s["notice"]))
        own = _chosen([F.array(*map(F.lit, sorted(set(w)))) for w in wordings], s["notice"])
        label = _chosen([F.lit(n.label) for n in notices], s["notice"])
        return F.struct(label.alias("label"), start.cast("long").alias("start"), (F.size(F.array_intersect(own, near)) / F.size(own)).alias("score"))

    keyed = F.filter(F.transform(F.filter("agreed", first), with_key), lambda s: s["key_at"].isNotNull())
    return F.filter(F.transform(keyed, place), lambda p: p["score"] >= LEAST).cast(PLACES)
