"""The audit of sources against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from matchday.llm.divergence import audit_sources

DOCS = "lang string, source string, text string"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, min_docs, weight=5, top=50):
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = sorted((t for t, n in docs[lang].items() if n >= min_docs), key=str.encode)
        whole = Counter()
        for s in sources:
            whole.update(counts[lang, s])

        def shares(own):
            total = sum(own[t] for t in kept) + weight * len(kept)
            return [1 + 10**9 * (own[t] + weight) // total for t in kept]

        by = {s: shares(counts[lang, s]) for s in sources}
        usual = shares(whole)
        for s in sources:
            pairs = [(-sum(abs(a - b) for a, b in zip(by[s], by[o], strict=True)), o.encode()) for o in sources if o != s]
            terms = [(q - p, t.encode()) for t, p, q in zip(kept, by[s], usual, strict=True) if counts[lang, s][t] and p > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)]
    return sorted(out)


def found(df):
    assert df.columns == ["lang", "source", "part", "item", "value", "rank"]
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("cells", [1 << 21, 40])
def test_equals_plain_counting(spark, cells):
    """Made-up texts; some languages have no common term, some sources no term at all."""
    rng = random.Random(4)
    words = ["Alpha", "beta", "GAMMA", "Été", "été", "delta_x", "e9f", "日本", "x" * 300]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", None, "S1"]), " ".join(rng.choices(words, range(1, 10), k=rng.randrange(0, 30)))) for _ in range(400)]
    rows += [("fr", s, t) for s, t in [("a", "un deux"), ("b", None), ("c", ""), ("c", "123 - _")]] + [("it", "only", "uno")] + [("en", "quiet", None)] * 3
    docs = spark.createDataFrame(rows, DOCS).withColumns({"n": F.lit(1), "term": F.lit(2), "doc": F.lit(3)})
    assert found(audit_sources(docs, min_docs=20, top=3, cells=cells)) == expected(rows, 20, top=3)


def test_no_rows(spark):
    assert audit_sources(spark.createDataFrame([], DOCS)).count() == 0
