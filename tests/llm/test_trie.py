"""The trie of conversations against one built node by node."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from matchday.llm.prefix_trie import prefix_trie
from matchday.llm.queries import trie_digests

TURNS = "conv_id long, turn int, role string, text string"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(rows, ids=()):
    """All nodes, from every conversation's own prefixes."""
    convs = {i: [] for i in ids}
    for conv, turn, role, text in rows:
        convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [r[2:] for r in sorted(own)] for c, own in convs.items()}
    members, ends = defaultdict(list), defaultdict(list)
    for conv, own in convs.items():
        for d in range(len(own) + 1):
            members[tuple(own[:d])].append(conv)
        ends[tuple(own)].append(conv)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
    digest = lambda own: sha256(",".join(map(str, sorted(own))).encode()).hexdigest()
    return sorted(
        (min(own), len(n), min(members[n[:-1]]) if n else -1, len(own), children[n], leaves[n], saved[n], digest(ends[n])) for n, own in members.items()
    )


def found(df):
    assert df.columns == COLUMNS
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


@pytest.mark.parametrize("seed", range(3))
def test_nodes_equal_those_of_a_plain_trie(spark, seed):
    """Made-up conversations with few different turns, so that many beginnings are shared."""
    rng = random.Random(seed)
    rows = []
    for conv in rng.sample(range(200_000), 120):
        for turn in range(rng.choice([1, 2, 3, 5, 8, 9, 17])):
            rows.append((conv, turn, rng.choice(["user", None, ""]), rng.choice(["hi  there\tyou", "hi", "", None, "a b c"]) if turn else "hello"))
    assert found(trie_digests(spark.createDataFrame(rows, TURNS))) == expected(rows)


def test_odd_rows(spark):
    rows = [(5, None, "user", "b"), (5, 1, "user", "a"), (7, 1, "user", "b"), (7, 2, "user", "a"), (7, 2, "user", "a"), (9, 1, None, None)]
    turns = spark.createDataFrame(rows, TURNS).withColumns({"node": F.lit(1), "tree": F.lit(2), "depth": F.lit("x")})
    ids = spark.createDataFrame([(3,), (5,), (3,)], "conv_id long")
    assert found(trie_digests(turns, ids)) == expected(rows, [3, 5])


def test_null_ids_and_no_rows(spark):
    turns = spark.createDataFrame([(None, 1, "user", "a"), (2, 1, "user", "a")], TURNS)
    assert {(r.depth, r.conv_id, r.n_convs) for r in prefix_trie(turns).nodes.collect()} == {(0, 2, 2), (1, 2, 2)}
    assert prefix_trie(turns.limit(0)).nodes.count() == 0


def test_all_alike(spark):
    """Many equal conversations are one path."""
    turns = spark.range(3000).select(F.col("id").alias("conv_id"), F.explode(F.sequence(F.lit(1), F.lit(6))).alias("turn"), F.lit("user").alias("role"), F.lit("one two").alias("text"))
    rows = [tuple(r) for r in turns.collect()]
    assert found(trie_digests(turns)) == expected(rows)
