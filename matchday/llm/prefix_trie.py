"""A trie of conversations: which beginnings they share, and what sharing them saves.

The trie is built by halving its height. Every sequence of turns is cut at half
depth; the part above the cut goes on into the upper trie, and the prefix
at the cut names the lower trie that the rest goes into. All tries of one height are
cut in the same step, and equal parts become one before the next. After log2(height)
steps every part is a single turn of one trie, which is a node. Each cut then
grafts the total of its lower trie onto the nodes above it, all cuts at once.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.staging import staged

WORDS = r"[^\x20\x09-\x0D]+"
# The root is a turn of its own at the head of every sequence.
ROOT = "root"


class Trie(NamedTuple):
    """``nodes``: (``node``, ``parent``, ``depth``, ``conv_id``, ``n_convs``, ``n_tokens``,
    ``n_children``, ``n_leaves``, ``saved_tokens``); ``ends``: the last node of each conversation
    (``conv_id``, ``node``)."""

    nodes: DataFrame
    ends: DataFrame


def _turn(role: Column, text: Column) -> Column:
    """What tells turns apart, and the number of words of the text."""
    role, text = (F.coalesce(c, F.lit("")) for c in (role, text))
    name = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    return F.struct(name.alias("turn"), F.regexp_count(text, F.lit(WORDS)).cast("long").alias("words"))


def _named(node: Column, turn: Column) -> Column:
    return F.md5(F.concat(node, turn["turn"]))


def _prefix(start: Column, turns: Column) -> Column:
    """The name of the node that ``turns`` lead to from a node."""
    return F.aggregate(turns, start, _named)


def sequences(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """(``conv_id``, ``turns``) from rows of ``conv_id``, ``turn``, ``role`` and ``text``, in
    the order of ``turn``, nulls first; turns with one number have a fixed order. The
    conversations of ``conv_ids`` are there even without turns."""
    root = F.array(F.struct(F.lit(ROOT).alias("turn"), F.lit(0).cast("long").alias("words")))
    row = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", F.col("role"), F.md5("text").alias("text"), _turn(F.col("role"), F.col("text")).alias("as_turn"))
    rows = turns.select("conv_id", row.alias("row"))
    if conv_ids is not None:
        rows = rows.unionByName(conv_ids.select("conv_id"), allowMissingColumns=True)
    own = F.transform(F.array_sort(F.collect_list("row")), lambda r: r["as_turn"])
    return rows.groupBy("conv_id").agg(F.concat(root, own).alias("turns"))


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` and ``conv_ids`` (see :func:`sequences`).

    A node is a distinct sequence of first turns; the root is the empty one, with
    all conversations as members. ``conv_id`` is the smallest member of a node,
    ``n_leaves`` and ``saved_tokens`` are sums over its whole subtree: of nodes without
    children, and of the words of each node's last text times its members but one.

    Null roles and texts count as empty, a null ``conv_id`` as an id of its own
    that is never the smallest of several. Repeated rows are turns of their own. No rows give no nodes.
    Other columns are not read. A conversation's turns are held together as 50 bytes each.
    """
    convs = staged(sequences(turns, conv_ids), "conversations")
    ends = convs.select("conv_id", _prefix(F.lit(""), F.col("turns")).alias("node"))
    longest = convs.agg(F.max(F.size("turns"))).first()[0] or 1

    merged = [F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.max("cut").alias("cut")]
    key = ["tree", "tries", "depth", "turns"]  # the trie's name also fixes its depth and the tries it lies in
    whole = convs.select(
        F.lit("").alias("tree"),
        F.array().cast("array<string>").alias("tries"),
        F.lit(0).alias("depth"),
        "turns",
        F.lit(1).cast("long").alias("n_convs"),
        "conv_id",
        F.lit(False).alias("cut"),
    )
    parts, cuts, height = whole.groupBy(*key).agg(*merged), [], 1 << (longest - 1).bit_length()
    while height > 1:
        height //= 2
        parts = staged(_halves(parts, height).groupBy(*key).agg(*merged), "halves")
        cuts.append(parts.where("cut").select("tree", "turns"))

    last = F.col("turns")[0]
    nodes = parts.select(_named(F.col("tree"), last).alias("node"), "tree", "tries", "depth", "conv_id", "n_convs", last["words"].alias("n_tokens"))
    children = nodes.groupBy(F.col("tree").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    own = [(F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_tokens")).alias("saved_tokens")]
    nodes = staged(nodes.select("*", *own), "nodes")
    return Trie(_grafted(nodes, cuts), ends)


def _halves(parts: DataFrame, height: int) -> DataFrame:
    """Each part cut after ``height`` turns; ``cut`` marks an upper half with something below it."""
    parts = parts.withColumns({"upper": F.slice("turns", 1, height), "lower": F.slice("turns", height + 1, height)})
    below = F.size("lower") > 0
    root = F.when(below, _prefix(F.col("tree"), F.col("upper")))
    parts = parts.withColumn("root", root)

    def half(tree: Column, tries: Column, depth: Column, turns: str, cut: Column) -> Column:
        return F.struct(tree.alias("tree"), tries.alias("tries"), depth.alias("depth"), F.col(turns).alias("turns"), cut.alias("cut"))

    upper = half(F.col("tree"), F.col("tries"), F.col("depth"), "upper", below)
    lower = half(F.col("root"), F.array_append("tries", F.col("root")), F.col("depth") + height, "lower", F.lit(False))
    both = F.when(below, F.array(upper, lower)).otherwise(F.array(upper))
    return parts.select("n_convs", "conv_id", F.inline(both))


def _grafted(nodes: DataFrame, cuts: list[DataFrame]) -> DataFrame:
    """``nodes`` with their sums taken over whole subtrees.

    Of two nodes, one below the other, exactly one cut lies between them that
    parted a trie holding both. So a node's total is its own share plus those of
    the lower tries at the cuts below it within each trie it lies in.
    """
    sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]
    lower = nodes.select(F.explode("tries").alias("root"), "n_leaves", "saved_tokens").groupBy("root").agg(*sums)
    start = F.struct(F.col("tree").alias("at"), F.array().cast("array<string>").alias("path"))

    def step(done: Column, turn: Column) -> Column:
        at = _named(done["at"], turn)
        return F.struct(at.alias("at"), F.array_append(done["path"], at).alias("path"))

    totals = nodes.select("node", "n_leaves", "saved_tokens")
    if cuts:
        above = cuts[0]
        for more in cuts[1:]:
            above = above.unionByName(more)
        above = above.select(F.aggregate("turns", start, step).alias("cut")).select(F.col("cut.at").alias("root"), "cut.path")
        grafts = above.join(lower, "root").select(F.explode("path").alias("node"), "n_leaves", "saved_tokens")
        totals = totals.unionByName(grafts)
    totals = totals.groupBy("node").agg(*sums)
    parents = nodes.select(F.col("node").alias("tree"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.drop("tries", "n_leaves", "saved_tokens")
        .join(totals, "node")
        .join(parents, "tree", "left")
        .withColumnRenamed("tree", "parent")
    )
