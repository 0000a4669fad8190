"""Near-duplicates: documents that share most of their word shingles.

b-bit MinHash proposes the links. Each document keeps 128 minima of its shingles'
hashes; documents that agree on a band of four become candidates, and the lowest
four bits of all minima, packed into 64 bytes, estimate how alike candidates are.
Links are then confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.staging import staged
from matchday.llm.words import STEP, Words, group_starts, mixed, shingle_sets, small_batches, text_bytes, whole_groups

HASHES, BAND_ROWS, BITS = 128, 4, 4
FACTORS = (mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
SHIFTS = (mixed(np.arange(1, HASHES + 1, dtype=np.uint64) * STEP) >> np.uint64(32)).astype(np.uint32)
BLOCK_DOCS = 1000
HELD_BYTES = 64 << 20
SLACK = 0.2  # over five standard errors of the estimate


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """128 minima for each shingle set; every set has a member."""
    items = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    out = np.empty((len(sets), HASHES), dtype=np.uint32)
    for i, (factor, shift) in enumerate(zip(FACTORS, SHIFTS, strict=True)):
        h = items * factor + shift
        out[:, i] = np.minimum.reduceat(h ^ (h >> np.uint32(15)), starts)
    return out


def packed_bits(mins: np.ndarray) -> np.ndarray:
    """The lowest four bits of each minimum, sixteen to a 64-bit number."""
    low = (mins & np.uint32(15)).astype(np.uint8)
    return np.ascontiguousarray(low[:, 0::2] << 4 | low[:, 1::2]).view(np.uint64)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The similarity of packed signatures: the share of equal minima, less
    those expected to agree in their low bits by chance."""
    x = a ^ b
    x |= x >> np.uint64(1)
    x |= x >> np.uint64(2)
    same = 1 - np.bitwise_count(x & np.uint64(0x1111111111111111)).sum(axis=1, dtype=np.int64) / HASHES
    return (same - 2.0**-BITS) / (1 - 2.0**-BITS)


def join_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Joins the groups of i and j; ``root`` leads each row to the first row of its group."""
    while len(i):
        a, b = root[i], root[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def candidate_groups(group: np.ndarray, bits: np.ndarray, least: float) -> np.ndarray:
    """The root of each row when rows of the same group (they come together)
    with an estimated similarity of ``least`` or more are joined. Every pair in
    a group is compared, unless it is joined already."""
    root = np.arange(len(group))
    starts = group_starts(group)
    sizes = np.diff(np.append(starts, len(group)))
    for at, size in zip(starts[sizes > 32], sizes[sizes > 32], strict=True):
        own, part = np.arange(size), bits[at : at + size]
        for step in range(1, size):
            i = np.flatnonzero(own[:-step] != own[step:])
            i = i[estimated_similarity(part[i], part[i + step]) >= least]
            join_roots(own, i, i + step)
        root[at : at + size] = own + at
    small = np.repeat(sizes <= 32, sizes)
    for step in range(1, 32):
        i = np.flatnonzero(small[:-step] & (group[:-step] == group[step:]) & (root[:-step] != root[step:]))
        i = i[estimated_similarity(bits[i], bits[i + step]) >= least]
        join_roots(root, i, i + step)
    return root


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The root of each set when those with 100 * intersection >= percent * union are joined."""
    sizes = np.array([len(s) for s in sets])
    of = np.repeat(np.arange(len(sets)), sizes)
    items = np.concatenate(sets)
    order = np.argsort(items, kind="stable")
    items, of = items[order], of[order]
    new = np.ones(len(items), dtype=bool)
    new[1:] = items[1:] != items[:-1]
    number = np.cumsum(new) - 1
    shared = np.bincount(number)[number] > 1
    of, number = of[shared], np.unique(number[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 4096
    cuts = np.searchsorted(number, np.arange(0, (number[-1] if len(number) else 0) + width + 1, width))
    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
        has = np.zeros((len(sets), width), dtype=np.float32)
        has[of[a:b], number[a:b] - k * width] = 1
        common += has @ has.T
    i, j = np.nonzero(np.triu((100 + percent) * common.astype(np.int64) >= percent * (sizes[:, None] + sizes), 1))
    root = np.arange(len(sets))
    join_roots(root, i, j)
    return root


def _links(roots: Callable[[pa.Table], np.ndarray]):
    """Joins the rows of each ``task`` and gives a row for each that is not the first of its group."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task", size=HELD_BYTES):
            root, node = roots(table), table.column("node").to_numpy()
            rest = np.flatnonzero(root != np.arange(len(root)))
            a, b = node[rest], node[root[rest]]
            yield pa.RecordBatch.from_pydict({"a": np.maximum(a, b), "b": np.minimum(a, b)})

    return link


def dealt_apart(totals: DataFrame, key: str) -> DataFrame:
    """``totals`` (one row per ``key``), no longer lying by ``key``. A join on it then shuffles
    both sides itself, and only such a join can split a key with very many rows over several tasks."""
    return totals.repartition(F.xxhash64(key))


def compared_in_blocks(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` (``node`` and others) with a ``task``, sorted by it, such that any two
    rows of a ``group`` share a task. A group of up to 1000 rows is one task; a larger one
    is cut into blocks, with a task for each two of them. Groups of one row go."""
    sizes = rows.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).cast("int").alias("blocks"), F.count(F.lit(1)).alias("members"))
    rows = rows.join(dealt_apart(sizes.where("members > 1").drop("members"), group), group)
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    rows = rows.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    task = F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other"))
    return rows.select(task.alias("task"), *(c for c in rows.columns if c not in (group, "blocks", "block", "other")))


def around_the_first(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` (``node``, ``group``, which is the smallest node in it) with a ``task``.
    A group of up to 1000 rows is one task. A larger one is dealt to several, and its
    first node goes to all of them."""
    blocks = F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).cast("int").alias("blocks")
    sizes = rows.groupBy(group).agg(blocks)
    firsts = sizes.select(group, F.col(group).alias("node"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    others = rows.where(F.col("node") != F.col(group)).join(dealt_apart(sizes, group), group)
    others = others.select(group, "node", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"))
    return firsts.unionByName(others).select(F.xxhash64(group, "block").alias("task"), "node")


def across_clusters(rows: DataFrame, group: str, clusters: DataFrame) -> DataFrame:
    """``rows`` of groups that :func:`around_the_first` dealt to several tasks, with a ``task``, such that
    any two rows share one, unless both are in the largest of the group's ``clusters``
    (``node``, ``component``). So a group moves few rows more than once if most of it is one cluster."""
    own = rows.join(clusters.withColumnRenamed("component", "cluster"), "node", "left").withColumn("cluster", F.coalesce("cluster", "node"))
    sizes = own.groupBy(group, "cluster").agg(F.count(F.lit(1)).alias("members"))
    sizes = sizes.groupBy(group).agg(F.sum("members").alias("members"), F.max(F.struct("members", "cluster")).alias("main"))
    sizes = sizes.where((F.col("members") > BLOCK_DOCS) & (F.col("members") > F.col("main.members")))
    blocks = lambda members: F.ceil(members / BLOCK_DOCS).cast("int")
    sizes = sizes.select(group, F.col("main.cluster").alias("main"), blocks(F.col("members") - F.col("main.members")).alias("rest_blocks"), blocks(F.col("main.members")).alias("main_blocks"))
    own = own.join(dealt_apart(sizes, group), group)
    in_main, dealt = F.col("cluster") == F.col("main"), lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    block = F.when(in_main, F.col("rest_blocks") + dealt("main_blocks")).otherwise(dealt("rest_blocks"))
    others = F.col("rest_blocks") + F.when(in_main, 0).otherwise(F.col("main_blocks")) - 1
    own = own.select(group, "node", block.alias("block"), F.explode(F.sequence(F.lit(0), others)).alias("other"))
    return own.select(F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")).alias("task"), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node in ``links`` (``a``, ``b``):
    the smallest node that can be reached from it.

    Each round ties the neighbours of a node to the smallest of them, first
    the larger and then the smaller ones, until nothing changes; the number of
    rounds grows with the logarithm of the longest path. Each round is stored
    in the shared folder, so lineage stays short.
    """
    links = staged(links.where("a > b").distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = both.where("b > a").join(dealt_apart(least, "a"), "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(dealt_apart(least, "a"), "a").select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
        links = staged(small.select("link.*").where("a > b").distinct(), "links")
        before, state = state, links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: (``id_col``, ``n_shingles``, ``component_id``, ``kept``).

    A-Z count as a-z, and words are runs of characters other than ASCII white space. A
    document's set holds its different runs of ``shingle_words`` words, or its
    whole sequence if it has fewer. Two documents are linked if their sets'
    intersection is ``percent`` of their union or more, at least 80. ``component_id`` is the
    smallest id that links lead to, and the document with that id is ``kept``.

    Documents with equal sets are represented by one. The others meet in the buckets of
    32 bands, where a link at 80 percent is missed with a probability of
    5e-8. In a bucket, signatures are compared in blocks of bounded size and only as many
    candidate links are made as tie its documents together, so a group of near copies grows
    no faster than its members. The tied documents' full sets then decide the links. Up to 1000
    are compared with each other. A larger group is first dealt to blocks that all hold its first document,
    which ties most near copies together; only documents left outside of the largest
    cluster are compared with all others.

    Null texts and texts without words have no set and no links. Ids are
    integers. Rows that share an id are one document to all others. No rows
    give no rows. Other columns are not read.
    """
    if percent < 80:
        raise ValueError(f"the bands would miss links at {percent} percent; 80 or more are found")
    rows = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            sets = shingle_sets(Words(text_bytes(batch.column("text")), lower=True), shingle_words)
            filled = np.flatnonzero([len(s) for s in sets])
            same, bits, bands = ([None] * len(sets) for _ in range(3))
            if len(filled):
                mins = minima([sets[i] for i in filled])
                keys = np.zeros((len(filled), HASHES // BAND_ROWS), dtype=np.uint64) + np.arange(HASHES // BAND_ROWS, dtype=np.uint64)
                for k in range(BAND_ROWS):
                    keys = mixed(keys * STEP + mins[:, k::BAND_ROWS])
                for i, b, k in zip(filled, packed_bits(mins), keys.view(np.int64), strict=True):
                    same[i], bits[i], bands[i] = blake2b(sets[i].tobytes(), digest_size=16).digest(), b.tobytes(), k
            columns = [batch.column("node"), pa.array([len(s) for s in sets], pa.int64()), pa.array(same, pa.binary()), pa.array(bits, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["node", "n_shingles", "same", "bits", "bands"])

    sketches = staged(rows.mapInArrow(sketch, "node long, n_shingles long, same binary, bits binary, bands array<long>"), "sketches")
    classes = staged(sketches.where("same is not null").groupBy("same").agg(F.min("node").alias("node"), F.first("bits").alias("bits"), F.first("bands").alias("bands")), "classes")

    least = percent / 100 - SLACK
    alike = lambda t: candidate_groups(t.column("task").to_numpy(), _signatures(t), least)
    buckets = compared_in_blocks(classes.select("node", F.explode("bands").alias("band")), "band")
    buckets = buckets.join(classes.select("node", "bits"), "node").repartition("task").sortWithinPartitions("task", "node")
    close = connected_components(buckets.mapInArrow(_links(alike), "a long, b long"))

    def confirmed(table: pa.Table) -> np.ndarray:
        texts = (text_bytes(b.column("text")) for b in small_batches(iter(table.to_batches())))
        sets = [s for t in texts for s in shingle_sets(Words(t, lower=True), shingle_words)]
        cuts = np.append(group_starts(table.column("task").to_numpy()), len(sets))
        return np.concatenate([a + linked_groups(sets[a:b], percent) for a, b in zip(cuts, cuts[1:], strict=False)])

    # The texts are dealt by id at every size, also where the close documents would fit into a broadcast.
    texts = staged(close.hint("merge").join(rows, "node").select("node", "text"), "texts")

    def links(tasks: DataFrame) -> DataFrame:
        compared = tasks.hint("merge").join(texts, "node").repartition("task").sortWithinPartitions("task", "node")
        return compared.mapInArrow(_links(confirmed), "a long, b long")

    clusters = connected_components(links(around_the_first(close, "component")))
    known = clusters.select(F.col("node").alias("a"), F.col("component").alias("b"))
    components = connected_components(known.unionByName(links(across_clusters(close, "component", clusters))))

    classes = classes.select("same", F.col("node").alias("first")).join(components.withColumnRenamed("node", "first"), "first", "left")
    found = sketches.select("node", "n_shingles", "same").join(classes, "same", "left")
    component = F.coalesce("component", "first", "node")
    return found.select(F.col("node").alias(id_col), "n_shingles", component.alias("component_id"), (F.col("node") == component).alias("kept"))


def _signatures(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("bits").to_pylist()), dtype=np.uint64).reshape(table.num_rows, -1)
