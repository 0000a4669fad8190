"""How the word use of each source differs from its language and from other sources.

Tasks count terms with Arrow's own functions and send partial counts. The
summed counts are dealt in shards of terms that hold a bounded number of cells; a
shard is a matrix of sources by terms, from which the distances of all its sources follow at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.staging import staged
from matchday.llm.words import small_batches

NO_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
COUNTS = "lang string, source string, term string, n long, docs long"
SCALE = 1_000_000_000
CELLS = 1 << 21


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch, how often each term occurs in each source, and in how many documents."""
    for batch in small_batches(batches):
        parts = pc.split_pattern_regex(pc.ascii_lower(batch.column("text")), NO_TERM)
        docs, words = pc.list_parent_indices(parts), pc.list_flatten(parts).dictionary_encode()
        found = pa.table({"doc": docs, "word": words.indices}).filter(pc.not_equal(words.dictionary, "").take(words.indices))
        each = found.group_by(["doc", "word"]).aggregate([([], "count_all")]).combine_chunks()
        doc = each["doc"].combine_chunks()
        for name in ("lang", "source"):
            each = each.append_column(name, batch.column(name).take(doc))
        sums = each.group_by(["lang", "source", "word"]).aggregate([("count_all", "sum"), ([], "count_all")])
        columns = [sums["lang"], sums["source"], words.dictionary.take(sums["word"].combine_chunks()), sums["count_all_sum"], sums["count_all"]]
        yield from pa.table(columns, ["lang", "source", "term", "n", "docs"]).combine_chunks().to_batches()


def term_counts(docs: DataFrame) -> DataFrame:
    """(``lang``, ``source``, ``term``, ``n``, ``docs``): occurrences of each term, and
    documents with it. Terms are runs of letters and characters beyond ASCII, with A-Z read as a-z."""
    return docs.mapInArrow(_counted, COUNTS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: Column | str, total: str, weight: int) -> Column:
    """The smoothed share of a term in whole billionths, from 1 on, computed exactly."""
    part = (F.col(count) if isinstance(count, str) else count).cast("decimal(20,0)") + F.lit(weight)
    whole = F.col(total).cast("decimal(20,0)") + F.lit(weight).cast("decimal(5,0)") * F.col("n_terms").cast("decimal(14,0)")
    return F.call_function("div", part * F.lit(SCALE), whole) + 1


def _distances(table: pa.Table) -> pa.Table:
    """The summed differences between every two sources over the terms of one shard.
    Rows without a term give a source's share of the terms it lacks."""
    sources, terms = (table[c].combine_chunks().dictionary_encode() for c in ("source", "term"))
    share, row = table["share"].to_numpy(), sources.indices.to_numpy()
    known = terms.indices.is_valid().to_numpy(zero_copy_only=False)
    cells = np.zeros((len(sources.dictionary), len(terms.dictionary)), dtype=np.int64)
    cells[row[~known]] = share[~known, None]
    cells[row[known], terms.indices.drop_null().to_numpy()] = share[known]
    order = pc.sort_indices(sources.dictionary)  # so that all shards name a pair alike
    cells, names = cells[order.to_numpy()], sources.dictionary.take(order)
    first, second = np.triu_indices(len(cells), 1)
    sums = [np.abs(cells[i + 1 :] - cells[i]).sum(axis=1) for i in range(len(cells))]
    lang = pa.repeat(table["lang"][0], len(first))
    return pa.table([lang, names.take(pa.array(first)), names.take(pa.array(second)), pa.array(np.concatenate(sums), pa.int64())], ["lang", "source", "item", "value"])


def audit_sources(docs: DataFrame, min_docs: int = 30, weight: int = 5, top: int = 50, cells: int = CELLS) -> DataFrame:
    """(``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``) for every source of every language in ``docs``.

    Compared are shares of the terms that at least ``min_docs`` documents of the
    language contain, smoothed by ``weight`` occurrences and given in billionths. Part ``pair``
    has the distance to each other source of the language (the sum of all
    differences), part ``term`` the ``top`` terms that the source uses more than its language as a whole.
    Ranks go from the largest value down, then by name.

    Null texts, languages and sources count as empty ones. A source without terms has its
    distances but no terms; a language without common terms has distances of 0. Repeated
    rows count each time. No rows give no rows. Other columns are not read.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = staged(term_counts(docs), "term_counts")
    common = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n")).where(F.col("docs") >= min_docs)
    kept = staged(counts.drop("docs").join(common.drop("docs"), ["lang", "term"]), "common_terms")

    none = F.lit(0).cast("long")
    langs = kept.select("lang", "term", "lang_n").distinct().groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = sources.fillna(0, ["total", "n_terms", "lang_total"])
    per_lang = sources.groupBy("lang").agg(F.count(F.lit(1)).alias("n_sources"))
    shards = F.greatest(F.lit(1), F.ceil(F.col("n_terms") * F.col("n_sources") / cells)).cast("int")
    sources = staged(sources.join(per_lang, "lang").withColumn("shards", shards), "sources")

    shares = kept.join(sources, ["lang", "source"]).withColumns({"share": _share("n", "total", weight), "usual": _share("lang_n", "lang_total", weight)})
    more = shares.where("share > usual").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))

    shard = F.pmod(F.xxhash64("term"), F.col("shards")).cast("int")
    filled = shares.select("lang", shard.alias("shard"), "source", "term", "share")
    absent = F.when(F.col("n_terms") > 0, _share(none, "total", weight)).otherwise(none)
    each = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    bases = sources.select("lang", each.alias("shard"), "source", F.lit(None).cast("string").alias("term"), absent.alias("share"))
    distances = filled.unionByName(bases).groupBy("lang", "shard").applyInArrow(_distances, "lang string, source string, item string, value long")
    distances = distances.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))
    pairs = distances.select("lang", "value", F.inline(both)).select("lang", "source", F.lit("pair").alias("part"), "item", "value")

    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", order).unionByName(more.withColumn("rank", order).where(F.col("rank") <= top))
