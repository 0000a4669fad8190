"""Reports over a folder of Parquet tables (``documents``, ``labels``,
``embeddings``): each runs one operator of this package over a whole table and
gives its result as numbers and digests that two runs can be compared by."""

from __future__ import annotations

import os

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm import (
    bpe,
    chat,
    divergence,
    exact_dedup,
    language,
    licenses,
    near_dedup,
    packing,
    prefix_trie,
    quality,
    rank_tokens,
    substring_dedup,
    topk,
)

TOKENIZER = "byte_bpe_50k.json"
RANKS = "byte_bpe_multi_50k.tiktoken"
IDS_IN_A_RUN = 1 << 16
GOOD = 0.5


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def fold(id_col: str, folds: int) -> Column:
    """A fixed division of documents into folds by their id."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def chat_digests(turns: DataFrame) -> DataFrame:
    """What the parser reads back from each formatted conversation, and what its loss mask covers."""
    joined = lambda parts: F.array_join(parts, "")
    rows = chat.format_conversations(turns).select("conv_id", "formatted", "segments", chat.parse_turns(F.col("formatted")).alias("turns"))
    told = joined(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    trained = F.filter("segments", lambda s: s["trained"])
    rows = rows.withColumn("loss", joined(F.transform(trained, lambda s: chat.unescape_text(s["text"]))))
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    return packed_digests(table(spark, folder, "documents"))


def packed_digests(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, tokenizer_path()).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, ["doc_id", "piece"])


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token ids and the text they decode to, as digests."""
    ids = bpe.encode_texts(table(spark, folder, "documents"), tokenizer_path())
    return bpe.decode_ids(ids, tokenizer_path()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def licence_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in each document; the base columns are about the basic phrases."""
    found = licenses.scan_licences(table(spark, folder, "documents"))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(places)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        labels(F.col("phrases.label")).alias("base_labels"),
        labels(F.concat("phrases.label", "notices.label")).alias("labels"),
        F.coalesce(F.array_max(F.concat("phrases.score", "notices.score")), F.lit(0.0)).alias("score"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality; a third of the labels is held out of training."""
    labels = table(spark, folder, "labels").where(fold("doc_id", 3) != 1)
    scored = quality.score_quality(table(spark, folder, "documents").select("doc_id", "text"), labels)
    return scored.select(
        "doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language; a fifth of the documents is held out of learning."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = language.identify_languages(docs, learn_from=fold("doc_id", 5) != 0)
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score", "lang_shares")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of equal texts; the newest document (the largest id) stays."""
    return exact_dedup.exact_groups(table(spark, folder, "documents"), keep="largest")


def text_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 20 words that appeared before."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    left = substring_dedup.remove_repeated_passages(docs)
    words = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), "[\\x20\\x09-\\x0D]+", " "), F.lit(" "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return topk.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near-duplicates, on four-word shingles."""
    return near_dedup.near_duplicates(table(spark, folder, "documents"), shingle_words=4)


def trie_digests(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations; the ids of those that end at a node as a digest."""
    trie = prefix_trie.prefix_trie(turns, conv_ids)
    nothing = F.sha2(F.lit(""), 256)
    nodes = trie.nodes.join(id_digests(trie.ends), "node", "left")
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256")
    )


def id_digests(ends: DataFrame) -> DataFrame:
    """(``node``, ``ends_sha256``): the digest of each node's ascending ``conv_id``, joined by
    commas. Ids are sorted in runs of bounded size; a digest reads its runs one by one."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, sha256()
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if row["node"] != node:
                    if node is not None:
                        done.append((node, digest.hexdigest()))
                    node, digest = row["node"], sha256()
                else:
                    digest.update(b",")
                digest.update(row["ids"].encode())
            if done:
                yield pa.RecordBatch.from_pydict(dict(zip(("node", "ends_sha256"), map(list, zip(*done, strict=True)), strict=True)))
        if node is not None:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})

    runs = ends.groupBy("node", F.floor(F.col("conv_id") / IDS_IN_A_RUN).alias("run")).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    runs = runs.select("node", "run", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
    return runs.repartition("node").sortWithinPartitions("node", "run").select("node", "ids").mapInArrow(digests, "node string, ends_sha256 string")


def rank_encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token ids by merge ranks and the bytes they decode to, as digests."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    ids = rank_tokens.encode_texts(table(spark, folder, "documents"), ranks)
    return rank_tokens.decode_ids(ids, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that mark each one."""
    return divergence.audit_sources(table(spark, folder, "documents"))
