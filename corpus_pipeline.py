"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept: bad texts go, then
exact copies, then near copies, then passages that appeared before, and what is
left is tokenized and packed. Every stage is stored as Parquet in the
shared folder (``spark.checkpoint.dir``) and read back by the next, so a lost
executor costs part of one stage at most.

Rows are told apart by ``row_id``, which the first stage adds, and not by
``doc_id``, which may be null or repeated. Of several copies the one with the smallest
``doc_id`` stays; rows without one come last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm import exact_dedup, near_dedup, packing, quality, substring_dedup
from matchday.llm.queries import GOOD, fold, table, tokenizer_path
from matchday.llm.staging import staged


ROW = "row_id"


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_id``. If they come without one they are stored with it,
    as the numbers could differ if they were computed twice."""
    return docs if ROW in docs.columns else staged(docs.withColumn(ROW, F.monotonically_increasing_id()), "rows")


def place() -> Column:
    """The order of documents: by ``doc_id``, then those without one, each with a number of its own."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(1 << 62) + F.col(ROW))


def first_of_each(rows: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """The first row of each group; ``groups`` has the group of every ``row_id``."""
    places = rows.select(ROW, place().alias("place")).join(groups.select(ROW, group), ROW)
    firsts = places.groupBy(group).agg(F.min(F.struct("place", ROW)).alias("first"))
    return rows.join(firsts.select(f"first.{ROW}"), ROW, "left_semi")


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has such a column."""
    while name in docs.columns:
        name += "_"
    return name


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on ``labels``, does not reject,
    with a ``row_id``; a column of that name is replaced. Null texts count as empty, repeated rows are scored alike."""
    labels = table(spark, sf_dir, "labels").where(fold("doc_id", 3) != 1)
    own = free_name(docs, "score")
    scored = quality.score_quality(docs.withColumnRenamed("score", own), labels).where(F.col("score") >= GOOD)
    kept = scored.drop("score").withColumnRenamed(own, "score") if own != "score" else scored
    return kept.select(*docs.columns).withColumn(ROW, F.monotonically_increasing_id())


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts; null and empty texts are equal."""
    rows = numbered(docs)
    return first_of_each(rows, exact_dedup.exact_groups(rows, id_col=ROW), "keep_id").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates (five-word shingles, similarity 0.8). Texts without words all stay."""
    rows = numbered(docs)
    return first_of_each(rows, near_dedup.near_duplicates(rows, id_col=ROW), "component_id").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 20 words or more that appeared before. A null
    text stays as it is, a text of nothing else becomes empty."""
    order = free_name(docs, "place")
    left = substring_dedup.remove_repeated_passages(numbered(docs).withColumn(order, place()), id_col=order)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(*docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every piece of every document, and its place in the training sequences."""
    rows = numbered(docs).select(F.struct("doc_id", ROW).alias("document"), "text")
    pieces = packing.token_pieces(rows, tokenizer_path(), id_col="document")
    return packing.pack(pieces.select("document.*", *pieces.columns[1:]), [ROW, "piece"])


STAGES = [
    ("quality", keep_good_texts),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("repeated_passages", drop_repeated_passages),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; returns the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name)
    return docs
