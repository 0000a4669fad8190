"""Exact duplicates: documents whose texts are the same byte for byte."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per document with its group of equal texts:
    (``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``).

    Texts meet by a 128-bit content hash and are equal only if their bytes are:
    the rows of one hash are grouped by the text itself, so texts that merely
    collide fall into different groups. The smallest id of a group stays, or the largest with
    ``keep="largest"``.

    Copies are combined inside each task before the shuffle, so a text copied
    a billion times moves once per task; its documents then find their group
    in a join that adaptive execution can split.

    A null text counts as empty, and empty texts are copies of each other. Rows
    that repeat an id each give a row. No rows give no rows. Other columns of
    ``docs`` are not read.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("hash", F.unhex(F.md5("text")))
    best = F.min("id") if keep == "smallest" else F.max("id")
    groups = (
        rows.groupBy("hash", "text")
        .agg(best.alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    return (
        rows.select("id", "hash", F.sha2("text", 256).alias("text_sha256"))
        .join(groups, ["hash", "text_sha256"])
        .select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            (F.col("id") == F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )
