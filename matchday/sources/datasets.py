"""Curated Parquet datasets: writing with an explicit save mode, telling a
complete dataset from a partial one, and finding the shared scratch folder."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

READ_BYTES = 16 << 20
_SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"


def prepare_session(spark: SparkSession) -> None:
    """Session settings that all jobs rely on: times are in UTC, and a task reads at most
    16 MB of files (or less, if the session asks for less).

    Events are sorted by id before their copies are combined and moved. An event takes some twenty
    times more memory there than in a Parquet file, so tasks with Spark's usual 128 MB would
    sort on disk as soon as a log is large enough to fill them.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", spark.conf.get(_SPLIT_SIZE).strip().lower()).groups()
    if int(number) << 10 * " kmgtp".index(unit or " ") > READ_BYTES:
        spark.conf.set(_SPLIT_SIZE, str(READ_BYTES))


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the cluster's shared checkpoint directory.

    The directory comes from ``spark.checkpoint.dir`` (or the context's
    checkpoint directory); it must be set, because a machine-local temporary
    folder is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder")
        # A single-machine session shares one disk, so a fresh local folder
        # is a valid shared folder; it becomes the session's checkpoint dir.
        root = tempfile.mkdtemp(prefix="matchday-")
        spark.sparkContext.setCheckpointDir(root)
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else root
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def write_dataset(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] | None = None,
    sort_by: Sequence[str] | None = None,
    gather: bool = True,
    compression: str = "zstd",
) -> None:
    """Write a Parquet dataset.

    ``mode`` is Spark's save mode; the default fails if the target exists, and
    ``overwrite`` replaces the dataset whole. ``partition_by`` lays the files
    out in folders per value, so readers filtering on those columns skip the
    rest; the rows of a folder are first brought together, so that the number
    of files follows the data and not the number of tasks. With ``gather=False`` rows
    are written where they are, which saves a shuffle if there are only a few folders. ``compression``
    names the Parquet codec; the default takes less space than Spark's own. ``sort_by`` asks for rows in that global order (a range shuffle), for
    readers that want time order.
    """
    if sort_by:
        df = df.orderBy(*sort_by)
    elif partition_by and gather:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def dataset_complete(spark: SparkSession, path: str) -> bool:
    """True when a dataset was committed whole.

    Spark's file committer moves task output into place at job commit and then
    writes ``_SUCCESS``; a folder without that marker holds a stopped write.
    """
    fs, p = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def dataset_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def stored_versions(spark: SparkSession, path: str, before: int | None = None, most: int | None = 2) -> list[int]:
    """The numbers of the folders ``version=...`` under ``path`` (older than ``before``), at most so many; all for None."""
    found: list[int] = []
    if dataset_exists(spark, path):
        fs, p = _fs_path(spark, path)
        for status in fs.listStatus(p):
            name, _, number = status.getPath().getName().partition("=")
            if name == "version" and (before is None or int(number) < before):
                found.append(int(number))
            if len(found) == most:
                break
    return found


def single_file(spark: SparkSession, path: str) -> tuple[str, str] | None:
    """The folder and the name of ``path`` if it is a file, None if it is a folder."""
    fs, p = _fs_path(spark, path)
    return (p.getParent().toString(), p.getName()) if fs.getFileStatus(p).isFile() else None


def read_dataset(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
