"""Where jobs keep the tables they write.

Jobs write results, quarantined rows and stream checkpoints into the shared folder the
cluster names in ``spark.checkpoint.dir``; every executor can reach it and it survives
the loss of any one machine. Each job and input gets a folder of its own, so runs over
different inputs never mix.
"""

from __future__ import annotations

import hashlib
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Rows in a file of an intermediate table. Spark packs files into reading tasks by their bytes, with
#: a fixed cost for each; without a limit, rows that compress well come by the ten million in one task.
ROWS_PER_FILE = 100_000
#: Most bytes that a task reads of tables stored by ``checkpointed_finely``. Spark counts compressed
#: bytes; grouped scores take ten times as many in memory.
BYTES_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": 32 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
}
#: Rows of such a table for each partition of a shuffle.
ROWS_PER_PARTITION = 1_000_000

_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, read from the session."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            folder = current.rstrip("/").rsplit("/", 1)[0]
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder all executors share"
        )
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


def input_key(*sources: str) -> str:
    """A short stable name for a set of inputs, so each input gets its own output."""
    text = "\n".join(s.rstrip("/") for s in sources)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:16]


def job_dir(spark: SparkSession, job: str, *sources: str) -> str:
    """The folder one job keeps its outputs in for the given inputs."""
    return f"{shared_dir(spark)}/modelyard/{job}/{input_key(*sources)}"


def write_table(df: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the stored table.

    Reading back the written table cuts the lineage, so later actions and retries
    start from stored data instead of recomputing the plan. ``files`` folds small
    results into that many files.
    """
    out = df.coalesce(files) if files else df
    out.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpointed(df: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Materialise ``df`` as a table in the shared folder and cut its lineage.

    Writing a Parquet table costs one job, where ``DataFrame.checkpoint`` computes
    the plan once for its action and once more to save it. The table stays in the
    shared folder after the run, as later DataFrames may still read it, unless it is
    written inside ``passing_tables``. ``session`` reads it, by default that of ``df``.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/modelyard/intermediate/{uuid.uuid4().hex}"
    passing = _passing.get()
    if passing is not None:
        passing.append(path)
    df.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path)
    return (session or spark).read.parquet(path)


def checkpointed_finely(df: DataFrame) -> DataFrame:
    """``checkpointed``, but read in tasks so short that grouping or sorting takes little memory in each.

    The memory of a task then does not grow with the table. The stored table belongs to a session
    with settings of its own; ``checkpointed(result, spark)`` brings results back to the caller's.
    """
    spark = df.sparkSession
    finer = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if finer.conf.isModifiable(key):
            finer.conf.set(key, value)
    in_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key, most in BYTES_PER_TASK.items():
        finer.conf.set(key, min(most, in_bytes(spark.conf.get(key))))
    stored = checkpointed(df, finer)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    finer.conf.set("spark.sql.shuffle.partitions", max(partitions, math.ceil(stored.count() / ROWS_PER_PARTITION)))
    return stored


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``checkpointed`` writes inside, when the block ends.

    For jobs that store their result before they return it. It covers the calling thread.
    """
    paths: list[str] = []
    outer = _passing.set(paths)
    try:
        yield
    finally:
        _passing.reset(outer)
        for path in paths:
            fs, hpath = _filesystem(spark, path)
            fs.delete(hpath, True)


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    fs, hpath = _filesystem(spark, path)
    return bool(fs.exists(hpath))


def content_stamp(spark: SparkSession, path: str) -> str:
    """A short text that changes when the files of the table at ``path`` do."""
    fs, hpath = _filesystem(spark, path)
    files = []
    if fs.exists(hpath):
        found = fs.listFiles(hpath, True)
        while found.hasNext():
            status = found.next()
            files.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return input_key(*sorted(files))


def finished_versions(spark: SparkSession, folder: str) -> list[int]:
    """Version numbers under ``folder`` whose write completed (``v=<n>/_SUCCESS``)."""
    fs, hpath = _filesystem(spark, folder)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            done = status.getPath().suffix("/_SUCCESS")
            if fs.exists(done) and name[2:].isdigit():
                found.append(int(name[2:]))
    return sorted(found)


class VersionedTable:
    """A table replaced by writing whole new versions next to the old ones.

    Readers always see the newest completed version, so a writer that dies half way
    leaves the previous version in place, and re-running a write is harmless.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def current_version(self) -> int | None:
        versions = finished_versions(self.spark, self.folder)
        return versions[-1] if versions else None

    def read(self) -> DataFrame | None:
        version = self.current_version()
        if version is None:
            return None
        return self.spark.read.parquet(f"{self.folder}/v={version}")

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as the next version (or as ``version``) and return it."""
        if version is None:
            current = self.current_version()
            version = 0 if current is None else current + 1
        return write_table(df, f"{self.folder}/v={version}")


def publish(df: DataFrame, folder: str, files: int | None = 1) -> DataFrame:
    """Write a job's result as the next version of the table at ``folder``.

    Results are never overwritten in place, so a DataFrame returned by an earlier run
    keeps reading the version it was given.
    """
    table = VersionedTable(df.sparkSession, folder)
    current = table.current_version()
    version = 0 if current is None else current + 1
    return write_table(df, f"{table.folder}/v={version}", files)
