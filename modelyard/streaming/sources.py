"""Reading a stored table as a stream of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modelyard.sources.tables import TABLE_SCHEMAS, read_table, table_path


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Table ``name`` as a streaming DataFrame, new files becoming new micro-batches.

    Each micro-batch takes all files that are there, or at most ``files_per_batch``.

    A stream needs its schema up front: it is the stored schema, checked against the
    table's expected one. A table stored as a single file is watched through its
    folder with a file-name filter.
    """
    path = table_path(data_dir, name)
    schema = read_table(spark, path, TABLE_SCHEMAS.get(name)).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, path):
        folder, file_name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)
