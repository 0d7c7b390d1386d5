"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but the last return the
columns of ``docs``. A stage's result is stored before the next one reads it, so a run that
loses executors repeats one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm import curriculum, near_duplicates, packing, quality_neighbours, quality_votes
from modelyard.workspace import checkpointed, job_dir, passing_tables, publish


def drop_by_votes(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the weighed quality rules find bad."""
    return quality_votes.keep_good_texts(docs)


def drop_by_neighbours(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that resemble those labelled as bad."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    labelled = spark.read.parquet(f"{data_dir}/documents.parquet")
    return quality_neighbours.keep_good_texts(docs, quality_neighbours.fit_neighbours(labels, labelled))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents to meet the source weights, in training order."""
    return curriculum.training_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 2,048 tokens."""
    return packing.pack_pieces(checkpointed(packing.encode_pieces(docs)))


STAGES = [
    ("quality rules", drop_by_votes),
    ("quality classifier", drop_by_neighbours),
    ("near duplicates", drop_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``data_dir``.

    Each stage's result is kept as a table of its own; what a stage wrote on the way goes.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = job_dir(spark, f"corpus/{name.replace(' ', '_')}", data_dir)
        with passing_tables(spark):
            docs = publish(stage(spark, docs, data_dir), folder, files=None)
    return docs
