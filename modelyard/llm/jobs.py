"""Jobs over stored tables: each applies one operator of this subpackage to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.llm import (
    binary_packing, curriculum, language_centroids, licence_rules, near_duplicates, packing, quality_neighbours,
    quality_votes, section_tokens, source_terms, url_filter, vector_graph,
)
from modelyard.workspace import checkpointed


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _id_remainder(divisor: int):
    """A stable number from 0 for each ``doc_id``, to hold out a share of the documents."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def copies_by_sketch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingle sets agree to 85 % or more."""
    rule = near_duplicates.Rule(shingle_words=3, percent=85)
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), rule)


def languages_by_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from training."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", _id_remainder(4) == 2)
    model = language_centroids.fit_languages(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language_centroids.language(model, "text").alias("found"))
    return found.select(
        "doc_id", "held_out", F.coalesce("found.lang", F.lit("und")).alias("lang_pred"),
        "found.score", "found.rejected",
    )


def quality_by_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text measures, and whether the weighed votes of the quality rules keep a document."""
    docs = _table(spark, data_dir, "documents")
    measured = checkpointed(
        docs.select("doc_id", quality_votes.measures("text").alias("measured"))
        .withColumn("votes", quality_votes.votes("measured"))
    )
    return (
        measured.join(F.broadcast(quality_votes.quality_by_votes(measured)), "votes")
        .select("doc_id", "measured.*", "votes", "quality", quality_votes.unfit("measured").alias("base_failed"))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= quality_votes.KEEP_FROM))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "base_failed", "kept", "votes", "quality",
        )
    )


def quality_by_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned quality score of every document; a fifth of them is held out from training."""
    docs = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").where(_id_remainder(5) != 0)
    model = quality_neighbours.fit_neighbours(labels.select("doc_id", F.col("quality").alias("label")), docs)
    scored = docs.select(
        "doc_id", (_id_remainder(5) == 0).alias("held_out"),
        quality_neighbours.quality_score(model, "text").alias("score"),
    )
    good = F.col("score") >= quality_neighbours.GOOD_FROM
    return scored.withColumn("predicted", good.cast("int"))


def tokens_by_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many tokens each line of each document takes when the whole document is encoded."""
    return section_tokens.count_line_tokens(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    pieces = packing.encode_pieces(_table(spark, data_dir, "documents"))
    digests = checkpointed(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packing.pack_pieces(digests)


def urls_by_rules_and_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to leave out by their URL."""
    return url_filter.judge_urls(_table(spark, data_dir, "pages"), url_filter.labelled_urls(spark))


def neighbours_by_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return vector_graph.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def licences_by_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licence_rules.scan_licences(_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a training mix takes, and when it first comes."""
    placed = curriculum.place_documents(_table(spark, data_dir, "documents"))
    return placed.select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.size("positions")).alias("taken"),
        F.array_min("positions").alias("first_position"),
    ).orderBy(F.asc_nulls_last("first_position"), "doc_id")


def documents_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as sequences of power-of-two lengths, without padding."""
    pieces = binary_packing.pack_by_length(_table(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def terms_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each one apart."""
    return source_terms.source_divergence(_table(spark, data_dir, "documents"))
