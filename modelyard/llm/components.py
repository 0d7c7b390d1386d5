"""Connected components of an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelyard.workspace import checkpointed

#: Groups that the edges of one node are dealt to.
SALTS = 64


def _state(edges: DataFrame) -> tuple:
    """A number pair that changes when the set of edges does."""
    row = edges.agg(
        F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    ).first()
    return tuple(row)


def _with_least(edges: DataFrame) -> DataFrame:
    """``edges`` with ``m``, the smallest neighbour ``v`` of each node ``u``.

    A node's edges are dealt to ``SALTS`` groups that are joined by themselves, so one with very
    many neighbours is not left to one task.
    """
    edges = edges.withColumn("salt", F.pmod(F.xxhash64("v"), F.lit(SALTS)))
    groups = edges.groupBy("u", "salt").agg(F.min("v").alias("m"))
    groups = groups.withColumn("m", F.min("m").over(Window.partitionBy("u")))
    return edges.join(groups, ["u", "salt"]).drop("salt")


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node next to it."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return _with_least(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    hung = F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v"))
    return _with_least(edges).select(hung.alias("u"), F.col("m").alias("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` (``u``, ``v``: long), roots left out.

    ``root`` is the smallest node reachable. Edge direction, repeated edges and self-loops
    don't matter; rows with a null end are ignored. Every round writes its edges to the
    shared folder, so no lineage grows and a lost executor costs one round at most.
    """
    edges = checkpointed(
        edges.where("u != v")
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .distinct()
    )
    before = _state(edges)
    while before[0]:
        edges = checkpointed(_small_star(_large_star(edges)))
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
