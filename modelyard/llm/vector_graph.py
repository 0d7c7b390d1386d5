"""Approximate nearest neighbours by inner product, on robust-pruned directed graphs.

Vectors are dealt over shards of bounded size and of similar lengths. In each shard a graph grows in batches: greedy
searches from the centre and some random vectors propose neighbours, and pruning drops a neighbour that lies closer to
a kept one than to the vector itself, by a relaxed margin, which leaves edges in all directions.
A beam search then takes each query through every shard.

One more coordinate gives all vectors of a shard the same length, so the largest inner product is
also the smallest distance. All is in double precision, and pruning measures from the vector
itself, so that distances within a group of almost equal vectors still differ. Equal vectors are one
node that knows its smallest ids.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.workspace import checkpointed

#: Vectors in a shard, on average, and queries searched by one task.
SHARD_VECTORS = 16_000
QUERY_BLOCK = 4_000
#: Searches that run side by side, and vectors whose edges are pruned at once.
BATCH = 512
PRUNED = 2_048
#: Vectors from which each search starts: a group around one point has few edges that leave it.
STARTS = 128
#: Lengths in a shard differ by this factor at most, so that a long vector can't flatten the others.
LENGTH_FACTOR = 2.0


@dataclass(frozen=True)
class GraphShape:
    """Edges per vector, beam widths while building and searching, and the pruning margin."""

    edges: int = 32
    build_beam: int = 64
    search_beam: int = 320
    margin: float = 1.2


def beam_search(
    vectors: np.ndarray, edges: np.ndarray, starts: np.ndarray, queries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` best vectors found for each query, and their inner products, best first.

    A search expands the best vector not yet expanded until all of its beam is. Places that
    stay empty have index -1 and product -inf.
    """
    rows = np.arange(len(queries))
    found = np.full((len(queries), beam), -1, np.int64)
    score = np.full((len(queries), beam), -np.inf)
    expanded = np.ones((len(queries), beam), bool)
    seen = np.zeros((len(queries), len(vectors)), bool)
    product = queries @ vectors[starts].T
    first = np.argsort(-product, axis=1, kind="stable")[:, :beam]
    found[:, : first.shape[1]], expanded[:, : first.shape[1]] = starts[first], False
    score[:, : first.shape[1]] = np.take_along_axis(product, first, axis=1)
    seen[:, starts] = True
    while len(rows):
        best = (~expanded[rows]).argmax(axis=1)
        expanded[rows, best] = True
        near = edges[found[rows, best]]
        fresh = (near >= 0) & ~seen[rows[:, None], near]
        row, column = np.nonzero(fresh)
        node, query = near[row, column], rows[row]
        seen[query, node] = True
        product = np.full(near.shape, -np.inf)
        product[row, column] = np.einsum("ij,ij->i", vectors[node], queries[query])
        all_scores = np.concatenate((score[rows], product), axis=1)
        order = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
        score[rows] = np.take_along_axis(all_scores, order, axis=1)
        found[rows] = np.take_along_axis(np.concatenate((found[rows], near), axis=1), order, axis=1)
        done = np.concatenate((expanded[rows], ~fresh), axis=1)
        expanded[rows] = np.take_along_axis(done, order, axis=1)
        rows = rows[~expanded[rows].all(axis=1)]
    return np.where(np.isfinite(score), found, -1), score


def prune(vectors: np.ndarray, owners: np.ndarray, near: np.ndarray, shape: GraphShape) -> np.ndarray:
    """Up to ``edges`` diverse neighbours for each owner, out of its candidates ``near``."""
    if len(owners) > PRUNED:
        parts = range(0, len(owners), PRUNED)
        return np.concatenate([prune(vectors, owners[i : i + PRUNED], near[i : i + PRUNED], shape) for i in parts])
    near = np.where(near == owners[:, None], -1, near)
    away = vectors[near] - vectors[owners][:, None]
    square = np.einsum("ijd,ijd->ij", away, away)
    gap = np.where(near >= 0, square, np.inf)
    order = np.argsort(gap, axis=1, kind="stable")
    near, gap, square = (np.take_along_axis(x, order, axis=1) for x in (near, gap, square))
    away = np.take_along_axis(away, order[:, :, None], axis=1)
    between = square[:, :, None] + square[:, None] - 2 * (away @ away.transpose(0, 2, 1))
    open_, kept = near >= 0, np.zeros(near.shape, bool)
    for j in range(near.shape[1]):
        take = open_[:, j] & (kept.sum(axis=1) < shape.edges)
        kept[:, j] = take
        open_ &= ~(take[:, None] & (shape.margin**2 * between[:, j] <= gap))
    first = np.argsort(~kept, axis=1, kind="stable")[:, : shape.edges]
    chosen = np.where(np.take_along_axis(kept, first, axis=1), np.take_along_axis(near, first, axis=1), -1)
    return np.pad(chosen, ((0, 0), (0, shape.edges - chosen.shape[1])), constant_values=-1)


def build_graph(vectors: np.ndarray, shape: GraphShape) -> tuple[np.ndarray, np.ndarray]:
    """Edges (-1: none) and starting points of a graph over unit ``vectors`` without equal rows."""
    count = len(vectors)
    edges = np.full((count, shape.edges), -1, np.int64)
    entry = int((vectors @ vectors.mean(axis=0)).argmax())
    order = np.random.default_rng(5).permutation(count)
    order = np.concatenate(([entry], order[order != entry]))
    built = 1
    while built < count:
        new = order[built : built + min(BATCH, max(built // 2, 1))]
        near = beam_search(vectors, edges, order[: min(built, STARTS)], vectors[new], shape.build_beam)[0]
        edges[new] = prune(vectors, new, near, shape)
        source, target = np.repeat(new, shape.edges), edges[new].ravel()
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.lexsort((-np.einsum("ij,ij->i", vectors[source], vectors[target]), target))
        source, target = source[by_target], target[by_target]
        owners, start, size = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(start, size)
        near_enough = place < shape.edges
        back = np.full((len(owners), shape.edges), -1, np.int64)
        back[np.repeat(np.arange(len(owners)), size)[near_enough], place[near_enough]] = source[near_enough]
        edges[owners] = prune(vectors, owners, np.concatenate((edges[owners], back), axis=1), shape)
        built += len(new)
    return edges, order[:STARTS]


def same_length(vectors: np.ndarray) -> np.ndarray:
    """``vectors`` scaled into the unit ball, with one more coordinate to reach length 1."""
    squares = np.einsum("ij,ij->i", vectors, vectors)
    longest = squares.max()
    last = np.sqrt(np.maximum(1 - squares / longest, 0))
    return np.column_stack((vectors / np.sqrt(longest), last))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return np.stack(column.to_numpy())


def _usable(vector: str) -> Column:
    """Whether a vector has only finite components, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _dealt(nodes: DataFrame) -> tuple[DataFrame, int]:
    """``shard, node, vector``, and the number of shards; a shard has vectors of similar lengths."""
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    band = F.coalesce(F.round(F.log(LENGTH_FACTOR, length)), F.lit(0.0))
    sized, shards, places = nodes.withColumn("band", band), 0, []
    for row in sized.groupBy("band").count().orderBy("band").collect():
        own = math.ceil(row["count"] / SHARD_VECTORS)
        places += [F.lit(row.band), F.struct(F.lit(shards).alias("first"), F.lit(own).alias("own"))]
        shards += own
    if not places:
        return nodes.select(F.lit(0).cast("long").alias("shard"), "node", "vector"), 1
    place = F.element_at(F.create_map(*places), F.col("band"))
    shard = place["first"] + F.pmod(F.xxhash64("node"), place["own"])
    return sized.select(shard.cast("long").alias("shard"), "node", "vector"), shards


def _index(dealt: DataFrame, shape: GraphShape) -> DataFrame:
    """One row for each shard: its nodes, vectors, edges and starting points."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        vectors = _matrix(table.column("vector"))
        edges, starts = build_graph(same_length(vectors), shape)
        return pa.table({
            "shard": table.column("shard")[:1],
            "nodes": pa.array([table.column("node").to_numpy().tobytes()], pa.binary()),
            "vectors": pa.array([vectors.tobytes()], pa.binary()),
            "edges": pa.array([edges.astype(np.int32).tobytes()], pa.binary()),
            "starts": pa.array([starts.astype(np.int64).tobytes()], pa.binary()),
        })

    return dealt.groupBy("shard").applyInArrow(
        build, "shard long, nodes binary, vectors binary, edges binary, starts binary"
    )


def nearest(vectors: DataFrame, queries: Column, k: int = 20, shape: GraphShape = GraphShape()) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each query row.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` is a condition on its rows. Each
    query is compared with every other row: the largest inner product first, in double
    precision, ties to the smaller ``vec_id``. Rows take no part if their id or vector is null,
    their vector is zero or has a null or non-finite component, or its size differs from the
    most frequent one. Rows that repeat both id and vector count once.
    """
    usable = vectors.where(_usable("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
        queries.alias("is_query"),
    )
    sizes = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    usable = usable.where(F.size("vector") == (sizes["size"] if sizes else 0)).distinct()
    smallest = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    nodes = checkpointed(
        usable.withColumn("place", smallest)
        .where(F.col("place") <= k + 1)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    asked = checkpointed(
        usable.where("is_query").join(nodes, "vector").select(F.col("vec_id").alias("query_id"), "node")
    )
    dealt, shards = _dealt(nodes)
    wanted = asked.select("node").distinct()
    blocks = max(1, math.ceil(wanted.count() / QUERY_BLOCK))
    index = checkpointed(_index(dealt, shape))

    def search(key: tuple, shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return pa.table({c: pa.array([], t) for c, t in (("query", pa.int64()), ("node", pa.int64()), ("score", pa.float64()))})
        ids, edges, starts = (
            np.frombuffer(shard.column(c)[0].as_py(), t)
            for c, t in (("nodes", np.int64), ("edges", np.int32), ("starts", np.int64))
        )
        own = np.frombuffer(shard.column("vectors")[0].as_py(), np.float64).reshape(len(ids), -1)
        level, edges = same_length(own), edges.reshape(len(ids), -1).astype(np.int64)
        query_ids, asked_for = block.column("node").to_numpy(), _matrix(block.column("vector"))
        out = []
        for start in range(0, len(query_ids), BATCH):
            part = asked_for[start : start + BATCH]
            unit = part / np.linalg.norm(part, axis=1, keepdims=True)
            flat = np.column_stack((unit, np.zeros(len(part))))
            found = beam_search(level, edges, starts, flat, max(shape.search_beam, k + 1))[0][:, : k + 10]
            row, column = np.nonzero(found >= 0)
            node = found[row, column]
            out.append((query_ids[start + row], ids[node], np.einsum("ij,ij->i", own[node], part[row])))
        query, node, score = map(np.concatenate, zip(*out))
        return pa.table({"query": query, "node": node, "score": score})

    spread = (
        nodes.join(wanted, "node", "left_semi")
        .select("node", "vector", F.pmod(F.xxhash64("node"), F.lit(blocks)).alias("block"))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>")))
    )
    copies = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")))
    found = (
        copies.groupBy("shard", "block")
        .cogroup(spread.groupBy("shard", "block"))
        .applyInArrow(search, "query long, node long, score double")
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    expanded = (
        found.withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= k + 1)
        .join(nodes.select("node", "ids"), "node")
        .select("query", "score", F.explode("ids").alias("vec_id"))
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    lists = (
        expanded.withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= k + 1)
        .groupBy("query")
        .agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("near"))
    )
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (
        asked.join(lists, F.col("node") == F.col("query"))
        .select("query_id", F.posexplode(others).alias("rank", "hit"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", "hit.score")
    )
