"""Sparse term counts of texts as dense vectors: weighting, sampling and batching."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Texts turned into vectors at once.
BATCH = 256


def batches(texts: pa.Array, count_terms: Callable[[bytes], np.ndarray]) -> Iterator[np.ndarray]:
    """``log(1 + count)`` matrices of up to ``BATCH`` texts; null counts as empty."""
    for start in range(0, len(texts), BATCH):
        part = texts.slice(start, BATCH).cast(pa.binary()).to_pylist()
        yield np.log1p(np.stack([count_terms(t or b"") for t in part]).astype(np.float32))


def labelled_sample(labelled: DataFrame, label: str, docs: DataFrame, most: int) -> DataFrame:
    """``doc_id, text`` and ``label`` for up to ``most`` ids of each label in ``labelled``.

    The ids with the smallest hashes are taken, so reruns agree. Only about twice as many as
    needed are sorted, however frequent a label is. Texts come from ``docs``; of several for one
    id, the smallest counts.
    """
    hashed = F.xxhash64("doc_id")
    sizes = labelled.groupBy(label).agg(F.approx_count_distinct("doc_id").alias("ids"))
    order = Window.partitionBy(label).orderBy(hashed, "doc_id")
    chosen = (
        labelled.select("doc_id", label)
        .where("doc_id is not null")
        .join(F.broadcast(sizes), label)
        .where((hashed / 2.0**64 + 0.5) * F.col("ids") < 2 * most + 100)
        .select("doc_id", label)
        .distinct()
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= most)
        .drop("place")
    )
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return found.groupBy("doc_id", label).agg(F.min("text").alias("text"))


def sample_matrix(
    sample: DataFrame, label: str, count_terms: Callable[[bytes], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Labels and term matrix of a bounded ``sample`` with ``text`` and ``label`` columns.

    The executors count; the caller gets half-precision vectors. Rows come in the order of
    their label and vector, so a model fitted on them doesn't depend on the partitions.
    """

    def vectors(texts: pa.Array) -> pa.Array:
        rows = [v.tobytes() for m in batches(texts, count_terms) for v in m.astype(np.float16)]
        return pa.array(rows, pa.binary())

    found = sample.select(F.col(label), F.arrow_udf(vectors, "binary")("text").alias("vector")).toArrow()
    rows = sorted(zip(found.column(0).to_pylist(), found.column(1).to_pylist()))
    matrix = [np.frombuffer(v, np.float16) for _, v in rows]
    return np.array([r[0] for r in rows]), np.array(matrix, np.float32)


def inverse_frequencies(matrix: np.ndarray) -> np.ndarray:
    """Smoothed inverse document frequencies; terms that no text has weigh nothing."""
    having = (matrix > 0).sum(axis=0)
    return np.where(having > 0, np.log((1 + len(matrix)) / (1 + having)) + 0.1, 0).astype(np.float32)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zero rows stay zero."""
    length = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(length > 0, length, 1)
