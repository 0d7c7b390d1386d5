"""Text quality by a vote of the most similar labelled texts.

Labelled texts become TF-IDF vectors of hashed byte trigrams and terms for words said twice
in a row, reduced to a latent space by a truncated singular value decomposition. Their number is
bounded, so every task holds them all, and each text is compared with each of them, in
blocks. Its nearest neighbours vote with their similarity as weight.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.term_vectors import batches, inverse_frequencies, labelled_sample, sample_matrix, unit_rows
from modelyard.llm.text_arrays import byte_ngram_counts, word_hashes

BUCKETS = 4_096
#: Terms that all count the words said twice in a row; one alone would drown among the trigrams.
REPEAT_TERMS = 64
#: The score from which a text counts as good.
GOOD_FROM = 0.3
#: The score of every text where there are no labelled ones.
UNKNOWN = 0.5


def count_quality_terms(data: bytes) -> np.ndarray:
    """Hashed byte trigrams, capitals and marks as written, and words equal to the one before."""
    words = word_hashes(data)
    repeats = np.full(REPEAT_TERMS, np.count_nonzero(words[1:] == words[:-1]))
    return np.append(byte_ngram_counts(data, 3, BUCKETS), repeats)


@dataclass(frozen=True)
class NeighbourModel:
    """Term weights, the projection to the latent space, and the labelled vectors in it."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def latent(self, terms: np.ndarray) -> np.ndarray:
        return unit_rows(unit_rows(terms * self.weights) @ self.projection)

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """The share of label 1 among each row's neighbours, weighted by cosine."""
        if not len(self.labels):
            return np.full(len(terms), UNKNOWN)
        cosine = self.latent(terms) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, nearest, axis=1), 1e-6).astype(np.float64)
        return np.clip((weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1), 0, 1)


def truncated_basis(matrix: np.ndarray, rank: int) -> np.ndarray:
    """The leading right singular vectors of ``matrix``, by subspace iteration."""
    basis = np.random.default_rng(3).standard_normal((matrix.shape[1], rank + 16)).astype(np.float32)
    for _ in range(4):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis))[0]
    turned = np.linalg.svd(matrix @ basis, full_matrices=False)[2]
    return (basis @ turned.T)[:, :rank]


def fit_neighbours(
    labelled: DataFrame, docs: DataFrame, per_label: int = 1_500, rank: int = 64, neighbours: int = 25
) -> NeighbourModel:
    """Fit on up to ``per_label`` ids of each label of ``labelled`` (``doc_id, label``: 0 or 1).

    Their texts come from ``docs``. The sample takes the smallest hashes of ``doc_id``, so
    reruns agree. Null labels, and ids that ``docs`` doesn't have, don't count. With nothing to
    learn from, every text scores ``UNKNOWN`` and is kept.
    """
    sample = labelled_sample(labelled.where("label in (0, 1)"), "label", docs, per_label)
    labels, terms = sample_matrix(sample, "label", count_quality_terms)
    if not len(labels):
        nothing = np.zeros((0, 0), np.float32)
        return NeighbourModel(nothing, nothing, nothing, np.zeros(0), neighbours)
    weights = inverse_frequencies(terms)
    vectors = unit_rows(terms * weights)
    projection = truncated_basis(vectors, rank)
    return NeighbourModel(
        weights, projection, unit_rows(vectors @ projection), labels.astype(np.float64), neighbours
    )


def quality_score(model: NeighbourModel, text: str) -> Column:
    """From 0 to 1 for each text of column ``text``, higher if good; null counts as empty."""

    def score(texts: pa.Array) -> pa.Array:
        found = [model.scores(terms) for terms in batches(texts, count_quality_terms)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    return F.arrow_udf(score, "double").asNondeterministic()(text)


def keep_good_texts(docs: DataFrame, model: NeighbourModel) -> DataFrame:
    """The rows of ``docs`` that score as good, with their columns unchanged."""
    scored = docs.select(F.struct("*").alias("row"), quality_score(model, "text").alias("score"))
    return scored.where(F.col("score") >= GOOD_FROM).select("row.*")
