"""Language identification by the nearest of several centroids per language.

Texts become TF-IDF vectors of hashed byte trigrams of their letters. Each language's
training texts are clustered into a few centroids, so that registers or scripts of one language
needn't share a mean. A text gets the language of the centroid with the largest cosine, and is
rejected if it lies farther from it than nearly all training texts of that centroid.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.llm.term_vectors import batches, inverse_frequencies, labelled_sample, sample_matrix, unit_rows
from modelyard.llm.text_arrays import byte_ngram_counts

BUCKETS = 4_096
#: The share of its own training texts that a centroid may reject.
REJECTED_SHARE = 0.005

_LETTERS = bytes(
    b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def count_letter_trigrams(data: bytes) -> np.ndarray:
    """Hashed trigram counts over lower-cased letters; everything else in ASCII is a space."""
    return byte_ngram_counts(b" ".join(data.translate(_LETTERS).split()), 3, BUCKETS)


@dataclass(frozen=True)
class LanguageModel:
    """Unit centroids (rows), the language and the least cosine of each, and term weights."""

    languages: np.ndarray
    centroids: np.ndarray
    least_cosine: np.ndarray
    weights: np.ndarray

    def nearest(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The index of each row's nearest centroid, and the cosine between them."""
        cosine = unit_rows(terms * self.weights) @ self.centroids.T
        best = cosine.argmax(axis=1)
        return best, np.clip(cosine[np.arange(len(best)), best], 0, 1)


def cluster_directions(vectors: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` unit centroids of unit ``vectors``, by spherical k-means.

    It starts at the vector nearest to the mean and then takes the farthest ones, so equal
    input gives equal centroids.
    """
    chosen = [int((vectors @ vectors.sum(axis=0)).argmax())]
    while len(chosen) < min(count, len(vectors)):
        nearness = (vectors @ vectors[chosen].T).max(axis=1)
        if nearness.min() > 1 - 1e-6:
            break
        chosen.append(int(nearness.argmin()))
    centroids = vectors[chosen]
    for _ in range(30):
        own = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[own == k].sum(axis=0) for k in range(len(centroids))])
        moved = unit_rows(np.where(np.abs(sums).sum(axis=1, keepdims=True) > 0, sums, centroids))
        if np.allclose(moved, centroids, atol=1e-6):
            break
        centroids = moved
    return centroids


def fit_languages(labelled: DataFrame, per_language: int = 500, centroids: int = 4) -> LanguageModel:
    """Fit on up to ``per_language`` ids of each ``lang`` in ``labelled`` (``doc_id, text, lang``).

    The sample takes the smallest hashes of ``doc_id``, so reruns agree. Rows without a language
    or without a text don't count. Without any row left, the model has no language.
    """
    usable = labelled.where("lang is not null and text is not null")
    sample = labelled_sample(usable, "lang", usable, per_language)
    languages, terms = sample_matrix(sample, "lang", count_letter_trigrams)
    if not len(languages):
        nothing = np.zeros((0, BUCKETS), np.float32)
        return LanguageModel(languages, nothing, np.zeros(0), np.zeros(BUCKETS, np.float32))
    weights = inverse_frequencies(terms)
    vectors = unit_rows(terms * weights)
    names, centres, least = [], [], []
    for language in np.unique(languages):
        own = vectors[languages == language]
        found = cluster_directions(own, centroids)
        cosine = own @ found.T
        for k in range(len(found)):
            near = cosine[cosine.argmax(axis=1) == k, k]
            names.append(language)
            centres.append(found[k])
            least.append(np.quantile(near, REJECTED_SHARE) if len(near) else 0.0)
    return LanguageModel(np.array(names), np.stack(centres), np.array(least), weights)


def language(model: LanguageModel, text: str) -> Column:
    """A struct ``lang, score, rejected`` for column ``text``.

    ``lang`` is the language of the nearest centroid and ``score`` the cosine to it, from 0
    to 1. ``rejected`` says that the text is farther away than the centroid's own texts
    are. Null texts and texts without a letter have no language, score 0 and are rejected; so
    does every text if the model has no language.
    """

    def predict(texts: pa.Array) -> pa.Array:
        names, scores, rejected = [], [], []
        for terms in batches(texts, count_letter_trigrams) if len(model.languages) else []:
            best, cosine = model.nearest(terms)
            names += model.languages[best].tolist()
            scores.append(cosine)
            rejected.append(cosine < model.least_cosine[best])
        if not names:
            names, scores, rejected = [None] * len(texts), [np.zeros(len(texts))], [np.ones(len(texts), bool)]
        return pa.StructArray.from_arrays(
            [
                pa.array(names, pa.string()),
                pa.array(np.concatenate(scores).astype(np.float64)),
                pa.array(np.concatenate(rejected)),
            ],
            ["lang", "score", "rejected"],
        )

    kind = "struct<lang: string, score: double, rejected: boolean>"
    found = F.arrow_udf(predict, kind).asNondeterministic()(text)
    nothing = F.struct(
        F.lit(None).cast("string").alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected")
    )
    return F.when(F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)), found).otherwise(nothing)
