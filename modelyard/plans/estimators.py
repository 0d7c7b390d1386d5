"""The estimators a training run may name, with their family and defaults.

Every estimator is an MLlib one with MLlib's defaults, except that the seed is fixed
(42 unless the run says otherwise) so a rerun reproduces its forests, boosted trees
and cluster starts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import classification as C
from pyspark.ml import clustering as K
from pyspark.ml import regression as R

CLASSIFICATION = "classification"
REGRESSION = "regression"
CLUSTERING = "clustering"


@dataclass(frozen=True)
class EstimatorSpec:
    """How to build one estimator and read its outputs.

    ``score`` names the output vector whose element 1 ranks rows by their chance of
    class 1: the margin for linear models, boosted trees and naive Bayes, and the
    class-1 share for single trees and forests.
    """

    name: str
    family: str
    build: Callable[[], object]
    score: str | None = None
    binary_only: bool = False
    non_negative: bool = False
    seeded: bool = False


ESTIMATORS: dict[str, EstimatorSpec] = {
    spec.name: spec
    for spec in [
        EstimatorSpec("logistic_regression", CLASSIFICATION, C.LogisticRegression, "rawPrediction"),
        EstimatorSpec("linear_svc", CLASSIFICATION, C.LinearSVC, "rawPrediction", binary_only=True),
        EstimatorSpec(
            "random_forest_classifier", CLASSIFICATION, C.RandomForestClassifier, "probability",
            seeded=True,
        ),
        EstimatorSpec(
            "decision_tree_classifier", CLASSIFICATION, C.DecisionTreeClassifier, "probability",
            seeded=True,
        ),
        EstimatorSpec(
            "gbt_classifier", CLASSIFICATION, C.GBTClassifier, "rawPrediction", binary_only=True,
            seeded=True,
        ),
        EstimatorSpec("naive_bayes", CLASSIFICATION, C.NaiveBayes, "rawPrediction", non_negative=True),
        EstimatorSpec("glm", REGRESSION, R.GeneralizedLinearRegression),
        EstimatorSpec("decision_tree_regressor", REGRESSION, R.DecisionTreeRegressor, seeded=True),
        EstimatorSpec("gbt_regressor", REGRESSION, R.GBTRegressor, seeded=True),
        EstimatorSpec("isotonic_regression", REGRESSION, R.IsotonicRegression),
        EstimatorSpec("linear_regression", REGRESSION, R.LinearRegression),
        EstimatorSpec("random_forest_regressor", REGRESSION, R.RandomForestRegressor, seeded=True),
        EstimatorSpec("kmeans", CLUSTERING, K.KMeans, seeded=True),
        EstimatorSpec("bisecting_kmeans", CLUSTERING, K.BisectingKMeans, seeded=True),
        EstimatorSpec("gaussian_mixture", CLUSTERING, K.GaussianMixture, seeded=True),
    ]
}

DEFAULT_SEED = 42


def normalise_name(name: str | None) -> str:
    """An estimator name as runs may spell it: trimmed and lower-cased."""
    return (name or "").strip().lower()


def build_estimator(name: str, params: dict | None = None, seed: int | None = DEFAULT_SEED):
    """A configured MLlib estimator for ``name`` with ``params`` applied over defaults."""
    spec = ESTIMATORS[normalise_name(name)]
    estimator = spec.build()
    settings = {}
    if seed is not None and estimator.hasParam("seed"):
        settings["seed"] = int(seed)
    settings.update(params or {})
    for key, value in settings.items():
        if not estimator.hasParam(key):
            raise ValueError(f"{spec.name} has no parameter {key!r}")
        estimator.set(estimator.getParam(key), value)
    return estimator
