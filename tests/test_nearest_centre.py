"""k-means that needs many passes to settle."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler

from modelyard.operators.nearest_centre import settle
from modelyard.plans import training as tr


@pytest.fixture(scope="module")
def chain(spark):
    """Points of steadily growing density: the border between two clusters moves a little each pass."""
    points = [(float(i**0.5), 0.0, 0.0, 0.0) for i in range(1, 4_000)]
    return spark.createDataFrame(points, "col_0 double, col_1 double, col_2 double, col_3 double").cache()


def _lloyd(x, centres):
    """Plain passes until nothing changes, and how many it took."""
    passes, before = 0, None
    while True:
        nearest = np.argmin(((x[:, None] - centres[None]) ** 2).sum(axis=2), axis=1)
        if before is not None and (nearest == before).all():
            return centres, passes
        centres = np.array([x[nearest == c].mean(axis=0) for c in range(len(centres))])
        before, passes = nearest, passes + 1


def test_settling_takes_as_many_passes_as_it_needs(chain):
    x = np.array(chain.collect())
    start = np.zeros((5, 4))
    start[:, 0] = range(1, 6)
    want, passes = _lloyd(x, start)
    assert passes > 20
    found = settle(chain, chain.columns, start)
    assert np.allclose(found.clusterCenters(), want)


def test_kmeans_ends_where_no_point_changes(spark, chain):
    run = tr.train(spark, chain, "kmeans", params={"k": 6})
    try:
        rows = run.scored.select(*run.features, "prediction").toPandas()
        centres = np.array(run.model.clusterCenters())
    finally:
        run.release()
    x, cluster = rows[run.features].to_numpy(), rows["prediction"].to_numpy()
    assert (np.argmin(((x[:, None] - centres[None]) ** 2).sum(axis=2), axis=1) == cluster).all()
    assert np.allclose([x[cluster == c].mean(axis=0) for c in range(6)], centres)
    # The estimator by itself stops before that.
    packed = VectorAssembler(inputCols=chain.columns, outputCol="features").transform(chain)
    early = np.array(KMeans(k=6, seed=42).fit(packed).clusterCenters())
    assert _lloyd(x, early)[1] > 1


def test_centre_without_points_stays(chain):
    far = np.array([[1.0, 0, 0, 0], [1e9, 0, 0, 0]])
    assert settle(chain, chain.columns, far).clusterCenters()[1][0] == 1e9
