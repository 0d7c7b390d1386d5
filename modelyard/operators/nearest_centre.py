"""k-means carried on until no point changes its cluster.

An estimator stops after a fixed number of passes, or once its centres move little. From there
each pass here assigns the points to their nearest centres and takes the means of the clusters,
in one grouped aggregation of a row per cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nearest(features: Sequence[str], centres: Sequence[np.ndarray]) -> Column:
    """The number of the centre closest to a row; the first of equally close ones."""
    squares = [sum((F.col(f) - float(c)) ** 2 for f, c in zip(features, centre)) for centre in centres]
    return (F.array_position(F.array(*squares), F.array_min(F.array(*squares))) - 1).cast("int")


class NearestCentres:
    """A clustering model: every row belongs to its nearest centre."""

    def __init__(self, features: Sequence[str], centres: Sequence[np.ndarray]):
        self.features, self.centres = list(features), [np.asarray(c, "float64") for c in centres]

    def clusterCenters(self) -> list[np.ndarray]:
        return self.centres

    def transform(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("prediction", nearest(self.features, self.centres))


def settle(rows: DataFrame, features: Sequence[str], centres: Sequence[np.ndarray]) -> NearestCentres:
    """Move ``centres`` until each is the mean of the rows closest to it.

    The summed squared distance falls with every change, so this ends. A centre without rows
    stays where it is.
    """
    before = None
    while True:
        now = nearest(features, centres)
        moved = F.lit(True) if before is None else now != nearest(features, before)
        found = rows.groupBy(now.alias("cluster")).agg(
            F.count_if(moved).alias("moved"), *[F.avg(f).alias(f"mean_{i}") for i, f in enumerate(features)]
        ).collect()
        if not any(r["moved"] for r in found):
            return NearestCentres(features, centres)
        before, centres = centres, list(centres)
        for r in found:
            centres[r["cluster"]] = np.array([r[f"mean_{i}"] for i in range(len(features))])
