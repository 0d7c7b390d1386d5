"""How unusual rows are together in all features: random cuts isolate odd rows early.

Each random tree cuts a few hundred rows apart. The trees have a fixed size, so they are sent to
all tasks, and every row of the table is scored where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TREES = 200
ROWS_PER_TREE = 256
DEPTH = 8
#: Rows that the trees draw from: a random sample once a table has more than this.
POOL_ROWS = 100_000
SEED = 42


def expected_cuts(rows: int) -> float:
    """The mean number of random cuts that isolate one of ``rows`` distinct rows."""
    return 2 * sum(1 / i for i in range(1, rows)) - 2 * (rows - 1) / rows if rows > 1 else 0.0


def grow_tree(rows: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(feature, cut) of each inner node and the path length of each of the lowest places.

    Node i has the children 2i + 1 and 2i + 2. Below a node that isn't cut, all places have the same length.
    """
    feature, cut = np.zeros(2**DEPTH - 1, "int64"), np.full(2**DEPTH - 1, np.inf)
    lengths = np.empty(2**DEPTH)
    waiting = [(0, 0, rows)]
    while waiting:
        node, depth, inside = waiting.pop()
        low, high = inside.min(axis=0), inside.max(axis=0)
        varying = np.flatnonzero(low < high)
        if depth == DEPTH or not len(varying):
            width = 2 ** (DEPTH - depth)
            first = (node + 1) * width - 2**DEPTH
            lengths[first:first + width] = depth + expected_cuts(len(inside))
            continue
        f = random.choice(varying)
        # A share of each end, not low plus a share of the difference, which may be too large for a double.
        share = random.random()
        feature[node], cut[node] = f, min(low[f] * (1 - share) + high[f] * share, np.nextafter(high[f], -np.inf))
        left = inside[:, f] <= cut[node]
        waiting += [(2 * node + 1, depth + 1, inside[left]), (2 * node + 2, depth + 1, inside[~left])]
    return feature, cut, lengths


def path_lengths(trees: Sequence, values: np.ndarray) -> np.ndarray:
    """The mean path length over all trees of each row of ``values``."""
    total, rows = np.zeros(len(values)), np.arange(len(values))
    for feature, cut, lengths in trees:
        node = np.zeros(len(values), "int64")
        for _ in range(DEPTH):
            node = 2 * node + 1 + (values[rows, feature[node]] > cut[node])
        total += lengths[node - (2**DEPTH - 1)]
    return total / len(trees)


def outlier_scores(rows: DataFrame, key: str, features: Sequence[str]) -> DataFrame:
    """(key, outlier_score) of each row of ``rows``; near 1 is unusual, under 0.5 is common.

    Rows with the same key are copies and count once; rows with a missing or infinite feature are
    left out. The score of a single row is null, and an empty table gives an empty result.
    """
    features = list(features)
    usable = F.lit(True)
    for f in features:
        usable = usable & F.coalesce(F.abs(f) < float("inf"), F.lit(False))
    rows = rows.where(usable).select(key, *[F.col(f).cast("double").alias(f) for f in features]).dropDuplicates([key])
    drawn = rows.orderBy(F.xxhash64(F.col(key), F.lit(SEED)), key).limit(POOL_ROWS)
    pool = np.array(drawn.select(*features).toPandas(), "float64")
    size = min(len(pool), ROWS_PER_TREE)
    if size < 2:
        return rows.select(key, F.lit(None).cast("double").alias("outlier_score"))

    trees = []
    for number in range(TREES):
        random = np.random.default_rng([SEED, number])
        trees.append(grow_tree(pool[random.choice(len(pool), size, replace=False)], random))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            lengths = path_lengths(trees, batch[features].to_numpy("float64"))
            yield pd.DataFrame({key: batch[key], "outlier_score": 2 ** (-lengths / expected_cuts(size))})

    schema = rows.select(key, F.lit(0.0).alias("outlier_score")).schema
    return rows.mapInPandas(score, schema)
