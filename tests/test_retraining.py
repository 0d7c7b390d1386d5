"""Tuning, weekly retraining, feature importance and unusual rows against direct calculations."""

from __future__ import annotations

import datetime
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.operators import isolation
from modelyard.plans import importance, table_jobs
from modelyard.plans import training as tr
from modelyard.sources.tables import read_named


def _area(label, score):
    gaps = np.subtract.outer(score[label == 1.0], score[label != 1.0])
    return ((gaps > 0).sum() + (gaps == 0).sum() / 2) / gaps.size


def _area_on(run, rows):
    found = run.model.transform(rows).select("label", tr.class_score(run).alias("score")).toPandas()
    return _area(found.label.to_numpy(), found.score.to_numpy())


@pytest.mark.parametrize("size", [14, 170])
def test_importance_is_the_mean_over_random_deals(spark, small_dir, scratch, size):
    table = read_named(spark, small_dir, "binary_rows").where("label in (0, 1)").na.drop(subset=["col_0", "col_1", "col_2", "col_3"])
    table = table.where("col_2 >= 0").dropDuplicates(["row_id"]).orderBy("row_id").limit(size).withColumn("col_1", F.lit(3.0))
    table.write.parquet(f"{scratch}/binary_rows.parquet")
    table = read_named(spark, scratch, "binary_rows")
    drops = importance.feature_importance(spark, scratch)
    assert drops.sparkSession is spark
    found = {(r.estimator, r.feature): r for r in drops.collect()}
    assert len(found) == 24
    for (_, feature), r in found.items():
        if feature == "col_1":
            assert abs(r.accuracy_drop) < 1e-9 and abs(r.area_drop) < 1e-9
    run = tr.train(spark, table, "naive_bayes")
    weights = run.model.theta.toArray()[1] - run.model.theta.toArray()[0]
    bias = run.model.pi[1] - run.model.pi[0]
    rows = table.select(*run.features, "label").toPandas()
    x, y = rows[run.features].to_numpy(), rows.label.to_numpy()
    theta, pi = run.model.theta.toArray(), run.model.pi.toArray()
    random = np.random.default_rng(3)

    def measures(values):
        right = ((values @ weights + bias > 0) == (y == 1.0)).mean()
        return np.array([right, _area(y, values @ theta[1] + pi[1])])

    for i, feature in enumerate(run.features):
        deals = []
        for _ in range(3000):
            dealt = x.copy()
            dealt[:, i] = random.permutation(x[:, i])
            deals.append(measures(dealt))
        r = found["naive_bayes", feature]
        assert [r.accuracy_drop, r.area_drop] == pytest.approx(measures(x) - np.mean(deals, axis=0), abs=0.015)


def test_unusual_rows_match_the_expected_number_of_cuts(spark):
    # A first cut between 0 and 10 parts 0 from the others in one of ten cases, else it parts 10 from them.
    rows = [(1, 0.0, 5.0), (2, 1.0, 5.0), (3, 10.0, 5.0), (3, 10.0, 5.0), (4, math.nan, 5.0), (5, None, 5.0), (6, math.inf, 1.0)]
    table = spark.createDataFrame(rows, "row_id long, col_0 double, col_1 double")
    found = {r.row_id: r.outlier_score for r in isolation.outlier_scores(table, "row_id", ["col_0", "col_1"]).collect()}
    scale = 2 * (1 + 1 / 2) - 2 * 2 / 3
    assert found == {k: pytest.approx(2 ** (-cuts / scale), rel=0.05) for k, cuts in ((1, 1.9), (2, 2.0), (3, 1.1))}
    single = isolation.outlier_scores(table.where("row_id = 3"), "row_id", ["col_0"]).collect()
    assert [tuple(r) for r in single] == [(3, None)]
    assert isolation.outlier_scores(table.where("row_id = 9"), "row_id", ["col_0"]).count() == 0


def _cuts(rows, row, random, depth=0):
    """Cuts until random cuts isolate ``row`` in ``rows``, plus those expected after eight."""
    varying = [f for f in range(rows.shape[1]) if rows[:, f].min() < rows[:, f].max()]
    if depth == 8 or not varying:
        return depth + isolation.expected_cuts(len(rows))
    f = random.choice(varying)
    cut = random.uniform(rows[:, f].min(), rows[:, f].max())
    return _cuts(rows[(rows[:, f] <= cut) == (row[f] <= cut)], row, random, depth + 1)


def test_scores_of_a_whole_table_match_separately_grown_trees(spark, mid_dir):
    found = {r.row_id: r.outlier_score for r in table_jobs.unusual_training_rows(spark, mid_dir).collect()}
    features = ["col_0", "col_1", "col_2", "col_3"]
    rows = read_named(spark, mid_dir, "binary_rows").select("row_id", *features).toPandas().drop_duplicates("row_id").dropna()
    assert sorted(found) == sorted(rows.row_id)
    x, random = rows[features].to_numpy(), np.random.default_rng(5)
    for place in [*range(0, len(x), len(x) // 12), int(np.argmax(x[:, 0]))]:
        cuts = np.mean([_cuts(x[random.choice(len(x), 256, replace=False)], x[place], random) for _ in range(300)])
        assert found[rows.row_id.iloc[place]] == pytest.approx(2 ** (-cuts / isolation.expected_cuts(256)), rel=0.06)
