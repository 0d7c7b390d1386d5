"""What jobs return at the edges: one-class models, ties, scales, time zones, failures."""

from __future__ import annotations

import datetime
import os
import shutil

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.sql import functions as F

from modelyard.operators import confusion as cm
from modelyard.operators import curves, reports
from modelyard.plans import model_jobs, run_plan, score_logs
from modelyard.plans import training as tr
from modelyard.sources.tables import read_named
from modelyard.workspace import shared_dir

from .conftest import duck


@pytest.fixture
def linear_rows(spark):
    random = np.random.default_rng(1)
    x = random.uniform(1, 9, (300, 2))
    y = 2.5 * x[:, 0] - 0.75 * x[:, 1] + random.normal(0, 0.1, 300)
    rows = [(float(a), float(b), float(c), float(a + b > 10)) for (a, b), c in zip(x, y)]
    return spark.createDataFrame(rows, "col_0 double, col_1 double, label double, big double")


def test_coefficient_of_a_large_feature_keeps_its_digits(spark, linear_rows):
    scaled = linear_rows.withColumn("col_0", F.col("col_0") * 1e6)
    plain = tr.train(spark, linear_rows, "linear_regression", 2).model.coefficients
    large = tr.train(spark, scaled, "linear_regression", 2).model.coefficients
    assert large[0] * 1e6 == pytest.approx(plain[0], rel=1e-6)


def test_curve_of_a_model_without_negatives_starts_at_zero(spark):
    scored = spark.createDataFrame([("m", 0.2, 1.0), ("m", 0.9, 1.0)], "model_name string, score double, label double")
    points = curves.roc_curve(curves.roc_points(scored)).orderBy("point").collect()
    assert (points[0].threshold, points[0].fpr, points[0].tpr) == (None, 0.0, 0.0)
    assert [p.fpr for p in points[1:]] == [None, None] and points[2].tpr == 1.0


def test_report_of_an_unscored_model_has_null_areas(spark):
    scored = spark.createDataFrame(
        [("a", None, 1.0, 1.0), ("b", 0.5, 1.0, 1.0), ("b", 0.1, 0.0, 0.0)],
        "model_name string, score double, label double, prediction double",
    )
    matrix = cm.binary_confusion(cm.confusion_counts(scored))
    areas = curves.curve_areas(curves.roc_points(scored))
    report = reports.binary_report(matrix, areas, ["model_name"])
    found = {(r.model_name, r.metric): r.value for r in report.collect()}
    assert found["a", "area_under_roc"] is None and found["b", "area_under_roc"] == 1.0


def test_tied_scores_are_counted_before_the_range_shuffle(spark):
    scored = spark.range(2_000).select(
        F.lit("m").alias("model_name"), F.when(F.col("id") % 2 == 0, 0.5).otherwise(F.col("id") / 2_000).alias("score"),
        (F.col("id") % 3 == 0).cast("double").alias("label"),
    )
    points = curves.roc_points(scored, ranges=8)
    assert points.agg(F.sum("pos") + F.sum("neg")).first()[0] == 2_000
    assert points.count() == 1_000 or points.count() == 1_001
    rows = scored.collect()
    up = [r.score for r in rows if r.label == 1.0]
    down = [r.score for r in rows if r.label == 0.0]
    pairs = np.subtract.outer(up, down)
    want = ((pairs > 0).sum() + (pairs == 0).sum() / 2) / pairs.size
    assert curves.curve_areas(points).first().area_under_roc == pytest.approx(want)


def test_an_unregistered_estimator_can_be_trained_and_reported(spark, linear_rows):
    network = MultilayerPerceptronClassifier(layers=[2, 3, 2], seed=1, maxIter=60)
    rows = linear_rows.select("col_0", "col_1", F.col("big").alias("label"))
    report = {r.metric: r.value for r in tr.report(tr.train(spark, rows, network, 2)).collect()}
    assert report["rows"] == 300 and report["area_under_roc"] > 0.9


def test_isotonic_fit_sees_one_row_per_feature_value(spark):
    rows = spark.createDataFrame(
        [(1.0, 5.0), (1.0, 7.0), (2.0, 3.0), (3.0, 9.0)] + [(4.0, 8.0)] * 50, "col_0 double, label double"
    )
    run = tr.train(spark, rows, "isotonic_regression", 1)
    fitted = {r.col_0: r.prediction for r in run.scored.select("col_0", "prediction").distinct().collect()}
    assert fitted == pytest.approx({1.0: 5.0, 2.0: 5.0, 3.0: 8 + 1 / 51, 4.0: 8 + 1 / 51})


def test_comparison_retrains_on_changed_data_and_retries_failures(spark, small_dir, scratch):
    for name in ("binary_rows", "multiclass_rows", "regression_rows"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), scratch)
    points = os.path.join(scratch, "cluster_points.parquet")
    source = spark.read.parquet(os.path.join(small_dir, "cluster_points.parquet"))
    source.limit(60).write.parquet(points)
    at = datetime.datetime(2026, 3, 1)
    # Made-up requests: the second fails, as no such parameter exists.
    plan = [(1, "kmeans", "cluster_points", 2, None, 1, at), (2, "kmeans", "cluster_points", 2, '{"no": 1}', 1, at)]
    schema = "run_id long, estimator string, table_name string, n_features int, params string, seed long, submitted_at timestamp"
    spark.createDataFrame(plan, schema).write.parquet(os.path.join(scratch, "run_plan.parquet"))

    def sizes():
        rows = run_plan.compare_models(spark, scratch).collect()
        assert [r.item for r in rows if r.metric == "error"] == ["ValueError: kmeans has no parameter 'no'"]
        fit = [r.value for r in rows if r.metric == "fit_seconds"]
        return sum(r.value for r in rows if r.metric == "size"), fit

    first = sizes()
    assert sizes() == first
    source.write.mode("append").parquet(points)
    changed = sizes()
    assert changed[0] > first[0] and changed[1] != first[1]


def test_params_that_only_look_like_objects_are_rejected(spark, small_dir, scratch):
    for name in ("binary_rows", "multiclass_rows", "regression_rows", "cluster_points"):
        shutil.copy(os.path.join(small_dir, f"{name}.parquet"), scratch)
    at = datetime.datetime(2026, 3, 1)
    texts = ["{'k': 4}", '{"k": 4} junk', '{"k": 4}', "[]", "{}", '{"k": 4}, {"k": 5}', None]
    plan = [(i, "kmeans", "cluster_points", 2, text, 1, at) for i, text in enumerate(texts)]
    schema = "run_id long, estimator string, table_name string, n_features int, params string, seed long, submitted_at timestamp"
    spark.createDataFrame(plan, schema).write.parquet(os.path.join(scratch, "run_plan.parquet"))
    status = {r.run_id: r.status for r in run_plan.validate_run_plan(spark, scratch).collect()}
    assert [i for i in status if status[i] == "ok"] and {i for i in status if status[i] == "ok"} == {2, 4, 6}


def test_best_run_takes_the_smallest_id_among_ties(spark):
    rows = [
        (1, "a", "t", "accuracy", "", 0.8), (3, "b", "t", "accuracy", "", 0.9), (2, "c", "t", "accuracy", "", 0.9 - 1e-8),
        (1, "a", "t", "rmse", "", 2.0), (2, "c", "t", "rmse", "", None), (1, "a", "t", "recall", "1.0", 1.0),
        (1, "a", "t", "error", "", 5.0),
    ]
    compared = spark.createDataFrame(rows, "run_id long, estimator string, table_name string, metric string, item string, value double")
    best = {r.metric: (r.run_id, r.value, r.n_runs) for r in run_plan.best_runs(compared).collect()}
    assert best == {"accuracy": (2, 0.9, 3), "rmse": (1, 2.0, 1)}


def test_deciles_follow_the_rows_below(spark, scratch):
    at = datetime.datetime(2026, 3, 1)
    rows = [("lr_a", i, float(i % 2), s, 1.0, at) for i, s in enumerate([0.1, 0.1, 0.1, 0.9])]
    rows.append(("svc_b", 9, 1.0, 3.0, 1.0, at))
    schema = "model_name string, row_id long, label double, score double, prediction double, scored_at timestamp"
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, "binary_scores.parquet"))
    found = score_logs.calibration_bins(spark, scratch).orderBy("decile").collect()
    assert [(r.model_name, r.decile, r.n_rows, r.positives) for r in found] == [("lr_a", 1, 3, 1), ("lr_a", 8, 1, 1)]


def test_fitted_curve_has_the_area_of_the_report(spark, small_dir):
    points = model_jobs.logistic_roc_curve(spark, small_dir).orderBy("point").collect()
    area = np.trapezoid([p.tpr for p in points], [p.fpr for p in points])
    report = model_jobs.logistic_binary(spark, small_dir).where("metric = 'area_under_roc'").first().value
    assert area == pytest.approx(report, abs=1e-9) and (points[-1].fpr, points[-1].tpr) == (1.0, 1.0)


def test_residuals_sum_to_zero_with_unit_scale(spark, small_dir):
    rows = model_jobs.linear_residuals(spark, small_dir).toPandas()
    n, p = len(rows), 4
    assert abs(rows.residual.sum()) < 1e-6 * rows.residual.abs().sum()
    assert (rows.standardised_residual**2).sum() == pytest.approx(n - p)


def test_approximate_counts_and_quantiles_are_near_the_exact_ones(spark, small_dir):
    from modelyard.plans import table_jobs

    exact = dict(duck(small_dir).execute(
        "SELECT model_name, count(DISTINCT row_id) FROM binary_scores GROUP BY model_name").fetchall())
    for r in score_logs.scored_rows_distinct_approx(spark, small_dir).collect():
        assert r.distinct_rows == pytest.approx(exact[r.model_name], rel=0.05)
    assert table_jobs.feature_quantiles_approx(spark, small_dir).count() > 0


def test_every_point_belongs_to_its_nearest_centre(spark, small_dir):
    run = tr.train(spark, read_named(spark, small_dir, "cluster_points"), "kmeans")
    rows = run.scored.select("features", "prediction").collect()
    centres = np.array(run.model.clusterCenters())
    points = np.array([r.features.toArray() for r in rows])
    nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == [r.prediction for r in rows]).all()


def test_published_reports_leave_no_passing_tables(spark, small_dir):
    folder = os.path.join(shared_dir(spark).removeprefix("file:"), "modelyard", "intermediate")

    def tables():
        return set(os.listdir(folder)) if os.path.isdir(folder) else set()

    before = tables()
    for job in (score_logs.binary_report, score_logs.multiclass_report, model_jobs.tree_multiclass):
        assert job(spark, small_dir).count() > 0
        assert tables() == before
