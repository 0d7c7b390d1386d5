"""Fitted models: quality floors and the laws each fit must satisfy."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from modelyard.plans import model_jobs
from modelyard.plans import training as tr
from modelyard.sources.tables import read_named


def report_map(df):
    return {(r.metric, r.item): r.value for r in df.collect()}


@pytest.mark.parametrize(
    "job", [model_jobs.logistic_binary, model_jobs.linear_svc_binary, model_jobs.forest_binary,
            model_jobs.tree_binary, model_jobs.gbt_binary],
)
def test_binary_classifiers_reach_quality_floor(spark, mid_dir, job):
    rep = report_map(job(spark, mid_dir))
    assert rep[("accuracy", "")] >= 0.72
    assert rep[("tp", "")] + rep[("fp", "")] + rep[("fn", "")] + rep[("tn", "")] == rep[("rows", "")]
    assert 0.0 <= rep[("area_under_roc", "")] <= 1.0
    assert rep[("recall", "")] + rep[("fnr", "")] == pytest.approx(1.0)


def test_tree_has_at_most_32_distinct_scores(spark, mid_dir):
    df = read_named(spark, mid_dir, "binary_rows")
    run = tr.train(spark, df, "decision_tree_classifier")
    try:
        distinct = run.scored.select(tr.class_score(run)).distinct().count()
    finally:
        run.release()
    assert distinct <= 32


@pytest.mark.parametrize(
    "job", [model_jobs.tree_multiclass, model_jobs.forest_multiclass, model_jobs.logistic_multiclass]
)
def test_multiclass_laws(spark, mid_dir, job):
    rep = report_map(job(spark, mid_dir))
    assert rep[("weighted_recall", "")] == pytest.approx(rep[("accuracy", "")], abs=1e-6)
    classes = {item for metric, item in rep if metric == "tp"}
    for c in classes:
        total = sum(rep[(m, c)] for m in ("tp", "fp", "fn", "tn"))
        assert total == rep[("rows", "")]
    if job is not model_jobs.logistic_multiclass:
        assert rep[("accuracy", "")] >= 0.52


@pytest.mark.parametrize(
    "job", [model_jobs.tree_regression, model_jobs.gbt_regression, model_jobs.forest_regression]
)
def test_regressors_reach_quality_floor(spark, mid_dir, job):
    rep = report_map(job(spark, mid_dir))
    assert rep[("mae", "")] <= 50
    assert rep[("mse", "")] == pytest.approx(rep[("rmse", "")] ** 2, rel=1e-5)


def test_logistic_gradient_vanishes(spark, small_dir):
    df = read_named(spark, small_dir, "binary_rows")
    run = tr.train(spark, df, "logistic_regression")
    try:
        p = vector_to_array("probability")[1]
        resid = F.col("label") - p
        grads = run.scored.agg(
            F.avg(resid).alias("g_intercept"),
            *[F.avg(resid * F.col(f)).alias(f"g_{f}") for f in run.features],
            *[F.stddev_pop(f).alias(f"s_{f}") for f in run.features],
        ).collect()[0]
    finally:
        run.release()
    assert abs(grads["g_intercept"]) < 1e-3
    for f in run.features:
        assert abs(grads[f"g_{f}"]) / (grads[f"s_{f}"] + 1e-12) < 1e-2


def test_least_squares_inference_matches_normal_equations(spark, small_dir):
    inference = {(r.model, r.term): r for r in model_jobs.coefficient_inference(spark, small_dir).collect()}
    df = read_named(spark, small_dir, "regression_rows").dropna(subset=["col_0", "col_1", "col_3", "label"])
    df = df.where(~F.isnan("col_0") & ~F.isnan("col_1") & ~F.isnan("col_3") & ~F.isnan("label"))
    pdf = df.select("col_0", "col_1", "col_3", "label").toPandas()
    x = np.column_stack([pdf[["col_0", "col_1", "col_3"]].to_numpy(), np.ones(len(pdf))])
    y = pdf["label"].to_numpy()
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    sigma2 = resid @ resid / (len(y) - x.shape[1])
    se = np.sqrt(np.diag(sigma2 * np.linalg.inv(x.T @ x)))
    for i, term in enumerate(["col_0", "col_1", "col_3", "intercept"]):
        for model in ("linear_regression", "glm_gaussian"):
            row = inference[(model, term)]
            assert row.coefficient == pytest.approx(beta[i], rel=1e-4, abs=1e-6)
            assert row.std_error == pytest.approx(se[i], rel=1e-4, abs=1e-6)
            assert row.dof == len(y) - 4
    # A two-sided p value of a t statistic: large |t| gives a small p.
    for row in inference.values():
        if row.t_value is not None and abs(row.t_value) > 4:
            assert row.p_value < 1e-3


def test_kmeans_is_a_fixed_point(spark, mid_dir):
    df = read_named(spark, mid_dir, "cluster_points")
    run = tr.train(spark, df, "kmeans")
    try:
        centres, order, assigned = tr.cluster_layout(run)
        pts = assigned.select(*run.features, "cluster").toPandas()
    finally:
        run.release()
    x = pts[run.features].to_numpy()
    c = np.asarray(centres)
    nearest = np.argmin(((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (nearest == pts["cluster"].to_numpy()).mean() > 0.999
    for k in range(len(c)):
        assert np.allclose(x[pts["cluster"].to_numpy() == k].mean(axis=0), c[k])
    assert list(map(tuple, c)) == sorted(map(tuple, c))


def test_mixture_laws(spark, mid_dir):
    summary = model_jobs.mixture_summary(spark, mid_dir).collect()
    assert sum(r.weight for r in summary) == pytest.approx(1.0, abs=1e-5)
    assert all(r.weight > 0 for r in summary)
    assert len({r.log_likelihood for r in summary}) == 1
    comps = {(r.cluster, r.feature_i, r.feature_j): r.cov for r in model_jobs.mixture_components(spark, mid_dir).collect()}
    for (c, i, j), v in comps.items():
        assert v == pytest.approx(comps[(c, j, i)], rel=1e-6, abs=1e-9)
        if i == j:
            assert v > 0


def test_cluster_sizes_sum_to_points(spark, mid_dir):
    sizes = model_jobs.cluster_sizes(spark, mid_dir).collect()
    df = read_named(spark, mid_dir, "cluster_points")
    usable = df.dropna(subset=["col_0", "col_1", "col_2", "col_3"]).where(
        ~(F.isnan("col_0") | F.isnan("col_1") | F.isnan("col_2") | F.isnan("col_3"))
    ).count()
    for model in ("gaussian_mixture", "kmeans", "bisecting_kmeans"):
        mine = [r for r in sizes if r.model == model]
        assert sum(r.size for r in mine) == usable
        assert all(r.size > 0 for r in mine) or model == "gaussian_mixture"


def test_embedding_softmax_beats_majority_class(spark, small_dir):
    rep = report_map(model_jobs.embedding_softmax_report(spark, small_dir))
    emb = read_named(spark, small_dir, "embeddings").where(F.col("label").isNotNull())
    shares = [r["count"] for r in emb.groupBy("label").count().collect()]
    assert rep[("accuracy", "")] >= max(shares) / sum(shares)
    assert math.isclose(rep[("weighted_recall", "")], rep[("accuracy", "")], abs_tol=1e-6)
