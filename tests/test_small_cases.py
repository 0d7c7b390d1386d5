"""Small hand-computed cases: rates, classes, curves, errors and the isotonic fit."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from modelyard.operators import confusion as cm
from modelyard.operators import curves, reports
from modelyard.operators import regression as reg
from modelyard.sources.tables import select_features


def triples(spark, cells, model="m"):
    rows = [(model, float(l), float(p)) for l, p, n in cells for _ in range(n)]
    return spark.createDataFrame(rows, "model_name string, label double, prediction double")


def test_binary_rates(spark):
    df = triples(spark, [(1, 1, 3), (0, 1, 1), (1, 0, 2), (0, 0, 4)])
    matrix = cm.binary_confusion(cm.confusion_counts(df)).collect()[0]
    assert (matrix.tp, matrix.fp, matrix.fn, matrix.tn) == (3, 1, 2, 4)
    r = cm.binary_rates(cm.binary_confusion(cm.confusion_counts(df))).collect()[0]
    assert r.specificity == pytest.approx(0.8)
    assert r.precision == pytest.approx(0.75)
    assert r.npv == pytest.approx(2 / 3)
    assert r.fpr == pytest.approx(0.2)
    assert r.fdr == pytest.approx(0.25)
    assert r.fnr == pytest.approx(0.4)
    assert r.accuracy == pytest.approx(0.7)
    assert r.recall == pytest.approx(0.6)
    assert r.f1 == pytest.approx(2 / 3)


def test_perfect_classifier_has_no_error(spark):
    df = triples(spark, [(0, 0, 2), (1, 1, 3)])
    m = cm.binary_confusion(cm.confusion_counts(df)).collect()[0]
    assert (m.fp, m.fn) == (0, 0)
    assert cm.binary_rates(cm.binary_confusion(cm.confusion_counts(df))).collect()[0].accuracy == 1.0


def test_never_predicting_positive_gives_null_precision(spark):
    df = triples(spark, [(0, 0, 2), (1, 0, 3)])
    r = cm.binary_rates(cm.binary_confusion(cm.confusion_counts(df))).collect()[0]
    assert r.precision is None and r.fdr is None
    assert r.recall == 0.0 and r.f1 == 0.0


def test_three_classes_one_never_predicted(spark):
    df = triples(spark, [(0, 0, 3), (0, 1, 1), (1, 0, 1), (1, 1, 2), (2, 0, 1), (2, 1, 2)])
    per_class = cm.per_class_confusion(cm.confusion_counts(df))
    got = {r.class_label: (r.tp, r.fp, r.fn, r.tn) for r in per_class.collect()}
    assert got == {0.0: (3, 2, 1, 4), 1.0: (2, 3, 1, 4), 2.0: (0, 0, 3, 7)}
    s = cm.multiclass_summary(per_class).collect()[0]
    assert s.accuracy == pytest.approx(0.5)
    assert s.weighted_f1 == pytest.approx(5 / 12)
    assert s.weighted_precision == pytest.approx(0.36)
    assert s.weighted_recall == pytest.approx(0.5)


def test_one_class_table(spark):
    df = triples(spark, [(0, 0, 4)])
    per_class = cm.per_class_confusion(cm.confusion_counts(df))
    r = per_class.collect()[0]
    assert (r.tp, r.fp, r.fn, r.tn) == (4, 0, 0, 0)
    rates = cm.per_class_rates(per_class).collect()[0]
    assert rates.specificity is None


def test_multiclass_report_items(spark):
    df = triples(spark, [(0, 0, 3), (0, 1, 1), (1, 0, 1), (1, 1, 2), (2, 0, 1), (2, 1, 2)])
    counts = cm.confusion_counts(df, [])
    per_class = cm.per_class_confusion(counts, [])
    rep = reports.multiclass_report(counts, per_class, cm.multiclass_summary(per_class, []), [])
    got = {(r.metric, r.item): r.value for r in rep.collect()}
    assert got[("count", "2.0/1.0")] == 2.0
    assert got[("tp", "2.0")] == 0.0
    assert got[("precision", "2.0")] is None
    assert got[("rows", "")] == 10.0


def scored(spark, pairs, model="m"):
    return spark.createDataFrame(
        [(model, float(s), float(l)) for s, l in pairs], "model_name string, score double, label double"
    )


def test_tied_scores_curve_and_areas(spark):
    df = scored(spark, [(0.9, 1), (0.8, 1), (0.8, 0), (0.3, 0)])
    points = curves.roc_points(df)
    curve = curves.roc_curve(points).orderBy("point").collect()
    assert [(r.fpr, r.tpr) for r in curve] == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)]
    a = curves.curve_areas(points).collect()[0]
    assert a.area_under_roc == pytest.approx(7 / 8)
    assert a.area_under_pr == pytest.approx(11 / 12)
    b = curves.curve_areas(curves.binned_points(df)).collect()[0]
    assert b.area_under_roc == pytest.approx(7 / 8)
    assert b.area_under_pr == pytest.approx(11 / 12)


def test_reversed_scores_give_complementary_area(spark):
    pairs = [(0.1 * i, (i * 7) % 3 == 0) for i in range(40)]
    a = curves.curve_areas(curves.roc_points(scored(spark, pairs))).collect()[0].area_under_roc
    flipped = curves.curve_areas(curves.roc_points(scored(spark, [(-s, l) for s, l in pairs])))
    assert flipped.collect()[0].area_under_roc == pytest.approx(1 - a)


def test_curve_without_negatives_is_null(spark):
    df = scored(spark, [(0.9, 1), (0.2, 1)])
    a = curves.curve_areas(curves.roc_points(df)).collect()[0]
    assert a.area_under_roc is None
    assert a.area_under_pr == pytest.approx(1.0)


def test_regression_errors(spark):
    df = spark.createDataFrame(
        [("m", 1.0, 1.0), ("m", 2.0, 3.0), ("m", 3.0, 2.0), ("m", 4.0, 6.0)],
        "model_name string, label double, prediction double",
    )
    r = reg.regression_errors(df).collect()[0]
    assert r.mse == pytest.approx(1.5)
    assert r.rmse == pytest.approx(math.sqrt(1.5))
    assert r.mae == pytest.approx(1.0)
    assert r.r2 == pytest.approx(-0.2)


def test_isotonic_pools_violators(spark):
    from modelyard.plans.training import train

    df = spark.createDataFrame(
        [(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (4.0, 4.0)], "col_0 double, label double"
    )
    run = train(spark, df, "isotonic_regression", n_features=1)
    try:
        got = [r.prediction for r in run.scored.orderBy("col_0").collect()]
    finally:
        run.release()
    assert got == pytest.approx([1.0, 2.5, 2.5, 4.0])


def test_feature_order_follows_the_table():
    assert select_features(["col_2", "label", "col_0", "col_7"], 4) == ["col_2", "col_0"]
    with pytest.raises(ValueError):
        select_features(["label", "x"], 4)


def test_rates_do_not_depend_on_partitioning(spark):
    df = triples(spark, [(0, 0, 30), (0, 1, 11), (1, 0, 9), (1, 1, 25)])
    one = cm.binary_rates(cm.binary_confusion(cm.confusion_counts(df.coalesce(1)))).collect()
    many = cm.binary_rates(cm.binary_confusion(cm.confusion_counts(df.repartition(7)))).collect()
    assert one == many


def test_binned_areas_stay_close_to_exact(spark, mid_dir):
    from modelyard.sources.tables import read_named

    scores = read_named(spark, mid_dir, "binary_scores")
    exact = {r.model_name: r for r in curves.curve_areas(curves.roc_points(scores)).collect()}
    distinct = {
        r.model_name: r.n
        for r in scores.where(F.col("label").isNotNull() & F.col("score").isNotNull())
        .groupBy("model_name").agg(F.countDistinct("score").alias("n")).collect()
    }
    coarse = curves.curve_areas(curves.binned_points(scores, bins=50)).collect()
    for r in coarse:
        assert r.area_under_roc == pytest.approx(exact[r.model_name].area_under_roc, rel=0.01)
    fine = {r.model_name: r for r in curves.curve_areas(curves.binned_points(scores)).collect()}
    for name, e in exact.items():
        assert fine[name].area_under_roc == pytest.approx(e.area_under_roc, rel=0.01)
        assert fine[name].area_under_pr == pytest.approx(e.area_under_pr, rel=0.01)
        if distinct[name] <= 1000:
            assert fine[name].area_under_roc == pytest.approx(e.area_under_roc, abs=1e-12)
            assert fine[name].area_under_pr == pytest.approx(e.area_under_pr, abs=1e-12)


def test_exact_curve_does_not_depend_on_range_count(spark):
    pairs = [((i * 37) % 101 / 10.0, (i * 11) % 5 < 2) for i in range(600)]
    rows = [("hot" if i % 3 else f"m{i % 4}", s, l) for i, (s, l) in enumerate(pairs)]
    df = spark.createDataFrame(
        [(m, float(s), float(l)) for m, s, l in rows], "model_name string, score double, label double"
    )
    one = curves.roc_curve(curves.roc_points(df, ranges=1)).collect()
    many = curves.roc_curve(curves.roc_points(df, ranges=13)).collect()
    assert sorted(one, key=_point_key) == sorted(many, key=_point_key)


def _point_key(row):
    return (row.model_name, row.point)


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_score_log_plans_stay_in_the_jvm(spark, small_dir):
    from modelyard.plans import score_logs
    from modelyard.sources.tables import read_named

    scores = read_named(spark, small_dir, "binary_scores")
    for df in (
        curves.curve_areas(curves.roc_points(scores)),
        curves.curve_areas(curves.binned_points(scores)),
        score_logs.threshold_sweep(spark, small_dir),
        score_logs.multiclass_accuracy(spark, small_dir),
    ):
        plan = _plan_text(df)
        for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
            assert python_node not in plan


def test_exact_curve_windows_are_partitioned(spark, small_dir):
    from modelyard.sources.tables import read_named

    scores = read_named(spark, small_dir, "binary_scores")
    points = curves.roc_points(scores)
    plan = _plan_text(points)
    assert "SinglePartition" not in plan


def test_area_interval_of_four_scores(spark):
    rows = [("m", 0.9, 1.0), ("m", 0.8, 1.0), ("m", 0.8, 0.0), ("m", 0.3, 0.0), ("one", 0.5, 1.0), ("pair", 0.5, 1.0), ("pair", 0.1, 0.0)]
    scored = spark.createDataFrame(rows, "model_name string, score double, label double")
    found = {r.model_name: r for r in curves.area_intervals(curves.roc_points(scored)).collect()}
    assert found["m"].area_under_roc == pytest.approx(0.875)
    assert found["m"].standard_error == pytest.approx(0.176777, abs=1e-6)
    assert (found["m"].low, found["m"].high) == (pytest.approx(0.875 - 1.959964 * 0.1767767, abs=1e-5), 1.0)
    assert tuple(found["one"])[1:] == (1, 0, None, None, None, None)
    assert tuple(found["pair"])[1:] == (1, 1, 1.0, None, None, None)
