"""Calibrated scores, error ranges, drift alarms and tree rules against plain Python versions."""

from __future__ import annotations

import datetime
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from modelyard.operators import calibration
from modelyard.operators.drift_alarms import drift_alarms
from modelyard.plans import model_jobs, score_logs
from modelyard.sources.tables import read_named
from modelyard.streaming import jobs as streams


def _max_min_rate(labelled, x):
    """The isotonic fit at a labelled score, straight from its max-min formula."""
    scores = sorted({s for s, _ in labelled})

    def rate(a, b):
        inside = [y for s, y in labelled if a <= s <= b]
        return sum(inside) / len(inside)

    return max(min(rate(a, b) for b in scores if b >= x) for a in scores if a <= x)


def _expected_probability(labelled, x):
    scores = sorted({s for s, _ in labelled})
    if not scores:
        return None
    below, above = [s for s in scores if s <= x], [s for s in scores if s >= x]
    if not below or not above:
        return _max_min_rate(labelled, (below or above)[-1 if below else 0])
    a, b = below[-1], above[0]
    low, high = _max_min_rate(labelled, a), _max_min_rate(labelled, b)
    return low if a == b else low + (x - a) / (b - a) * (high - low)


def test_calibrated_scores_follow_the_max_min_formula(spark):
    random = np.random.default_rng(7)
    rows = [("four", float(i + 1), y) for i, y in enumerate([0.0, 1.0, 0.0, 1.0])]
    rows += [("unlabelled", 0.5, None), ("one", -3.0, 1.0), ("one", 9.0, math.nan)]
    for k in range(60):
        label = [0.0, 1.0, 4.0, None, math.nan][random.choice(5, p=[0.35, 0.4, 0.05, 0.15, 0.05])]
        rows.append(("many", float(random.integers(0, 35)) / 4, label))
    scores = spark.createDataFrame(rows, "model_name string, score double, label double").repartition(5)
    labelled = defaultdict(list)
    for name, score, label in rows:
        if label is not None and not math.isnan(label):
            labelled[name].append((score, float(label == 1.0)))
    found = calibration.calibrate(scores).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.probability == pytest.approx(_expected_probability(labelled[r.model_name], r.score))


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_calibration_keeps_each_models_mean_and_order(spark, data_root, data):
    found = score_logs.calibrated_scores(spark, f"{data_root}/{data}").toPandas()
    assert not found.duplicated(["model_name", "row_id"]).any()
    for _, model in found.groupby("model_name"):
        labelled = model[model.label.notna()]
        if len(labelled):
            assert labelled.probability.mean() == pytest.approx((labelled.label == 1.0).mean())
            assert (np.diff(model.sort_values("score").probability) >= -1e-12).all()


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_error_quantiles_have_the_right_ranks_in_every_range(spark, data_root, data):
    log = read_named(spark, f"{data_root}/{data}", "value_scores").toPandas()
    log = log[np.isfinite(log.label.astype(float)) & np.isfinite(log.prediction.astype(float))]
    log["error"], log["day"] = (log.label - log.prediction).abs(), log.scored_at.dt.date
    models = {name: rows for name, rows in log.groupby("model_name")}
    found = score_logs.error_quantiles_by_days(spark, f"{data_root}/{data}").collect()
    assert len(found) == sum(m.day.nunique() * (m.day.nunique() + 1) // 2 for m in models.values())
    for r in found:
        model = models[r.model_name]
        errors = np.sort(model.error[(model.day >= r.first_day) & (model.day <= r.last_day)])
        assert r.n_rows == len(errors) and r.p50 <= r.p90 <= r.p99
        for value, share in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            first, last = np.searchsorted(errors, value, "left") + 1, np.searchsorted(errors, value, "right")
            slack = 0.005 * len(errors) + 1
            assert first <= last and first - slack <= share * len(errors) <= last + slack


def _day(number):
    return datetime.date(2026, 3, number)


def test_a_stretch_of_bad_days_is_one_alarm(spark):
    # In its first week the model is right in 90 of 100 rows. A day of 100 rows may fall to 81, exactly.
    days = [("m", _day(1), 60, 54), ("m", _day(7), 40, 36)]
    days += [("m", _day(d), 100, right) for d, right in ((8, 81), (9, 80), (12, 70), (13, 81), (14, 50))]
    days += [("fine", _day(1), 10, 5), ("fine", _day(9), 10, 5), ("new", _day(3), 5, 0)]
    table = spark.createDataFrame(days, "model_name string, day date, n_rows long, correct long")
    found = [tuple(r) for r in drift_alarms(table).orderBy("first_day").collect()]
    assert found == [
        ("m", _day(9), _day(12), 2, 200, 0.75, 0.9, False), ("m", _day(14), _day(14), 1, 100, 0.5, 0.9, True),
    ]


def test_late_rows_correct_an_alarm_after_a_restart(spark, small_dir, scratch):
    scores = read_named(spark, small_dir, "binary_scores")
    path = f"{scratch}/binary_scores.parquet"

    def arrive(day, n, right):
        """Rows made up for this test: ``right`` of ``n`` predictions equal the label."""
        rows = spark.range(n).select(
            F.lit("m").alias("model_name"), F.col("id").alias("row_id"), F.lit(1.0).alias("label"),
            F.lit(0.5).alias("score"), (F.col("id") < right).cast("double").alias("prediction"),
            F.timestamp_seconds(F.unix_seconds(F.lit(f"2026-03-{day:02} 12:00:00").cast("timestamp"))).alias("scored_at"),
        )
        rows.select(*scores.columns).coalesce(1).write.mode("append").parquet(path)

    def alarms():
        return [(r.first_day, r.n_rows, r.is_open) for r in streams.stream_drift_alarms(spark, scratch, 1).collect()]

    arrive(1, 100, 90)
    arrive(9, 100, 50)
    assert alarms() == [(_day(9), 100, True)]
    assert alarms() == [(_day(9), 100, True)]
    arrive(10, 50, 45)
    assert alarms() == [(_day(9), 100, False)]
    arrive(9, 900, 880)
    assert alarms() == []


def test_streamed_alarms_equal_those_of_all_days(spark, mid_dir):
    daily = score_logs.model_drift_by_day(spark, mid_dir)
    days = daily.select("model_name", "day", "n_rows", F.round(F.col("accuracy") * F.col("n_rows")).cast("long").alias("correct"))
    want = sorted(tuple(r) for r in drift_alarms(days).collect())
    assert want and sorted(tuple(r) for r in streams.stream_drift_alarms(spark, mid_dir).collect()) == want


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_tree_rules_place_every_row_once_and_predict_as_the_tree(spark, data_root, data):
    folder = f"{data_root}/{data}"
    rules = model_jobs.tree_rules(spark, folder).toPandas()
    features = sorted(rules.feature.unique())
    rows = read_named(spark, folder, "binary_rows").select(*features, "label").toPandas().dropna()
    placed, counts = np.zeros(len(rows), int), defaultdict(int)
    for _, leaf in rules.groupby("leaf"):
        inside = np.ones(len(rows), bool)
        for r in leaf.itertuples():
            inside &= (rows[r.feature] > (-np.inf if np.isnan(r.lower) else r.lower)).to_numpy()
            inside &= (rows[r.feature] <= (np.inf if np.isnan(r.upper) else r.upper)).to_numpy()
        positives = int((rows.label[inside] == 1.0).sum())
        assert (leaf.n_rows == inside.sum()).all() and (leaf.positives == positives).all()
        placed += inside
        predicted = leaf.prediction.iloc[0]
        counts["tp" if predicted else "fn"] += positives
        counts["fp" if predicted else "tn"] += int(inside.sum()) - positives
    assert (placed == 1).all() and rules.leaf.nunique() <= 32
    report = {r.metric: r.value for r in model_jobs.tree_binary(spark, folder).collect()}
    assert {name: report[name] for name in ("tp", "fp", "fn", "tn")} == {k: counts[k] for k in ("tp", "fp", "fn", "tn")}
