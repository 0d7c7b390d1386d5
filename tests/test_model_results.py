"""What the training jobs report, recomputed from the usable rows with NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from modelyard.plans import model_jobs, table_jobs
from modelyard.plans import training as tr
from modelyard.sources.tables import TRAINING_TABLES, read_named, select_features


def usable(spark, folder, name, label="label", non_negative=False):
    """Features and labels of the rows without missing values, and the features' names."""
    df = read_named(spark, folder, name)
    features = select_features(df.columns)
    rows = df.select(*features, *([label] if label else [])).toPandas().dropna().to_numpy("float64")
    if non_negative:
        rows = rows[(rows[:, : len(features)] >= 0).all(axis=1)]
    return (rows[:, :-1], rows[:, -1], features) if label else (rows, None, features)


def with_ones(x):
    return np.column_stack([x, np.ones(len(x))])


def sigmoid(z):
    return 1 / (1 + np.exp(-z))


def logistic_weights(x, y):
    """Newton's method on standardised features; the weights are for the plain ones."""
    mean, scale = x.mean(axis=0), x.std(axis=0)
    design, beta = with_ones((x - mean) / scale), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = sigmoid(design @ beta)
        beta += np.linalg.solve((design.T * (p * (1 - p))) @ design, design.T @ (y - p))
    weights = beta[:-1] / scale
    return np.append(weights, beta[-1] - weights @ mean)


def errors(y, predicted):
    e = y - predicted
    return {
        "rows": len(y), "mse": np.mean(e**2), "rmse": np.sqrt(np.mean(e**2)), "mae": np.mean(abs(e)),
        "r2": 1 - (e @ e) / np.sum((y - y.mean()) ** 2),
    }


def tail(t, dof=None):
    """Chance of a value at least as far from zero as ``t``: normal, or Student's with ``dof``."""
    if dof is None:
        return math.erfc(abs(t) / math.sqrt(2))
    x = np.linspace(0, abs(t), 200_001)
    log_scale = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    return 1 - 2 * np.trapezoid(np.exp(log_scale - (dof + 1) / 2 * np.log1p(x**2 / dof)), x)


def normal_density(x, mean, covariance):
    offset = x - mean
    distance = np.sum(offset @ np.linalg.inv(covariance) * offset, axis=1)
    return np.exp(-distance / 2) / np.sqrt(np.linalg.det(2 * math.pi * covariance))


def inference(features, beta, covariance, dof, normal=False):
    """coefficient, std_error, t_value and p_value of each term, as report rows."""
    spread = np.sqrt(np.diag(covariance))
    t = beta / spread
    p = [tail(value, None if normal else dof) for value in t]
    columns = {"coefficient": beta, "std_error": spread, "t_value": t, "p_value": p}
    return {(name, term): v for name, values in columns.items() for term, v in zip([*features, "intercept"], values)}


def binomial_fit(x, y, features):
    beta = logistic_weights(x, y)
    design = with_ones(x)
    p = sigmoid(design @ beta)
    loss = lambda q: -2 * np.sum(np.log(np.where(y == 1, q, 1 - q)))
    rank = design.shape[1]
    summary = {
        "deviance": loss(p), "null_deviance": loss(np.full(len(y), y.mean())), "aic": loss(p) + 2 * rank, "dispersion": 1.0,
        "rank": rank, "residual_dof": len(y) - rank, "residual_dof_null": len(y) - 1,
    }
    covariance = np.linalg.inv((design.T * (p * (1 - p))) @ design)
    return p, summary, inference(features, beta, covariance, len(y) - rank, normal=True)


def gaussian_fit(x, y, features):
    design = with_ones(x)
    beta = np.linalg.lstsq(design, y, rcond=None)[0]
    fitted = design @ beta
    n, rank = design.shape
    squares = np.sum((y - fitted) ** 2)
    summary = {
        "deviance": squares, "null_deviance": np.sum((y - y.mean()) ** 2), "dispersion": squares / (n - rank),
        "aic": n * (math.log(2 * math.pi * squares / n) + 1) + 2 + 2 * rank,
        "rank": rank, "residual_dof": n - rank, "residual_dof_null": n - 1,
    }
    covariance = squares / (n - rank) * np.linalg.inv(design.T @ design)
    return fitted, summary, inference(features, beta, covariance, n - rank)


def assert_report(df, want, rel=1e-5):
    """The report has exactly the rows of ``want``; values are within ``rel``."""
    rows = [(r.metric, r.item, r.value) for r in df.collect()]
    found = {(metric, item): value for metric, item, value in rows}
    want = {key if isinstance(key, tuple) else (key, ""): value for key, value in want.items()}
    assert len(found) == len(rows) and found.keys() == want.keys()
    for key, value in want.items():
        assert found[key] == (None if value is None else pytest.approx(value, rel=rel, abs=1e-7)), key


def coefficients(spark, folder, features):
    """The job's coefficients, in the order of the features, then the intercept."""
    rows = model_jobs.classifier_coefficients(spark, folder).collect()
    found = {r.term: r.coefficient for r in rows}
    assert len(rows) == len(found) and found.keys() == {*features, "intercept"}
    return np.array([found[term] for term in [*features, "intercept"]])


def test_classifier_coefficients_are_optimal(spark, small_dir):
    x, y, features = usable(spark, small_dir, "binary_rows")
    found = coefficients(spark, small_dir, features)
    want, scale = logistic_weights(x, y), np.append(x.std(axis=0), 1)
    assert np.allclose(found * scale, want * scale, atol=2e-3)


def test_logistic_scores_follow_from_the_coefficients(spark, small_dir):
    df = read_named(spark, small_dir, "binary_rows")
    features = select_features(df.columns)
    beta = coefficients(spark, small_dir, features)
    rows = df.select("row_id", "label", *features).toPandas().dropna()
    margin = with_ones(rows[features].to_numpy()) @ beta
    want = sorted(zip(rows["row_id"], rows["label"], margin, sigmoid(margin), (margin > 0).astype(float)))
    found = sorted(map(tuple, model_jobs.logistic_scores(spark, small_dir).collect()))
    assert np.allclose(found, want, rtol=1e-9)


def test_glm_summary_equals_newton_and_least_squares(spark, small_dir):
    found = {r.family: r.asDict() for r in model_jobs.glm_summary(spark, small_dir).collect()}
    assert set(found) == {"binomial", "gaussian"}
    for family, table, fit in (("binomial", "binary_rows", binomial_fit), ("gaussian", "regression_rows", gaussian_fit)):
        x, y, features = usable(spark, small_dir, table)
        want = fit(x, y, features)[1] | {"n_rows": len(y), "family": family}
        assert found[family].keys() == want.keys()
        assert all(found[family][k] == (v if k == "family" else pytest.approx(v, rel=1e-5)) for k, v in want.items())


def test_linear_summary_and_reports_equal_least_squares(spark, small_dir):
    x, y, features = usable(spark, small_dir, "regression_rows")
    fitted, summary, terms = gaussian_fit(x, y, features)
    residuals = {
        "explained_variance": np.mean((fitted - y.mean()) ** 2),
        "min_residual": min(y - fitted), "max_residual": max(y - fitted),
    }
    row = model_jobs.linear_summary(spark, small_dir).first().asDict()
    want = {"n_rows" if k == "rows" else k: v for k, v in (errors(y, fitted) | residuals).items()}
    assert row == pytest.approx(want, rel=1e-6)
    assert_report(model_jobs.linear_regression(spark, small_dir), errors(y, fitted) | residuals | terms)
    assert_report(model_jobs.glm_gaussian(spark, small_dir), errors(y, fitted) | summary | terms)


def test_binomial_report_equals_newton(spark, small_dir):
    x, y, features = usable(spark, small_dir, "binary_rows")
    fitted, summary, terms = binomial_fit(x, y, features)
    assert_report(model_jobs.glm_binomial(spark, small_dir), errors(y, fitted) | summary | terms, rel=1e-4)


def test_isotonic_report_equals_pooling(spark, small_dir):
    x, y, _ = usable(spark, small_dir, "regression_rows")
    pools = []
    for value in np.unique(x[:, 0]):
        same = y[x[:, 0] == value]
        pools.append([same.sum(), len(same), [value]])
        while len(pools) > 1 and pools[-2][0] / pools[-2][1] >= pools[-1][0] / pools[-1][1]:
            total, n, values = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + n, pools[-1][2] + values]
    level = {value: total / n for total, n, values in pools for value in values}
    assert_report(model_jobs.isotonic_regression(spark, small_dir), errors(y, np.array([level[v] for v in x[:, 0]])))


def bayes_scores(x, y):
    """Log scores of multinomial naive Bayes with one added to every sum."""
    classes = np.arange(int(y.max()) + 1)
    sums = np.array([x[y == c].sum(axis=0) for c in classes]) + 1
    counts = np.array([(y == c).sum() for c in classes]) + 1
    return x @ np.log(sums / sums.sum(axis=1, keepdims=True)).T + np.log(counts / counts.sum())


def rates(tp, fp, fn, tn):
    ratio = lambda a, b: a / b if b else None
    return {
        "tp": tp, "fp": fp, "fn": fn, "tn": tn, "accuracy": (tp + tn) / (tp + fp + fn + tn),
        "precision": ratio(tp, tp + fp), "recall": ratio(tp, tp + fn), "f1": ratio(2 * tp, 2 * tp + fp + fn),
        "specificity": ratio(tn, tn + fp), "npv": ratio(tn, tn + fn), "fpr": ratio(fp, fp + tn),
        "fdr": ratio(fp, fp + tp), "fnr": ratio(fn, fn + tp),
    }


def one_against_rest(y, predicted, label):
    pairs = [(y == label, predicted == label), (y != label, predicted == label),
             (y == label, predicted != label), (y != label, predicted != label)]
    return rates(*[int(np.sum(a & b)) for a, b in pairs])


def test_two_class_bayes_report_equals_closed_form(spark, small_dir):
    x, y, _ = usable(spark, small_dir, "binary_rows", non_negative=True)
    raw = bayes_scores(x, y)
    score, predicted = raw[:, 1], raw.argmax(axis=1)
    cuts = np.unique(score)[::-1]
    tp, fp = (np.array([np.sum((score >= c) & (y == k)) for c in cuts]) for k in (1, 0))
    tpr, fpr, precision = tp / sum(y == 1), fp / sum(y == 0), tp / (tp + fp)
    areas = {
        "area_under_roc": np.trapezoid([0, *tpr], [0, *fpr]),
        "area_under_pr": np.trapezoid([precision[0], *precision], [0, *tpr]),
    }
    assert_report(
        model_jobs.naive_bayes_binary(spark, small_dir), {"rows": len(y)} | one_against_rest(y, predicted, 1) | areas
    )


def test_multiclass_bayes_report_equals_closed_form(spark, small_dir):
    x, y, _ = usable(spark, small_dir, "multiclass_rows", non_negative=True)
    predicted = bayes_scores(x, y).argmax(axis=1).astype(float)
    want = {("count", f"{a}/{b}"): np.sum((y == a) & (predicted == b)) for a, b in set(zip(y.tolist(), predicted.tolist()))}
    weighted = dict.fromkeys(("precision", "recall", "f1"), 0.0)
    for label in sorted({*y.tolist(), *predicted.tolist()}):
        one = one_against_rest(y, predicted, label)
        want |= {(name, str(label)): value for name, value in one.items()}
        for name in weighted:
            weighted[name] += np.mean(y == label) * (one[name] or 0)
    want |= {"rows": len(y), "accuracy": np.mean(y == predicted)} | {f"weighted_{k}": v for k, v in weighted.items()}
    assert_report(model_jobs.naive_bayes_multiclass(spark, small_dir), want)


def test_mixture_report_describes_its_own_clusters(spark, mid_dir):
    x, _, features = usable(spark, mid_dir, "cluster_points", label=None)
    report = {(r.metric, r.item): r.value for r in model_jobs.gaussian_mixture(spark, mid_dir).collect()}
    k, d = int(report["k", ""]), len(features)
    assert len(report) == 2 + k * (2 + d + d * d)
    centres = np.array([[report["center", f"{c}:{f}"] for f in features] for c in range(k)])
    covariances = [np.array([[report["cov", f"{c}:{a}:{b}"] for b in features] for a in features]) for c in range(k)]
    weights = [report["weight", str(c)] for c in range(k)]
    density = np.column_stack([
        w * normal_density(x, m, v) for w, m, v in zip(weights, centres, covariances)
    ])
    share = density / density.sum(axis=1, keepdims=True)
    assert [report["size", str(c)] for c in range(k)] == np.bincount(share.argmax(axis=1), minlength=k).tolist()
    assert report["log_likelihood", ""] == pytest.approx(np.log(density.sum(axis=1)).sum(), rel=1e-3)
    # One more step of the fit changes little: it had converged.
    assert np.allclose(share.mean(axis=0), weights, atol=0.01)
    means = share.T @ x / share.sum(axis=0)[:, None]
    assert np.allclose(means, centres, atol=0.05 * x.std(axis=0))
    for c in range(k):
        spread = (share[:, c, None] * (x - means[c])).T @ (x - means[c]) / share[:, c].sum()
        assert np.allclose(spread, covariances[c], atol=0.05 * np.outer(x.std(axis=0), x.std(axis=0)))


@pytest.mark.parametrize("name", ["kmeans", "bisecting_kmeans"])
def test_cluster_reports_equal_their_assignments(spark, mid_dir, name):
    report = {(r.metric, r.item): r.value for r in getattr(model_jobs, name)(spark, mid_dir).collect()}
    run = tr.train(spark, read_named(spark, mid_dir, "cluster_points"), name)
    try:
        rows = run.scored.select(*run.features, "prediction").toPandas()
    finally:
        run.release()
    groups = sorted((tuple(g[run.features].mean()), len(g)) for _, g in rows.groupby("prediction"))
    want = {("k", ""): len(groups)} | {("size", str(c)): n for c, (_, n) in enumerate(groups)}
    want |= {("center", f"{c}:{f}"): v for c, (m, _) in enumerate(groups) for f, v in zip(run.features, m)}
    assert report == pytest.approx(want, rel=1e-9)
    centres = model_jobs.cluster_centers(spark, mid_dir).where(f"model = '{name}'").collect()
    assert {("center", f"{r.cluster}:{r.feature}"): r.center for r in centres} == pytest.approx(
        {key: v for key, v in want.items() if key[0] == "center"}, rel=1e-9
    )


def test_assignments_are_the_nearest_centres(spark, small_dir):
    df = read_named(spark, small_dir, "cluster_points")
    features = select_features(df.columns)
    points = df.select("point_id", *features).toPandas().dropna()
    found = model_jobs.cluster_assignments(spark, small_dir).toPandas()
    assert sorted(found["point_id"]) == sorted(points["point_id"])
    x = points[features].to_numpy()
    cluster = points["point_id"].map(dict(zip(found["point_id"], found["cluster"]))).to_numpy()
    centres = np.array([x[cluster == c].mean(axis=0) for c in (0, 1)])
    assert (np.argmin(((x[:, None] - centres[None]) ** 2).sum(axis=2), axis=1) == cluster).all()
    assert tuple(centres[0]) < tuple(centres[1])


def test_quantiles_have_the_right_ranks(spark, mid_dir):
    found = table_jobs.feature_quantiles_approx(spark, mid_dir).toPandas().set_index(["table_name", "column_name"])
    for name in TRAINING_TABLES:
        columns = read_named(spark, mid_dir, name).toPandas().select_dtypes("float64")
        assert set(found.loc[name].index) == set(columns)
        for column in columns:
            values, rows = np.sort(columns[column].dropna()), found.loc[(name, column)].sort_values("p")
            assert rows["p"].tolist() == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
            low, high = (np.searchsorted(values, rows["value"], side) for side in ("left", "right"))
            assert (low < high).all() and (np.diff(rows["value"]) >= 0).all()
            slack = 0.001 * len(values) + 1
            assert (low - slack <= rows["p"] * len(values)).all() and (rows["p"] * len(values) <= high + slack).all()
