"""Jobs that fit a model on a training table and report on it.

Each job reads its table with the expected schema, quarantines unusable rows under
its own folder, fits with the defaults described in ``estimators`` and writes its
report before releasing the persisted rows.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators import model_state
from modelyard.operators import regression as reg
from modelyard.operators import curves
from modelyard.operators.tree_rules import tree_leaves
from modelyard.plans import training as tr
from modelyard.sources.tables import read_named
from modelyard.workspace import job_dir, passing_tables, publish, write_table

BINARY = "binary_rows"
MULTI = "multiclass_rows"
CONTINUOUS = "regression_rows"
POINTS = "cluster_points"
BINOMIAL = {"family": "binomial"}


def _fit(spark, data_dir, job, table, estimator, params=None, keep=()) -> tr.TrainedRun:
    df = read_named(spark, data_dir, table)
    out = job_dir(spark, job, data_dir)
    return tr.train(
        spark, df, estimator, params=params, keep=keep, quarantine_path=f"{out}/quarantine"
    )


def _finish(spark, job, data_dir, run: tr.TrainedRun, result: DataFrame, name="report") -> DataFrame:
    """Write ``result`` under the job's folder, then release the run's rows."""
    try:
        return publish(result, f"{job_dir(spark, job, data_dir)}/{name}", files=None)
    finally:
        run.release()


def _report_job(spark, data_dir, job, table, estimator, params=None) -> DataFrame:
    run = _fit(spark, data_dir, job, table, estimator, params)
    with passing_tables(spark):
        return _finish(spark, job, data_dir, run, tr.report(run))


# Two-class classifiers on binary_rows.
def logistic_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logistic regression: counts, rates, exact areas and weights."""
    return _report_job(spark, data_dir, "logistic_binary", BINARY, "logistic_regression")


def linear_svc_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear hinge-loss classifier: counts, rates, exact areas and weights."""
    return _report_job(spark, data_dir, "linear_svc_binary", BINARY, "linear_svc")


def forest_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-tree random forest: counts, rates and exact areas over the class-1 share."""
    return _report_job(spark, data_dir, "forest_binary", BINARY, "random_forest_classifier")


def tree_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Gini tree: counts, rates and exact areas over the leaf's class-1 share."""
    return _report_job(spark, data_dir, "tree_binary", BINARY, "decision_tree_classifier")


def gbt_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees, logistic loss: counts, rates and exact areas."""
    return _report_job(spark, data_dir, "gbt_binary", BINARY, "gbt_classifier")


def naive_bayes_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes: counts, rates and exact areas."""
    return _report_job(spark, data_dir, "naive_bayes_binary", BINARY, "naive_bayes")


def glm_binomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logit-link GLM as a regression: errors, deviance summary, inference."""
    return _report_job(spark, data_dir, "glm_binomial", BINARY, "glm", BINOMIAL)


# Multiclass classifiers on multiclass_rows.
def logistic_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised softmax regression: per-class and weighted metrics."""
    return _report_job(spark, data_dir, "logistic_multiclass", MULTI, "logistic_regression")


def tree_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Gini tree over all classes: per-class and weighted metrics."""
    return _report_job(spark, data_dir, "tree_multiclass", MULTI, "decision_tree_classifier")


def forest_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-tree random forest over all classes: per-class and weighted metrics."""
    return _report_job(spark, data_dir, "forest_multiclass", MULTI, "random_forest_classifier")


def naive_bayes_multiclass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes over all classes: per-class and weighted metrics."""
    return _report_job(spark, data_dir, "naive_bayes_multiclass", MULTI, "naive_bayes")


# Regressors on regression_rows.
def tree_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """One variance-reduction tree: error metrics."""
    return _report_job(spark, data_dir, "tree_regression", CONTINUOUS, "decision_tree_regressor")


def gbt_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared-loss boosted trees: error metrics."""
    return _report_job(spark, data_dir, "gbt_regression", CONTINUOUS, "gbt_regressor")


def glm_gaussian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identity-link Gaussian GLM: errors, deviance summary, inference."""
    return _report_job(spark, data_dir, "glm_gaussian", CONTINUOUS, "glm")


def isotonic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-decreasing fit of the label on the first feature: error metrics."""
    return _report_job(spark, data_dir, "isotonic_regression", CONTINUOUS, "isotonic_regression")


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least squares with intercept: errors, residual summary, inference."""
    return _report_job(spark, data_dir, "linear_regression", CONTINUOUS, "linear_regression")


def forest_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-tree random forest regressor: error metrics."""
    return _report_job(spark, data_dir, "forest_regression", CONTINUOUS, "random_forest_regressor")


# Clusterers on cluster_points.
def gaussian_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-component mixture: sizes, weights, means, covariances, log-likelihood."""
    return _report_job(spark, data_dir, "gaussian_mixture", POINTS, "gaussian_mixture")


def kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means with k = 2: cluster count, sizes and centres."""
    return _report_job(spark, data_dir, "kmeans", POINTS, "kmeans")


def bisecting_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisecting k-means into four clusters: cluster count, sizes and centres."""
    return _report_job(spark, data_dir, "bisecting_kmeans", POINTS, "bisecting_kmeans")


# Model diagnostics.
def classifier_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights and intercept of unpenalised logistic regression, by feature."""
    job = "classifier_coefficients"
    run = _fit(spark, data_dir, job, BINARY, "logistic_regression")
    return _finish(spark, job, data_dir, run, model_state.coefficient_rows(spark, run.features, run.model))


def _glm_row(run: tr.TrainedRun, family: str) -> tuple:
    s = run.model.summary
    rank = int(s.rank)
    dof = int(s.residualDegreeOfFreedom)
    return (
        family, dof + rank, float(s.aic), float(s.deviance), float(s.nullDeviance),
        float(s.dispersion), rank, dof, int(s.residualDegreeOfFreedomNull),
    )


def glm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training summaries of the binomial GLM and the Gaussian GLM."""
    job = "glm_summary"
    rows = []
    for family, table, params in (("binomial", BINARY, BINOMIAL), ("gaussian", CONTINUOUS, None)):
        run = _fit(spark, data_dir, f"{job}_{family}", table, "glm", params)
        try:
            rows.append(_glm_row(run, family))
        finally:
            run.release()
    schema = (
        "family string, n_rows bigint, aic double, deviance double, null_deviance double,"
        " dispersion double, rank int, residual_dof bigint, residual_dof_null bigint"
    )
    return spark.createDataFrame(rows, schema)


def linear_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual summary of least squares with intercept on the continuous table."""
    job = "linear_summary"
    run = _fit(spark, data_dir, job, CONTINUOUS, "linear_regression")
    summary = reg.residual_summary(run.scored.select("label", "prediction"))
    return _finish(spark, job, data_dir, run, summary)


def coefficient_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients with standard errors, t and p values for the three linear fits."""
    job = "coefficient_inference"
    parts = []
    for model, table, estimator, params in (
        ("glm_binomial", BINARY, "glm", BINOMIAL),
        ("glm_gaussian", CONTINUOUS, "glm", None),
        ("linear_regression", CONTINUOUS, "linear_regression", None),
    ):
        run = _fit(spark, data_dir, f"{job}_{model}", table, estimator, params)
        try:
            s = run.model.summary
            n = int(s.numInstances) if estimator == "linear_regression" else int(
                s.residualDegreeOfFreedom + s.rank
            )
            rows = model_state.inference_rows(spark, run.features, run.model, n).collect()
            parts += [(model, *tuple(r)) for r in rows]
        finally:
            run.release()
    schema = (
        "model string, term string, coefficient double, std_error double, t_value double,"
        " p_value double, dof bigint"
    )
    return spark.createDataFrame(parts, schema)


def _cluster_fit(spark, data_dir, job, estimator, keep=()):
    run = _fit(spark, data_dir, job, POINTS, estimator, keep=keep)
    centres, order, assigned = tr.cluster_layout(run)
    return run, centres, order, assigned


def cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres of two-cluster k-means and four-cluster bisecting k-means."""
    rows = []
    for model in ("kmeans", "bisecting_kmeans"):
        run, centres, _, _ = _cluster_fit(spark, data_dir, f"cluster_centers_{model}", model)
        try:
            for c, centre in enumerate(centres):
                rows += [(model, c, f, float(v)) for f, v in zip(run.features, centre)]
        finally:
            run.release()
    return spark.createDataFrame(rows, "model string, cluster int, feature string, center double")


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster count and points per cluster for the mixture and both k-means fits."""
    rows = []
    for model in ("gaussian_mixture", "kmeans", "bisecting_kmeans"):
        run, _, order, assigned = _cluster_fit(spark, data_dir, f"cluster_sizes_{model}", model)
        try:
            counts = {
                r["cluster"]: r["n"]
                for r in assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n")).collect()
            }
            rows += [(model, c, len(order), int(counts.get(c, 0))) for c in range(len(order))]
        finally:
            run.release()
    return spark.createDataFrame(rows, "model string, cluster int, k int, size bigint")


def mixture_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixing weight per component and the fit's total log-likelihood."""
    run, _, order, _ = _cluster_fit(spark, data_dir, "mixture_summary", "gaussian_mixture")
    try:
        weights, _, _ = model_state.mixture_state(run.model, order)
        ll = float(run.model.summary.logLikelihood)
        rows = [(c, w, ll) for c, w in enumerate(weights)]
    finally:
        run.release()
    return spark.createDataFrame(rows, "cluster int, weight double, log_likelihood double")


def mixture_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and full covariance of each mixture component, one row per (i, j)."""
    run, _, order, _ = _cluster_fit(spark, data_dir, "mixture_components", "gaussian_mixture")
    try:
        _, means, covs = model_state.mixture_state(run.model, order)
        f = run.features
        rows = [
            (c, f[i], f[j], float(means[c][i]), float(covs[c][i, j]))
            for c in range(len(order))
            for i in range(len(f))
            for j in range(len(f))
        ]
    finally:
        run.release()
    schema = "cluster int, feature_i string, feature_j string, mean_i double, cov double"
    return spark.createDataFrame(rows, schema)


def cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable point's two-cluster k-means assignment, clusters by centre."""
    job = "cluster_assignments"
    run, _, _, assigned = _cluster_fit(spark, data_dir, job, "kmeans", keep=("point_id",))
    return _finish(spark, job, data_dir, run, assigned.select("point_id", "cluster"), name="assignments")


def naive_bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted log priors and per-feature log weights of naive Bayes per class."""
    job = "naive_bayes_parameters"
    run = _fit(spark, data_dir, job, BINARY, "naive_bayes")
    try:
        model = run.model
        labels = [
            r["label"] for r in run.usable.select("label").distinct().orderBy("label").collect()
        ]
        pi = model.pi.toArray()
        theta = model.theta.toArray()
        rows = []
        for label in labels:
            c = int(label)
            rows.append((float(label), "prior", float(pi[c])))
            rows += [(float(label), f, float(theta[c][j])) for j, f in enumerate(run.features)]
    finally:
        run.release()
    return spark.createDataFrame(rows, "label double, term string, value double")


def naive_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw scores, class-1 probability and predicted class of every usable row."""
    job = "naive_bayes_scores"
    run = _fit(spark, data_dir, job, BINARY, "naive_bayes", keep=("row_id",))
    raw = vector_to_array("rawPrediction")
    scores = run.scored.select(
        "row_id", "label", raw[0].alias("raw_0"), raw[1].alias("raw_1"),
        vector_to_array("probability")[1].alias("probability_1"), "prediction",
    )
    return _finish(spark, job, data_dir, run, scores, name="scores")


def logistic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin, probability and predicted class of every usable row under logistic regression."""
    job = "logistic_scores"
    run = _fit(spark, data_dir, job, BINARY, "logistic_regression", keep=("row_id",))
    scores = run.scored.select(
        "row_id", "label", vector_to_array("rawPrediction")[1].alias("margin"),
        vector_to_array("probability")[1].alias("probability"), "prediction",
    )
    return _finish(spark, job, data_dir, run, scores, name="scores")


def isotonic_fit_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted isotonic curve: one value per distinct first-feature value.

    The distinct values and their counts come from one grouped pass; the model then
    predicts each distinct value, which is exactly its fitted level.
    """
    job = "isotonic_fit_points"
    run = _fit(spark, data_dir, job, CONTINUOUS, "isotonic_regression")
    first = run.features[0]
    distinct = run.usable.groupBy(first).agg(F.count(F.lit(1)).alias("n_rows"))
    points = run.model.setFeaturesCol(first).transform(distinct)
    result = points.select(
        F.col(first).alias("col_0"), F.col("prediction").alias("fitted"), F.col("n_rows").cast("bigint")
    )
    return _finish(spark, job, data_dir, run, result, name="fit_points")


def embedding_softmax_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Softmax regression on 64-wide embeddings and ten labels: multiclass metrics."""
    job = "embedding_softmax_report"
    out = job_dir(spark, job, data_dir)
    df = read_named(spark, data_dir, "embeddings")
    width = 64
    well_formed = (
        F.col("label").isNotNull()
        & F.col("embedding").isNotNull()
        & (F.size("embedding") == width)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x))
    )
    flagged = df.withColumn(
        "reason", F.when(~F.coalesce(well_formed, F.lit(False)), F.lit("malformed_embedding"))
    )
    write_table(flagged.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    usable = flagged.where(F.col("reason").isNull())
    run = tr.train_vectors(spark, usable, "logistic_regression", "embedding")
    with passing_tables(spark):
        return _finish(spark, job, data_dir, run, tr.multiclass_classifier_report(run))


def logistic_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point of the ROC curve of the logistic regression just fitted."""
    job = "logistic_roc_curve"
    run = _fit(spark, data_dir, job, BINARY, "logistic_regression")
    scored = run.scored.select("label", vector_to_array("probability")[1].alias("score"))
    with passing_tables(spark):
        curve = curves.roc_curve(curves.roc_points(scored, []), []).select("point", "threshold", "fpr", "tpr")
        return _finish(spark, job, data_dir, run, curve, name="curve")


def linear_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable row's residual from the least-squares fit, also in standard deviations."""
    job = "linear_residuals"
    run = _fit(spark, data_dir, job, CONTINUOUS, "linear_regression", keep=("row_id",))
    rows = run.scored.select("row_id", "label", "prediction", (F.col("label") - F.col("prediction")).alias("residual"))
    squares, n = rows.agg(F.sum(F.col("residual") ** 2), F.count(F.lit(1))).first()
    free = n - len(run.features) - 1
    scale = (squares / free) ** 0.5 if free > 0 and squares else None
    result = rows.withColumn("standardised_residual", F.col("residual") / F.lit(scale).cast("double"))
    return _finish(spark, job, data_dir, run, result, name="residuals")


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted decision tree as rules: each leaf's range of every feature, its rows and its class."""
    job = "tree_rules"
    run = _fit(spark, data_dir, job, BINARY, "decision_tree_classifier")
    leaves, number = tree_leaves(run.model, run.features)
    limits = [(leaf.number, feature, *ends) for leaf in leaves for feature, ends in leaf.limits.items()]
    rules = spark.createDataFrame(limits, "leaf int, feature string, lower double, upper double")
    filled = run.usable.groupBy(number.alias("leaf")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("label") == 1.0).alias("positives")
    )
    majority = (2 * F.col("positives") > F.col("n_rows")).cast("double")
    return _finish(spark, job, data_dir, run, rules.join(filled, "leaf").withColumn("prediction", majority), name="rules")
