"""Fit, score and report one model on one training table.

A run reads its table with the expected schema, sets aside rows that cannot be used
(with the reason), packs the chosen features into a vector, fits an MLlib estimator,
scores the same rows and turns the scored rows into a long report of
(metric, item, value). The usable rows are persisted once and serve the fit, the
scoring and every metric; the report is written out before they are released.
"""

from __future__ import annotations

import json
import math
import time
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators import confusion as cm
from modelyard.operators import curves, model_state, reports
from modelyard.operators import regression as reg
from modelyard.operators.nearest_centre import settle
from modelyard.operators.quality import split_usable
from modelyard.plans.estimators import (
    CLASSIFICATION,
    CLUSTERING,
    DEFAULT_SEED,
    ESTIMATORS,
    REGRESSION,
    EstimatorSpec,
    build_estimator,
    normalise_name,
)
from modelyard.sources.tables import select_features
from modelyard.workspace import checkpointed, ensure_checkpoint_dir, write_table

#: Settings of k-means under which its result is no fixed point.
PASS_LIMITS = {"maxIter", "tol", "distanceMeasure"}
#: Tables with a larger partition are dealt out anew, so that every core has part in a fit.
ROWS_PER_TASK = 100_000
#: Rows of all fits that run at once; each fit keeps its own copy of its rows, of about 200 bytes each.
ROWS_AT_ONCE = 20_000_000
REPORT_SCHEMA = "metric string, item string, value double"


@dataclass
class TrainedRun:
    """A fitted model with the rows it was fitted on and their scores."""

    spec: EstimatorSpec
    model: object
    features: list[str]
    usable: DataFrame
    scored: DataFrame
    params: dict = field(default_factory=dict)
    fit_seconds: float = 0.0

    def release(self) -> None:
        self.usable.unpersist()


def usable_rows(
    df: DataFrame,
    features: list[str],
    label: str | None,
    non_negative: bool,
    quarantine_path: str | None,
) -> DataFrame:
    """Rows fit for training; the others are written to ``quarantine_path`` with a reason."""
    usable, rejected = split_usable(df, features, label, non_negative)
    if quarantine_path:
        write_table(rejected, quarantine_path)
    return usable


@dataclass
class TrainingRows:
    """Usable rows with their features packed into a vector, persisted for several fits."""

    assembled: DataFrame
    features: list[str]
    label: str | None
    n_rows: int = 0

    def fits_at_once(self, most: int) -> int:
        """How many fits on these rows, up to ``most``, the cluster's memory has room for."""
        return max(1, min(most, ROWS_AT_ONCE // max(1, self.n_rows)))


def spread(rows: DataFrame) -> tuple[DataFrame, int]:
    """The rows persisted, in partitions of about ``ROWS_PER_TASK`` if one was larger, and their number."""
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    sizes = rows.groupBy(F.spark_partition_id().alias("part")).count()
    largest, total = sizes.agg(F.max("count"), F.sum("count")).first()
    if (largest or 0) <= ROWS_PER_TASK:
        return rows, total or 0
    dealt = rows.repartition(math.ceil(total / ROWS_PER_TASK)).persist(StorageLevel.MEMORY_AND_DISK)
    dealt.count()
    rows.unpersist()
    return dealt, total


def training_rows(
    df: DataFrame,
    spec: EstimatorSpec,
    n_features: int = 4,
    label: str = "label",
    keep: tuple[str, ...] = (),
    quarantine_path: str | None = None,
    features: list[str] | None = None,
) -> TrainingRows:
    """The rows of ``df`` that an estimator like ``spec`` can use, persisted.

    ``features`` defaults to the columns among col_0..col_{n_features-1} present,
    in table order. ``keep`` names extra columns (such as a row key) carried into
    the scored rows.
    """
    features = features or select_features(df.columns, n_features)
    use_label = label if spec.family != CLUSTERING else None
    rows = usable_rows(df, features, use_label, spec.non_negative, quarantine_path)
    columns = [*keep, *features] + ([label] if use_label else [])
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    assembled, n_rows = spread(assembler.transform(rows.select(*columns)))
    return TrainingRows(assembled, features, use_label, n_rows)


def estimator_spec(estimator: str | Estimator) -> EstimatorSpec:
    """What a registered name, or any MLlib estimator object, is and how it scores.

    Raises ``TypeError`` for an object that is no classifier, regressor or clusterer.
    """
    if isinstance(estimator, str):
        return ESTIMATORS[normalise_name(estimator)]
    predicts = isinstance(estimator, Estimator) and all(map(estimator.hasParam, ("featuresCol", "predictionCol")))
    if not predicts:
        raise TypeError(f"{type(estimator).__name__} is no classifier, regressor or clusterer")
    for spec in ESTIMATORS.values():
        if type(estimator) is spec.build:
            return spec
    if estimator.hasParam("rawPredictionCol"):
        family = CLASSIFICATION
    else:
        family = REGRESSION if estimator.hasParam("labelCol") else CLUSTERING
    return EstimatorSpec(type(estimator).__name__, family, type(estimator), "rawPrediction")


def _mean_by_first_feature(rows: TrainingRows) -> DataFrame:
    """One weighted row per distinct first feature; an isotonic fit on them is the same."""
    first = rows.features[0]
    means = rows.assembled.groupBy(first).agg(
        F.avg(rows.label).alias(rows.label), F.count(F.lit(1)).cast("double").alias("weight")
    )
    return VectorAssembler(inputCols=[first], outputCol="features").transform(means)


def fit_rows(
    rows: TrainingRows, estimator: str | Estimator, params: dict | None = None, seed: int | None = DEFAULT_SEED
) -> TrainedRun:
    """Fit ``estimator``, a registered name or an MLlib object, and score the same rows.

    ``params`` and ``seed`` apply to registered names; an object keeps its own settings.
    k-means goes on until no point changes its cluster, unless ``params`` say when to stop.
    """
    ensure_checkpoint_dir(rows.assembled.sparkSession)
    spec = estimator_spec(estimator)
    params = dict(params or {})
    if isinstance(estimator, str):
        model_est = build_estimator(spec.name, params, seed)
    else:
        model_est = estimator.copy()
    if rows.label and model_est.hasParam("labelCol"):
        model_est.set(model_est.getParam("labelCol"), rows.label)
    data = rows.assembled
    if spec.name == "isotonic_regression":
        data = _mean_by_first_feature(rows)
        model_est.set(model_est.getParam("weightCol"), "weight")
    started = time.perf_counter()
    model = model_est.fit(data)
    if spec.name == "kmeans" and isinstance(estimator, str) and not params.keys() & PASS_LIMITS:
        model = settle(data, rows.features, model.clusterCenters())
    elapsed = time.perf_counter() - started
    return TrainedRun(
        spec, model, rows.features, rows.assembled, model.transform(rows.assembled), params, elapsed
    )


def train(
    spark: SparkSession,
    df: DataFrame,
    estimator: str | Estimator,
    n_features: int = 4,
    params: dict | None = None,
    seed: int | None = DEFAULT_SEED,
    label: str = "label",
    keep: tuple[str, ...] = (),
    quarantine_path: str | None = None,
    features: list[str] | None = None,
) -> TrainedRun:
    """Fit ``estimator`` on the usable rows of ``df`` and score those rows.

    See ``training_rows`` and ``fit_rows`` for the arguments.
    """
    spec = estimator_spec(estimator)
    rows = training_rows(df, spec, n_features, label, keep, quarantine_path, features)
    return fit_rows(rows, estimator, params, seed)


def train_vectors(
    spark: SparkSession,
    df: DataFrame,
    estimator: str,
    vector_col: str,
    label: str = "label",
    params: dict | None = None,
    seed: int | None = DEFAULT_SEED,
) -> TrainedRun:
    """Fit on rows whose features already form an array column ``vector_col``."""
    ensure_checkpoint_dir(spark)
    spec = ESTIMATORS[normalise_name(estimator)]
    assembled = df.select(
        array_to_vector(F.col(vector_col).cast("array<double>")).alias("features"),
        F.col(label).cast("double").alias("label"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    model_est = build_estimator(spec.name, params, seed)
    started = time.perf_counter()
    model = model_est.fit(assembled)
    elapsed = time.perf_counter() - started
    return TrainedRun(spec, model, [vector_col], assembled, model.transform(assembled), dict(params or {}), elapsed)


# ----------------------------------------------------------------------------- reports


def class_score(run: TrainedRun) -> F.Column:
    """Element 1 of the model's score vector: how strongly a row looks like class 1."""
    return vector_to_array(run.spec.score)[1]


def is_two_class(run: TrainedRun, label: str = "label") -> bool:
    """Whether every usable label is 0.0 or 1.0 (decides binary or multiclass report)."""
    odd = run.usable.where(~F.col(label).isin(0.0, 1.0)).limit(1).count()
    return odd == 0


def binary_classifier_report(run: TrainedRun, label: str = "label") -> DataFrame:
    """rows, counts, nine rates and exact curve areas; weights for linear models."""
    scored = run.scored.select(F.col(label).alias("label"), "prediction", class_score(run).alias("score"))
    keys: list[str] = []
    counts = cm.confusion_counts(scored, keys)
    matrix = cm.binary_confusion(counts, keys)
    areas = curves.curve_areas(curves.roc_points(scored, keys), keys)
    report = reports.binary_report(matrix, areas, keys)
    if run.spec.name in ("logistic_regression", "linear_svc"):
        report = report.unionByName(linear_weight_rows(run))
    return report


def linear_weight_rows(run: TrainedRun) -> DataFrame:
    """coefficient rows (item = feature) and the intercept row of a linear classifier."""
    spark = run.usable.sparkSession
    model = run.model
    rows = [("coefficient", f, float(c)) for f, c in zip(run.features, model.coefficients)]
    rows.append(("intercept", "", float(model.intercept)))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def multiclass_classifier_report(run: TrainedRun, label: str = "label") -> DataFrame:
    """Pair counts, per-class counts and rates, rows, accuracy and weighted means."""
    scored = run.scored.select(F.col(label).alias("label"), "prediction")
    keys: list[str] = []
    # Stored once: every metric below comes from these few counts, not from scoring again.
    counts = checkpointed(cm.confusion_counts(scored, keys))
    per_class = cm.per_class_confusion(counts, keys)
    return reports.multiclass_report(counts, per_class, cm.multiclass_summary(per_class, keys), keys)


def regression_report(run: TrainedRun, label: str = "label") -> DataFrame:
    """rows, rmse, mse, mae, r2, plus summaries and inference for linear models."""
    spark = run.usable.sparkSession
    scored = run.scored.select(F.col(label).alias("label"), "prediction")
    errors = reg.regression_errors(scored, [])
    report = reports.regression_report(errors, [])
    model = run.model
    extra: list[tuple] = []
    if run.spec.name == "glm":
        summary = model.summary
        extra += [
            ("deviance", "", float(summary.deviance)),
            ("null_deviance", "", float(summary.nullDeviance)),
            ("aic", "", float(summary.aic)),
            ("dispersion", "", float(summary.dispersion)),
            ("rank", "", float(summary.rank)),
            ("residual_dof", "", float(summary.residualDegreeOfFreedom)),
            ("residual_dof_null", "", float(summary.residualDegreeOfFreedomNull)),
        ]
    if run.spec.name == "linear_regression":
        resid = reg.residual_summary(scored).select(
            "explained_variance", "min_residual", "max_residual"
        )
        report = report.unionByName(
            reports.long_form(resid, [], ["explained_variance", "min_residual", "max_residual"])
        )
    if run.spec.name in ("glm", "linear_regression"):
        n_rows = int(model.summary.numInstances) if run.spec.name == "linear_regression" else int(
            model.summary.residualDegreeOfFreedom + model.summary.rank
        )
        inference = model_state.inference_rows(spark, run.features, model, n_rows)
        for row in inference.collect():
            item = row["term"]
            for metric in ("coefficient", "std_error", "t_value", "p_value"):
                extra.append((metric, item, row[metric]))
    if extra:
        report = report.unionByName(spark.createDataFrame(extra, REPORT_SCHEMA))
    return report


def cluster_report(run: TrainedRun) -> DataFrame:
    """k, size per cluster and centre per (cluster, feature); weights, cov and
    log-likelihood for a mixture. Clusters are numbered by ascending centre."""
    spark = run.usable.sparkSession
    centres, order, assigned = cluster_layout(run)
    k = len(order)
    rows: list[tuple] = [("k", "", float(k))]
    sizes = dict(
        (r["cluster"], r["size"])
        for r in assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size")).collect()
    )
    for c in range(k):
        rows.append(("size", str(c), float(sizes.get(c, 0))))
    for c in range(k):
        for j, feature in enumerate(run.features):
            rows.append(("center", f"{c}:{feature}", float(centres[c][j])))
    if run.spec.name == "gaussian_mixture":
        weights, _, covs = model_state.mixture_state(run.model, order)
        for c in range(k):
            rows.append(("weight", str(c), weights[c]))
        rows.append(("log_likelihood", "", float(run.model.summary.logLikelihood)))
        for c in range(k):
            for i, fi in enumerate(run.features):
                for j, fj in enumerate(run.features):
                    rows.append(("cov", f"{c}:{fi}:{fj}", float(covs[c][i, j])))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def cluster_layout(run: TrainedRun):
    """(centres in new order, old ids in new order, scored rows with ``cluster``).

    k-means centres are the means of their members, taken with one grouped pass;
    a mixture's centres are its component means. Clusters are renumbered by
    ascending centre, comparing the first feature first.
    """
    model = run.model
    if run.spec.name == "gaussian_mixture":
        raw = [list(g.mean.toArray()) for g in model.gaussians]
        order = model_state.cluster_order(raw)
        centres = [raw[i] for i in order]
    else:
        k = len(model.clusterCenters())
        means = (
            run.scored.groupBy("prediction")
            .agg(*[F.avg(f).alias(f) for f in run.features])
            .collect()
        )
        raw = [list(c) for c in model.clusterCenters()]
        for r in means:
            raw[int(r["prediction"])] = [float(r[f]) for f in run.features]
        order = model_state.cluster_order(raw)
        centres = [raw[i] for i in order]
        assert len(order) == k
    assigned = run.scored.withColumn("cluster", model_state.renumber("prediction", order))
    return centres, order, assigned


def report(run: TrainedRun, label: str = "label") -> DataFrame:
    """The long report that suits the run's family and class count."""
    if run.spec.family == CLASSIFICATION:
        if is_two_class(run, label):
            return binary_classifier_report(run, label)
        return multiclass_classifier_report(run, label)
    if run.spec.family == REGRESSION:
        return regression_report(run, label)
    return cluster_report(run)


def parse_params(text: str | None) -> dict:
    """Run parameters from JSON text; NULL means none. Raises on anything but an object."""
    if text is None:
        return {}
    value = json.loads(text)
    if not isinstance(value, dict):
        raise ValueError("params must be a JSON object")
    return value
