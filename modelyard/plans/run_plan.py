"""Requested training runs: validate each request, then run the accepted ones.

``validate_run_plan`` accepts or rejects every request with the first reason that
applies. ``compare_models`` runs the accepted requests and gathers their reports in
one long table. Each finished run is written on its own as soon as it completes, so
a stopped comparison resumes with the runs not yet written.
"""

from __future__ import annotations

import hashlib
import json
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.plans import training as tr
from modelyard.plans.estimators import CLUSTERING, DEFAULT_SEED, ESTIMATORS
from modelyard.sources.tables import LABELLED_TABLES, TRAINING_TABLES, read_named, table_path
from modelyard.workspace import content_stamp, job_dir, passing_tables, path_exists, publish, write_table

BINARY_ONLY = sorted(name for name, spec in ESTIMATORS.items() if spec.binary_only)
CLUSTERERS = sorted(name for name, spec in ESTIMATORS.items() if spec.family == CLUSTERING)
COMPARISON_SCHEMA = (
    "run_id bigint, estimator string, table_name string, family string,"
    " metric string, item string, value double"
)


def _two_class_tables(read: Callable[[str], DataFrame]) -> set[str]:
    """Labelled tables whose non-null labels are all 0.0 or 1.0 (one count each)."""
    found = set()
    for name in LABELLED_TABLES:
        odd = read(name).where(F.col("label").isNotNull() & ~F.col("label").isin(0.0, 1.0)).limit(1).count()
        if odd == 0:
            found.add(name)
    return found


def validate(plan: DataFrame, read: Callable[[str], DataFrame]) -> DataFrame:
    """(run_id, estimator, table_name, n_features, status, reason) per distinct request.

    ``read`` gives the training table of a name.
    """
    plan = plan.dropDuplicates(["run_id"])
    two_class = _two_class_tables(read)
    estimator = F.lower(F.trim(F.col("estimator")))
    table = F.col("table_name")
    # Inside an array, text behind the object or single quotes can't pass for an object.
    in_array = F.from_json(
        F.concat(F.lit("["), F.col("params"), F.lit("]")),
        "array<map<string,string>>",
        {"allowSingleQuotes": "false"},
    )
    is_object = F.coalesce((F.size(in_array) == 1) & in_array[0].isNotNull(), F.lit(False))
    bad_params = F.col("params").isNotNull() & ~is_object
    binary_only_on_multi = estimator.isin(*BINARY_ONLY) & ~table.isin(*sorted(two_class) or [""])
    labels_on_points = ~estimator.isin(*CLUSTERERS) & (table == F.lit("cluster_points"))
    reason = (
        F.when(~estimator.isin(*sorted(ESTIMATORS)), F.lit("unknown_estimator"))
        .when(~table.isin(*TRAINING_TABLES), F.lit("unknown_table"))
        .when(bad_params, F.lit("bad_params"))
        .when(binary_only_on_multi | labels_on_points, F.lit("bad_labels"))
    )
    return plan.select(
        "run_id",
        estimator.alias("estimator"),
        table.alias("table_name"),
        F.coalesce(F.col("n_features"), F.lit(4)).cast("int").alias("n_features"),
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        "params",
        "seed",
    )


def validate_run_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject every distinct request; rejected ones are written with reasons."""
    plan = read_named(spark, data_dir, "run_plan")
    checked = validate(plan, lambda name: read_named(spark, data_dir, name)).drop("params", "seed")
    out = job_dir(spark, "validate_run_plan", data_dir)
    publish(checked.where(F.col("status") == "rejected"), f"{out}/rejected")
    return checked


def _run_folder(base: str, run, data: str) -> str:
    """A run's output folder, named by its id and a digest of what it asks for.

    ``data`` is the training table's content stamp, so a changed table is trained on anew.
    """
    text = json.dumps(
        [run["estimator"], run["table_name"], run["n_features"], run["params"], run["seed"], data]
    )
    return f"{base}/runs/run_id={run['run_id']}/{hashlib.sha1(text.encode()).hexdigest()[:12]}"


def _header(run) -> list[Column]:
    """The columns that say which run a report row belongs to."""
    return [
        F.lit(run["run_id"]).cast("bigint").alias("run_id"),
        F.lit(run["estimator"]).alias("estimator"),
        F.lit(run["table_name"]).alias("table_name"),
        F.lit(ESTIMATORS[run["estimator"]].family).alias("family"),
    ]


def _error_text(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"


def _write_run(spark: SparkSession, rows: tr.TrainingRows, run, folder: str) -> str | None:
    """Train one accepted run and write its report to ``folder``; the error text if it fails.

    A failed run writes nothing, so the next comparison tries it again.
    """
    try:
        seed = run["seed"] if run["seed"] is not None else DEFAULT_SEED
        trained = tr.fit_rows(rows, run["estimator"], tr.parse_params(run["params"]), seed)
        started = time.perf_counter()
        with passing_tables(spark):
            report = tr.report(trained).cache()
            try:
                report.count()
                timings = spark.createDataFrame(
                    [
                        ("fit_seconds", "", trained.fit_seconds),
                        ("metric_seconds", "", time.perf_counter() - started),
                    ],
                    tr.REPORT_SCHEMA,
                )
                whole = report.unionByName(timings).select(*_header(run), "metric", "item", "value")
                write_table(whole, folder, files=1)
            finally:
                report.unpersist()
    except Exception as error:  # a failing run is reported, and the others go on
        return _error_text(error)
    return None


class _TrainingTables:
    """The training tables of a comparison, each read once and kept until it ends.

    Only labels and the features that some request can use are kept.
    """

    def __init__(self, spark: SparkSession, data_dir: str, n_features: int):
        self.spark, self.data_dir = spark, data_dir
        self.wanted = {"label", *(f"col_{i}" for i in range(n_features))}
        self.read: dict[str, DataFrame] = {}

    def __call__(self, name: str) -> DataFrame:
        if name not in self.read:
            table = read_named(self.spark, self.data_dir, name)
            columns = [c for c in table.columns if c in self.wanted]
            self.read[name] = table.select(columns).persist(StorageLevel.MEMORY_AND_DISK)
        return self.read[name]

    def release(self) -> None:
        for table in self.read.values():
            table.unpersist()


def _run_all(spark: SparkSession, tables: _TrainingTables, pending: list, folder: dict, concurrent_runs: int) -> dict:
    """Write the reports of all ``pending`` runs; the error texts of those that fail, by run.

    Runs that use the same rows and features share them. Rows are released as soon as their
    runs are done, while those of other rows go on. Runs on so many rows that memory has room
    for few of them go by themselves.
    """
    inputs: dict[tuple, list] = {}
    for run in pending:
        spec = ESTIMATORS[run["estimator"]]
        shared = (run["table_name"], run["n_features"], spec.non_negative, spec.family == CLUSTERING)
        inputs.setdefault(shared, []).append(run)
    errors, started = {}, []

    def finish() -> None:
        while started:
            rows, jobs = started.pop(0)
            errors.update({run_id: text for run_id, job in jobs.items() if (text := job.result())})
            rows.assembled.unpersist()

    # Independent runs share the cluster; a single small fit leaves most of it idle.
    with ThreadPoolExecutor(max_workers=concurrent_runs) as pool:
        for (name, n_features, *_), runs in inputs.items():
            try:
                rows = tr.training_rows(tables(name), ESTIMATORS[runs[0]["estimator"]], n_features)
            except Exception as error:  # no rows to train on: an error of each of these runs
                errors.update({run["run_id"]: _error_text(error) for run in runs})
                continue
            at_once = rows.fits_at_once(concurrent_runs)
            if at_once < concurrent_runs:
                finish()
            with ThreadPoolExecutor(at_once) if at_once < concurrent_runs else nullcontext(pool) as workers:
                jobs = {r["run_id"]: workers.submit(_write_run, spark, rows, r, folder[r["run_id"]]) for r in runs}
                started.append((rows, jobs))
            if at_once < concurrent_runs:
                finish()
        finish()
    return errors


def compare_models(spark: SparkSession, data_dir: str, concurrent_runs: int = 4) -> DataFrame:
    """Run every accepted request and gather all reports into one comparison table.

    Each training table is read once. Runs on the same rows and features share one persisted
    input, and up to ``concurrent_runs`` of all runs are submitted at once. Runs already written
    by an earlier call over the same data are not repeated. A run that fails, or whose rows
    can't be prepared, gives one ``error`` row and is tried again by the next call.
    """
    base = job_dir(spark, "compare_models", data_dir)
    plan = read_named(spark, data_dir, "run_plan")
    most = plan.agg(F.max(F.coalesce("n_features", F.lit(4)))).first()[0]
    tables = _TrainingTables(spark, data_dir, most or 0)
    try:
        accepted = validate(plan, tables).where(F.col("status") == "ok").orderBy("run_id").collect()
        stamps = {
            name: content_stamp(spark, table_path(data_dir, name)) for name in {r["table_name"] for r in accepted}
        }
        folder = {r["run_id"]: _run_folder(base, r, stamps[r["table_name"]]) for r in accepted}
        pending = [r for r in accepted if not path_exists(spark, folder[r["run_id"]] + "/_SUCCESS")]
        errors = _run_all(spark, tables, pending, folder, concurrent_runs)
    finally:
        tables.release()
    parts = [spark.createDataFrame([], COMPARISON_SCHEMA)]
    for run in accepted:
        text = errors.get(run["run_id"])
        if text is None:
            parts.append(spark.read.parquet(folder[run["run_id"]]))
        else:
            error = spark.createDataFrame([("error", text, None)], tr.REPORT_SCHEMA)
            parts.append(error.select(*_header(run), "metric", "item", "value"))
    return publish(reduce(lambda a, b: a.unionByName(b), parts), f"{base}/comparison")


#: Metrics of a whole model for which more, or less, is better.
LARGER_IS_BETTER = [
    "accuracy", "specificity", "precision", "npv", "recall", "f1", "area_under_roc", "area_under_pr",
    "weighted_precision", "weighted_recall", "weighted_f1", "r2", "log_likelihood",
]
SMALLER_IS_BETTER = ["fpr", "fdr", "fnr", "rmse", "mse", "mae", "aic"]


def best_runs(compared: DataFrame) -> DataFrame:
    """The best run for each training table and metric of a comparison.

    Runs within one millionth of the best value tie, and the smallest ``run_id`` wins.
    """
    sign = F.when(F.col("metric").isin(LARGER_IS_BETTER), 1).when(F.col("metric").isin(SMALLER_IS_BETTER), -1)
    group = Window.partitionBy("table_name", "metric")
    valued = (
        compared.where((F.col("item") == "") & F.col("value").isNotNull() & ~F.isnan("value"))
        .withColumn("good", sign * F.col("value"))
        .where("good is not null")
        .withColumn("best", F.max("good").over(group))
    )
    ties = F.col("good") >= F.col("best") - 1e-6 * F.abs("best")
    return valued.groupBy("table_name", "metric").agg(
        F.min(F.when(ties, F.struct("run_id", "estimator"))).alias("run"),
        F.max_by("value", "good").alias("value"),
        F.countDistinct("run_id").alias("n_runs"),
    ).select("table_name", "metric", "run.run_id", "run.estimator", "value", "n_runs")


def compare_models_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best accepted run for each training table and metric."""
    return best_runs(compare_models(spark, data_dir))
