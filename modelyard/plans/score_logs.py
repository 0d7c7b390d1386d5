"""Jobs over stored score logs: metrics of models that were scored elsewhere.

``binary_scores`` holds two-class scores, ``class_scores`` multiclass predictions and
``value_scores`` regression predictions. Models are compared by ``model_name`` exactly
as stored. Every job is a handful of grouped aggregations; see the operators for
how each one keeps a hot model from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from modelyard.operators import confusion as cm
from modelyard.operators import calibration, curves, error_ranges, reports
from modelyard.operators import regression as reg
from modelyard.operators import scorelog
from modelyard.sources.tables import read_named, table_path
from modelyard.workspace import (
    VersionedTable, checkpointed, content_stamp, job_dir, passing_tables, path_exists, publish, write_table,
)

MODEL = ["model_name"]


def _binary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "binary_scores")


def _class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "class_scores")


def _value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named(spark, data_dir, "value_scores")


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (table_name, model_name, label, prediction) of both classifier logs."""
    parts = [
        cm.confusion_counts(read_named(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "model_name", "label", "prediction", "n"
        )
        for name in ("binary_scores", "class_scores")
    ]
    return parts[0].unionByName(parts[1])


def _binary_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.binary_confusion(cm.confusion_counts(_binary_scores(spark, data_dir)))


def binary_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each two-class model's tp, fp, fn and tn; positive class 1.0."""
    return _binary_matrix(spark, data_dir)


def binary_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each two-class model's nine confusion rates."""
    return cm.binary_rates(_binary_matrix(spark, data_dir))


def _per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.per_class_confusion(cm.confusion_counts(_class_scores(spark, data_dir)))


def per_class_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest counts for every class of every multiclass model."""
    return _per_class(spark, data_dir)


def per_class_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine one-vs-rest rates for every class of every multiclass model."""
    return cm.per_class_rates(_per_class(spark, data_dir))


def _multiclass_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.multiclass_summary(_per_class(spark, data_dir))


def multiclass_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each multiclass model's row count and share of rows predicted correctly."""
    return _multiclass_summary(spark, data_dir).select("model_name", "n_rows", "accuracy")


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each multiclass model's label-weighted mean of per-class F1."""
    return _multiclass_summary(spark, data_dir).select("model_name", "weighted_f1")


def weighted_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each multiclass model's label-weighted mean of per-class precision."""
    return _multiclass_summary(spark, data_dir).select("model_name", "weighted_precision")


def weighted_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each multiclass model's label-weighted mean of per-class recall (= accuracy)."""
    return _multiclass_summary(spark, data_dir).select("model_name", "weighted_recall")


def multiclass_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every multiclass metric of every stored model in one long table, written out."""
    with passing_tables(spark):
        counts = checkpointed(cm.confusion_counts(_class_scores(spark, data_dir)))
        per_class = cm.per_class_confusion(counts)
        report = reports.multiclass_report(counts, per_class, cm.multiclass_summary(per_class), MODEL)
        return publish(report, job_dir(spark, "multiclass_report", data_dir) + "/report")


def _exact_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.roc_points(_binary_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each two-class model's exact ROC curve, one point per distinct score."""
    return curves.roc_curve(_exact_points(spark, data_dir))


def _exact_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.curve_areas(_exact_points(spark, data_dir))


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each two-class model's exact area under the ROC curve."""
    return _exact_areas(spark, data_dir).select("model_name", "area_under_roc")


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each two-class model's exact area under the precision-recall curve."""
    return _exact_areas(spark, data_dir).select("model_name", "area_under_pr")


def _binned_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.curve_areas(curves.binned_points(_binary_scores(spark, data_dir)))


def area_under_roc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area from a curve of about a thousand bins per model."""
    return _binned_areas(spark, data_dir).select("model_name", "area_under_roc")


def area_under_pr_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """PR area from a curve of about a thousand bins per model."""
    return _binned_areas(spark, data_dir).select("model_name", "area_under_pr")


def binary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, rates and exact curve areas of every two-class model, written out."""
    scores = _binary_scores(spark, data_dir)
    matrix = cm.binary_confusion(cm.confusion_counts(scores))
    with passing_tables(spark):
        areas = curves.curve_areas(curves.roc_points(scores))
        report = reports.binary_report(matrix, areas, MODEL)
        return publish(report, job_dir(spark, "binary_report", data_dir) + "/report")


def _errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reg.regression_errors(_value_scores(spark, data_dir))


def regression_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each regression model's row count and root mean squared error."""
    return _errors(spark, data_dir).select("model_name", "n_rows", "rmse")


def regression_mse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each regression model's row count and mean squared error."""
    return _errors(spark, data_dir).select("model_name", "n_rows", "mse")


def regression_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each regression model's row count and coefficient of determination."""
    return _errors(spark, data_dir).select("model_name", "n_rows", "r2")


def regression_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each regression model's row count and mean absolute error."""
    return _errors(spark, data_dir).select("model_name", "n_rows", "mae")


def regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every regression model's error metrics in one long table, written out."""
    report = reports.regression_report(_errors(spark, data_dir), MODEL)
    out = job_dir(spark, "regression_report", data_dir)
    return publish(report, f"{out}/report")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-class models ranked by exact ROC area, with accuracy and row counts.

    rank = 1 + the number of models with a strictly larger area; it runs over one
    row per model, so the unpartitioned ranking window is model-sized.
    """
    scores = _binary_scores(spark, data_dir)
    matrix = cm.with_rates(cm.binary_confusion(cm.confusion_counts(scores)))
    areas = curves.curve_areas(curves.roc_points(scores)).select("model_name", "area_under_roc")
    board = matrix.select(
        "model_name",
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n_rows"),
        "accuracy",
    ).join(areas, "model_name", "left")
    by_area = board.where(F.col("area_under_roc").isNotNull()).select(
        "model_name",
        F.rank().over(Window.orderBy(F.col("area_under_roc").desc())).cast("int").alias("rank"),
    )
    ranked = board.join(by_area, "model_name", "left").select(
        "model_name", F.col("n_rows").cast("bigint"), "accuracy", "area_under_roc", "rank"
    )
    return ranked


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, precision, recall and F1 of each two-class model at 0.1, ..., 0.9."""
    return scorelog.threshold_sweep(_binary_scores(spark, data_dir))


def hourly_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each two-class model's accuracy per UTC hour of scoring time."""
    return scorelog.hourly_accuracy(_binary_scores(spark, data_dir))


def latest_score_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the scoring log into the current-scores table and return that table.

    The table keeps one row per (model_name, row_id); a newer score replaces an older
    one and a late, older row never does. A log that was merged before and has the same
    files since is not read again, and no new version is written for it.
    """
    folder = job_dir(spark, "latest_score_per_row", data_dir)
    table = VersionedTable(spark, folder + "/current")
    merged_log = f"{folder}/merged/{content_stamp(spark, table_path(data_dir, 'binary_scores'))}"
    current = table.read()
    if current is not None and path_exists(spark, merged_log + "/_SUCCESS"):
        return current
    written = table.write(scorelog.merge_latest(current, _binary_scores(spark, data_dir)))
    write_table(spark.range(1), merged_log, files=1)
    return written


def score_label_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orphan rows, label disagreements and missing values per two-class model."""
    return scorelog.label_consistency(
        _binary_scores(spark, data_dir), read_named(spark, data_dir, "binary_rows")
    )


def scored_rows_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct rows scored per two-class model, beside exact row counts."""
    return scorelog.distinct_rows_approx(_binary_scores(spark, data_dir))


#: Names of two-class models whose scores are probabilities start with one of these.
PROBABILITY_MODELS = ["lr", "glm", "nb", "rf", "gbt"]


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The observed positive rate in each decile of every probability-scoring model's scores.

    A row's decile follows from the share of the model's rows that score strictly lower,
    so equal scores share one. Everything comes from the counts per distinct score.
    """
    kind = F.regexp_extract("model_name", "^(" + "|".join(PROBABILITY_MODELS) + ")", 1)
    points = curves.roc_points(_binary_scores(spark, data_dir).where(kind != ""))
    rows, at_score = F.col("p") + F.col("n"), F.col("pos") + F.col("neg")
    lower = rows - F.col("tp") - F.col("fp")
    bins = (
        points.withColumn("decile", (1 + F.floor(10 * lower / rows)).cast("int"))
        .groupBy("model_name", "decile")
        .agg(
            F.sum(at_score).alias("n_rows"),
            F.sum("pos").alias("positives"),
            F.min("threshold").alias("min_score"),
            F.max("threshold").alias("max_score"),
            (F.sum(F.col("threshold") * at_score) / F.sum(at_score)).alias("mean_score"),
            (F.sum("pos") / F.sum(at_score)).alias("positive_rate"),
        )
    )
    return bins.join(curves.curve_areas(points).select("model_name", "area_under_roc"), "model_name")


def model_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each two-class model's accuracy and exact ROC area per UTC day, against its first seven days.

    A row of the first week counts for its day and for the week, so both kinds of period are
    measured in the same passes. Period 0 is the week, and period n is day n of the model.
    """
    scores = _binary_scores(spark, data_dir).where(F.col("label").isNotNull())
    scores = scores.withColumn("day", scorelog.utc_day("scored_at"))
    first = scores.groupBy("model_name").agg(F.min("day").alias("first_day"))
    number = F.date_diff("day", "first_day") + 1
    dated = scores.join(first, "model_name").select(
        "model_name", "label", "prediction", "score",
        F.explode(F.when(number <= 7, F.array(F.lit(0), number)).otherwise(F.array(number))).alias("period"),
    )
    keys = ["model_name", "period"]
    areas = curves.curve_areas(curves.roc_points(dated, keys), keys)
    measured = dated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )
    measured = checkpointed(measured.join(areas.drop("area_under_pr"), keys, "left"))
    week = measured.where("period = 0").select(
        "model_name", F.col("accuracy").alias("first_week_accuracy"), F.col("area_under_roc").alias("first_week_area")
    )
    days = measured.where("period > 0").join(week, "model_name").join(first, "model_name")
    return days.select(
        "model_name", F.date_add("first_day", F.col("period") - 1).alias("day"), "n_rows", "accuracy",
        "area_under_roc", "first_week_accuracy", "first_week_area",
        (F.col("accuracy") - F.col("first_week_accuracy")).alias("accuracy_change"),
        (F.col("area_under_roc") - F.col("first_week_area")).alias("area_change"),
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of two-class models, compared on the training rows that both have scored."""
    latest = scorelog.latest_scores(_binary_scores(spark, data_dir))
    return scorelog.paired_outcomes(latest, read_named(spark, data_dir, "binary_rows"))


def roc_area_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each two-class model's ROC area over its current scores, with a 95 % confidence interval."""
    latest = scorelog.latest_scores(_binary_scores(spark, data_dir)).where(~F.isnan("label"))
    return curves.area_intervals(curves.roc_points(latest))


def disputed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training rows whose label most two-class models contradict, to be looked at before the next fit."""
    latest = scorelog.latest_scores(_binary_scores(spark, data_dir))
    return scorelog.contradicted_labels(latest, read_named(spark, data_dir, "binary_rows"))


def calibrated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current scores of every two-class model as probabilities that fit the observed positive rate."""
    latest = scorelog.latest_scores(_binary_scores(spark, data_dir)).select("model_name", "row_id", "label", "score")
    # A comparison with null is null, and NaN counts as larger than any number.
    return calibration.calibrate(checkpointed(latest.where(F.abs("score") < float("inf"))))


def error_quantiles_by_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each regression model's median, 90 % and 99 % error between any two of its days.

    The summaries per model and day stay in the job's folder, in the table ``days``.
    """
    days = error_ranges.summarise_days(_value_scores(spark, data_dir))
    stored = publish(days, job_dir(spark, "error_quantiles_by_days", data_dir) + "/days", files=None)
    return error_ranges.quantiles_of_ranges(stored)
