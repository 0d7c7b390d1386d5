"""Each job against its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from modelyard.plans import run_plan, run_plan_sql, score_logs, score_logs_sql, table_jobs, table_jobs_sql
from modelyard.plans import model_jobs
from modelyard.streaming import jobs as streams

from .conftest import assert_same_rows, duck

CASES = [
    (score_logs.confusion_counts, score_logs_sql.CONFUSION_COUNTS),
    (score_logs.binary_confusion, score_logs_sql.BINARY_CONFUSION),
    (score_logs.binary_rates, score_logs_sql.BINARY_RATES),
    (score_logs.per_class_confusion, score_logs_sql.PER_CLASS_CONFUSION),
    (score_logs.per_class_rates, score_logs_sql.PER_CLASS_RATES),
    (score_logs.multiclass_accuracy, score_logs_sql.MULTICLASS_ACCURACY),
    (score_logs.weighted_f1, score_logs_sql.WEIGHTED_F1),
    (score_logs.weighted_precision, score_logs_sql.WEIGHTED_PRECISION),
    (score_logs.weighted_recall, score_logs_sql.WEIGHTED_RECALL),
    (score_logs.multiclass_report, score_logs_sql.MULTICLASS_REPORT),
    (score_logs.roc_curve, score_logs_sql.ROC_CURVE),
    (score_logs.area_under_roc, score_logs_sql.AREA_UNDER_ROC),
    (score_logs.area_under_pr, score_logs_sql.AREA_UNDER_PR),
    (score_logs.binary_report, score_logs_sql.BINARY_REPORT),
    (score_logs.regression_rmse, score_logs_sql.REGRESSION_RMSE),
    (score_logs.regression_mse, score_logs_sql.REGRESSION_MSE),
    (score_logs.regression_r2, score_logs_sql.REGRESSION_R2),
    (score_logs.regression_mae, score_logs_sql.REGRESSION_MAE),
    (score_logs.regression_report, score_logs_sql.REGRESSION_REPORT),
    (score_logs.model_leaderboard, score_logs_sql.MODEL_LEADERBOARD),
    (score_logs.threshold_sweep, score_logs_sql.THRESHOLD_SWEEP),
    (score_logs.hourly_model_accuracy, score_logs_sql.HOURLY_MODEL_ACCURACY),
    (score_logs.latest_score_per_row, score_logs_sql.LATEST_SCORE_PER_ROW),
    (score_logs.score_label_consistency, score_logs_sql.SCORE_LABEL_CONSISTENCY),
    (score_logs.model_drift_by_day, score_logs_sql.MODEL_DRIFT_BY_DAY),
    (score_logs.paired_model_comparison, score_logs_sql.PAIRED_MODEL_COMPARISON),
    (score_logs.roc_area_intervals, score_logs_sql.ROC_AREA_INTERVALS),
    (score_logs.disputed_labels, score_logs_sql.DISPUTED_LABELS),
    (table_jobs.table_shape, table_jobs_sql.TABLE_SHAPE),
    (table_jobs.select_features, table_jobs_sql.SELECT_FEATURES),
    (table_jobs.class_labels, table_jobs_sql.CLASS_LABELS),
    (table_jobs.feature_profile, table_jobs_sql.FEATURE_PROFILE),
    (table_jobs.validate_feature_rows, table_jobs_sql.VALIDATE_FEATURE_ROWS),
    (table_jobs.assemble_features, table_jobs_sql.ASSEMBLE_FEATURES),
    (model_jobs.naive_bayes_parameters, table_jobs_sql.NAIVE_BAYES_PARAMETERS),
    (model_jobs.naive_bayes_scores, table_jobs_sql.NAIVE_BAYES_SCORES),
    (model_jobs.isotonic_fit_points, table_jobs_sql.ISOTONIC_FIT_POINTS),
    (run_plan.validate_run_plan, run_plan_sql.VALIDATE_RUN_PLAN),
    (streams.stream_confusion_counts, score_logs_sql.BINARY_CONFUSION),
    (streams.stream_hourly_accuracy, score_logs_sql.HOURLY_MODEL_ACCURACY),
    (streams.stream_latest_scores, score_logs_sql.LATEST_SCORE_PER_ROW),
    (streams.stream_regression_errors, score_logs_sql.STREAM_REGRESSION_ERRORS),
    (streams.stream_naive_bayes_scoring, table_jobs_sql.NAIVE_BAYES_SCORES),
]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, job, sql, data):
    data_dir = f"{data_root}/{data}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {data} tables")
    assert_same_rows(job(spark, data_dir).collect(), duck(data_dir).execute(sql).fetchall())
