"""How large tables are spread over tasks and files, with the limits set low."""

from __future__ import annotations

import threading
import time

import pytest
from pyspark.sql import functions as F

from modelyard import workspace
from modelyard.plans import run_plan
from modelyard.plans import training as tr
from modelyard.plans.estimators import ESTIMATORS


@pytest.fixture
def one_partition(spark):
    """1,000 made-up rows that Spark reads as one partition."""
    ids = spark.range(0, 1_000, 1, 1)
    return ids.select(
        (F.col("id") % 7).cast("double").alias("col_0"), (F.col("id") % 11).cast("double").alias("col_1"),
        (F.col("id") % 2).cast("double").alias("label"),
    )


def test_a_large_partition_is_dealt_out(one_partition, monkeypatch):
    whole = tr.training_rows(one_partition, ESTIMATORS["naive_bayes"])
    assert whole.assembled.rdd.getNumPartitions() == 1 and whole.n_rows == 1_000
    monkeypatch.setattr(tr, "ROWS_PER_TASK", 130)
    rows = tr.training_rows(one_partition, ESTIMATORS["naive_bayes"])
    sizes = [r["count"] for r in rows.assembled.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and sum(sizes) == 1_000 and max(sizes) <= 130
    assert rows.assembled.exceptAll(whole.assembled).count() == 0
    nothing = tr.training_rows(one_partition.limit(0), ESTIMATORS["naive_bayes"])
    assert nothing.n_rows == 0 and nothing.assembled.count() == 0


def test_runs_on_many_rows_are_all_written(spark, one_partition, scratch, monkeypatch):
    monkeypatch.setattr(tr, "ROWS_AT_ONCE", 1_000)
    asked = [(1, "naive_bayes", "a"), (2, "glm", "a"), (3, "glm", "b"), (4, "glm", "gone")]
    runs = [dict(run_id=i, estimator=e, table_name=t, n_features=4, params=None, seed=None) for i, e, t in asked]
    folder = {run["run_id"]: f"{scratch}/{run['run_id']}" for run in runs}
    tables = {"a": one_partition, "b": one_partition}
    errors = run_plan._run_all(spark, tables.__getitem__, runs, folder, 4)
    assert errors.keys() == {4} and "KeyError" in errors[4]
    for run_id in (1, 2, 3):
        assert spark.read.parquet(folder[run_id]).where("metric = 'rows'").count() == 1


def test_intermediate_tables_have_short_files(spark, monkeypatch):
    monkeypatch.setattr(workspace, "ROWS_PER_FILE", 300)
    stored = workspace.checkpointed(spark.range(0, 1_000, 1, 1))
    per_file = stored.groupBy(F.input_file_name()).count()
    assert sorted(r["count"] for r in per_file.collect()) == [100, 300, 300, 300]
