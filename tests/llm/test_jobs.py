"""Every job over whole tables that hold nothing."""

from __future__ import annotations

import inspect

import pytest

import corpus_pipeline
from modelyard.llm import jobs

JOBS = [f for name, f in inspect.getmembers(jobs, inspect.isfunction) if f.__module__ == jobs.__name__ and name[0] != "_"]


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "labels", "pages", "embeddings"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__)
def test_empty_tables_give_an_empty_result(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
