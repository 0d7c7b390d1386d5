"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("modelyard-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="modelyard-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def mid_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def scratch():
    """A fresh folder for tables a test writes."""
    return tempfile.mkdtemp(prefix="modelyard-test-data-")


TABLES = [
    "binary_rows", "multiclass_rows", "regression_rows", "cluster_points", "binary_scores",
    "class_scores", "value_scores", "run_plan", "embeddings",
]


def duck(data_dir: str):
    """A DuckDB connection with a view per table in ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def normalise(value):
    import datetime
    import math

    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 5)
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = (value - value.utcoffset()).replace(tzinfo=None)
        return value.isoformat()
    return value


def rows_of(rows) -> list:
    out = [tuple(normalise(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(got, want) -> None:
    """Equal rows in any order; doubles may differ by a millionth, relative to their size."""
    import math

    def plain(value):
        if hasattr(value, "tolist"):
            value = value.tolist()
        if isinstance(value, (list, tuple)):
            return tuple(plain(v) for v in value)
        return value if isinstance(value, float) else normalise(value)

    def order(row):
        exact = [str(v) for v in row if not isinstance(v, (float, tuple))]
        return exact, [str(normalise(v)) for v in row]

    def close(a, b):
        if isinstance(a, tuple) and isinstance(b, tuple):
            return len(a) == len(b) and all(map(close, a, b))
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9) or (math.isnan(a) and math.isnan(b))
        return a == b

    got, want = (sorted((tuple(map(plain, r)) for r in rows), key=order) for rows in (got, want))
    assert len(got) == len(want)
    for a, b in zip(got, want):
        assert close(a, b), (a, b)
