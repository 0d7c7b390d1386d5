"""Jobs that describe and check the training tables before any model is fitted."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators import isolation, quality
from modelyard.sources import tables as T
from modelyard.workspace import job_dir, publish, write_table

SHAPE_TABLES = [
    "binary_rows", "multiclass_rows", "regression_rows", "cluster_points",
    "binary_scores", "class_scores", "value_scores", "run_plan",
]


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level columns and stored rows of every table (Parquet footers answer the count)."""
    return _union([T.table_shape(T.read_named(spark, data_dir, n), n) for n in SHAPE_TABLES])


def select_features(spark: SparkSession, data_dir: str, n_features: int = 4) -> DataFrame:
    """The feature columns each training table offers for ``n_features``, in table order."""
    columns = {n: T.read_named(spark, data_dir, n).columns for n in T.TRAINING_TABLES}
    return T.feature_columns_frame(spark, columns, n_features)


def class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labels of each labelled classification table with index and row count."""
    return _union(
        [T.class_labels(T.read_named(spark, data_dir, n), n) for n in ("binary_rows", "multiclass_rows")]
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, NaN and negative counts, range, mean and spread of every DOUBLE column."""
    return _union([quality.feature_profile(T.read_named(spark, data_dir, n), n) for n in T.TRAINING_TABLES])


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1/5/25/50/75/95/99% quantiles of every feature and label."""
    return _union(
        [quality.feature_quantiles(T.read_named(spark, data_dir, n), n) for n in T.TRAINING_TABLES]
    )


def validate_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored key failing a check, with its reason and copy count, written aside."""
    parts = []
    for name in T.TRAINING_TABLES:
        df = T.read_named(spark, data_dir, name)
        features = T.select_features(df.columns, 4)
        label = "label" if name in T.LABELLED_TABLES else None
        parts.append(quality.quarantine_reasons(df, name, T.ROW_KEYS[name], features, label))
    out = job_dir(spark, "validate_feature_rows", data_dir)
    return publish(_union(parts), f"{out}/quarantine", files=None)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_id, label and the feature array of every usable two-class training row.

    Rows with a missing label or feature are written to the job's quarantine folder.
    """
    df = T.read_named(spark, data_dir, "binary_rows")
    features = T.select_features(df.columns, 4)
    usable, rejected = quality.split_usable(df, features, "label")
    write_table(rejected, f"{job_dir(spark, 'assemble_features', data_dir)}/quarantine")
    return usable.select(
        "row_id", "label", F.array(*[F.col(f).cast("double") for f in features]).alias("features")
    )


def unusual_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How unusual the features of each two-class training row are together, to find wrong entries."""
    df = T.read_named(spark, data_dir, "binary_rows")
    return isolation.outlier_scores(df, T.ROW_KEYS["binary_rows"], T.select_features(df.columns, 4))
