"""Tables, their expected schemas, shapes, feature columns and class labels.

A job reads a table with the schema it expects: the stored footer schema is checked
against it first, so a missing column or a changed type fails loudly instead of
turning into silent nulls. Columns keep the order they have in the stored table,
because feature order follows table order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

D = T.DoubleType()
L = T.LongType()
TS = T.TimestampType()
S = T.StringType()


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in pairs])


_FEATURES8 = [(f"col_{i}", D) for i in range(8)]

# The columns each table must carry, in stored order.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "binary_rows": _fields(("row_id", L), *_FEATURES8, ("label", D), ("loaded_at", TS), ("note", S)),
    "multiclass_rows": _fields(("row_id", L), *_FEATURES8, ("label", D), ("loaded_at", TS)),
    "regression_rows": _fields(
        ("row_id", L), ("col_0", D), ("col_1", D), ("col_3", D), ("col_4", D), ("col_5", D),
        ("label", D), ("loaded_at", TS),
    ),
    "cluster_points": _fields(("point_id", L), *[(f"col_{i}", D) for i in range(4)]),
    "binary_scores": _fields(
        ("model_name", S), ("row_id", L), ("label", D), ("score", D), ("prediction", D),
        ("scored_at", TS),
    ),
    "class_scores": _fields(
        ("model_name", S), ("row_id", L), ("label", D), ("prediction", D),
        ("probability", T.ArrayType(D, True)), ("scored_at", TS),
    ),
    "value_scores": _fields(
        ("model_name", S), ("row_id", L), ("label", D), ("prediction", D), ("scored_at", TS),
    ),
    "run_plan": _fields(
        ("run_id", L), ("estimator", S), ("table_name", S), ("n_features", T.IntegerType()),
        ("params", S), ("seed", L), ("submitted_at", TS),
    ),
    "embeddings": _fields(
        ("vec_id", L), ("embedding", T.ArrayType(T.FloatType(), True)), ("label", T.IntegerType()),
    ),
}

# The labelled training tables, the unlabelled one, and their row keys.
TRAINING_TABLES = ["binary_rows", "multiclass_rows", "regression_rows", "cluster_points"]
LABELLED_TABLES = ["binary_rows", "multiclass_rows", "regression_rows"]
ROW_KEYS = {
    "binary_rows": "row_id",
    "multiclass_rows": "row_id",
    "regression_rows": "row_id",
    "cluster_points": "point_id",
}


class SchemaMismatch(ValueError):
    """A stored table lacks a column the job needs, or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` is stored under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _same_type(stored: T.DataType, expected: T.DataType) -> bool:
    if isinstance(expected, T.ArrayType) and isinstance(stored, T.ArrayType):
        return _same_type(stored.elementType, expected.elementType)
    if isinstance(expected, T.TimestampType):
        return isinstance(stored, (T.TimestampType, T.TimestampNTZType))
    return type(stored) is type(expected)


def read_table(
    spark: SparkSession, path: str, expected: T.StructType | str | None = None
) -> DataFrame:
    """Read a Parquet table, checking it against its expected schema.

    ``expected`` is a schema, or the name of one of ``TABLE_SCHEMAS``. The reader is
    given the stored schema explicitly, so no file beyond the footer is inspected up
    front and columns keep their stored order.
    """
    stored = spark.read.parquet(path).schema
    if isinstance(expected, str):
        expected = TABLE_SCHEMAS[expected]
    if expected is not None:
        by_name = {f.name: f.dataType for f in stored.fields}
        for field in expected.fields:
            if field.name not in by_name:
                raise SchemaMismatch(f"{path}: column {field.name} is missing")
            if not _same_type(by_name[field.name], field.dataType):
                raise SchemaMismatch(
                    f"{path}: column {field.name} is {by_name[field.name].simpleString()},"
                    f" expected {field.dataType.simpleString()}"
                )
    return spark.read.schema(stored).parquet(path)


def read_named(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its expected schema."""
    return read_table(spark, table_path(data_dir, name), name)


def select_features(columns, n_features: int = 4, prefix: str = "col_") -> list[str]:
    """The columns among ``col_0 .. col_{n-1}`` that exist, in table order.

    Missing ones are skipped silently; names compare exactly. Raises when none match.
    """
    wanted = {f"{prefix}{i}" for i in range(n_features)}
    chosen = [c for c in columns if c in wanted]
    if not chosen:
        raise ValueError(f"none of {prefix}0..{prefix}{n_features - 1} is in the table")
    return chosen


def feature_columns_frame(
    spark: SparkSession, tables: dict[str, list[str]], n_features: int = 4
) -> DataFrame:
    """One row per (table_name, feature_index, feature) for each table's columns."""
    rows = []
    for name, columns in tables.items():
        for i, feature in enumerate(select_features(columns, n_features)):
            rows.append((name, i, feature))
    schema = "table_name string, feature_index int, feature string"
    return spark.createDataFrame(rows, schema)


def table_shape(df: DataFrame, name: str) -> DataFrame:
    """(table_name, n_columns, n_rows) of one table: its stored rows, repeats included."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        "n_rows",
    )


def class_labels(df: DataFrame, name: str, label: str = "label") -> DataFrame:
    """Distinct labels ascending with a 0-based index and their stored row counts.

    The grouping shuffles only one partial count per label and partition; the ranking
    window then runs over the handful of distinct labels.
    """
    counts = (
        df.where(F.col(label).isNotNull() & ~F.isnan(label))
        .groupBy(F.col(label).alias("label"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("table_name", F.lit(name))
    )
    rank = Window.partitionBy("table_name").orderBy("label")
    return counts.select(
        "table_name",
        "label",
        (F.row_number().over(rank) - 1).cast("int").alias("class_index"),
        "n_rows",
    )
