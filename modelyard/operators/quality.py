"""Data-quality checks on training tables: quarantine, profiles and quantiles.

Each check is one pass over the table with all columns aggregated together, and the
wide result is turned long afterwards, so adding a column never adds a scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MISSING_LABEL = "missing_label"
MISSING_FEATURE = "missing_feature"
NEGATIVE_FEATURE = "negative_feature"
REPEATED = "repeated"


def _bad(c: str) -> Column:
    return F.col(c).isNull() | F.isnan(c)


def missing_any(columns: Sequence[str]) -> Column:
    """True when any of ``columns`` is NULL or NaN."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | _bad(c)
    return cond


def negative_any(columns: Sequence[str]) -> Column:
    """True when any of ``columns`` is below 0 (NULL and NaN are not)."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(F.col(c) < 0, F.lit(False))
    return cond


def rejection_reason(
    features: Sequence[str], label: str | None = "label", non_negative: bool = False
) -> Column:
    """The first reason a row cannot be used for training, or NULL when it can."""
    reason = F.lit(None).cast("string")
    if non_negative:
        reason = F.when(negative_any(features), F.lit(NEGATIVE_FEATURE)).otherwise(reason)
    reason = F.when(missing_any(features), F.lit(MISSING_FEATURE)).otherwise(reason)
    if label:
        reason = F.when(_bad(label), F.lit(MISSING_LABEL)).otherwise(reason)
    return reason


def split_usable(
    df: DataFrame,
    features: Sequence[str],
    label: str | None = "label",
    non_negative: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """(usable rows, rejected rows with a ``reason`` column) of one table."""
    flagged = df.withColumn("reason", rejection_reason(features, label, non_negative))
    usable = flagged.where(F.col("reason").isNull()).drop("reason")
    rejected = flagged.where(F.col("reason").isNotNull())
    return usable, rejected


def quarantine_reasons(
    df: DataFrame, name: str, key: str, features: Sequence[str], label: str | None
) -> DataFrame:
    """(table_name, row_key, reason, copies) for every stored key failing a check.

    One grouped pass per table: rows sharing a key are copies, so each key's flags
    and its copy count come from a single aggregation, combined map-side.
    """
    flags = [
        F.max(missing_any(features).cast("int")).alias(MISSING_FEATURE),
        F.max(negative_any(features).cast("int")).alias(NEGATIVE_FEATURE),
    ]
    if label:
        flags.append(F.max(_bad(label).cast("int")).alias(MISSING_LABEL))
    per_key = df.groupBy(F.col(key).alias("row_key")).agg(F.count(F.lit(1)).alias("copies"), *flags)
    reasons = [F.when(F.col(MISSING_FEATURE) == 1, F.lit(MISSING_FEATURE)),
               F.when(F.col(NEGATIVE_FEATURE) == 1, F.lit(NEGATIVE_FEATURE)),
               F.when(F.col("copies") > 1, F.lit(REPEATED))]
    if label:
        reasons.append(F.when(F.col(MISSING_LABEL) == 1, F.lit(MISSING_LABEL)))
    return (
        per_key.select(
            F.lit(name).alias("table_name"),
            F.col("row_key").cast("bigint").alias("row_key"),
            F.explode(F.filter(F.array(*reasons), lambda r: r.isNotNull())).alias("reason"),
            F.col("copies").cast("bigint").alias("copies"),
        )
    )


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]


def _clean(c: str) -> Column:
    return F.when(~F.isnan(c), F.col(c))


def feature_profile(df: DataFrame, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Counts of missing, NaN and negative values, range, mean and sample stddev.

    One row per DOUBLE column. Range, mean and spread ignore NULL and NaN values.
    """
    columns = list(columns or double_columns(df))
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, c in enumerate(columns):
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"n_null_{i}"),
            F.count_if(F.isnan(c)).alias(f"n_nan_{i}"),
            F.count_if(F.col(c) < 0).alias(f"n_negative_{i}"),
            F.min(_clean(c)).alias(f"min_value_{i}"),
            F.max(_clean(c)).alias(f"max_value_{i}"),
            F.avg(_clean(c)).alias(f"mean_{i}"),
            F.stddev_samp(_clean(c)).alias(f"stddev_{i}"),
        ]
    wide = df.agg(*aggs)
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"n_null_{i}").cast("bigint").alias("n_null"),
                    F.col(f"n_nan_{i}").cast("bigint").alias("n_nan"),
                    F.col(f"n_negative_{i}").cast("bigint").alias("n_negative"),
                    F.col(f"min_value_{i}").alias("min_value"),
                    F.col(f"max_value_{i}").alias("max_value"),
                    F.col(f"mean_{i}").alias("mean"),
                    F.col(f"stddev_{i}").alias("stddev"),
                )
                for i, c in enumerate(columns)
            ]
        )
    ).alias("c")
    return wide.select(F.lit(name).alias("table_name"), "n_rows", per_column).select(
        "table_name", "c.column_name", "n_rows", "c.n_null", "c.n_nan", "c.n_negative",
        "c.min_value", "c.max_value", "c.mean", "c.stddev",
    )


QUANTILE_PROBABILITIES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def feature_quantiles(
    df: DataFrame,
    name: str,
    columns: Sequence[str] | None = None,
    probabilities: Sequence[float] = QUANTILE_PROBABILITIES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of every column in one pass, as (table, column, p, value).

    Spark's quantile sketch keeps rank error within 1/accuracy of n and merges
    map-side, so the pass costs one small sketch per column and task. NULL and NaN
    are left out.
    """
    columns = list(columns or double_columns(df))
    probs = [float(p) for p in probabilities]
    wide = df.agg(
        *[F.percentile_approx(_clean(c), probs, accuracy).alias(f"q_{i}") for i, c in enumerate(columns)]
    )
    p_array = F.array(*[F.lit(p) for p in probs])
    nulls = F.array_repeat(F.lit(None).cast("double"), len(probs))
    per_column = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.coalesce(F.col(f"q_{i}"), nulls).alias("values"),
                )
                for i, c in enumerate(columns)
            ]
        )
    ).alias("c")
    return (
        wide.select(per_column)
        .select(
            "c.column_name",
            F.explode(
                F.zip_with(p_array, F.col("c.values"), lambda p, v: F.struct(p.alias("p"), v.alias("value")))
            ).alias("z"),
        )
        .select(F.lit(name).alias("table_name"), "column_name", "z.p", "z.value")
    )
