"""Error metrics of stored or fresh predictions, as one grouped aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.functions.rates import ratio

REGRESSION_METRICS = ["rows", "rmse", "mse", "mae", "r2"]


def regression_errors(
    scored: DataFrame,
    keys: Sequence[str] = ("model_name",),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """(keys, n_rows, rmse, mse, mae, r2) over rows with label and prediction.

    e = label - prediction; r2 = 1 - sum(e^2) / sum((label - mean label)^2), NULL when
    the labels do not vary. The label spread uses Spark's mergeable variance, which
    stays accurate where the textbook sum-of-squares formula would cancel.
    """
    keys = list(keys)
    e = F.col(label) - F.col(prediction)
    valid = scored.where(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    sums = valid.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.var_pop(label).alias("label_var"),
    )
    return sums.select(
        *keys,
        "n_rows",
        F.sqrt("mse").alias("rmse"),
        "mse",
        "mae",
        (F.lit(1.0) - ratio("mse", "label_var")).alias("r2"),
    )


def residual_summary(
    scored: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """One row: n_rows, rmse, mse, mae, r2, explained_variance, min and max residual.

    explained_variance is the mean of (prediction - mean label)^2, computed as
    var_pop(prediction) + (mean prediction - mean label)^2 so it needs one pass.
    """
    e = F.col(label) - F.col(prediction)
    sums = scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(e * e).alias("mse"),
        F.avg(F.abs(e)).alias("mae"),
        F.var_pop(label).alias("label_var"),
        F.var_pop(prediction).alias("pred_var"),
        F.avg(label).alias("label_mean"),
        F.avg(prediction).alias("pred_mean"),
        F.min(e).alias("min_residual"),
        F.max(e).alias("max_residual"),
    )
    shift = F.col("pred_mean") - F.col("label_mean")
    return sums.select(
        "n_rows",
        F.sqrt("mse").alias("rmse"),
        "mse",
        "mae",
        (F.lit(1.0) - ratio("mse", "label_var")).alias("r2"),
        (F.col("pred_var") + shift * shift).alias("explained_variance"),
        "min_residual",
        "max_residual",
    )
