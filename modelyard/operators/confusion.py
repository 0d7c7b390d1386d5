"""Confusion counts and everything derived from them.

The only pass over row-scale data is one grouped count per (group, label,
prediction). Spark combines it map-side, so each task ships at most one partial
count per pair it saw and a hot model costs no more than a cold one. Every later step
works on those few counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.rates import RATE_NAMES, rate_columns, ratio


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def confusion_counts(
    scored: DataFrame,
    keys: Sequence[str] = ("model_name",),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Rows per (keys, label, prediction) over rows with a non-null label.

    Pairs that never occur are absent. Repeated rows count each time.
    """
    return (
        scored.where(F.col(label).isNotNull())
        .groupBy(*_cols(keys), F.col(label).alias("label"), F.col(prediction).alias("prediction"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def binary_confusion(
    counts: DataFrame, keys: Sequence[str] = ("model_name",), positive: float = 1.0
) -> DataFrame:
    """The 2x2 matrix per group from ``confusion_counts``: (keys, tp, fp, fn, tn).

    A label or prediction equal to ``positive`` is positive; anything else is
    negative. A missing cell is 0.
    """
    is_label = F.col("label") == F.lit(positive)
    is_pred = F.col("prediction") == F.lit(positive)

    def cell(cond: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint").alias(name)

    return counts.groupBy(*_cols(keys)).agg(
        cell(is_label & is_pred, "tp"),
        cell(~is_label & is_pred, "fp"),
        cell(is_label & ~is_pred, "fn"),
        cell(~is_label & ~is_pred, "tn"),
    )


def with_rates(matrix: DataFrame) -> DataFrame:
    """Append the nine rates to a frame with tp, fp, fn and tn columns."""
    return matrix.select("*", *rate_columns())


def binary_rates(matrix: DataFrame, keys: Sequence[str] = ("model_name",)) -> DataFrame:
    """(keys, nine rates) from a 2x2 matrix frame."""
    return matrix.select(*_cols(keys), *rate_columns())


def per_class_confusion(counts: DataFrame, keys: Sequence[str] = ("model_name",)) -> DataFrame:
    """One-vs-rest counts per (keys, class_label) from ``confusion_counts``.

    A group's classes are the labels and predictions that occur in it. Each class's
    tp is its diagonal cell, fp its column total minus tp, fn its row total minus tp,
    and tn the rest, so a class that is never predicted gets tp = fp = 0.
    """
    keys = list(keys)
    actual = counts.groupBy(*keys, F.col("label").alias("class_label")).agg(
        F.sum("n").alias("actual")
    )
    predicted = counts.groupBy(*keys, F.col("prediction").alias("class_label")).agg(
        F.sum("n").alias("predicted")
    )
    diagonal = (
        counts.where(F.col("label") == F.col("prediction"))
        .groupBy(*keys, F.col("label").alias("class_label"))
        .agg(F.sum("n").alias("hits"))
    )
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("total"))
    per_class = actual.join(predicted, [*keys, "class_label"], "full_outer").join(
        diagonal, [*keys, "class_label"], "left"
    )
    # Without keys the totals are a single row.
    per_class = per_class.join(totals, keys, "inner") if keys else per_class.crossJoin(totals)
    tp = F.coalesce(F.col("hits"), F.lit(0))
    act = F.coalesce(F.col("actual"), F.lit(0))
    pred = F.coalesce(F.col("predicted"), F.lit(0))
    return per_class.select(
        *keys,
        "class_label",
        tp.cast("bigint").alias("tp"),
        (pred - tp).cast("bigint").alias("fp"),
        (act - tp).cast("bigint").alias("fn"),
        (F.col("total") - act - pred + tp).cast("bigint").alias("tn"),
    )


def per_class_rates(per_class: DataFrame, keys: Sequence[str] = ("model_name",)) -> DataFrame:
    """(keys, class_label, nine rates) from ``per_class_confusion``."""
    return per_class.select(*keys, "class_label", *rate_columns())


def multiclass_summary(per_class: DataFrame, keys: Sequence[str] = ("model_name",)) -> DataFrame:
    """Per group: n_rows, accuracy and the label-weighted precision, recall and F1.

    A class is weighted by its share of the true labels. Precision counts as 0 for a
    class never predicted, F1 as 0 when tp is 0. Weighted recall equals accuracy.
    """
    keys = list(keys)
    actual = F.col("tp") + F.col("fn")
    predicted = F.col("tp") + F.col("fp")
    rows = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    precision = F.coalesce(ratio(F.col("tp"), predicted), F.lit(0.0))
    recall = F.coalesce(ratio(F.col("tp"), actual), F.lit(0.0))
    f1 = F.coalesce(ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")), F.lit(0.0))
    weight = ratio(actual, rows)
    return per_class.groupBy(*keys).agg(
        F.max(rows).cast("bigint").alias("n_rows"),
        ratio(F.sum("tp"), F.max(rows)).alias("accuracy"),
        F.sum(weight * precision).alias("weighted_precision"),
        F.sum(weight * recall).alias("weighted_recall"),
        F.sum(weight * f1).alias("weighted_f1"),
    )


__all__ = [
    "RATE_NAMES",
    "binary_confusion",
    "binary_rates",
    "confusion_counts",
    "multiclass_summary",
    "per_class_confusion",
    "per_class_rates",
    "with_rates",
]
