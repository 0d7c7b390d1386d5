"""Long-form reports: one row per (metric, item) with a DOUBLE value.

Wide metric rows are turned long with ``unpivot``; every part of a report is
computed from a small aggregate, so assembling the report never touches row-scale
data again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.rates import RATE_NAMES, rate_columns

REPORT_COLUMNS = ["metric", "item", "value"]


def class_text(c: str | Column) -> Column:
    """A class label as report text: 2.0 becomes '2.0'."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("double").cast("string")


def long_form(
    wide: DataFrame,
    keys: Sequence[str],
    metrics: Sequence[str],
    item: Column | str | None = None,
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Unpivot ``metrics`` columns of ``wide`` into (keys, metric, item, value)."""
    keys = list(keys)
    item_col = F.lit("") if item is None else (F.col(item) if isinstance(item, str) else item)
    names = names or {}
    prepared = wide.select(
        *keys,
        item_col.alias("item"),
        *[F.col(m).cast("double").alias(names.get(m, m)) for m in metrics],
    )
    return prepared.unpivot(
        [*keys, "item"], [names.get(m, m) for m in metrics], "metric", "value"
    ).select(*keys, "metric", "item", "value")


def binary_report(
    matrix: DataFrame, areas: DataFrame | None, keys: Sequence[str] = ()
) -> DataFrame:
    """rows, tp, fp, fn, tn, the nine rates and, when given, both curve areas."""
    keys = list(keys)
    counted = matrix.select(
        *keys,
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("rows"),
        "tp", "fp", "fn", "tn",
        *rate_columns(),
    )
    report = long_form(counted, keys, ["rows", "tp", "fp", "fn", "tn", *RATE_NAMES])
    if areas is not None:
        if keys:  # a group whose rows all lack a score has no curve, but still its two rows
            areas = matrix.select(*keys).join(areas, keys, "left")
        report = report.unionByName(
            long_form(areas, keys, ["area_under_roc", "area_under_pr"])
        )
    return report


def multiclass_report(
    counts: DataFrame,
    per_class: DataFrame,
    summary: DataFrame,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Pair counts, one-vs-rest counts and rates per class, rows and weighted means.

    Items: 'label/prediction' for a pair count, the class as text for per-class
    metrics, and '' for rows, accuracy and the weighted means.
    """
    keys = list(keys)
    pairs = counts.select(
        *keys,
        F.lit("count").alias("metric"),
        F.concat_ws("/", class_text("label"), class_text("prediction")).alias("item"),
        F.col("n").cast("double").alias("value"),
    )
    classes = long_form(
        per_class.select("*", *rate_columns()),
        keys,
        ["tp", "fp", "fn", "tn", *RATE_NAMES],
        item=class_text("class_label"),
    )
    whole = long_form(
        summary,
        keys,
        ["n_rows", "accuracy", "weighted_precision", "weighted_recall", "weighted_f1"],
        names={"n_rows": "rows"},
    )
    return pairs.unionByName(classes).unionByName(whole)


def regression_report(errors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """rows, rmse, mse, mae and r2 in long form."""
    return long_form(errors, keys, ["n_rows", "rmse", "mse", "mae", "r2"], names={"n_rows": "rows"})
