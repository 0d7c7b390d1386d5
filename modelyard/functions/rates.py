"""Confusion rates as column expressions.

Every rate is a division of counts; a zero denominator gives NULL rather than an
error or an infinity, so a perfect classifier or a class that is never predicted
still yields a full row of results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine rates, in report order.
RATE_NAMES = [
    "specificity",
    "precision",
    "npv",
    "fpr",
    "fdr",
    "fnr",
    "accuracy",
    "recall",
    "f1",
]


def ratio(numerator, denominator) -> Column:
    """``numerator / denominator`` as DOUBLE, NULL when the denominator is 0."""
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.try_divide(num.cast("double"), den.cast("double"))


def rate_columns(tp="tp", fp="fp", fn="fn", tn="tn") -> list[Column]:
    """The nine rates from count columns, aliased by name in ``RATE_NAMES`` order."""
    tp, fp, fn, tn = (F.col(c) if isinstance(c, str) else c for c in (tp, fp, fn, tn))
    exprs = {
        "specificity": ratio(tn, fp + tn),
        "precision": ratio(tp, tp + fp),
        "npv": ratio(tn, tn + fn),
        "fpr": ratio(fp, fp + tn),
        "fdr": ratio(fp, fp + tp),
        "fnr": ratio(fn, fn + tp),
        "accuracy": ratio(tp + tn, tp + fp + fn + tn),
        "recall": ratio(tp, tp + fn),
        "f1": ratio(2 * tp, 2 * tp + fp + fn),
    }
    return [exprs[name].alias(name) for name in RATE_NAMES]
