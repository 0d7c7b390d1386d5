"""Error quantiles over any range of days, from one stored summary per model and day.

A summary is a mergeable quantile sketch, so a range never reads the log again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from modelyard.operators.scorelog import utc_day

#: Sketch size. Ranks are off by about 0.15 % of the rows at most, in 99 of 100 answers.
SKETCH_SIZE = 2_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _finite(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def summarise_days(predictions: DataFrame) -> DataFrame:
    """(model_name, day, n_rows, errors) of rows with a finite label and prediction.

    ``errors`` is a sketch of the absolute errors, built where the rows are and merged by group.
    """
    return (
        predictions.where(_finite("label") & _finite("prediction"))
        .groupBy("model_name", utc_day("scored_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.kll_sketch_agg_double(F.abs(F.col("label") - F.col("prediction")), SKETCH_SIZE).alias("errors"),
        )
    )


def quantiles_of_ranges(days: DataFrame) -> DataFrame:
    """Row count and error quantiles between every two days of a model.

    All ranges with the same first day come from one pass that merges a day at a time.
    """
    starts = days.select("model_name", F.col("day").alias("first_day"))
    upto = Window.partitionBy("model_name", "first_day").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranges = starts.join(days, "model_name").where("first_day <= day").select(
        "model_name", "first_day", F.col("day").alias("last_day"), F.sum("n_rows").over(upto).alias("n_rows"),
        F.kll_merge_agg_double("errors", SKETCH_SIZE).over(upto).alias("merged"),
    )
    return ranges.select(
        "model_name", "first_day", "last_day", "n_rows",
        *[F.kll_sketch_get_quantile_double("merged", F.lit(q)).alias(name) for name, q in QUANTILES.items()],
    )
