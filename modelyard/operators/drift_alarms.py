"""Bad stretches of models: days on which accuracy is clearly below that of the first week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days that set the accuracy a model is held to.
FIRST_DAYS = 7
#: How many standard errors a day's accuracy may lie below that.
TOLERANCE = 3


def drift_alarms(days: DataFrame) -> DataFrame:
    """One row per unbroken run of bad days, from (model_name, day, n_rows, correct).

    The test for a bad day compares integers, so a day exactly at the limit is never bad. Days
    without rows neither end nor lengthen a run. There is a row per model and day, so a window
    over a model's days is small.
    """
    model = Window.partitionBy("model_name")
    early = F.col("day") < F.date_add(F.min("day").over(model), FIRST_DAYS)
    dated = days.withColumn("early", early).select(
        "*",
        F.sum(F.when(F.col("early"), F.col("n_rows"))).over(model).alias("base_rows"),
        F.sum(F.when(F.col("early"), F.col("correct"))).over(model).alias("base_correct"),
        F.max("day").over(model).alias("newest"),
    )
    n, right, base, base_right = (
        F.col(c).cast("decimal(18,0)") for c in ("n_rows", "correct", "base_rows", "base_correct")
    )
    short = base_right * n - right * base
    bad = (short > 0) & (short * short > TOLERANCE**2 * base_right * (base - base_right) * n)
    later = dated.where("not early").withColumn("bad", bad)
    so_far = Window.partitionBy("model_name").orderBy("day")
    runs = later.withColumn("good_before", F.count_if(~F.col("bad")).over(so_far)).where("bad")
    return runs.groupBy("model_name", "good_before").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("bad_days"), F.sum("n_rows").alias("n_rows"),
        (F.sum("correct") / F.sum("n_rows")).alias("accuracy"),
        F.first(F.col("base_correct") / F.col("base_rows")).alias("first_week_accuracy"),
        (F.max("day") == F.first("newest")).alias("is_open"),
    ).drop("good_before")
