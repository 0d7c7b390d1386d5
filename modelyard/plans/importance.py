"""How much fitted classifiers rely on each feature, measured by dealing its values out at random."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators import curves
from modelyard.plans import training as tr
from modelyard.plans.estimators import ESTIMATORS
from modelyard.plans.model_selection import CLASSIFIERS, side_by_side
from modelyard.sources.tables import read_named
from modelyard.workspace import checkpointed, checkpointed_finely, job_dir, passing_tables, publish

#: Up to this many rows, every row gets the value of every row, which gives the exact mean over all deals.
EXACT_ROWS = 150
#: In larger tables values come from a random sample of this many rows, and each class is
#: dealt values at least so often; both leave an error of about 0.005.
DONORS = 10_000
DEALS_PER_CLASS = 10_000
UNTOUCHED = ""


def deal_values(rows: DataFrame, features: list[str], key: str = "row_id") -> tuple[DataFrame, int | None]:
    """Copies of ``rows``, each with one feature's value taken from a random row.

    Returns (feature, donor, label, features...) and the number of rows if the deal is exact, else None.
    """
    classes = {r.positive: r.n for r in rows.groupBy((F.col("label") == 1.0).alias("positive")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    n = sum(classes.values())
    exact = n <= EXACT_ROWS
    drawn = rows.orderBy(F.xxhash64(key, F.lit("donor")), key).limit(DONORS).select(*features).collect()
    values = rows.sparkSession.createDataFrame(
        [(i, tuple(map(float, r))) for i, r in enumerate(drawn)], "donor int, given array<double>"
    )
    deals = {c: n if exact else math.ceil(DEALS_PER_CLASS / size) for c, size in classes.items()}
    times = F.when(F.col("label") == 1.0, deals.get(True, 1)).otherwise(deals.get(False, 1))
    dealt = rows.select(key, "label", *features, F.explode(F.sequence(F.lit(0), times - 1)).alias("deal"))
    dealt = dealt.select("*", F.explode(F.array(*map(F.lit, features))).alias("feature"))
    donor = F.col("deal") if exact else F.pmod(F.xxhash64(key, "deal", "feature"), F.lit(max(len(drawn), 1)))
    # DONORS bounds the size of the broadcast side.
    dealt = dealt.withColumn("donor", donor.cast("int")).join(F.broadcast(values), "donor")
    replaced = [
        F.when(F.col("feature") == f, F.get("given", F.lit(i))).otherwise(F.col(f)).alias(f) for i, f in enumerate(features)
    ]
    return dealt.select("feature", "donor", "label", *replaced), n if exact else None


def _measures(log: DataFrame, exact: dict[str, int | None]) -> DataFrame:
    """(estimator, feature, accuracy, area) of all scored rows, as means over all ways to deal.

    Classes may be dealt values more or less often, so their accuracies are weighed by their share
    of the untouched rows. In an exact deal all pairs of rows also meet with the same donor, which a
    real deal never does: its part is taken out again.
    """
    keys = ["estimator", "feature"]
    by_class = log.groupBy(*keys, (F.col("label") == 1.0).alias("positive")).agg(
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("right"), F.count(F.lit(1)).alias("n")
    )
    share = by_class.where(F.col("feature") == UNTOUCHED).select("estimator", "positive", F.col("n").alias("share"))
    accuracy = by_class.join(share, ["estimator", "positive"]).groupBy(*keys).agg(
        (F.sum(F.col("right") * F.col("share")) / F.sum("share")).alias("accuracy")
    )
    area = curves.curve_areas(curves.roc_points(log, keys), keys).select(*keys, F.col("area_under_roc").alias("area"))
    small = [name for name, n in exact.items() if n and n > 1]
    if small:
        same = log.where(F.col("estimator").isin(small) & (F.col("feature") != UNTOUCHED))
        per_donor = [*keys, "donor"]
        same = curves.curve_areas(curves.roc_points(same, per_donor), per_donor)
        same = same.groupBy(*keys).agg(F.avg("area_under_roc").alias("same"))
        n = reduce(lambda c, name: c.when(F.col("estimator") == name, exact[name]), small, F.when(F.lit(False), 0))
        unlike = (n * F.col("area") - F.col("same")) / (n - 1)
        area = area.join(same, keys, "left").select(*keys, F.coalesce(unlike, "area").alias("area"))
    return accuracy.join(area, keys, "left")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """What accuracy and ROC area each two-class classifier loses when a feature's values are dealt at random."""
    table = read_named(spark, data_dir, "binary_rows")
    inputs = {
        non_negative: tr.training_rows(table, ESTIMATORS[name], keep=("row_id",))
        for non_negative, name in ((False, "logistic_regression"), (True, "naive_bayes"))
    }
    try:
        with passing_tables(spark):
            dealt, exact = {}, {}
            for kind, rows in inputs.items():
                changed, exact[kind] = deal_values(rows.assembled, rows.features)
                untouched = rows.assembled.select(
                    F.lit(UNTOUCHED).alias("feature"), F.lit(-1).alias("donor"), "label", *rows.features
                )
                both = checkpointed(untouched.unionByName(changed))
                dealt[kind] = VectorAssembler(inputCols=rows.features, outputCol="features").transform(both)

            def scored(name: str) -> DataFrame:
                kind = ESTIMATORS[name].non_negative
                run = tr.fit_rows(inputs[kind], name)
                return run.model.transform(dealt[kind]).select(
                    F.lit(name).alias("estimator"), "feature", "donor", "label", "prediction",
                    tr.class_score(run).alias("score"),
                )

            log = checkpointed_finely(reduce(DataFrame.unionByName, side_by_side(scored, CLASSIFIERS, inputs[False])))
            found = _measures(log, {name: exact[ESTIMATORS[name].non_negative] for name in CLASSIFIERS})
            found = checkpointed(found, spark)
            whole = found.where(F.col("feature") == UNTOUCHED).select(
                "estimator", F.col("accuracy").alias("full_accuracy"), F.col("area").alias("full_area")
            )
            drops = found.where(F.col("feature") != UNTOUCHED).join(whole, "estimator").select(
                "estimator", "feature", (F.col("full_accuracy") - F.col("accuracy")).alias("accuracy_drop"),
                (F.col("full_area") - F.col("area")).alias("area_drop"),
            )
            return publish(drops, job_dir(spark, "feature_importance", data_dir) + "/drops")
    finally:
        for rows in inputs.values():
            rows.assembled.unpersist()
