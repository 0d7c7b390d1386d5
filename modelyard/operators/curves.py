"""ROC and precision-recall curves and their areas, exact or binned.

Exact curve
    Each distinct score of a group is one threshold. Rows are counted per (group, score)
    first, which combines ties before any shuffle. The counts are range-partitioned on
    (group, score descending), so a large model is spread over many tasks. Running sums
    are taken within each range, and each range's offset (the counts of the
    higher-scoring ranges of the same group) comes from a small table of range totals.
    No window ever spans a whole group, and the previous point of a threshold is its
    running total minus its own counts, so no global ``lag`` is needed either.

Binned curve
    For speed at scale: neighbouring distinct scores are merged into about a thousand
    bins per group, cut at approximate quantiles of the score. Only the per-bin counts
    are shuffled. A group with at most about a thousand distinct scores keeps every
    score as its own bin and so gets the exact area.

Areas are trapezoids. Between consecutive points the ROC area adds
``neg_i * (2*TP_i - pos_i) / (2*N*P)`` and the PR area adds
``pos_i / P * (precision_i + precision_{i-1}) / 2``; the PR curve starts at recall 0
with the first threshold's precision.
"""

from __future__ import annotations

from collections.abc import Sequence

import math
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from modelyard.functions.rates import ratio
from modelyard.workspace import checkpointed


def labelled_scores(
    scored: DataFrame,
    keys: Sequence[str],
    score: str | Column = "score",
    label: str = "label",
    positive: float = 1.0,
) -> DataFrame:
    """(keys, score, is_pos) over rows with a label and a non-NaN score."""
    s = F.col(score) if isinstance(score, str) else score
    return scored.select(
        *[F.col(k) for k in keys], s.cast("double").alias("score"), F.col(label).alias("label")
    ).where(F.col("label").isNotNull() & F.col("score").isNotNull() & ~F.isnan("score")).select(
        *keys, "score", (F.col("label") == F.lit(positive)).cast("long").alias("is_pos")
    )


def roc_points(
    scored: DataFrame,
    keys: Sequence[str] = ("model_name",),
    score: str | Column = "score",
    label: str = "label",
    positive: float = 1.0,
    ranges: int | None = None,
) -> DataFrame:
    """The exact curve: one row per (keys, distinct score), thresholds descending.

    Columns: keys, point (1-based), threshold, pos, neg (rows at that score), tp, fp
    (rows with score >= threshold) and the group totals p and n. ``ranges`` is the
    number of ordered ranges; it defaults to ``spark.sql.shuffle.partitions``.
    """
    keys = list(keys)
    spark = scored.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = labelled_scores(scored, keys, score, label, positive)
    # Counting comes first: rows with equal scores are combined before anything is shuffled.
    counted = rows.groupBy(*keys, "score").agg(
        F.sum("is_pos").alias("pos"), F.sum(1 - F.col("is_pos")).alias("neg")
    )
    histogram = counted.repartitionByRange(
        ranges, *[F.col(k) for k in keys], F.col("score").desc()
    ).withColumn("part", F.spark_partition_id())
    within = Window.partitionBy("part", *keys).orderBy(F.col("score").desc())
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = checkpointed(
        histogram.select(
            *keys,
            "part",
            "score",
            "pos",
            "neg",
            F.sum("pos").over(upto).alias("run_pos"),
            F.sum("neg").over(upto).alias("run_neg"),
            F.row_number().over(within).alias("run_point"),
        )
    )
    totals = local.groupBy("part", *keys).agg(
        F.sum("pos").alias("part_pos"),
        F.sum("neg").alias("part_neg"),
        F.count(F.lit(1)).alias("part_points"),
    )
    before = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = checkpointed(
        totals.select(
            *keys,
            "part",
            F.coalesce(F.sum("part_pos").over(before), F.lit(0)).alias("pos_before"),
            F.coalesce(F.sum("part_neg").over(before), F.lit(0)).alias("neg_before"),
            F.coalesce(F.sum("part_points").over(before), F.lit(0)).alias("points_before"),
            F.sum("part_pos").over(whole).alias("p"),
            F.sum("part_neg").over(whole).alias("n"),
        )
    )
    return local.join(offsets, ["part", *keys]).select(
        *keys,
        (F.col("points_before") + F.col("run_point")).cast("bigint").alias("point"),
        F.col("score").alias("threshold"),
        F.col("pos").cast("bigint").alias("pos"),
        F.col("neg").cast("bigint").alias("neg"),
        (F.col("pos_before") + F.col("run_pos")).cast("bigint").alias("tp"),
        (F.col("neg_before") + F.col("run_neg")).cast("bigint").alias("fp"),
        F.col("p").cast("bigint").alias("p"),
        F.col("n").cast("bigint").alias("n"),
    )


def roc_curve(points: DataFrame, keys: Sequence[str] = ("model_name",)) -> DataFrame:
    """(keys, point, threshold, tp, fp, fpr, tpr), with point 0 at (0, 0).

    ``points`` comes from ``roc_points``. Behind point 0, fpr and tpr are NULL
    when the group has no negatives or no positives.
    """
    keys = list(keys)
    curve = points.select(
        *keys, "point", "threshold", "tp", "fp",
        ratio("fp", "n").alias("fpr"), ratio("tp", "p").alias("tpr"),
    )
    origin = points.where(F.col("point") == 1).select(
        *keys,
        F.lit(0).cast("bigint").alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0).cast("bigint").alias("tp"),
        F.lit(0).cast("bigint").alias("fp"),
        F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"),
    )
    return curve.unionByName(origin)


def area_intervals(points: DataFrame, keys: Sequence[str] = ("model_name",), width: float = 1.959964) -> DataFrame:
    """The ROC area of each group with its standard error and confidence interval.

    ``points`` comes from ``roc_points``. A positive row is worth the share of negatives it beats, a
    negative row the share of positives that beat it, ties counting half; how much these vary
    tells how far the area may be off by chance. ``width`` is the interval's half in standard
    errors. The area is NULL without both classes, the rest also with fewer than two rows of either.
    """
    keys = list(keys)
    beaten = (F.col("n") - F.col("fp") + F.col("neg") / 2) / F.nullif("n", F.lit(0))
    beating = (F.col("tp") - F.col("pos") / 2) / F.nullif("p", F.lit(0))

    def part_of_error(count: str, total: str, squares: str) -> Column:
        spread = F.greatest(F.col(squares) - F.col(count) * (F.col(total) / F.col(count)) ** 2, F.lit(0.0))
        return F.when(F.col(count) > 1, spread / (F.col(count) - 1) / F.col(count))

    sums = points.select(*keys, "pos", "neg", "p", "n", beaten.alias("u"), beating.alias("v")).groupBy(*keys).agg(
        F.first("p").alias("positives"), F.first("n").alias("negatives"),
        F.sum(F.col("pos") * F.col("u")).alias("u"), F.sum(F.col("pos") * F.col("u") ** 2).alias("uu"),
        F.sum(F.col("neg") * F.col("v")).alias("v"), F.sum(F.col("neg") * F.col("v") ** 2).alias("vv"),
    )
    area, error = F.col("area_under_roc"), F.col("standard_error")
    return (
        sums.withColumn("area_under_roc", F.when(F.col("negatives") > 0, F.col("u") / F.nullif("positives", F.lit(0))))
        .withColumn("standard_error", F.sqrt(part_of_error("positives", "u", "uu") + part_of_error("negatives", "v", "vv")))
        .select(
            *keys, "positives", "negatives", "area_under_roc", "standard_error",
            F.when(error.isNotNull(), F.greatest(area - width * error, F.lit(0.0))).alias("low"),
            F.when(error.isNotNull(), F.least(area + width * error, F.lit(1.0))).alias("high"),
        )
    )


def curve_areas(points: DataFrame, keys: Sequence[str] = ("model_name",)) -> DataFrame:
    """(keys, area_under_roc, area_under_pr) by trapezoids over ordered points.

    ``points`` needs pos, neg, tp, fp, p and n per point; the sum is an ordinary
    grouped aggregation because each point carries its own predecessor.
    """
    keys = list(keys)
    tp, fp, pos, neg = F.col("tp"), F.col("fp"), F.col("pos"), F.col("neg")
    prec = ratio(tp, tp + fp)
    prev_prec = F.coalesce(ratio(tp - pos, (tp - pos) + (fp - neg)), prec)
    roc_piece = neg.cast("double") * (2 * tp - pos).cast("double")
    pr_piece = pos.cast("double") * (prec + prev_prec) / 2.0
    sums = points.groupBy(*keys).agg(
        F.sum(roc_piece).alias("roc_sum"),
        F.sum(pr_piece).alias("pr_sum"),
        F.max("p").alias("p"),
        F.max("n").alias("n"),
    )
    return sums.select(
        *keys,
        F.when((F.col("p") > 0) & (F.col("n") > 0), F.col("roc_sum") / (2.0 * F.col("p") * F.col("n")))
        .alias("area_under_roc"),
        F.when(F.col("p") > 0, F.col("pr_sum") / F.col("p")).alias("area_under_pr"),
    )


def with_edge_position(df: DataFrame, edges: str, score: str, top: int) -> DataFrame:
    """Add ``at``: how many of the sorted ``edges`` lie below ``score``.

    That is also the 0-based index of the first edge at or above the score. The
    search adds power-of-two steps from ``top`` down to 1, one projection per step, so
    whole-stage code generation compiles it to a few comparisons per row.
    """
    size = F.size(edges)
    out = df.withColumn("at", F.lit(0))
    step = top
    while step >= 1:
        ahead = F.col("at") + F.lit(step)
        go = (ahead <= size) & (F.element_at(F.col(edges), ahead) < F.col(score))
        out = out.withColumn("at", F.when(go, ahead).otherwise(F.col("at")))
        step //= 2
    return out


def binned_points(
    scored: DataFrame,
    keys: Sequence[str] = ("model_name",),
    score: str | Column = "score",
    label: str = "label",
    positive: float = 1.0,
    bins: int = 1000,
    accuracy: int = 5_000,
) -> DataFrame:
    """Curve points with neighbouring scores merged into about ``bins`` bins per group.

    Bin edges are approximate quantiles of each group's scores; a group whose
    approximate distinct count is within 10% of ``bins`` keeps every score. The
    edges are stored first, so Spark knows their size and broadcasts them if small; each row
    finds its bin by binary search inside the JVM and the rows are only counted per
    bin, map-side, so nothing row-scale is shuffled.
    """
    keys = list(keys)
    rows = labelled_scores(scored, keys, score, label, positive)
    fractions = [i / bins for i in range(1, bins)]
    stats = checkpointed(
        rows.groupBy(*keys).agg(
            F.approx_count_distinct("score", 0.01).alias("distinct"),
            F.percentile_approx("score", fractions, accuracy).alias("edges"),
        )
    )
    edges = stats.select(
        *keys,
        (F.col("distinct") <= F.lit(bins * 1.1)).alias("exact"),
        F.array_sort(F.array_distinct("edges")).alias("edges"),
    )
    top = 1 << max(0, math.ceil(math.log2(bins + 1)) - 1)
    located = with_edge_position(rows.join(edges, keys), "edges", "score", top)
    binned = located.select(
        *keys,
        "is_pos",
        F.when(F.col("exact"), F.col("score"))
        .when(F.col("at") < F.size("edges"), F.element_at("edges", F.col("at") + 1))
        .otherwise(F.lit(float("inf")))
        .alias("bin_score"),
    )
    per_bin = binned.groupBy(*keys, "bin_score").agg(
        F.sum("is_pos").alias("pos"), F.sum(1 - F.col("is_pos")).alias("neg")
    )
    order = Window.partitionBy(*keys).orderBy(F.col("bin_score").desc())
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys)
    return per_bin.select(
        *keys,
        F.row_number().over(order).cast("bigint").alias("point"),
        F.col("bin_score").alias("threshold"),
        "pos",
        "neg",
        F.sum("pos").over(upto).alias("tp"),
        F.sum("neg").over(upto).alias("fp"),
        F.sum("pos").over(whole).alias("p"),
        F.sum("neg").over(whole).alias("n"),
    )


__all__ = [
    "binned_points",
    "curve_areas",
    "labelled_scores",
    "roc_curve",
    "roc_points",
    "with_edge_position",
]
