"""Turns the scores of many models into probabilities that never fall as a score rises.

The fit pools neighbouring scores until the positive rate rises from each block to the next (an
isotonic fit). Pooling within ordered ranges first and over their blocks afterwards gives the same
blocks as pooling everything at once. Blocks have strictly rising rates, so ``n`` labelled rows
leave at most in the order of ``n ** (2 / 3)`` of them; only these meet in one task per model.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modelyard.operators.curves import with_edge_position
from modelyard.workspace import checkpointed

BLOCK_SCHEMA = "model_name string, low double, high double, n long, pos long"


def _pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge neighbouring blocks whose rate doesn't rise; rows come by model and score."""
    columns = ["model_name", "low", "high", "n", "pos"]
    model, blocks = None, []

    def finished() -> pd.DataFrame:
        return pd.DataFrame([(model, *block) for block in blocks], columns=columns)

    for batch in batches:
        for name, low, high, n, pos in zip(*(batch[c].tolist() for c in columns)):
            if name != model:
                if blocks:
                    yield finished()
                model, blocks = name, []
            while blocks and blocks[-1][3] * n >= pos * blocks[-1][2]:
                low, _, more, more_pos = blocks.pop()
                n, pos = n + more, pos + more_pos
            blocks.append((low, high, n, pos))
    if blocks:
        yield finished()


def rising_rates(scores: DataFrame) -> DataFrame:
    """Blocks (model_name, low, high, n, pos) of scores that share a positive rate.

    Rows without a label (null or NaN) are left out. Rates are compared exactly, as integers.
    """
    labelled = scores.where(F.col("label").isNotNull() & ~F.isnan("label"))
    levels = labelled.groupBy("model_name", "score").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1.0).alias("pos")
    )
    levels = levels.select("model_name", F.col("score").alias("low"), F.col("score").alias("high"), "n", "pos")
    order = ["model_name", "low"]
    ranges = levels.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(_pool, BLOCK_SCHEMA)
    return ranges.repartition("model_name").sortWithinPartitions(*order).mapInPandas(_pool, BLOCK_SCHEMA)


def calibrate(scores: DataFrame) -> DataFrame:
    """``scores`` (model_name, label, a finite score, any more columns) with ``probability``.

    A score between two blocks lies on the straight line between them; one outside all blocks
    takes the nearest one's rate. The probability of a model without labelled rows is null.
    """
    block = F.struct("low", "high", (F.col("pos") / F.col("n")).alias("rate"))
    fits = checkpointed(
        rising_rates(scores).groupBy("model_name").agg(F.array_sort(F.collect_list(block)).alias("blocks"))
        .select("model_name", "blocks", F.col("blocks.high").alias("ends"))
    )
    most = fits.agg(F.max(F.size("ends"))).first()[0] or 1
    top = 1 << (most.bit_length() - 1)
    # The fits are stored, so Spark knows their size and broadcasts them only if they are small.
    found = with_edge_position(scores.join(fits, "model_name", "left"), "ends", "score", top)
    below, above = F.get("blocks", F.col("at") - 1), F.get("blocks", F.col("at"))
    share = (F.col("score") - below["high"]) / (above["low"] - below["high"])
    probability = (
        F.when(above.isNull(), below["rate"])
        .when(below.isNull() | (F.col("score") >= above["low"]), above["rate"])
        .otherwise(below["rate"] + share * (above["rate"] - below["rate"]))
    )
    return found.select(*scores.columns, probability.alias("probability"))
