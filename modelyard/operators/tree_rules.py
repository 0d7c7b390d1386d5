"""A fitted decision tree as one range per feature for each of its leaves."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class Leaf:
    """Rows with ``lower < value <= upper`` for every feature; None means no limit."""

    number: int
    limits: dict[str, tuple[float | None, float | None]]


def tree_leaves(model, features: list[str]) -> tuple[list[Leaf], Column]:
    """The leaves of an MLlib tree over numeric ``features``, and the number of a row's leaf."""
    leaves: list[Leaf] = []

    def visit(node, limits) -> Column:
        if node.subtreeDepth() == 0:
            leaves.append(Leaf(len(leaves), limits))
            return F.lit(leaves[-1].number)
        feature, cut = features[node.split().featureIndex()], node.split().threshold()
        lower, upper = limits[feature]
        left = visit(node.leftChild(), limits | {feature: (lower, cut)})
        right = visit(node.rightChild(), limits | {feature: (cut, upper)})
        return F.when(F.col(feature) <= cut, left).otherwise(right)

    number = visit(model._java_obj.rootNode(), dict.fromkeys(features, (None, None)))
    return leaves, number
