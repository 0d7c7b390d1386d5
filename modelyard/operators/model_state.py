"""Fitted model state as rows: coefficients, inference tables, clusters, mixtures.

Model state is small (a few numbers per feature or cluster), so it is read on the
driver and handed back as a DataFrame; row-scale data never leaves the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def coefficient_rows(spark: SparkSession, features: Sequence[str], model) -> DataFrame:
    """(term, coefficient): each feature in order, then 'intercept'."""
    values = [float(x) for x in model.coefficients] + [float(model.intercept)]
    terms = [*features, "intercept"]
    return spark.createDataFrame(list(zip(terms, values)), "term string, coefficient double")


def inference_rows(spark: SparkSession, features: Sequence[str], model, n_rows: int) -> DataFrame:
    """(term, coefficient, std_error, t_value, p_value, dof) from a training summary.

    MLlib lists the intercept last in its standard errors, t and p values, which is
    also the order of the terms here. dof = rows - rank.
    """
    summary = model.summary
    coefficients = [float(x) for x in model.coefficients] + [float(model.intercept)]
    errors = [float(x) for x in summary.coefficientStandardErrors]
    t_values = [float(x) for x in summary.tValues]
    p_values = [float(x) for x in summary.pValues]
    dof = int(n_rows) - len(coefficients)
    rows = [
        (term, c, e, t, p, dof)
        for term, c, e, t, p in zip([*features, "intercept"], coefficients, errors, t_values, p_values)
    ]
    return spark.createDataFrame(
        rows,
        "term string, coefficient double, std_error double, t_value double, p_value double, dof bigint",
    )


def cluster_order(centres: Sequence[Sequence[float]]) -> list[int]:
    """Old cluster ids in the order of their centres, compared column by column."""
    return sorted(range(len(centres)), key=lambda i: tuple(float(x) for x in centres[i]))


def renumber(column: str, order: Sequence[int]):
    """An expression mapping old cluster ids in ``column`` to their sorted position."""
    mapping = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    return mapping[F.col(column)].cast("int")


def mixture_state(model, order: Sequence[int]):
    """(weights, means, covariances) of a Gaussian mixture in renumbered order."""
    weights = [float(model.weights[i]) for i in order]
    gaussians = model.gaussians
    means = [np.asarray(gaussians[i].mean.toArray(), dtype="float64") for i in order]
    covs = [np.asarray(gaussians[i].cov.toArray(), dtype="float64") for i in order]
    return weights, means, covs
