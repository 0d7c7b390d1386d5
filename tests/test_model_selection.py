"""Choosing among models: held-out folds, restarts, cluster counts, one class against the rest."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA, StringIndexer
from modelyard.plans import training as tr
from modelyard.sources.tables import read_named


def test_only_models_that_predict_are_accepted(spark):
    for wrong in (StringIndexer(), PCA(), object()):
        with pytest.raises(TypeError, match=type(wrong).__name__):
            tr.estimator_spec(wrong)
