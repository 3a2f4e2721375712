"""Calibrated gradient-boosted trees that compile to SQL expressions so they can score array elements."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Calibration:
    """Platt scaling: a logistic function that maps the ensemble's margin to a probability (Platt, 1999)."""

    intercept: float
    slope: float

    def probability(self, margin: str) -> str:
        """Return SQL that converts ``margin`` to a calibrated probability."""
        return f"1 / (1 + exp(-({self.intercept}D + {self.slope}D * ({margin}))))"


def fit_trees(examples: DataFrame, trees: int, depth: int) -> GBTClassificationModel:
    """Fit a GBT classifier on a bounded DataFrame of ``features`` (an array of doubles) and ``label`` (0 or 1)."""
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.4, minInstancesPerNode=5, seed=42
    )
    return classifier.fit(examples.withColumn("features", array_to_vector("features")))


def with_margins(examples: DataFrame, model: GBTClassificationModel) -> DataFrame:
    """Score the examples, replacing ``features`` with ``margin``, the weighted sum of the tree predictions."""
    scored = model.transform(
        examples.withColumn("features", array_to_vector("features"))
    )
    return scored.select(
        *examples.drop("features").columns,
        vector_to_array("rawPrediction")[1].alias("margin"),
    )


def fit_calibration(holdout: DataFrame) -> Calibration:
    """Fit Platt scaling on the ``margin`` and ``label`` of examples held out from training."""
    margins = holdout.select(
        array_to_vector(F.array("margin")).alias("features"), "label"
    )
    model = LogisticRegression(regParam=1e-3, maxIter=10).fit(margins)
    return Calibration(model.intercept, float(model.coefficients[0]))


def margin_sql(model: GBTClassificationModel) -> str:
    """Return SQL that computes the model's margin from an array named ``features``."""
    tree_exprs = (
        _node_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
    )
    return " + ".join(
        f"{weight}D * {tree_expr}"
        for weight, tree_expr in zip(model.treeWeights, tree_exprs)
    )


def _node_sql(lines: Iterator[str]) -> str:
    """Parse the next ``toDebugString`` node into SQL: a leaf, or a split with two subtrees separated by "Else"."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return f"{line.split()[1]}D"
    feature_index, threshold = re.fullmatch(
        r"If \(feature (\d+) <= (\S+)\)", line
    ).groups()
    left = _node_sql(lines)
    _ = next(lines)
    right = _node_sql(lines)
    return f"if(features[{feature_index}] <= {threshold}D, {left}, {right})"
