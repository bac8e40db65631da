"""Apply a fitted linear model as a native column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql import functions as F

# A coefficient's last digits depend on the order in which partitions are summed. Rounding makes reruns reproducible.
_ROUNDING_DIGITS = 6


def linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Return the intercept plus the weighted sum of the features."""
    terms = [
        feature * round(float(weight), _ROUNDING_DIGITS)
        for feature, weight in zip(features, model.coefficients)
    ]
    return sum(terms, F.lit(round(model.intercept, _ROUNDING_DIGITS)))
