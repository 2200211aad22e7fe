"""Scoring with fitted linear models using native column expressions."""

import warnings
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit

# Trailing coefficient digits depend on task completion order; rounding keeps scores reproducible.
_DECIMALS = 6


class UntrainedModelWarning(UserWarning):
    """No model could be trained on the data. Escalate to an error to disallow the fallback."""


def warn_untrained(reason: str, fallback: str) -> None:
    warnings.warn(
        f"{reason}; predicting {fallback} instead", UntrainedModelWarning, stacklevel=3
    )


def linear_predictor(
    model: LinearRegressionModel | LogisticRegressionModel, features: Sequence[Column]
) -> Column:
    """Return the model's intercept plus the weighted sum of ``features``.

    Avoids ``model.transform``, which ships the training summary, and with it the session, to every
    task. The session is not serializable once any of its queries has used an ``Observation``.
    """
    intercept, *weights = np.around(
        [model.intercept, *model.coefficients], _DECIMALS
    ).tolist()
    return sum(
        (weight * value for weight, value in zip(weights, features)), lit(intercept)
    )


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-log_odds))
