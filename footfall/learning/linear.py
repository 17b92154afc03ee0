"""Linear models fitted with MLlib and returned as column expressions, so scoring is a plain projection."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Minimal L2 regularization to keep the fit stable with constant or collinear features.
_RIDGE_PENALTY = 1e-4


def fit_linear_weights(
    training_df: DataFrame, features: Sequence[Column], label: Column
) -> list[float]:
    """Return the intercept followed by the least-squares weights of non-null features; all 0 without training rows."""
    return _fit_weights(
        LinearRegression(solver="normal", regParam=_RIDGE_PENALTY),
        training_df,
        features,
        label,
    )


def fit_linear(
    training_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a linear regression on non-null features and return the prediction column; 0 without training rows."""
    return _linear_predictor(fit_linear_weights(training_df, features, label), features)


def fit_logistic(
    training_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression on non-null features and return the probability column; 0.5 without training rows."""
    weights = _fit_weights(
        LogisticRegression(family="binomial", regParam=_RIDGE_PENALTY),
        training_df,
        features,
        label,
    )
    return 1 / (1 + F.exp(-_linear_predictor(weights, features)))


def _fit_weights(
    estimator: LinearRegression | LogisticRegression,
    training_df: DataFrame,
    features: Sequence[Column],
    label: Column,
) -> list[float]:
    feature_vector = array_to_vector(
        F.array(*(feature.cast("double") for feature in features))
    )
    examples = training_df.select(feature_vector, label.cast("double")).toDF(
        "features", "label"
    )
    if examples.isEmpty():
        return [0.0] * (1 + len(features))
    model = estimator.fit(examples)
    return [model.intercept, *map(float, model.coefficients)]


def _linear_predictor(weights: Sequence[float], features: Sequence[Column]) -> Column:
    return sum(
        (
            feature.cast("double") * weight
            for feature, weight in zip(features, weights[1:])
        ),
        F.lit(weights[0]),
    )
