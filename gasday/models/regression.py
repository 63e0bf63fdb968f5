"""Regressions pooled over all markets, fitted with Spark ML and applied as column expressions."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from gasday.functions.basics import total


def fit_linear_score(
    train_df: DataFrame,
    prior: Mapping[str, float],
    label_col: str,
    family: Literal["gaussian", "binomial"],
    penalty: float,
) -> Column:
    """Fit a GLM on the feature columns named in `prior` and return its linear predictor.

    Coefficients are shrunk towards `prior`, which is used as is if the labels are constant.
    `penalty` is the ridge weight relative to the summed loss, so its effect weakens with more data.
    """
    features = [col(name).cast("double") for name in prior]

    def score(weights: list[float]) -> Column:
        return total(value * weight for value, weight in zip(features, weights))

    prior_weights = list(prior.values())
    examples = train_df.select(
        array_to_vector(array(*features)).alias("features"),
        score(prior_weights).alias("offset"),
        col(label_col).cast("double").alias("label"),
    )
    count, has_variance = examples.agg(
        F.count("*"), F.min("label") < F.max("label")
    ).first()
    if not has_variance:
        return score(prior_weights)
    model = GeneralizedLinearRegression(
        family=family, offsetCol="offset", regParam=penalty / count
    ).fit(examples)
    return (
        score((model.coefficients.toArray() + prior_weights).tolist()) + model.intercept
    )
