"""Logistic regression that returns the fitted model as a column expression, so scoring needs no vectors or UDFs."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.checkpoints import cached

# Small L2 penalty that keeps coefficients finite when a feature is constant or perfectly separates the classes.
RIDGE = 1e-3


def fit_log_odds(
    df: DataFrame, features: Sequence[str], events: Column, trials: Column
) -> Column:
    """Fit a binomial regression on each row's ``events`` out of ``trials`` and return the log-odds expression.

    ``features`` are SQL expressions that must never be null. If the training data does not contain both classes,
    return the log odds of the smoothed base rate.
    """
    feature_cols = [f"feature_{i}" for i in range(len(features))]
    features_df = df.select(
        *[
            F.expr(f"double({feature}) AS {name}")
            for feature, name in zip(features, feature_cols, strict=True)
        ],
        (events / trials).alias("label"),
        trials.cast("double").alias("weight"),
    )
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(features_df)
    with cached(assembled_df.select("features", "label", "weight")) as training_df:
        num_events, num_trials = (
            total or 0
            for total in training_df.selectExpr(
                "sum(label * weight)", "sum(weight)"
            ).first()
        )
        if num_events in (0, num_trials):
            return F.lit(math.log((num_events + 1) / (num_trials - num_events + 1)))
        estimator = GeneralizedLinearRegression(
            family="binomial", weightCol="weight", regParam=RIDGE, tol=1e-3
        )
        model = estimator.fit(training_df)
    terms = [
        f"{coef:e} * double({feature})"
        for coef, feature in zip(model.coefficients, features, strict=True)
    ]
    return F.expr(" + ".join([f"{model.intercept:e}", *terms]))


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
