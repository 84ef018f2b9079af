"""Fit small linear models with MLlib and return them as column expressions, so scoring needs no UDF."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorebook.storage import checkpoint

# A small ridge penalty keeps the fit stable with constant or collinear features.
_RIDGE_PENALTY = 1e-3

# The standard Huber threshold is 1.345 standard deviations, or about twice the median absolute error.
_HUBER_THRESHOLD = 2.0
_IRLS_ITERATIONS = 3


def fit_linear(df: DataFrame, features: Sequence[str], label: str) -> Column | None:
    """Fit a least-squares regression on SQL expressions and return the prediction column; None if ``df`` is empty."""
    return _fit_glm(df, features, label, F.lit(1), "gaussian")


def fit_huber(df: DataFrame, features: Sequence[str], label: str) -> Column | None:
    """Fit like :func:`fit_linear` with Huber loss, by iteratively reweighted least squares starting from the median."""
    if (median := df.agg(F.percentile_approx(F.expr(label), 0.5)).first()[0]) is None:
        return None
    prediction = F.lit(float(median))
    for _ in range(_IRLS_ITERATIONS):
        abs_error = F.abs(F.expr(label) - prediction)
        threshold = (
            _HUBER_THRESHOLD * df.agg(F.percentile_approx(abs_error, 0.5)).first()[0]
        )
        if not threshold:
            break
        prediction = _fit_glm(
            df,
            features,
            label,
            threshold / F.greatest(abs_error, F.lit(threshold)),
            "gaussian",
        )
    return prediction


def fit_logistic(
    df: DataFrame, features: Sequence[str], success_rate: str, num_trials: str
) -> Column | None:
    """Fit a logistic regression on aggregated trials and return the probability column; None if ``df`` is empty."""
    log_odds = _fit_glm(df, features, success_rate, F.expr(num_trials), "binomial")
    return None if log_odds is None else 1 / (1 + F.exp(-log_odds))


def _fit_glm(
    df: DataFrame, features: Sequence[str], label: str, weight: Column, family: str
) -> Column | None:
    terms = [F.expr(f"double({feature})") for feature in features]
    train_df = checkpoint(
        df.select(
            array_to_vector(F.array(*terms)).alias("features"),
            F.expr(f"double({label}) AS label"),
            weight.cast("double").alias("weight"),
        )
    )
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label is None:
        return None
    if max_label - min_label < 1e-6:
        # MLlib rejects a constant label, for which an intercept-only model is sufficient.
        return (
            F.lit(min_label)
            if family == "gaussian"
            else F.log(F.lit((min_label + 1e-6) / (1 - min_label + 1e-6)))
        )
    estimator = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=_RIDGE_PENALTY, tol=1e-3
    )
    model = estimator.fit(train_df)
    return sum(
        (float(coef) * term for coef, term in zip(model.coefficients, terms)),
        F.lit(model.intercept),
    )
