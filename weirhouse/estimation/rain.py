"""Predict the probability of rain in the next hour by logistic regression on the current hour's weather."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse import storage
from weirhouse.analytics.measurements import filter_not_null
from weirhouse.analytics.weather import LOCATION_KEY
from weirhouse.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR

# The (center, scale) used to standardize each input measure.
_FEATURE_SCALING = {
    "pressure": (1013, 10),
    "humidity": (70, 20),
    "clouds_all": (50, 30),
}

_REG_PARAM = 1.0
_TOLERANCE = 1e-5
_MAX_ITERATIONS = 300


def examples(history_df: DataFrame, holdout_interval_days: int = 4) -> DataFrame:
    """Build one example per hour that has a next hour, with its measures, ``rained`` label and ``held_out`` flag.

    Whole days are held out, because adjacent hours are correlated and would leak into the test set.
    """
    # Emit each row under its own hour and the previous one, so a single aggregation replaces a self-join.
    exploded_df = filter_not_null(history_df, [*LOCATION_KEY, "dt"]).selectExpr(
        "*", "explode(array(true, false)) AS is_own"
    )
    return (
        exploded_df.groupBy(
            *LOCATION_KEY,
            F.expr(f"IF(is_own, dt, dt - {SECONDS_PER_HOUR})").alias("dt"),
        )
        .agg(
            *(
                F.expr(f"max({measure}) FILTER (WHERE is_own) AS {measure}")
                for measure in ("rain_1h", *_FEATURE_SCALING)
            ),
            F.expr(
                "bool_or(coalesce(rain_1h, 0) > 0) FILTER (WHERE NOT is_own) AS rained"
            ),
            F.expr("bool_or(is_own) AS observed"),
        )
        .filter("observed AND rained IS NOT NULL")
        .selectExpr(
            "* EXCEPT (observed)",
            f"floor(dt / {SECONDS_PER_DAY}) % {holdout_interval_days} = 0 AS held_out",
        )
    )


def predict_rain(history_df: DataFrame) -> DataFrame:
    """Fit the model on the training examples and return ``rain_probability`` for the held-out ones."""
    features = _build_feature_expressions()
    examples_df = storage.materialize(examples(history_df))
    weights = _fit_logistic_regression(examples_df.filter("NOT held_out"), features)
    log_odds_expr = " + ".join(
        f"{weight!r}D * {feature}" for weight, feature in zip(weights, features)
    )
    probability_expr = f"1 / (1 + exp(-({log_odds_expr})))"
    return examples_df.filter("held_out").selectExpr(
        *LOCATION_KEY, "dt", "rained", f"{probability_expr} AS rain_probability"
    )


def _build_feature_expressions() -> list[str]:
    """Build SQL features with separate terms for wet and dry hours, as rain starts and stops for different reasons."""
    terms = ["1D"]
    for measure, (center, scale) in _FEATURE_SCALING.items():
        terms += [
            f"(coalesce({measure}, {center}) - {center}D) / {scale}",
            f"double({measure} IS NULL)",
        ]
    return [f"IF(rain_1h > 0, {term}, 0D)" for term in terms] + [
        f"IF(rain_1h > 0, 0D, {term})" for term in terms
    ]


def _fit_logistic_regression(
    training_df: DataFrame, features: list[str]
) -> list[float]:
    """Return the weights of a lightly L2-regularized logistic regression, or zeros if the training set is empty."""
    num_examples = training_df.count()
    if not num_examples:
        return [0.0] * len(features)
    feature_vector = array_to_vector(F.expr(f"array({', '.join(features)})")).alias(
        "features"
    )
    estimator = LogisticRegression(
        regParam=_REG_PARAM / num_examples,
        fitIntercept=False,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
    model = estimator.fit(
        training_df.select(
            feature_vector, F.col("rained").cast("double").alias("label")
        )
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise ArithmeticError(
            f"The rain model has not converged after {_MAX_ITERATIONS} steps"
        )
    return model.coefficients.toArray().tolist()
