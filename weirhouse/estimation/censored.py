"""Lognormal fits that treat non-detects as left-censored at their reporting limit."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.analytics.measurements import filter_not_null
from weirhouse.functions.lab import is_non_detect
from weirhouse.functions.text import number
from weirhouse.operators.execution import with_columns_evaluated_once

_FIT_SCHEMA = "parameter string, units string, detects bigint, non_detects bigint, geometric_mean double, log_sd double"
_MAX_ITERATIONS = 200


def fit_lognormal_distributions(
    results_df: DataFrame, min_distinct_detects: int = 10
) -> DataFrame:
    """Estimate ``geometric_mean`` and ``log_sd`` by maximum likelihood for each parameter and unit.

    The sufficient statistics are the count, mean and variance of the log-transformed detects and the number of
    non-detects at each limit. Spark aggregates these, and each group is then fitted from its summary on an executor.
    """
    group_cols = ["parameter", "units"]
    values_df = with_columns_evaluated_once(
        filter_not_null(results_df, [*group_cols, "result"]),
        censored=is_non_detect("result"),
    )
    values_df = with_columns_evaluated_once(
        values_df, value=f"IF(censored, reporting_limit, {number('result')})"
    ).filter("value > 0")
    value_counts_df = (
        values_df.groupBy(*group_cols, "censored", "value")
        .agg(F.count("*").alias("n"))
        .withColumn("log", F.ln("value"))
    )

    summaries_df = (
        value_counts_df.groupBy(*group_cols)
        .agg(
            F.expr("count_if(NOT censored) AS distinct_detects"),
            F.expr("sum(IF(censored, 0, n)) AS detects"),
            F.expr("sum(IF(censored, n, 0)) AS non_detects"),
            F.expr("sum(IF(censored, 0, n * log)) AS log_sum"),
            F.expr("sum(IF(censored, 0, n * log * log)) AS log_square_sum"),
            F.expr("collect_list(IF(censored, array(log, n), NULL)) AS limits"),
        )
        .filter(F.col("distinct_detects") >= min_distinct_detects)
    )
    return summaries_df.mapInArrow(_fit_summaries, _FIT_SCHEMA)


def _fit_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fits = np.empty((batch.num_rows, 2))
        for index, summary in enumerate(batch.to_pylist()):
            mean = summary["log_sum"] / summary["detects"]
            sd = math.sqrt(
                max(summary["log_square_sum"] / summary["detects"] - mean**2, 0)
            )
            limits, counts = np.array(summary["limits"]).reshape(-1, 2).T
            fits[index] = fit_censored_normal(
                summary["detects"], mean, sd, limits, counts
            )
        output_batch = batch.select(["parameter", "units", "detects", "non_detects"])
        yield output_batch.append_column(
            "geometric_mean", np.exp(fits[:, 0])
        ).append_column("log_sd", fits[:, 1])


def fit_censored_normal(
    n: int, mean: float, sd: float, limits: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Return the maximum-likelihood mean and standard deviation of a left-censored normal sample.

    The sample has ``n`` observed values and ``counts`` values censored at ``limits``. Newton's method runs in
    Olsen's (1978) parameterization, delta = mean / sd and theta = 1 / sd, in which the log-likelihood is concave,
    so with step halving it converges from any starting point.
    """
    if not len(limits):
        return mean, sd
    scale = (
        math.sqrt((n * sd**2 + counts @ (limits - mean) ** 2) / (n + counts.sum()))
        or 1.0
    )
    scaled_variance = (sd / scale) ** 2
    design_matrix = np.column_stack([-np.ones_like(limits), (limits - mean) / scale])

    def log_likelihood(params: np.ndarray) -> float:
        delta, theta = params
        if theta <= 0:
            return -math.inf
        return n * (
            math.log(theta) - (delta**2 + scaled_variance * theta**2) / 2
        ) + counts @ _log_cdf(design_matrix @ params)

    params = np.array([0.0, 1.0])
    for _ in range(_MAX_ITERATIONS):
        delta, theta = params
        z = design_matrix @ params
        inverse_mills = np.exp(-(z**2) / 2 - math.log(2 * math.pi) / 2 - _log_cdf(z))
        gradient = (
            n * np.array([-delta, 1 / theta - scaled_variance * theta])
            + (counts * inverse_mills) @ design_matrix
        )
        neg_hessian = (
            n * np.diag([1, scaled_variance + theta**-2])
            + (design_matrix.T * counts * inverse_mills * (z + inverse_mills))
            @ design_matrix
        )
        step = np.linalg.solve(neg_hessian, gradient)
        min_log_likelihood = log_likelihood(params) - 1e-12 * (n + counts.sum())
        while log_likelihood(params + step) < min_log_likelihood:
            step /= 2
        params += step
        if np.abs(step).max() < 1e-11 * np.abs(params).max():
            return mean + scale * params[0] / params[1], scale / params[1]
    raise ArithmeticError(
        f"The censored fit has not converged after {_MAX_ITERATIONS} steps"
    )


def _log_cdf(z: np.ndarray) -> np.ndarray:
    """Return the log of the standard normal CDF, using an asymptotic series in the far left tail."""
    tail_z = np.minimum(z, -30.0)
    correction = np.log1p(-(tail_z**-2) + 3 * tail_z**-4 - 15 * tail_z**-6)
    asymptotic = (
        -(tail_z**2) / 2 - np.log(-tail_z * math.sqrt(2 * math.pi)) + correction
    )
    direct = np.log(
        [math.erfc(-value / math.sqrt(2)) / 2 for value in np.maximum(z, -30.0)]
    )
    return np.where(z < -30, asymptotic, direct)
