"""Estimate dissolved solids, which are slow to measure, from conductance, which is quick to measure."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse import storage
from weirhouse.analytics.measurements import SAMPLE_KEY, dated, filter_not_null, numeric
from weirhouse.operators.joins import join_lookup

_CONDUCTANCE_FILTER = "(parameter = 'Specific Conductance' AND units = 'uS/cm')"
_SOLIDS_FILTER = "(parameter = 'Dissolved Solids' AND units = 'mg/L')"

# The conventional ratio of solids (mg/L) to conductance (uS/cm), used as a fallback when there is no training data.
_DEFAULT_SOLIDS_RATIO = 0.65

# A station's offset is its mean log residual. Residuals are clipped to limit the effect of outliers such as misplaced
# decimal points, and zero-valued pseudo-observations shrink the offset toward zero for stations with few samples.
_RESIDUAL_CLIP = 0.3
_SHRINKAGE = 1


def samples(results_df: DataFrame, holdout_start_year: int) -> DataFrame:
    """Return one row per sample that has a ``conductance``, with its ``measured_solids`` and ``held_out`` flag."""
    measurements_df = dated(
        numeric(
            filter_not_null(results_df, SAMPLE_KEY).filter(
                f"{_CONDUCTANCE_FILTER} OR {_SOLIDS_FILTER}"
            )
        ).filter("amount > 0")
    )
    sample_means_df = measurements_df.groupBy(*SAMPLE_KEY).agg(
        F.expr(f"avg(amount) FILTER (WHERE {_CONDUCTANCE_FILTER}) AS conductance"),
        F.expr(f"avg(amount) FILTER (WHERE {_SOLIDS_FILTER}) AS measured_solids"),
        F.expr(
            f"year(min(sample_time) FILTER (WHERE {_CONDUCTANCE_FILTER})) >= {holdout_start_year} AS held_out"
        ),
    )
    return filter_not_null(sample_means_df, ["conductance"])


def predict_solids(results_df: DataFrame, holdout_start_year: int = 2023) -> DataFrame:
    """Add ``predicted_solids`` to all ``samples``, training only on those taken before ``holdout_start_year``.

    The model is a log-log linear regression plus a per-station offset that accounts for local salt composition.
    """
    samples_df = storage.materialize(samples(results_df, holdout_start_year))
    training_df = samples_df.filter("NOT held_out AND measured_solids IS NOT NULL")
    x = F.ln("conductance")
    y = F.ln("measured_solids")

    mean_x, mean_y, variance, covariance = training_df.agg(
        F.avg(x), F.avg(y), F.var_pop(x), F.covar_pop(x, y)
    ).first()
    # The slope cannot be estimated when conductance is nearly constant, so assume solids are proportional to it.
    slope = covariance / variance if variance and variance > 1e-4 else 1.0
    fitted_y = slope * x + (
        math.log(_DEFAULT_SOLIDS_RATIO) if mean_x is None else mean_y - slope * mean_x
    )

    offsets_df = training_df.groupBy("station_id").agg(
        (
            F.sum(_clip(y - fitted_y, _RESIDUAL_CLIP)) / (F.count("*") + _SHRINKAGE)
        ).alias("offset")
    )
    prediction = F.exp(_clip(fitted_y + F.zeroifnull("offset"), 700))
    return (
        join_lookup(samples_df, offsets_df, ["station_id"], "left")
        .withColumn("predicted_solids", prediction)
        .drop("offset")
    )


def _clip(value: Column, bound: float) -> Column:
    return F.least(F.greatest(value, F.lit(-bound)), F.lit(bound))
