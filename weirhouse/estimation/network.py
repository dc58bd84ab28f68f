"""A yearly index for the whole monitoring network, adjusted for which stations were sampled."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.analytics.measurements import (
    dated,
    filter_not_null,
    numeric,
    filter_by_parameter,
)


def compute_yearly_index(
    results_df: DataFrame, parameter: str = "Specific Conductance", units: str = "uS/cm"
) -> DataFrame:
    """Return the ``stations`` count and the ``index`` relative to the latest year for each ``sample_year``.

    Fits station and year fixed effects to the mean log value of each station-year by exact least squares.
    Demeaning by station removes the station effects, leaving one equation per year regardless of the station count.
    Years not connected to the latest year through shared stations are not comparable with it and are excluded.
    """
    measurements_df = dated(
        numeric(
            filter_not_null(
                filter_by_parameter(results_df, parameter, units), ["station_id"]
            )
        ).filter("amount > 0")
    )
    station_years_df = measurements_df.groupBy(
        "station_id", F.year("sample_time").alias("year")
    ).agg(F.avg(F.ln("amount")).alias("value"))
    stations_df = station_years_df.groupBy("station_id").agg(
        F.collect_list(F.struct("year", "value")).alias("cells")
    )
    terms_df = stations_df.select("cells").mapInArrow(
        _accumulate_normal_equations,
        "year int, other int, overlap double, excess double, stations bigint",
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("overlap", "excess", "stations"))
    yearly_index = _solve_year_effects(
        terms_df.groupBy("year", "other").agg(*sum_exprs).toArrow()
    )
    return results_df.sparkSession.createDataFrame(
        yearly_index, "sample_year int, stations bigint, index double"
    )


def _accumulate_normal_equations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of the normal equations for each batch of stations, using one matrix product per batch."""
    for batch in batches:
        station_years = batch["cells"].flatten()
        station_idx = batch["cells"].value_parent_indices().to_numpy()
        years, year_idx = np.unique(
            station_years.field("year").to_numpy(), return_inverse=True
        )
        values = station_years.field("value").to_numpy()
        years_per_station = np.bincount(station_idx)

        incidence = np.zeros((len(years_per_station), len(years)))
        incidence[station_idx, year_idx] = 1
        overlap = (incidence.T / years_per_station) @ incidence
        demeaned_sums = np.bincount(
            year_idx,
            values
            - (np.bincount(station_idx, values) / years_per_station)[station_idx],
        )

        row_idx, col_idx = np.nonzero(overlap)
        yield pa.record_batch(
            {
                "year": years[row_idx],
                "other": years[col_idx],
                "overlap": overlap[row_idx, col_idx],
                "excess": demeaned_sums[row_idx] * (row_idx == col_idx),
                "stations": np.bincount(year_idx)[row_idx] * (row_idx == col_idx),
            }
        )


def _solve_year_effects(terms: pa.Table) -> pa.Table:
    years, row_idx = np.unique(terms["year"].to_numpy(), return_inverse=True)
    overlap = np.zeros((len(years), len(years)))
    overlap[row_idx, np.searchsorted(years, terms["other"].to_numpy())] = terms[
        "overlap"
    ].to_numpy()
    demeaned_sums, station_counts = (
        np.bincount(row_idx, terms[name].to_numpy()) for name in ("excess", "stations")
    )

    is_latest = np.arange(len(years)) == len(years) - 1
    is_connected = is_latest
    while not np.array_equal(is_connected, is_reachable := overlap @ is_connected > 0):
        is_connected = is_reachable

    is_free = is_connected & ~is_latest
    effects = np.zeros(len(years))
    effects[is_free] = np.linalg.solve(
        (np.diag(station_counts) - overlap)[np.ix_(is_free, is_free)],
        demeaned_sums[is_free],
    )
    return pa.table(
        {
            "sample_year": years[is_connected],
            "stations": station_counts[is_connected].astype(np.int64),
            "index": np.exp(effects[is_connected]),
        }
    )
