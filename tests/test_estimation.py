"""Test estimates against exact results and reference fits, and evaluate models on held-out data."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_same_rows, make_raw_df, run_sql, to_tuples
from weirhouse.estimation import forecast, network, queries, rain, solids, water_types
from weirhouse.functions.expected_sql import parse_month_start, non_detect, wall_time
from weirhouse.functions.times import parse_date
from weirhouse.sources.expected_sql import LAB_VALUES
from weirhouse.sources.tables import read_table


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, sample_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample_dir
    return write_edge_case_tables(
        tmp_path_factory.mktemp("awkward"), seed=3, unreadable_times=True
    )


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = run_sql(
        f"""SELECT county_name, year({wall_time("sample_date")}) AS sample_year, count(*),
            count(DISTINCT sample_code), count(DISTINCT station_id)
        FROM (FROM lab_results UNION ALL BY NAME FROM field_results)
        WHERE county_name IS NOT NULL AND sample_year IS NOT NULL GROUP BY ROLLUP (county_name, sample_year)""",
        data_dir,
    )
    expected = {(county, year): counts for county, year, *counts in to_tuples(exact)}
    for grain, county, year, measurements, *estimates in to_tuples(
        queries.approx_sample_counts(spark, data_dir)
    ):
        row_count, *distinct_counts = expected.pop((county, year))
        assert grain == ("county_year", "county", "all")[(county, year).count(None)]
        assert measurements == row_count and estimates == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )
    assert not expected


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = run_sql(
        f"""SELECT parameter, units, list(amount ORDER BY amount) FROM {LAB_VALUES}
        WHERE parameter IS NOT NULL AND units IS NOT NULL AND amount IS NOT NULL GROUP BY ALL""",
        data_dir,
    )
    groups = {
        (parameter, units): values for parameter, units, values in to_tuples(exact)
    }
    for row in queries.approx_result_quantiles(spark, data_dir).collect():
        values = groups.pop((row.parameter, row.units))
        assert (row.measured, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.005) * len(values) + 1
            assert (
                bisect_right(values, estimate) >= (quantile - 0.005) * len(values) - 1
            )
    assert not groups


def test_censored_lognormal_fit_is_local_likelihood_maximum(spark, data_dir):
    exact = run_sql(
        f"""SELECT parameter, units, list(amount) FILTER (amount > 0) AS detects,
            coalesce(list(reporting_limit) FILTER (reporting_limit > 0 AND {non_detect("result")}), [])
        FROM {LAB_VALUES} WHERE parameter IS NOT NULL AND units IS NOT NULL
        GROUP BY ALL HAVING list_unique(detects) >= 10""",
        data_dir,
    )
    groups = {
        (parameter, units): values for parameter, units, *values in to_tuples(exact)
    }

    def log_likelihood(
        mean: float, stddev: float, detects: list[float], limits: list[float]
    ) -> float:
        observed = sum(
            -math.log(stddev) - ((math.log(value) - mean) / stddev) ** 2 / 2
            for value in detects
        )
        return observed + sum(
            math.log(math.erfc((mean - math.log(limit)) / stddev / 2**0.5))
            for limit in limits
        )

    fits = queries.censored_result_fit(spark, data_dir).collect()
    assert len(fits) == len(groups) and any(fit.non_detects for fit in fits)
    for fit in fits:
        values, mean = groups[fit.parameter, fit.units], math.log(fit.geometric_mean)
        assert [fit.detects, fit.non_detects] == list(map(len, values))
        fitted_log_likelihood = log_likelihood(mean, fit.log_sd, *values)
        for step in (-1e-5, 1e-5):
            assert fitted_log_likelihood > log_likelihood(
                mean + step, fit.log_sd, *values
            )
            assert fitted_log_likelihood > log_likelihood(
                mean, fit.log_sd + step, *values
            )


def test_yearly_index_matches_least_squares_fit(spark):
    rng = random.Random(4)
    cells = [
        (station, year)
        for station in range(30)
        for year in rng.sample(range(2010, 2021), 1 + station % 4)
    ]
    amounts = {
        cell: [round(rng.uniform(50, 900), 1) for _ in range(rng.randrange(1, 4))]
        for cell in cells
    }
    valid = [
        (station, f"1/1/{year}", str(amount))
        for station, year in cells
        for amount in amounts[station, year]
    ]
    disconnected = [(99, "1/1/1990", "5"), (99, "1/1/1991", "6")]
    invalid = [
        (None, "1/1/2030", "5"),
        (1, "1/1/2030", "0"),
        (1, "1/1/2030", "<5"),
        (1, "soon", "5"),
    ]
    measure = {"parameter": "Specific Conductance", "units": "uS/cm"}
    rows = [
        {"station_id": station, "sample_date": day, "result": result, **measure}
        for station, day, result in valid + disconnected + invalid
    ]

    years = sorted({year for _, year in cells})
    design = [
        [station == s for s in range(30)] + [year == y for y in years[:-1]]
        for station, year in cells
    ]
    log_means = [np.log(amounts[cell]).mean() for cell in cells]
    year_effects = [*np.linalg.lstsq(np.array(design, float), log_means)[0][30:], 0]
    station_counts = [
        sum(sample_year == year for _, sample_year in cells) for year in years
    ]
    index_df = network.compute_yearly_index(make_raw_df(spark, "lab_results", rows))
    assert_same_rows(index_df, zip(years, station_counts, map(math.exp, year_effects)))


def test_stations_are_assigned_to_nearest_centroid(spark, data_dir):
    medians = ", ".join(
        f"median(amount) FILTER (parameter = '{mineral}')"
        for mineral in water_types.MINERALS
    )
    exact = run_sql(
        f"""SELECT station_id, [{medians}] AS medians FROM {LAB_VALUES}
        WHERE station_id IS NOT NULL AND units = 'mg/L' AND amount > 0 GROUP BY ALL HAVING list_count(medians) = 6""",
        data_dir,
    )
    clustered = queries.station_water_types(spark, data_dir).toArrow()
    expected = [
        (station, *(median / sum(medians) for median in medians))
        for station, medians in to_tuples(exact)
    ]
    assert_same_rows(clustered.drop_columns("water_type"), expected)

    shares = np.array(to_tuples(clustered.select(water_types.SHARE_COLUMNS)))
    labels = clustered["water_type"].to_numpy()
    centroids = np.array([shares[labels == label].mean(axis=0) for label in range(4)])
    assert np.array_equal(
        ((shares[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1), labels
    )


def test_four_water_types_explain_most_variance(spark, sample_dir):
    stations = (
        queries.station_water_types(spark, sample_dir)
        .drop("station_id")
        .toPandas()
        .set_index("water_type")
    )
    within_sse = (
        ((stations - stations.groupby("water_type").transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert within_sse <= 0.15 * ((stations - stations.mean()) ** 2).to_numpy().sum()


def test_solids_model_scores_every_sample_with_conductance(spark, data_dir):
    conductance_filter = "parameter = 'Specific Conductance' AND units = 'uS/cm'"
    exact = run_sql(
        f"""SELECT station_id, sample_code, avg(amount) FILTER ({conductance_filter}) AS conductance,
            avg(amount) FILTER (parameter = 'Dissolved Solids' AND units = 'mg/L'),
            min(sample_time) FILTER ({conductance_filter}) >= '2023-01-01'
        FROM {LAB_VALUES}
        WHERE station_id IS NOT NULL AND sample_code IS NOT NULL AND sample_time IS NOT NULL AND amount > 0
        GROUP BY ALL HAVING conductance IS NOT NULL""",
        data_dir,
    )
    predictions = queries.dissolved_solids_model(spark, data_dir).toArrow()
    assert_same_rows(predictions.drop_columns("predicted_solids"), exact)
    assert all(
        0 < amount < math.inf for amount in predictions["predicted_solids"].to_pylist()
    )


def test_solids_model_is_accurate_on_holdout_without_label_leakage(spark, sample_dir):
    results_df = read_table(spark, sample_dir, "lab_results")
    predictions_df = solids.predict_solids(results_df)
    holdout_rows = predictions_df.where(
        "held_out AND measured_solids IS NOT NULL"
    ).collect()
    assert (
        statistics.median(
            abs(row.predicted_solids / row.measured_solids - 1) for row in holdout_rows
        )
        <= 0.15
    )

    label_keys_df = predictions_df.where("held_out").selectExpr(
        "station_id", "sample_code", "'Dissolved Solids' AS parameter"
    )
    masked_predictions_df = solids.predict_solids(
        results_df.join(label_keys_df, label_keys_df.columns, "left_anti")
    )
    assert_same_rows(
        masked_predictions_df.drop("measured_solids"),
        predictions_df.drop("measured_solids"),
    )


def test_rain_model_scores_every_held_out_hour(spark, data_dir):
    exact = run_sql(
        """WITH hours AS (SELECT lat, lon, dt, coalesce(max(rain_1h), 0) > 0 AS wet FROM weather_history GROUP BY ALL)
        SELECT a.lat, a.lon, a.dt, b.wet FROM hours a JOIN hours b ON (a.lat = b.lat AND a.lon = b.lon)
        WHERE b.dt = a.dt + 3600 AND a.dt // 86400 % 4 = 0""",
        data_dir,
    )
    predictions = queries.rain_next_hour_model(spark, data_dir).toArrow()
    assert_same_rows(predictions.drop_columns("rain_probability"), exact)
    assert all(
        0 <= probability <= 1
        for probability in predictions["rain_probability"].to_pylist()
    )


def test_rain_model_beats_base_rate_brier_score(spark, sample_dir):
    history_df = read_table(spark, sample_dir, "weather_history")
    (base_rate,) = (
        rain.examples(history_df)
        .where("NOT held_out")
        .selectExpr("avg(int(rained))")
        .first()
    )
    brier_scores = (
        F.avg((F.col("rained").cast("int") - p) ** 2)
        for p in (F.col("rain_probability"), base_rate)
    )
    model_error, baseline_error = (
        rain.predict_rain(history_df).agg(*brier_scores).first()
    )
    assert model_error <= 0.7 * baseline_error


def test_forecast_covers_twelve_months_for_sectors_with_two_years_of_history(
    spark, data_dir
):
    exact = run_sql(
        f"""WITH use AS (
            SELECT sector, {parse_month_start("month_and_year_date")} AS month_date,
                avg(DISTINCT water_consumption_mgd) AS mgd
            FROM sector_feed_dated WHERE sector IS NOT NULL AND water_consumption_mgd > 0 GROUP BY ALL
        )
        SELECT * FROM (
            SELECT sector, (DATE '2024-04-01' + to_months(unnest(range(12))::INT))::DATE AS month_date
            FROM (SELECT sector FROM use WHERE month_date < '2024-04-01' GROUP BY sector HAVING count(*) >= 24)
        ) LEFT JOIN use USING (sector, month_date)""",
        data_dir,
    )
    forecasts = queries.consumption_forecast(spark, data_dir).toArrow()
    assert_same_rows(forecasts.drop_columns("forecast_mgd"), exact)
    assert forecasts.num_rows and all(
        0 <= usage < math.inf for usage in forecasts["forecast_mgd"].to_pylist()
    )


def test_forecast_beats_prior_year_mean_without_lookahead(spark, sample_dir):
    feed_df = read_table(spark, sample_dir, "sector_feed_dated")
    recent_means = run_sql(
        f"""SELECT sector, list_avg(max_by(mgd, month_date, 12)) FROM (
            SELECT sector, {parse_month_start("month_and_year_date")} AS month_date,
                avg(DISTINCT water_consumption_mgd) AS mgd
            FROM sector_feed_dated WHERE water_consumption_mgd > 0 AND month_date < '2024-04-01' GROUP BY ALL
        ) GROUP BY sector""",
        sample_dir,
    )
    baseline = dict(to_tuples(recent_means))
    forecasts_df = forecast.forecast_usage(feed_df)
    labeled_rows = forecasts_df.where("actual_mgd IS NOT NULL").collect()
    model_error = sum(abs(row.forecast_mgd - row.actual_mgd) for row in labeled_rows)
    assert model_error <= 0.6 * sum(
        abs(baseline[row.sector] - row.actual_mgd) for row in labeled_rows
    )

    train_df = feed_df.where(
        F.expr(parse_date("month_and_year_date")) < date(2024, 4, 1)
    )
    assert_same_rows(
        forecast.forecast_usage(train_df).drop("actual_mgd"),
        forecasts_df.drop("actual_mgd"),
    )
