"""Entry points that run each data quality check against a folder of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from weirhouse import schemas
from weirhouse.operators.execution import union_all
from weirhouse.operators.profiling import describe_tables
from weirhouse.quality import (
    checks,
    chemistry,
    freshness,
    polls,
    reconciliation,
    uploads,
)
from weirhouse.sources.csv import CsvFiles
from weirhouse.sources.tables import read_table, read_tables, table_path
from weirhouse.sources.uploads import read_uploads
from weirhouse.sources.weather import extract_observation_keys, read_poll_log
from weirhouse.warehouse import Warehouse

_STATION_DATA = ("lab_results", "field_results", "period_of_record")


def run_data_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the warehouse's declared checks and return the result of each."""
    warehouse = Warehouse.scratch(spark)
    warehouse.raw("stations").attach(table_path(data_dir, "stations"))
    return checks.check_warehouse(warehouse)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the not-null check on every column of the four water quality tables."""
    tables = {
        name: read_table(spark, data_dir, name) for name in ("stations", *_STATION_DATA)
    }
    profile_df = describe_tables(spark, tables, ["row_count", "null_rows"])
    return profile_df.selectExpr("* EXCEPT (column_type)", "null_rows = 0 AS passed")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the station register and the two weather tables."""
    stations_df, history_df = read_tables(
        spark, data_dir, "stations", "weather_history"
    )
    return checks.find_duplicate_keys(
        {
            "station_id": (stations_df, "station_id"),
            "station_number": (stations_df, "station_number"),
            "hourly_pk": (history_df, "dt"),
            "live_pk": (
                extract_observation_keys(read_poll_log(spark, data_dir)),
                "_pk",
            ),
        }
    )


def validate_field_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploaded field results, quarantine records that would fail the build, and return their invalid values."""
    warehouse = Warehouse.scratch(spark)
    quarantine = warehouse.raw("field_results_quarantine")
    uploads.load_or_quarantine(
        CsvFiles.from_uploads(read_uploads(spark, data_dir, "field_results")),
        uploads.with_time_types(schemas.FIELD_RESULTS),
        warehouse.raw("field_results"),
        quarantine,
        origin=("upload_id", "record_no"),
    )
    errors_df = quarantine.read().selectExpr("upload_id", "record_no", "inline(faults)")
    return errors_df.filter("expected_type IS NOT NULL").drop("expected_type")


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads whose inferred schema differs from their dataset's schema."""
    return uploads.detect_schema_drift(
        CsvFiles.from_uploads(read_table(spark, data_dir, "csv_uploads"))
    )


def orphan_station_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations that have results or coverage rows but are missing from the station register."""
    tables = {name: read_table(spark, data_dir, name) for name in _STATION_DATA}
    return reconciliation.find_orphan_stations(
        read_table(spark, data_dir, "stations"), tables
    )


def reconcile_period_of_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the published coverage and the coverage recomputed from lab results."""
    results_df, published_df = read_tables(
        spark, data_dir, "lab_results", "period_of_record"
    )
    return reconciliation.find_coverage_differences(
        results_df, published_df, ["station_id", "parameter"]
    )


def reconcile_station_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose published sample count or date range differs from their combined lab and field results."""
    stations_df, *measurement_dfs = read_tables(
        spark, data_dir, "stations", "lab_results", "field_results"
    )
    samples_df = union_all(
        df.select("station_id", "sample_code", "sample_date") for df in measurement_dfs
    )
    return reconciliation.find_coverage_differences(
        samples_df, stations_df, ["station_id"]
    )


def sample_ion_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cation-anion balance of each sample that has results for all major minerals."""
    return chemistry.compute_charge_balances(read_table(spark, data_dir, "lab_results"))


def conflicting_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lab tests with multiple rows, distinguishing duplicates left by retried loads from conflicting results."""
    return reconciliation.find_duplicate_lab_results(
        read_table(spark, data_dir, "lab_results")
    )


def consumption_feed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sector-month pairs that have conflicting values in the consumption feeds."""
    return reconciliation.find_feed_conflicts(
        *read_tables(spark, data_dir, "sector_feed_named", "sector_feed_dated")
    )


def undated_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the raw month values of consumption rows that reach the mart with a null date."""
    return reconciliation.undated_consumption(
        read_table(spark, data_dir, "sector_feed_named")
    )


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw table's time range and its counts of null and unparseable timestamps."""
    return freshness.compute_time_ranges(
        {name: read_table(spark, data_dir, name) for name in freshness.TIME_COLUMNS}
    )


def poll_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather poll health metrics per postal code and day."""
    return polls.summarize_daily_health(read_poll_log(spark, data_dir))
