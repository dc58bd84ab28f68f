"""Health metrics for the five-minute weather poll."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse.sources.weather import parse_polls


def summarize_daily_health(polls_df: DataFrame) -> DataFrame:
    """Count deliveries by outcome, late deliveries, and distinct runs and observations per postal code and day."""
    return (
        parse_polls(polls_df, "dt bigint")
        .groupBy("zip", F.col("run_at").cast("date").alias("run_date"))
        .agg(
            F.expr("count(*) AS deliveries"),
            F.expr("count_if(good) AS good"),
            F.expr("count_if(status = 200 AND NOT good) AS bad_answers"),
            F.expr("count_if(status IS NULL) AS timeouts"),
            F.expr("count_if(status != 200) AS http_errors"),
            F.expr("count_if(good AND extracted_at < run_at) AS late"),
            F.expr("count(DISTINCT run_at) AS runs"),
            F.expr("count(DISTINCT IF(good, document.dt, NULL)) AS observations"),
        )
    )
