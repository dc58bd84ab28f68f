"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

# These must be set before the session starts. Together they let recurring jobs, such as streaming micro-batches,
# reuse the codegen cache.
SESSION_OPTIONS = {
    "spark.sql.codegen.cache.maxEntries": 2_000,
    "spark.sql.artifact.isolation.enabled": False,
}


def get_session(app_name: str = "weirhouse") -> SparkSession:
    """Return the active session, or create one with a persistent catalog.

    The catalog is the cluster's Hive metastore or, if none is configured, an embedded metastore in the working
    directory. All other settings come from the Spark configuration.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_OPTIONS)
        .enableHiveSupport()
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()
