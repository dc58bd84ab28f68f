"""Size thresholds at which operators switch execution strategy. They affect speed and memory, never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    """A positive integer setting that can be overridden in the Spark configuration."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        """Return the effective value for this session."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be at least 1")
        return value


MAX_GROUP_ROWS = ConfigLimit("spark.weirhouse.maxGroupRows", 200_000)
"""Maximum rows in a group processed by a single task, for example when sorting values to compute a median."""

MAX_BROADCAST_ROWS = ConfigLimit("spark.weirhouse.maxBroadcastRows", 50_000)
"""Maximum row count at which a lookup table is broadcast; larger tables are materialized and joined."""

MAX_CANDIDATES = ConfigLimit("spark.weirhouse.maxCandidates", 256)
"""Maximum candidate points that a point is compared with directly; above this, the area is subdivided first."""

MAX_TASK_EDGES = ConfigLimit("spark.weirhouse.maxTaskEdges", 500_000)
"""Maximum graph edges merged in a single task; larger graphs are contracted across the cluster first."""
