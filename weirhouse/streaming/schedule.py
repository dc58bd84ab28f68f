"""Trigger and checkpoint configuration for streaming queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

POLL_INTERVAL_SECONDS = 300


@dataclass(frozen=True)
class TriggerSchedule:
    """Trigger a micro-batch every ``seconds`` (default five minutes); if None, process available data and stop."""

    checkpoint: str
    seconds: int | None = POLL_INTERVAL_SECONDS

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a writer for ``stream_df`` configured with this trigger and checkpoint location."""
        trigger = (
            {"availableNow": True}
            if self.seconds is None
            else {"processingTime": f"{self.seconds} seconds"}
        )
        return stream_df.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).trigger(**trigger)
