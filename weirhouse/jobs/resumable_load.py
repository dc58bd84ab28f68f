"""An idempotent CSV load that can be interrupted at any point and resumed."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirhouse import storage
from weirhouse.operators.joins import broadcast_if_small
from weirhouse.schemas import Columns
from weirhouse.sinks.table import Table
from weirhouse.sources.csv import CsvFiles

_LEDGER_COLUMNS = {"digest": "string", "upload_id": "bigint", "batch_no": "int"}


@dataclass(frozen=True)
class ResumableLoader:
    """Loads uploads into ``target`` in numbered batches, and records every processed file in ``ledger``.

    Each batch is written as a partition of the target and then committed to the ledger. If the load stops between the
    two writes, the next run reuses the batch number and overwrites that partition, so no row is loaded twice.
    Files are deduplicated by content hash, so re-uploaded files are skipped as well.
    """

    target: Table
    ledger: Table
    columns: Columns
    files_per_batch: int = 10_000

    def run(self, uploads_df: DataFrame, max_batches: int | None = None) -> int:
        """Load uploads not yet in the ledger, stopping after ``max_batches`` if set. Return the batch count."""
        self.target.create_if_absent(
            {
                "upload_id": "bigint",
                "file_name": "string",
                **self.columns,
                "batch_no": "int",
            },
            "batch_no",
        )
        self.ledger.create_if_absent(_LEDGER_COLUMNS, "batch_no")
        first_batch_no = max(map(int, self.ledger.partitions()), default=0) + 1

        pending_df = self._pending(uploads_df)
        loaded_digests_df = self.ledger.read().select("digest").distinct()
        deduped_df = pending_df.groupBy("digest").agg(
            F.min("upload_id").alias("upload_id")
        )
        deduped_df = storage.materialize(
            deduped_df.join(loaded_digests_df, "digest", "anti")
        )

        batch_count = 0
        for batch_count, in_range in enumerate(
            islice(self._id_ranges(pending_df), max_batches), start=1
        ):
            batch_no = F.lit(first_batch_no + batch_count - 1)
            batch_df = uploads_df.filter(in_range).join(
                broadcast_if_small(deduped_df.filter(in_range)), "upload_id", "semi"
            )
            records_df = CsvFiles.from_uploads(batch_df).select(
                self.columns, keep=["upload_id", "file_name"]
            )
            self.target.replace_partitions(
                records_df.withColumn("batch_no", batch_no), "batch_no"
            )
            self.ledger.replace_partitions(
                pending_df.filter(in_range).withColumn("batch_no", batch_no), "batch_no"
            )
        return batch_count

    def _pending(self, uploads_df: DataFrame) -> DataFrame:
        """Return the ID and digest of each upload not in the ledger. Content below the lowest such ID is not read."""
        processed_ids_df = self.ledger.read().select("upload_id")
        (min_pending_id,) = (
            uploads_df.join(processed_ids_df, "upload_id", "anti")
            .agg(F.min("upload_id"))
            .first()
        )
        recent_df = uploads_df.filter(F.col("upload_id") >= F.lit(min_pending_id))
        digests_df = recent_df.select(
            F.sha2("content", 256).alias("digest"), "upload_id"
        )
        return storage.materialize(
            storage.materialize(digests_df).join(processed_ids_df, "upload_id", "anti")
        )

    def _id_ranges(self, pending_df: DataFrame) -> Iterator[Column]:
        """Yield an ID range predicate per batch, so that each batch's scan can skip the other files' content."""
        remaining_df = pending_df
        while True:
            batch_df = remaining_df.orderBy("upload_id").limit(self.files_per_batch)
            min_id, max_id = batch_df.agg(
                F.min("upload_id"), F.max("upload_id")
            ).first()
            if min_id is None:
                return
            yield F.col("upload_id").between(min_id, max_id)
            remaining_df = pending_df.filter(F.col("upload_id") > max_id)
