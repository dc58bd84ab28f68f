"""Fetch URLs in bulk with retries and write the responses to a landing folder."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirhouse import storage
from weirhouse.operators.execution import union_all
from weirhouse.sources.web import RequestService

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FetchRun:
    """The result of a completed fetch.

    ``outcomes`` has one row per request, with the ``attempts``, ``status``, ``ok`` and ``body`` of its last attempt.
    """

    run_id: str
    folder: str
    outcomes: DataFrame

    def answers(self) -> DataFrame:
        """Return the requests that succeeded."""
        return self.outcomes.filter("ok")

    def failures(self) -> DataFrame:
        """Return the requests that failed on every attempt."""
        return self.outcomes.filter("NOT ok").drop("body", "extracted_at")


def fetch(
    requests: DataFrame,
    service: RequestService,
    landing_folder: str,
    max_attempts: int = 2,
) -> FetchRun:
    """Request each distinct row's ``url``, retrying requests that do not return status 200.

    Each attempt is materialized under a new run folder before it is read, so Spark never repeats a request to
    recompute a result. A failed request keeps its status, has a null body, and does not stop the other requests.
    """
    run_id = storage.new_run_id()
    run_folder = f"{landing_folder}/run_{run_id}"
    pending_df, outcome_dfs = requests.distinct(), []
    for attempt in range(1, max_attempts + 1):
        is_success = F.col("status").eqNullSafe(200)
        responses_df = service.answer(
            pending_df.withColumn("attempts", F.lit(attempt)), attempt
        )
        responses_df = responses_df.withColumns(
            {"ok": is_success, "body": F.when(is_success, F.col("body"))}
        )
        landed_df = storage.materialize_to_parquet(
            responses_df, f"{run_folder}/attempt_{attempt}"
        )
        outcome_dfs.append(
            landed_df if attempt == max_attempts else landed_df.filter("ok")
        )
        pending_df = landed_df.filter("NOT ok").select(*requests.columns)
    if failed_count := pending_df.count():
        log.warning(
            "%d requests failed %d times; they are listed in %s",
            failed_count,
            max_attempts,
            run_folder,
        )
    return FetchRun(run_id, run_folder, union_all(outcome_dfs))
