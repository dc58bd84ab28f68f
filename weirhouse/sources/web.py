"""Web requests made by executors, and recorded answers that can take their place."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote_plus, urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weirhouse.functions.sql import to_ddl

Transport = Callable[[str, float], tuple[int | None, str | None]]
"""Makes one request, given its URL and a timeout in seconds, and returns the status and the body."""

_RESPONSE_COLUMNS = {"status": "int", "body": "string", "extracted_at": "timestamp_ntz"}
_RESPONSE_ARROW_TYPES = (pa.int32(), pa.string(), pa.timestamp("us"))


class RequestService(Protocol):
    """Anything that answers a table of requests."""

    def answer(self, requests: DataFrame, attempt: int = 1) -> DataFrame:
        """Add ``status`` and ``body`` to rows that have a ``url``. A null status means that no answer came."""


def http_get(url: str, timeout: float) -> tuple[int | None, str | None]:
    """Make one GET request. Failures are returned, never raised or logged, as their text may hold the service key."""
    try:
        with urlopen(url, timeout=timeout) as response:
            return response.status or 200, response.read().decode(
                response.headers.get_content_charset("utf-8")
            )
    except HTTPError as refusal:
        refusal.close()
        return refusal.code, None
    except (OSError, HTTPException, ValueError, LookupError):
        return None, None


def utc_now() -> datetime:
    """The present UTC wall time."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class HttpService:
    """A real service, asked by ``tasks`` tasks with ``connections`` requests in flight each.

    The key is read on the executors from the environment variable named ``key_variable`` and added to the URL just
    before the request, so it appears in no plan, log or table. Answers also get ``extracted_at``, the UTC time at
    which they arrived. Requests are repeated whenever the result is evaluated, so write it out before using it.
    """

    timeout: float = 10
    key_variable: str | None = None
    key_parameter: str = "appid"
    tasks: int = 8
    connections: int = 4
    transport: Transport = http_get
    clock: Callable[[], datetime] = utc_now

    def answer(self, requests: DataFrame, attempt: int = 1) -> DataFrame:
        """Request each row's ``url`` once; this also works on a stream of requests."""
        answered = to_ddl({**dict(requests.dtypes), **_RESPONSE_COLUMNS})
        return requests.repartition(self.tasks, "url").mapInArrow(
            self._answer_batches, answered
        )

    def _answer_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        held_at_once = 8 * self.connections
        with ThreadPoolExecutor(self.connections) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, held_at_once):
                    part = batch.slice(offset, held_at_once)
                    answers = zip(*pool.map(self._ask, part["url"].to_pylist()))
                    for name, kind, values in zip(
                        _RESPONSE_COLUMNS, _RESPONSE_ARROW_TYPES, answers
                    ):
                        part = part.append_column(name, pa.array(values, kind))
                    yield part

    def _ask(self, url: str) -> tuple[int | None, str | None, datetime | None]:
        key = os.environ[self.key_variable] if self.key_variable else None
        if key:
            url += ("&" if "?" in url else "?") + urlencode({self.key_parameter: key})
        status, body = self.transport(url, self.timeout)
        if key and body:
            body = body.replace(key, "[key]").replace(quote_plus(key), "[key]")
        return status, body, self.clock() if status == 200 else None


@dataclass(frozen=True)
class RecordedService:
    """Replays a log with ``response_id``, ``url``, ``status`` and ``body``: attempt n gets a URL's n-th row."""

    log: DataFrame

    def answer(self, requests: DataFrame, attempt: int = 1) -> DataFrame:
        """Look up each row's ``url``; an attempt that was never recorded times out."""
        order = F.row_number().over(Window.partitionBy("url").orderBy("response_id"))
        recorded = self.log.withColumn("attempt", order).filter(
            F.col("attempt") == attempt
        )
        return requests.join(recorded.select("url", "status", "body"), "url", "left")
