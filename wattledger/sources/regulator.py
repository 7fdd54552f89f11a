"""HTTP transport for the regulator API, used by :func:`wattledger.jobs.delivery.deliver_outbox`."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame

from wattledger.schemas import SYNC_RESPONSES
from wattledger.session import ship_package


@dataclass(frozen=True)
class HttpTransport:
    """Posts payloads from the executors, returning one row per response or connection error.

    Attributes:
        url: The endpoint that contracts are posted to.
        token: The bearer token.
        connections: Maximum number of concurrent requests.
        timeout: Request timeout in seconds.
        patience: Circuit breaker threshold. After this many consecutive 5xx responses or
            connection errors, a partition leaves its remaining messages queued for the next run
            to avoid adding load during an outage. Messages with the fewest attempts are sent
            first, so skipped messages take priority in that run.
    """

    url: str
    token: str = field(repr=False)
    connections: int = 8
    timeout: float = 10.0
    patience: int = 5
    opener: Callable = urlopen

    def __call__(self, messages: DataFrame) -> DataFrame:
        ship_package(messages.sparkSession)
        partitioned_df = messages.repartition(self.connections, "request_id")
        sorted_df = partitioned_df.sortWithinPartitions("sends", "request_id")
        return sorted_df.mapInPandas(self._post_all, SYNC_RESPONSES.ddl)

    def _post_all(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        consecutive_errors = 0
        for batch in batches:
            responses = []
            for request_id, payload in zip(batch["request_id"], batch["payload"]):
                if consecutive_errors >= self.patience:
                    break
                status, body, error = self._post(payload)
                consecutive_errors = (
                    consecutive_errors + 1 if status is None or status >= 500 else 0
                )
                responses.append(
                    (request_id, datetime.now(timezone.utc), status, body, error)
                )
            if responses:
                yield pd.DataFrame(responses, columns=list(SYNC_RESPONSES.columns))

    def _post(self, payload: str) -> tuple[int | None, str | None, str | None]:
        request = Request(
            self.url, payload.encode(), {"Content-Type": "application/json"}
        )
        request.add_unredirected_header("Authorization", f"Bearer {self.token}")
        try:
            with self._open(request) as response:
                return response.status, response.read().decode(errors="replace"), None
        except (OSError, HTTPException) as exc:
            return None, None, f"{type(exc).__name__}: {exc}"

    def _open(self, request: Request):
        try:
            return self.opener(request, timeout=self.timeout)
        except HTTPError as error_response:
            return error_response
