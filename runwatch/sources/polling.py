"""Regular polls of the telemetry API as a streaming source.

A poll is due every interval from a start time on; its number is the stream's offset. Spark stores
offsets in the query's checkpoint, so a restarted query goes on with the first poll that is not
done. The rows are the poll's attempts, in the columns of recorded attempts, so whatever reads
recorded polls also reads live ones. A retried task polls again: store a micro-batch before use.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from .api import Transport, attempts, urllib_transport

ATTEMPT_SCHEMA = (
    "request_id bigint, attempt int, endpoint string, requested_at timestamp, status_code int, body string, elapsed_ms int"
)


class Poll(InputPartition):
    """One poll of one endpoint."""

    def __init__(self, number: int, endpoint: str):
        super().__init__(number)
        self.number, self.endpoint = number, endpoint


def poll_source(
    endpoints: Sequence[str],
    start: float,
    interval_s: float = 300,
    token: str | None = None,
    transport: Transport | None = None,
    sleep: Callable[[float], None] = time.sleep,
    clock: Callable[[], float] = time.time,
) -> type[DataSource]:
    """A data source of name ``api_polls``; pass it to ``spark.dataSource.register``.

    Every endpoint is polled at ``start`` (epoch seconds) and each ``interval_s`` after it. The
    token stays inside the source and never becomes an option, a column or part of a plan.
    """
    endpoints, transport = list(endpoints), transport or urllib_transport()

    class Reader(DataSourceStreamReader):
        def initialOffset(self) -> dict:
            return {"polls": 0}

        def latestOffset(self) -> dict:
            times = int((clock() - start) // interval_s) + 1
            return {"polls": max(0, times) * len(endpoints)}

        def partitions(self, start: dict, end: dict) -> list[Poll]:
            return [Poll(n, endpoints[n % len(endpoints)]) for n in range(start["polls"], end["polls"])]

        def read(self, partition: Poll):
            for tried in attempts(partition.endpoint, token, transport, sleep):
                yield (
                    partition.number, tried["attempt"], partition.endpoint, tried["requested_at"], tried["status"], tried["body"],
                    tried["elapsed_ms"],
                )

    class Polls(DataSource):
        @classmethod
        def name(cls) -> str:
            return "api_polls"

        def schema(self) -> str:
            return ATTEMPT_SCHEMA

        def streamReader(self, schema) -> DataSourceStreamReader:
            return Reader()

    return Polls
