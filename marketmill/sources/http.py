"""Send HTTP requests to a provider in parallel from the executors."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketmill.session import materialize


def http_get(url: str, headers: Mapping[str, str], timeout: float) -> str:
    """Fetch the body at ``url``. Headers may hold credentials, so they are dropped on redirect."""
    request = Request(url)
    for name, value in headers.items():
        request.add_unredirected_header(name, value)
    with urlopen(request, timeout=timeout) as response:
        return response.read().decode(response.headers.get_content_charset("utf-8"))


@dataclass(frozen=True)
class Endpoint:
    """A provider's HTTP endpoint, with its connection and retry settings.

    ``template`` is a URL with ``{placeholders}``. At most ``connections`` requests run at once.
    Each is tried up to ``attempts`` times, with exponential backoff starting at ``pause`` seconds.
    """

    template: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    attempts: int = 3
    pause: float = 1.0
    timeout: float = 30.0
    get: Callable[[str, Mapping[str, str], float], str] = http_get

    def fetch(self, requests_df: DataFrame, **placeholders: Column) -> DataFrame:
        """Send one request per row and add the response ``body``, or the ``error`` on failure.

        Responses are eagerly materialized to the shared folder, so that rereading them or
        losing an executor later does not resend the requests.
        """
        url = F.lit(self.template)
        for name, value in placeholders.items():
            url = F.replace(
                url, F.lit(f"{{{name}}}"), F.url_encode(value.cast("string"))
            )
        requests_df = requests_df.withColumn("url", url).repartition(self.connections)
        schema = (
            StructType(list(requests_df.schema))
            .add("body", "string")
            .add("error", "string")
        )
        return materialize(requests_df.mapInArrow(self._answer, schema).drop("url"))

    def _answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Response bodies are far larger than requests, so use small chunks to limit memory.
            for chunk in pa.Table.from_batches([batch]).to_batches(max_chunksize=100):
                bodies, errors = zip(*map(self._ask, chunk["url"].to_pylist()))
                chunk = chunk.append_column("body", pa.array(bodies, pa.string()))
                yield chunk.append_column("error", pa.array(errors, pa.string()))

    def _ask(self, url: str) -> tuple[str | None, str | None]:
        for attempt in range(1, self.attempts + 1):
            try:
                return self.get(url, self.headers, self.timeout), None
            except (OSError, HTTPException, UnicodeError) as error:
                non_retryable = (
                    isinstance(error, HTTPError)
                    and error.code < 500
                    and error.code != 429
                )
                if non_retryable or attempt == self.attempts:
                    return None, f"{type(error).__name__}: {error}"
                time.sleep(self.pause * 2 ** (attempt - 1))
        raise ValueError("an endpoint needs at least one attempt")
